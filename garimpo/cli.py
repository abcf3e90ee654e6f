"""Run the jobs and reports from a shell or a scheduler. Every location is a Hadoop URI."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from garimpo.plans import ingestion, quality
from garimpo.plans.daily import DailyRefresh
from garimpo.plans.drift import schema_drift
from garimpo.plans.extraction import Crawl, refetch_queue, write_extract
from garimpo.plans.gold import GoldOptions, write_gold
from garimpo.plans.incremental import CurrentPostings
from garimpo.plans.refresh import Refresh
from garimpo.plans.silver import SilverOptions, filter_scraped_records, write_silver
from garimpo.plans.star import StarSchema
from garimpo.queries.catalog import all_queries
from garimpo.schema import TABLES
from garimpo.session import get_session
from garimpo.sources.csv_files import read_file_records
from garimpo.sources.replay import read_folder_stream
from garimpo.sources.tables import write_parquet
from garimpo.streaming.crawl import CardFetchStream
from garimpo.streaming.demand import DailyDemandStream, SkillWindowStream
from garimpo.streaming.layers import BronzeStream, ExtractStream, SilverStream
from garimpo.streaming.postings import (
    HighPayAlertStream,
    SalaryChangeStream,
    SpellStream,
)

_STREAMS = {
    "extract": ExtractStream,
    "bronze": BronzeStream,
    "silver": SilverStream,
    "card-fetches": CardFetchStream,
    "daily-demand": DailyDemandStream,
    "skill-windows": SkillWindowStream,
    "spells": SpellStream,
    "salary-changes": SalaryChangeStream,
    "high-pay-alerts": HighPayAlertStream,
}


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn stored pages into the CSV extract, and set the rejected cards aside."""
    write_extract(_load_crawl(spark, args), args.output, args.rejected)


def refetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the queue of addresses that the scraper should fetch again."""
    write_parquet(refetch_queue(_load_crawl(spark, args)), args.output)


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring CSV files, or a table of uploads, into the landing layer."""
    ingestion.write_landing(_read_records(spark, args), args.output, args.quarantine)


def drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Infer the column types of CSV files, or of a table of uploads, and flag unexpected ones."""
    write_parquet(schema_drift(_read_records(spark, args)), args.output)


def promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the landing layer to bronze."""
    ingestion.promote_to_bronze(spark, args.input, args.output, args.quarantine)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Divide a Parquet table of bronze records into sound ones and a quarantine."""
    quality.validate(spark.read.parquet(args.input), args.output, args.quarantine)


def silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a Parquet table of many runs or, given --today, the CSV bronze layer of one day."""
    if args.today:
        bronze = ingestion.read_bronze(spark, args.input)
    else:
        bronze = filter_scraped_records(
            spark.read.parquet(args.input), args.runs, args.days
        )
    write_silver(bronze, args.output, args.today, _build_options(SilverOptions, args))


def gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add skills and market measures to a silver table."""
    write_gold(
        spark.read.parquet(args.input), args.output, _build_options(GoldOptions, args)
    )


def star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a silver table with salaries as facts, dimensions and skill links."""
    StarSchema(spark, args.root).publish(spark.read.parquet(args.input))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild landing, bronze, silver and gold from CSV files or a table of uploads."""
    job = _build_refresh(spark, args)
    if args.uploads:
        job.from_uploads(spark.read.parquet(args.uploads))
    else:
        job.from_files(args.files)


def pages_to_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the extract and all four layers from stored pages."""
    _build_refresh(spark, args).from_pages(_load_crawl(spark, args))


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build silver and gold for each day that lacks them, and print the reconciliation."""
    job = DailyRefresh(spark, args.root)
    job.run(spark.read.parquet(args.input), args.max_days, args.rebuild)
    job.reconciliation().orderBy("day", ascending=False).show()


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a load of bronze records into the current table of postings."""
    current = CurrentPostings(spark, args.root)
    current.apply(spark.read.parquet(args.input), args.batch)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in a folder."""
    kind = _STREAMS[args.job]
    archive = [spark.read.parquet(args.archive)] if kind is HighPayAlertStream else []
    rows = read_folder_stream(
        spark, args.input, TABLES[kind.source], args.files_per_batch
    )
    kind(spark, args.root, *archive).start(rows, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables, and print or store its result."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=60)


def _read_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.uploads:
        return ingestion.get_latest_upload_records(spark.read.parquet(args.uploads))
    return read_file_records(spark, args.files)


def _load_crawl(spark: SparkSession, args: argparse.Namespace) -> Crawl:
    return Crawl(spark.read.parquet(args.searches), spark.read.parquet(args.pages))


def _build_refresh(spark: SparkSession, args: argparse.Namespace) -> Refresh:
    options = _build_options(SilverOptions, args), _build_options(GoldOptions, args)
    return Refresh(spark, args.root, args.today, *options)


def _get_boolean_flags(options: type) -> dict[str, str]:
    """The boolean options of a class, each with its line in the class's docstring."""
    explained = dict(re.findall(r"^ +(\w+): (.*)", options.__doc__, re.MULTILINE))
    return {
        field.name: explained[field.name]
        for field in fields(options)
        if field.type is bool
    }


def _build_options(options: type, args: argparse.Namespace):
    return options(
        **{name: getattr(args, name) for name in _get_boolean_flags(options)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="garimpo", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *locations: str, options: Sequence[type] = (), csv: bool = False
    ):
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run, locations=locations)
        if csv:
            source = added.add_mutually_exclusive_group(required=True)
            source.add_argument("--files", help="a path or glob pattern of CSV files")
            source.add_argument("--uploads", help="a Parquet table of uploaded files")
        for location in locations:
            added.add_argument(f"--{location}", required=True, metavar="PATH")
        for group in options:
            for switch, text in _get_boolean_flags(group).items():
                added.add_argument(
                    f"--{switch.replace('_', '-')}", action="store_true", help=text
                )
        return added

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    today = {**day, "help": "the day from which relative publication dates count"}
    both = (SilverOptions, GoldOptions)
    command(extract, "searches", "pages", "output", "rejected")
    command(refetch, "searches", "pages", "output")
    command(land, "output", "quarantine", csv=True)
    command(drift, "output", csv=True)
    command(promote, "input", "output", "quarantine")
    command(validate, "input", "output", "quarantine")
    cleaning = command(silver, "input", "output", options=[SilverOptions])
    selection = cleaning.add_mutually_exclusive_group()
    selection.add_argument("--today", **today)
    selection.add_argument(
        "--runs", nargs="+", type=int, default=(), help="read only these runs"
    )
    selection.add_argument(
        "--days", nargs="+", default=(), help="read only these UTC days", **day
    )
    command(star, "input", "root")
    command(gold, "input", "output", options=[GoldOptions])
    for whole in (
        command(refresh, "root", options=both, csv=True),
        command(pages_to_gold, "searches", "pages", "root", options=both),
    ):
        whole.add_argument("--today", required=True, **today)

    daily = command(catch_up, "input", "root")
    daily.add_argument("--max-days", type=int, help="stop after this many days")
    daily.add_argument(
        "--rebuild", nargs="+", default=(), help="days to build again", **day
    )
    command(upsert, "input", "root").add_argument(
        "--batch",
        type=int,
        required=True,
        help="the load's number; rises from load to load",
    )

    streaming = command(stream, "input", "root")
    streaming.add_argument("job", choices=_STREAMS)
    streaming.add_argument(
        "--every", help='keep running at an interval such as "1 hour"'
    )
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--archive", help="the silver table that high-pay-alerts compares with"
    )

    named = command(query, "data")
    named.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    named.add_argument("--output", metavar="PATH", help="store the result as Parquet")
    commands.add_parser("list", help="List the named queries.").set_defaults(run=None)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure is raised, so the process ends with a non-zero status."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.run is None:
        for name, function in all_queries().items():
            print(f"{name:28}{inspect.getdoc(function)}")
        return
    if len({getattr(args, name).rstrip("/") for name in args.locations}) < len(
        args.locations
    ):
        parser.error("every input and output needs a location of its own")
    if (
        args.run is stream
        and _STREAMS[args.job] is HighPayAlertStream
        and not args.archive
    ):
        parser.error("high-pay-alerts needs --archive")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("garimpo").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or get_session(), args)
