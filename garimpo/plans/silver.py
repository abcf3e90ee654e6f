"""Clean and deduplicate bronze records to build the silver table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    get,
    lit,
    row_number,
    transform,
    when,
)

from garimpo.functions import fields
from garimpo.functions.dates import normalize_date, utc_day
from garimpo.functions.expressions import let
from garimpo.functions.pay import monthly_salary
from garimpo.functions.text import fold_accents, is_blank
from garimpo.operators.groups import try_partition_by_key
from garimpo.schema import POSTING, POSTING_COLUMNS, RECORD_KEY, require_columns
from garimpo.sources.tables import write_parquet
from garimpo.vocabulary import DEFAULT_SENIORITY, ROLE_TERMS, UNKNOWN_BENEFITS

_GROUP = "_posting_group"


@dataclass(frozen=True)
class SilverOptions:
    """Options for the cleaning rules. All flags are disabled by default.

    Attributes:
        role_terms: keep only titles that contain one of these terms.
        roles_in_any_case: ignore case and accents when matching role terms.
        ignore_id: deduplicate records that differ only in `id`, keeping the lowest ID.
        infer_seniority: infer a blank seniority from the title before using the default.
        parse_salary: parse the salary text into `salario` so the gold layer can average it.
    """

    role_terms: Sequence[str] = ROLE_TERMS
    roles_in_any_case: bool = False
    ignore_id: bool = False
    infer_seniority: bool = False
    parse_salary: bool = False


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def fold_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Strip accents from the given columns (all string columns by default)."""
    names = text_columns(df) if columns is None else list(columns)
    if len(names) < 2:
        return df.withColumns({name: fold_accents(name) for name in names})
    # A single expression over all columns keeps the query plan small, even for wide tables.
    folded = df.withColumn("_folded", transform(array(*names), fold_accents))
    unpacked = {name: get("_folded", index) for index, name in enumerate(names)}
    return folded.withColumns(unpacked).drop("_folded")


def posting_group() -> Column:
    """Return an accent-insensitive hash shared by all records of a posting within a run.

    The hash is only a partition key, so it omits the long text columns to avoid accent folding them.
    """
    key_columns = ("nome_vaga", "empresa", "localizacao", "data_publicacao")
    return F.hash("run_id", *map(fold_accents, key_columns)).alias(_GROUP)


def deduplicate_records(bronze: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the record key and the given columns, and drop duplicate rows.

    If the columns include `posting_group()`, rows are partitioned by it so `merge_duplicates` avoids
    a second shuffle. The group column is dropped instead if any group is too large for one task.
    """
    df = bronze.select(*RECORD_KEY, *columns)
    partitioned = try_partition_by_key(df, _GROUP) if _GROUP in df.columns else None
    if partitioned is not None:
        return _merge_colocated_duplicates(partitioned, df.columns).drop("copies")
    return df.drop(_GROUP).distinct()


def merge_duplicates(df: DataFrame) -> DataFrame:
    """Merge distinct rows that differ only in `id`, keeping the lowest ID and a `copies` count."""
    content_columns = [name for name in df.columns if name != "id"]
    if _GROUP in content_columns:
        return _merge_colocated_duplicates(df, content_columns).drop(_GROUP)
    merged = df.groupBy(content_columns).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return merged.select(*df.columns, "copies")


def _merge_colocated_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on `columns`, keeping the row with the lowest ID and a `copies` count.

    Duplicates must already be in the same partition. A window buffers the rows once, whereas
    `groupBy` would buffer them in both the partial and the final aggregation.
    """
    key_columns = [name for name in columns if name != _GROUP]
    id_window = Window.partitionBy(_GROUP, *key_columns).orderBy(asc_nulls_last("id"))
    full_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        "copies": count("*").over(full_window),
        "_place": row_number().over(id_window),
    }
    return df.withColumns(window_exprs).filter("_place = 1").drop("_place")


def filter_data_roles(
    df: DataFrame, options: SilverOptions = SilverOptions()
) -> DataFrame:
    """Strip accents from `nome_vaga` and keep the rows where it matches a data role."""
    is_data_role = fields.is_data_role(
        "nome_vaga", options.role_terms, options.roles_in_any_case
    )
    return fold_columns(df, ["nome_vaga"]).filter(is_data_role)


def infer_seniority(df: DataFrame) -> DataFrame:
    """Fill a blank seniority from the title, falling back to the default, and record its `origin`."""
    has_seniority = ~is_blank("nivel_experiencia")
    title_level = col("_in_title")
    inferred = coalesce(title_level, lit(DEFAULT_SENIORITY))
    level = when(has_seniority, col("nivel_experiencia")).otherwise(inferred)
    origin = (
        when(has_seniority, "stated")
        .when(title_level.isNotNull(), "title")
        .otherwise("default")
    )
    title_level_expr = let(fold_accents("nome_vaga"), fields.title_seniority)
    return (
        df.withColumn("_in_title", when(~has_seniority, title_level_expr))
        .withColumns({"nivel_experiencia": level, "origin": origin})
        .drop("_in_title")
    )


def fill_nulls(df: DataFrame) -> DataFrame:
    """Fill null seniority and benefits with their defaults. Empty strings are left unchanged."""
    defaults = {"nivel_experiencia": DEFAULT_SENIORITY, "beneficios": UNKNOWN_BENEFITS}
    return df.fillna(
        {name: value for name, value in defaults.items() if name in df.columns}
    )


def fold_data_jobs(
    bronze: DataFrame, options: SilverOptions = SilverOptions()
) -> DataFrame:
    """Filter to data roles and strip accents from all string columns.

    Filtering on the title first avoids processing the text of discarded rows.
    """
    other_columns = [name for name in text_columns(bronze) if name != "nome_vaga"]
    return fold_columns(filter_data_roles(bronze, options), other_columns)


def normalize_fields(
    folded: DataFrame, today: Column | date | None = None
) -> DataFrame:
    """Normalise the employer, date, location and contract columns, if present, and fill nulls.

    Relative dates are resolved against `today`. Replacement labels keep their accents.
    """
    rules = {
        "empresa": fields.normalize_company,
        "data_publicacao": partial(normalize_date, today=today),
        "localizacao": fields.normalize_location,
        "modelo_contrato": fields.normalize_contract,
    }
    normalized_columns = {
        name: rule(name) for name, rule in rules.items() if name in folded.columns
    }
    return fill_nulls(folded.withColumns(normalized_columns))


def clean_postings(
    bronze: DataFrame, today: Column | date, options: SilverOptions = SilverOptions()
) -> DataFrame:
    """Strip accents, filter to data roles, deduplicate, normalise fields and fill nulls.

    Deduplication compares all columns after accent folding and before normalisation, so rows that
    only become identical after normalisation are all kept.
    """
    require_columns(bronze, POSTING)
    df = fold_data_jobs(bronze, options).distinct()
    if options.ignore_id:
        df = merge_duplicates(df).drop("copies")
    if options.infer_seniority:
        df = infer_seniority(df).drop("origin")
    if options.parse_salary:
        df = df.withColumn("salario", F.round(monthly_salary()).try_cast("long"))
    return normalize_fields(df, today)


def with_scrape_day(bronze: DataFrame) -> DataFrame:
    """Select `run_id` and the posting columns, and add the UTC scrape date as `day`."""
    require_columns(bronze, POSTING)
    return bronze.select("run_id", *POSTING_COLUMNS, utc_day("scraped_at").alias("day"))


def filter_scraped_records(
    bronze: DataFrame, runs: Sequence[int] = (), days: Sequence[date] = ()
) -> DataFrame:
    """Filter by the given runs and UTC dates, if any, using predicates that push down to the scan."""
    if runs:
        bronze = bronze.filter(col("run_id").isin(*runs))
    if days:
        start, end = (
            datetime.combine(day, time(), UTC) for day in (min(days), max(days))
        )
        scraped_at = col("scraped_at")
        bronze = bronze.filter(
            (scraped_at >= start) & (scraped_at < end + timedelta(days=1))
        )
        bronze = bronze.filter(utc_day(scraped_at).isin(*days))
    return bronze


def clean_scraped_records(
    bronze: DataFrame,
    options: SilverOptions = SilverOptions(),
    runs: Sequence[int] = (),
    days: Sequence[date] = (),
) -> DataFrame:
    """Clean records from multiple runs, resolving relative dates against each record's `day`.

    The output includes `day`. Spark cannot push a downstream filter past the accent folding, so
    pass `runs` or `days` here to skip unneeded data at the scan.
    """
    bronze = filter_scraped_records(bronze, runs, days)
    return clean_postings(with_scrape_day(bronze), col("day"), options)


def write_silver(
    bronze: DataFrame,
    path: str,
    today: date | None = None,
    options: SilverOptions = SilverOptions(),
) -> DataFrame:
    """Overwrite the silver table and return the written data.

    If `today` is given, `bronze` is a single snapshot with the ten posting columns. Otherwise it
    holds multiple runs and must also include `run_id` and `scraped_at`.
    """
    if today is None:
        return write_parquet(clean_scraped_records(bronze, options).drop("day"), path)
    require_columns(bronze, POSTING)
    return write_parquet(
        clean_postings(bronze.select(*POSTING_COLUMNS), today, options), path
    )
