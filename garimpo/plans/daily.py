"""An incremental, resumable job that builds silver and gold for each day of scraping."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when
from pyspark.sql.types import StructType

from garimpo.functions.dates import utc_day
from garimpo.functions.fields import is_data_role
from garimpo.functions.text import fold_accents
from garimpo.operators.ranking import latest
from garimpo.plans.gold import WORK_MODE_COLUMN, enrich
from garimpo.plans.silver import clean_scraped_records
from garimpo.schema import GOLD_RECORD, RECORD_KEY, SILVER_RECORD
from garimpo.sources.batch_table import BatchTable
from garimpo.sources.folders import write_folder
from garimpo.sources.tables import create_empty_df
from garimpo.vocabulary import HOME_OFFICE


class DailyLayer:
    """A Parquet layer partitioned as `rows/build=N/day=D`, with a journal of committed days.

    Each build writes to its own folder and is then committed to the journal. Readers follow the
    journal, so they never see a partially written day, and rebuilding a day affects no other.
    The journal has one row per calendar day, with its build's bigint `metadata_cols`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        metadata_cols: Collection[str],
    ):
        self.spark = spark
        self.path = f"{path}/rows"
        self.schema = schema
        journal_ddl = ", ".join(
            ["day date, build bigint", *(f"{name} bigint" for name in metadata_cols)]
        )
        keep_latest = partial(latest, keys=["day"], order=["build"])
        self.journal = BatchTable(
            spark, f"{path}/journal", StructType.fromDDL(journal_ddl), keep_latest
        )

    def publish(self, df: DataFrame, entries: DataFrame) -> None:
        """Commit `df` as the new content of the days in `entries`, some of which may be empty."""
        build = self.journal.next_batch()
        write_folder(df, f"{self.path}/build={build}", "parquet", partition_by=["day"])
        self.journal.add(build, entries.withColumn("build", lit(build).cast("long")))

    def builds(self) -> dict[date, int]:
        """Map each committed day to its current build."""
        return dict(self.journal.read().select("day", "build").collect())

    def read(self, builds: dict[date, int] | None = None) -> DataFrame:
        """Read all committed days, or only those in `builds`, including the `day` column."""
        builds = self.builds() if builds is None else builds
        schema = StructType([*self.schema]).add("day", "date")
        if not builds:
            return create_empty_df(self.spark, schema)
        folders = [f"{self.path}/build={build}" for build in set(builds.values())]
        reader = self.spark.read.schema(schema.add("build", "long")).option(
            "basePath", self.path
        )
        partition_keys = [f"{day} {build}" for day, build in builds.items()]
        df = reader.parquet(*folders).filter(
            concat_ws(" ", "day", "build").isin(partition_keys)
        )
        return df.drop("build")


class DailyRefresh:
    """Treats the bronze rows of each UTC day as one snapshot with its own silver and gold.

    All pending days are built together, so backfilling a year takes the same few Spark jobs as
    one day.
    """

    def __init__(self, spark: SparkSession, root: str):
        audit_cols = ("bronze_rows", "repeated_rows", "off_role_rows")
        self.silver = DailyLayer(spark, f"{root}/silver", SILVER_RECORD, audit_cols)
        self.gold = DailyLayer(spark, f"{root}/gold", GOLD_RECORD, ["silver_build"])

    def run(
        self,
        bronze: DataFrame,
        max_days: int | None = None,
        rebuild: Collection[date] = (),
    ) -> None:
        """Build the days that are missing, have new bronze rows or are listed in `rebuild`."""
        self.build_silver(bronze, max_days, rebuild)
        self.build_gold()

    def build_silver(
        self,
        bronze: DataFrame,
        max_days: int | None = None,
        rebuild: Collection[date] = (),
    ) -> list[date]:
        """Clean the pending days, or only the oldest `max_days` of them; return those days."""
        day = utc_day("scraped_at")
        bronze_counts = dict(bronze.groupBy(day).count().collect())
        processed_counts = dict(
            self.silver.journal.read().select("day", "bronze_rows").collect()
        )
        days = sorted(
            d
            for d in bronze_counts
            if bronze_counts[d] > processed_counts.get(d, 0) or d in rebuild
        )[:max_days]
        if days:
            start, end = (datetime.combine(d, time(), UTC) for d in (days[0], days[-1]))
            in_period = col("scraped_at").between(start, end + timedelta(days=1))
            pending = bronze.filter(in_period & day.isin(days))
            self.silver.publish(
                clean_scraped_records(pending).hint("rebalance", "day"),
                _count_dropped_rows(pending),
            )
        return days

    def build_gold(self) -> list[date]:
        """Enrich the days whose current silver build has no gold yet; return those days."""
        join_keys = ["day", "silver_build"]
        silver_builds = (
            self.silver.journal.read().select("day", "build").toDF(*join_keys)
        )
        pending = silver_builds.join(self.gold.journal.read(), join_keys, "left_anti")
        builds = dict(pending.collect())
        if builds:
            self.gold.publish(enrich(self.silver.read(builds), within=["day"]), pending)
        return sorted(builds)

    def reconciliation(self) -> DataFrame:
        """Report daily bronze and dropped row counts alongside actual silver and gold counts."""
        remote_share = when(
            col(WORK_MODE_COLUMN) == HOME_OFFICE, col("percentual_vagas")
        )
        silver = self.silver.read().groupBy("day").agg(count("*").alias("silver_rows"))
        gold = self.gold.read().groupBy("day")
        gold = gold.agg(
            count("*").alias("gold_rows"),
            F.max(remote_share).alias("home_office_share"),
        )
        report = self.silver.journal.read().drop("build").join(silver, "day", "left")
        return report.join(gold, "day", "left").fillna(0, ["silver_rows", "gold_rows"])


def _count_dropped_rows(bronze: DataFrame) -> DataFrame:
    records = bronze.groupBy(
        utc_day("scraped_at").alias("day"), *RECORD_KEY, "nome_vaga"
    ).count()
    return (
        records.withColumn("kept", is_data_role(fold_accents("nome_vaga")))
        .groupBy("day")
        .agg(
            F.sum("count").alias("bronze_rows"),
            (F.sum("count") - count("*")).alias("repeated_rows"),
            (count("*") - count_if("kept")).alias("off_role_rows"),
        )
    )
