"""Incremental tables that are updated batch by batch instead of being rebuilt.

Batch IDs must be increasing. The same classes support scheduled batch jobs and, through
`foreachBatch`, streaming queries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from garimpo.analytics.demand import DIMENSIONS, demand_counts
from garimpo.operators.totals import add_up, count_by
from garimpo.plans.silver import fold_data_jobs, normalize_fields
from garimpo.schema import RECORD_KEY, TEXT_COLUMNS, TEXT_DDL
from garimpo.sources.batch_table import BatchTable
from garimpo.sources.workspace import checkpoint


def filter_new_records(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate `batch_df` by record key and drop records already in `existing_df`.

    Only keys in the batch's `run_id` range are read, so Parquet predicate pushdown skips most of
    the history.
    """
    min_run_id, max_run_id = batch_df.agg(F.min("run_id"), F.max("run_id")).first()
    existing_keys = existing_df.filter(
        col("run_id").between(min_run_id, max_run_id)
    ).select(*RECORD_KEY)
    key_columns = list(RECORD_KEY)
    return (
        batch_df.dropDuplicates(key_columns)
        .join(existing_keys, key_columns, "left_anti")
        .select(batch_df.columns)
    )


class RecordLedger:
    """Tracks processed record keys to deduplicate across batches, however late a duplicate arrives.

    Keys are stored in Parquet to avoid unbounded state on the executors.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.keys = BatchTable(
            spark, path, StructType.fromDDL("run_id bigint, id bigint")
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the deduplicated records not seen in earlier batches and store their keys.

        Idempotent: retrying a batch returns the same records.
        """
        new_records = checkpoint(
            filter_new_records(batch_df, self.keys.read(before=batch_id))
        )
        self.keys.add(batch_id, new_records)
        return new_records


class CurrentPostings:
    """One row per posting URL with its latest content, first/last seen times and scrape count.

    A late-arriving record increments `sightings` and may update `first_seen`, but never
    overwrites newer content. Rows are never deleted.
    """

    _CONTENT = ("site", *RECORD_KEY, *TEXT_COLUMNS)

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType.fromDDL(
            f"url string, site string, run_id bigint, id bigint, {TEXT_DDL}, "
            "first_seen timestamp, last_seen timestamp, sightings bigint"
        )
        self.ledger = RecordLedger(spark, f"{root}/ledger")
        self.table = BatchTable(spark, f"{root}/postings", schema, self._merge)

    def apply(self, bronze: DataFrame, batch_id: int) -> None:
        """Upsert a batch of bronze rows by URL."""
        if self.table.has(batch_id):
            return
        # Duplicates only affect the count, so the text columns can skip deduplication.
        new_records = self.ledger.admit(bronze.select("url", *RECORD_KEY), batch_id)
        url_counts = count_by(new_records, "url", name="sightings")
        scraped_at = col("scraped_at")
        updates = bronze.withColumns(
            {"first_seen": scraped_at, "last_seen": scraped_at, "sightings": lit(0)}
        )
        self.table.add(
            batch_id,
            self._merge(updates.unionByName(url_counts, allowMissingColumns=True)),
        )

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self.table.read()

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        merged = df.groupBy("url").agg(
            max_by(struct(*cls._CONTENT), struct("last_seen", *RECORD_KEY)).alias(
                "content"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
        return merged.select("url", "content.*", "first_seen", "last_seen", "sightings")


class RunningDemand:
    """Demand counts for an archive, updated incrementally from batches of bronze rows.

    Counts are additive, so each batch is cleaned and aggregated without reading earlier data.
    Duplicates of a record share a load timestamp, so batching by load time keeps them together.
    For any other batching, set `remember_records` to deduplicate across batches with a ledger.
    """

    def __init__(self, spark: SparkSession, root: str, remember_records: bool = False):
        schema = StructType.fromDDL(
            "dimension string, value string, postings bigint, added bigint"
        )
        self.ledger = (
            RecordLedger(spark, f"{root}/ledger") if remember_records else None
        )
        merge = partial(
            add_up, keys=["dimension", "value"], measures=["postings", "added"]
        )
        self.table = BatchTable(spark, f"{root}/counts", schema, merge)

    def start_from(self, silver: DataFrame) -> None:
        """Initialise the counts from a silver table, stored as batch 0."""
        self.table.add(
            0, demand_counts(silver).withColumn("added", lit(0).cast("long"))
        )

    def apply(self, bronze: DataFrame, batch_id: int) -> None:
        """Clean a batch's data-role records with the silver rules and add them to the counts."""
        if self.table.has(batch_id):
            return
        batch_df = bronze.select(*RECORD_KEY, *DIMENSIONS)
        deduplicated = (
            self.ledger.admit(batch_df, batch_id)
            if self.ledger
            else batch_df.distinct()
        )
        cleaned = normalize_fields(fold_data_jobs(deduplicated))
        self.table.add(
            batch_id, demand_counts(cleaned).withColumn("added", col("postings"))
        )

    def read(self) -> DataFrame:
        """Return total `postings` and the number `added` incrementally, per dimension and value."""
        return self.table.read()
