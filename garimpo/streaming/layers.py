"""Streaming jobs that incrementally update the extract, bronze and silver layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, size

from garimpo.operators.lookup import join_lookup
from garimpo.operators.ranking import latest
from garimpo.plans.incremental import filter_new_records
from garimpo.plans.ingestion import (
    get_latest_uploads,
    record_problem,
    filter_valid_records,
)
from garimpo.plans.silver import with_scrape_day, fold_data_jobs, normalize_fields
from garimpo.schema import FETCH_ORDER, SILVER_RECORD, TEXT_DDL
from garimpo.sources.csv_files import MALFORMED, parse_uploads
from garimpo.sources.pages import detail_pages, concat_array_columns, parse_postings
from garimpo.sources.workspace import cached
from garimpo.streaming.job import StreamJob


class ExtractStream(StreamJob):
    """Parse fetched pages and keep the latest valid version of each posting.

    A later fetch with missing fields goes to `rejected` and leaves the stored posting unchanged.
    """

    source = "board_pages"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        page_ddl = "url string, page_id bigint, fetched_at timestamp"
        keep_latest = partial(latest, keys=["url"], order=FETCH_ORDER)
        self.postings = self.table("postings", f"{page_ddl}, {TEXT_DDL}", keep_latest)
        self.rejected = self.table("rejected", f"{page_ddl}, missing array<string>")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return concat_array_columns(parse_postings(detail_pages(stream)))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            is_valid = size("missing") == 0
            self.rejected.add(batch_id, batch.filter(~is_valid))
            self.postings.add(batch_id, self.postings.merge(batch.filter(is_valid)))

    def read(self) -> DataFrame:
        return self.postings.read()


class BronzeStream(StreamJob):
    """Ingest CSV uploads into bronze, keeping the records of the latest upload per file name.

    Every upload also writes one marker row with a null id, so that even an empty file replaces
    the records of an earlier upload.
    """

    source = "csv_drops"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        upload_ddl = "file_name string, drop_id bigint, dropped_at timestamp"
        self.bronze = self.table(
            "bronze", f"{upload_ddl}, id bigint, {TEXT_DDL}", self._drop_replaced
        )
        self.quarantine = self.table(
            "quarantine",
            f"{upload_ddl}, problem string, {MALFORMED} string, id string, {TEXT_DDL}",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            parse_uploads(batch).withColumn("problem", record_problem())
        ) as records:
            self.quarantine.add(batch_id, records.filter(isnotnull("problem")))
            valid_records = filter_valid_records(records)
            markers = batch.drop("csv_text")
            self.bronze.add(
                batch_id, valid_records.unionByName(markers, allowMissingColumns=True)
            )

    def read(self) -> DataFrame:
        return self.bronze.read().filter(isnotnull("id")).drop("dropped_at")

    @staticmethod
    def _drop_replaced(df: DataFrame) -> DataFrame:
        latest_uploads = get_latest_uploads(df.filter(isnull("id"))).select("drop_id")
        return join_lookup(df, latest_uploads, ["drop_id"], "left_semi")


class SilverStream(StreamJob):
    """Transform bronze rows and append each record to silver exactly once.

    Records are deduplicated against the keys already in silver, so the stream needs no state
    store or watermark.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.silver = self.table("silver", SILVER_RECORD)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_scrape_day(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_records = filter_new_records(batch, self.silver.read(before=batch_id))
        self.silver.add(
            batch_id, normalize_fields(fold_data_jobs(new_records), col("day"))
        )

    def read(self) -> DataFrame:
        return self.silver.read()
