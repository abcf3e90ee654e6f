"""Ingest scraped CSV records into the landing and bronze layers without changing their values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    nullif,
    when,
)

from garimpo.functions.text import fingerprint
from garimpo.operators.lookup import join_lookup
from garimpo.operators.ranking import latest
from garimpo.schema import LANDED_POSTING, UPLOAD_ORDER
from garimpo.sources.csv_files import (
    MALFORMED,
    read_file_records,
    read_csv,
    parse_uploads,
    write_csv,
)
from garimpo.sources.folders import require_complete
from garimpo.sources.tables import repartition_documents, write_parquet
from garimpo.sources.workspace import cached, checkpoint


def has_valid_id() -> Column:
    """Check that `id` has 1 to 18 digits, which guarantees it fits a bigint. Never returns null."""
    return coalesce(col("id").rlike(r"^[0-9]{1,18}\z"), lit(False))


def record_problem() -> Column:
    """Return a CSV record's rejection reason (`wrong_width` or `bad_id`), or null if valid."""
    return when(isnotnull(MALFORMED), "wrong_width").when(~has_valid_id(), "bad_id")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep valid CSV records and cast `id` to long."""
    return records.filter(record_problem().isNull()).withColumn(
        "id", col("id").try_cast("long")
    )


def scan_files(spark: SparkSession, source: str) -> DataFrame:
    """Read valid postings from the CSV files matching a path or glob pattern."""
    return filter_valid_records(read_file_records(spark, source)).drop(MALFORMED)


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the name, timestamp and `drop_id` of each file's latest upload."""
    return latest(
        uploads.select("file_name", *UPLOAD_ORDER), ["file_name"], UPLOAD_ORDER
    )


def get_latest_upload_records(uploads: DataFrame) -> DataFrame:
    """Parse the records of each file's latest upload, which is selected using metadata only."""
    documents = repartition_documents(
        uploads.select("drop_id", "file_name", "csv_text")
    )
    latest_uploads = join_lookup(
        documents,
        get_latest_uploads(uploads).select("drop_id"),
        ["drop_id"],
        "left_semi",
    )
    return parse_uploads(latest_uploads.drop("drop_id"))


def write_landing(records: DataFrame, landing_path: str, quarantine_path: str) -> None:
    """Overwrite landing with well-formed (ten-field) records and its quarantine with the rest.

    `records` is the output of `get_latest_upload_records` or `read_file_records`.
    """
    with cached(records):
        is_malformed = isnotnull(MALFORMED)
        write_csv(
            records.filter(~is_malformed).select(LANDED_POSTING.names), landing_path
        )
        write_parquet(
            records.filter(is_malformed).select("file_name", MALFORMED), quarantine_path
        )


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a fully written landing or bronze layer with all columns as strings."""
    require_complete(spark, path)
    return read_csv(spark, path, LANDED_POSTING).fillna({"file_name": ""})


def promote_to_bronze(
    spark: SparkSession, landing_path: str, bronze_path: str, quarantine_path: str
) -> None:
    """Overwrite bronze with a full copy of landing.

    Records with an invalid ID, which `read_bronze` skips, are also written to quarantine.
    """
    landing = read_landed(spark, landing_path)
    write_csv(landing, bronze_path)
    write_parquet(landing.filter(~has_valid_id()), quarantine_path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Read the bronze records that have a valid ID, cast to the posting schema."""
    valid_records = read_landed(spark, path).filter(has_valid_id())
    return valid_records.withColumn("id", col("id").try_cast("long"))


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Flag latest, duplicate and truncated uploads, and count each one's records by validity."""
    documents = repartition_documents(uploads)
    metadata = checkpoint(
        documents.select(
            "file_name",
            *UPLOAD_ORDER,
            col("csv_text").endswith("\n").alias("ends_cleanly"),
            fingerprint("csv_text").alias("content"),
        )
    )
    original_uploads = metadata.groupBy("content").agg(
        F.min("drop_id").alias("original")
    )
    latest_uploads = get_latest_uploads(metadata).select(
        "drop_id", lit(True).alias("is_current")
    )
    rejection_reason = record_problem()
    count_exprs = {
        "records": count("*"),
        "wrong_width": count_if(rejection_reason == "wrong_width"),
        "bad_id": count_if(rejection_reason == "bad_id"),
        "usable": count_if(rejection_reason.isNull()),
    }
    record_counts = (
        parse_uploads(documents.select("drop_id", "csv_text"))
        .groupBy("drop_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        join_lookup(metadata, original_uploads, ["content"])
        .join(latest_uploads, "drop_id", "left")
        .join(record_counts, "drop_id", "left")
        .fillna({"is_current": False, **dict.fromkeys(count_exprs, 0)})
        .withColumn("copy_of", nullif("original", "drop_id"))
        .select(
            "drop_id",
            "file_name",
            "is_current",
            *count_exprs,
            "ends_cleanly",
            "copy_of",
        )
    )
