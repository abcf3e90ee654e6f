"""Batch and streaming readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from garimpo.schema import TABLES
from garimpo.sources.replay import read_table_stream
from garimpo.sources.tables import read_table, table_path

# Number of batches a stored table is split into for incremental and streaming jobs.
BATCHES = 3


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records from the daily scraper runs."""
    return read_table(spark, data_dir, "bronze_postings")


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned postings from an earlier crawl, including salaries."""
    return read_table(spark, data_dir, "silver_archive")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched listing and detail pages."""
    return read_table(spark, data_dir, "board_pages")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of CSV files uploaded by the scrapers."""
    return read_table(spark, data_dir, "csv_drops")


def read_with_stored_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table using the schema in its Parquet files, for jobs that validate their input."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream of micro-batches, using its declared schema."""
    return read_table_stream(
        spark, table_path(data_dir, table_name), TABLES[table_name], BATCHES
    )
