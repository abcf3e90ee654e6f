"""Posting filters shared by the reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from garimpo.functions.dates import publication_day


def filter_non_empty(postings: DataFrame, *columns: str) -> DataFrame:
    """Keep postings where none of the given columns is null or empty."""
    for name in columns:
        postings = postings.filter(col(name) != "")
    return postings


def filter_valid_date(postings: DataFrame) -> DataFrame:
    """Keep postings with a valid publication date and add it as `day`."""
    return postings.withColumn("day", publication_day()).filter(isnotnull("day"))


def filter_positive_salary(postings: DataFrame) -> DataFrame:
    """Keep postings with a positive salary."""
    return postings.filter(col("salario") > 0)
