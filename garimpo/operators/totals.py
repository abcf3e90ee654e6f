"""Counts and sums per key. Null keys form their own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def count_by(rows: DataFrame, *keys: str, name: str = "postings") -> DataFrame:
    """Count the rows per key."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def add_up(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per key, keeping its column name."""
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
