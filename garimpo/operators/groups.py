"""Repartitioning by key, guarded by a check for data skew."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

# A task with up to this many rows never counts as skewed, however small the others are.
_SMALL_TASK_ROWS = 10_000


def try_partition_by_key(df: DataFrame, key: str) -> DataFrame | None:
    """Repartition `df` by `key`, or return None if a skewed key would overload a task.

    The row limit per task is its even share of a regular shuffle. Partitions target half of that
    to leave room for uneven groups. A first pass counts the rows per hash bucket, reading only
    the columns that `key` is derived from.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = df.groupBy(pmod(F.hash(key), lit(2 * num_partitions))).count()
    total_rows, max_bucket_rows = (
        bucket_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    row_limit = max(math.ceil(total_rows / num_partitions), _SMALL_TASK_ROWS)
    if max_bucket_rows > row_limit:
        return None
    return df.repartition(max(math.ceil(2 * total_rows / row_limit), 1), key)
