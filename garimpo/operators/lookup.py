"""Skew-resistant lookup joins that broadcast small tables and salt large ones."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from garimpo.sources.workspace import checkpoint_with_metrics

BROADCAST_SETTING = "spark.garimpo.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD = 32
_SLOTS_PER_TASK = 16
_SALT = "_salt"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its size in bytes, either measured or inherited from a parent table."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Checkpoint `table` and measure its size in the same pass."""
        checkpointed, [size] = checkpoint_with_metrics(table, F.sum(_row_bytes(table)))
        return cls(checkpointed, size)

    @property
    def fits(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= broadcast_limit(self.table.sparkSession)

    def part(self, table: DataFrame) -> "Lookup":
        """Wrap a subset of this table, re-measuring only if the parent is too big to broadcast."""
        return Lookup(table, self.size) if self.fits else Lookup.of(table)


def _row_bytes(table: DataFrame) -> Column:
    size = lit(_ROW_OVERHEAD + 8 * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        ):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


def join_lookup(
    df: DataFrame, lookup: Lookup | DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `lookup` to `df` on `keys`; `how` is left, inner, left_semi or left_anti.

    The lookup is broadcast if its measured size allows, which avoids shuffling `df`.
    Otherwise both sides are shuffled by `salted_join`. Null join keys never match.
    """
    if isinstance(lookup, DataFrame):
        lookup = Lookup.of(lookup)
    if lookup.fits:
        return df.join(broadcast(lookup.table), list(keys), how)
    return salted_join(df, lookup.table, keys, how)


def join_lookup_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `join_lookup` that treats null keys as equal, as `groupBy` does."""

    def with_join_key(table: DataFrame) -> DataFrame:
        return table.withColumn("_key", struct(*keys))

    return join_lookup(
        with_join_key(df), with_join_key(lookup_df).drop(*keys), ["_key"]
    ).drop("_key")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting skewed keys to spread their rows across several tasks.

    A first pass counts rows per hash bucket, with a fixed number of buckets per task. Rows in a
    skewed bucket are salted by a hash of their values, so task retries are deterministic. The few
    `lookup_df` rows in that bucket are replicated once per salt.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*keys), lit(num_partitions * _SLOTS_PER_TASK)).cast("int")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    target_rows = sum(bucket_counts.values()) / (2 * num_partitions)
    skew_entries = [
        f"{i}, {math.ceil(n / target_rows)}"
        for i, n in bucket_counts.items()
        if n > target_rows
    ]
    if not skew_entries:
        return df.join(lookup_df.hint("merge"), list(keys), how)

    num_salts = coalesce(expr(f"map({', '.join(skew_entries)})")[bucket], lit(1))
    salt = when(num_salts > 1, pmod(F.hash(*df.columns), num_salts)).otherwise(0)
    replicated = lookup_df.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    salted = df.withColumn(_SALT, salt)
    return salted.join(replicated.hint("merge"), [*keys, _SALT], how).drop(_SALT)
