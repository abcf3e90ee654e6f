"""Sharding by weighted rendezvous hashing.

Each (key, shard) pair gets a pseudo-random score, and the key goes to the lowest-scoring shard.
Scores are exponentially distributed with the shard's weight as the rate, so shards receive keys in
proportion to their weights. A score depends only on the key and the shard, so adding a shard only
moves records into it, and removing a shard or reducing its weight only moves records out of it.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from garimpo.functions.expressions import let
from garimpo.operators.ordered import OrderedGroups

Shards = int | Mapping[int, float]


def shard_for_key(key: Column | str, shards: Shards) -> Column:
    """Return a key's shard, given a count of equal shards or a mapping of shard ID to weight.

    Keys are hashed as strings, so changing the integer type does not affect assignments. Null is a
    valid key. Ties go to the lower shard ID, and a shard with weight 0 receives no keys. The cost
    per key is one hash per shard.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not any(weights.values()) or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError("shard weights must be finite, not negative and not all zero")
    candidates_sql = ", ".join(
        f"named_struct('shard', {int(shard)}, 'weight', {float(weight)!r}D)"
        for shard, weight in weights.items()
        if weight
    )
    key_string = (col(key) if isinstance(key, str) else key).cast("string")

    def select_shard(key_hash: Column) -> Column:
        def score_shard(candidate: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, candidate.shard), 12) + 0.5
            ) / 2.0**52
            return struct(
                -log(uniform) / candidate.weight, candidate.shard.alias("shard")
            )

        return array_min(transform(expr(f"array({candidates_sql})"), score_shard)).shard

    return let(xxhash64(key_string), select_shard)


def assign_shards(records: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add or replace `shard` and `slot`, the record's zero-based row number within its shard.

    Slots are ordered by key, nulls first. Records with the same key share a shard and get
    consecutive slots. All rows and other columns are preserved, and no task sorts a whole shard.
    """
    sharded = records.select(
        shard_for_key(key, shards).alias("shard"),
        col(key).alias("key"),
        xxhash64(struct("*").cast("string")).alias("tie"),
        struct("*").alias("record"),
    )
    ordered_groups = OrderedGroups.of(sharded, ["shard"], ["key", "tie"])
    numbered = ordered_groups.with_running_total("place", lit(1)).rows
    record = col("record").withField("shard", col("shard"))
    return numbered.select(
        record.withField("slot", col("place") - 1).alias("r")
    ).select("r.*")


def find_moved_records(
    records: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return the records that resharding would move, with `from_shard` and `to_shard` added."""
    assignments = {
        "from_shard": shard_for_key(key, old_shards),
        "to_shard": shard_for_key(key, new_shards),
    }
    return records.withColumns(assignments).filter(col("from_shard") != col("to_shard"))


def write_shards(
    records: DataFrame, shards: Shards, path: str, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by `shard` to a new `path`. Large shards span multiple files."""
    sharded = records.withColumn("shard", shard_for_key(key, shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
