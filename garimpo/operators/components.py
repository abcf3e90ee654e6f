"""Connected components of a graph of any size and diameter.

The method is randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). In each iteration every node merges into its neighbour of lowest
pseudo-random priority, which removes a constant fraction of the nodes, so the iteration count is
logarithmic even for long chains. Each task also contracts the components of its local edges.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from garimpo.operators.lookup import Lookup, join_lookup
from garimpo.sources.tables import write_parquet
from garimpo.sources.workspace import checkpoint, new_shared_path

# Arrow batches that a task merges at a time, which bounds its memory at about a million edges.
_BATCHES_PER_CHUNK = 100


def build_star_edges(members: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges `a`, `b` linking nodes that share a value, as a star rather than all pairs."""
    members = checkpoint(members.select(col(node_col).alias("b"), value_col).distinct())
    groups = members.groupBy(value_col).agg(
        F.min("b").alias("a"), count("*").alias("members")
    )
    centres = groups.where(col("members") > 1).select(value_col, "a")
    return join_lookup(members, centres, [value_col], "inner").select("a", "b")


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column that labels each connected component with one of its nodes."""
    merge_history = []
    remaining_edges = _distinct_edges(edges)
    while not remaining_edges.isEmpty():
        merges = Lookup.of(_merge_targets(remaining_edges, seed=len(merge_history)))
        remaining_edges = _distinct_edges(
            _follow(_follow(remaining_edges, "a", merges), "b", merges)
        )
        merge_history.append(merges)

    labelled = nodes.withColumn("component", col(node_col))
    if not merge_history:
        return labelled
    merges = merge_history.pop()
    for previous_merges in reversed(merge_history):
        merges = Lookup.of(_follow(previous_merges.table, "target", merges))
    return _follow(labelled, "component", merges)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and materialise the result as Parquet.

    A checkpoint would inherit the joins' size estimate, which is cubed in every iteration and
    soon has so many digits that query planning stalls.
    """
    canonical = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    deduplicated = canonical.where(col("a") != col("b")).distinct()
    return write_parquet(deduplicated, new_shared_path(edges.sparkSession, "edges"))


def _follow(df: DataFrame, column: str, merges: Lookup) -> DataFrame:
    """Replace each node in `column` with its merge target, if it has one."""
    renamed = Lookup(
        merges.table.select("node", "target").toDF(column, "_merged"), merges.size
    )
    joined = join_lookup(df, renamed, [column])
    return joined.withColumn(column, coalesce("_merged", column)).select(df.columns)


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the lowest-priority `target` reachable within any one chunk of edges."""

    def contract_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        codes, node_ids = pd.factorize(np.concatenate([chunk["a"], chunk["b"]]))
        priority = np.empty(len(node_ids), np.int64)
        priority[codes] = np.concatenate([chunk["priority_a"], chunk["priority_b"]])
        # Union-find by priority: link roots to lower ones until each edge's endpoints share a root.
        by_priority = np.argsort(priority)
        endpoints = np.argsort(by_priority)[codes].reshape(2, -1)
        root = np.arange(len(node_ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        target = by_priority[root]
        return pd.DataFrame(
            {
                "node": node_ids[by_priority],
                "target": node_ids[target],
                "priority": priority[target],
            }
        )

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            contract_chunk(pd.concat(chunk))
            for chunk in batched(batches, _BATCHES_PER_CHUNK)
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns({f"priority_{end}": xxhash64(lit(seed), end) for end in "ab"})
        .mapInPandas(
            contract_partition, f"node {node_type}, target {node_type}, priority long"
        )
        .groupBy("node")
        .agg(min_by("target", "priority").alias("target"))
    )
