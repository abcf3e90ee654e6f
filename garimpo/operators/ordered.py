"""Lags, running totals and row numbers over groups of any size.

A plain window sends each group to one task. Here the rows are first range-partitioned into blocks
of similar size, so that a large group spans many blocks. Windows run within each block, and only
a block's first and last group need aggregates from other blocks. These boundary aggregates take
at most two rows per block and are broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from garimpo.sources.workspace import checkpoint

_BLOCK = "_block"
_GROUP = "_group"
_SUMMARY = "_summary"
_EARLIER, _WHOLE = "_earlier", "_whole"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups. Each `with_*` method adds columns; `rows` returns the result."""

    blocks: DataFrame
    block_count: int
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Group by `keys` (null-safe) and sort by `order`, which must be unique within a group."""
        partitioned = df.repartitionByRange(*keys, *order)
        blocks = checkpoint(partitioned.withColumn(_BLOCK, spark_partition_id()))
        return cls(blocks, blocks.rdd.getNumPartitions(), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.blocks.drop(_BLOCK)

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the last non-null `value` among the preceding rows of the group."""
        last_in_block = max_by(value, when(value.isNotNull(), struct(*self.order)))
        joined = self._with_other_blocks(
            last_in_block, last(_SUMMARY, ignorenulls=True)
        )
        previous_in_block = last(value, ignorenulls=True).over(self._up_to(-1))
        return self._adding(joined, {name: coalesce(previous_in_block, _EARLIER)})

    def with_running_total(
        self, name: str, amount: Column, total_col: str | None = None
    ) -> Self:
        """Add the inclusive running sum of `amount`, and the group total if `total_col` is set."""
        sums = {name: F.sum(amount).over(self._up_to(0)) + coalesce(_EARLIER, lit(0))}
        if total_col:
            sums[total_col] = coalesce(_WHOLE, F.sum(amount).over(self._part))
        return self._adding(
            self._with_other_blocks(F.sum(amount), F.sum(_SUMMARY)), sums
        )

    def with_run_number(self, name: str, value: Column) -> Self:
        """Number each group's runs of equal `value` from 1, using null-safe equality."""
        value = struct(value)
        sort_key = struct(*self.order)
        previous_value = lag(value).over(self._part.orderBy(*self.order))
        flagged = replace(
            self, blocks=self.blocks.withColumn(name, value != previous_value)
        )
        summary = struct(
            count_if(name).alias("changes"),
            min_by(value, sort_key).alias("first"),
            max_by(value, sort_key).alias("last"),
        )
        block = col(_SUMMARY)
        next_value = lead(block["first"]).over(
            Window.partitionBy(_GROUP).orderBy(_BLOCK)
        )
        changes = block["changes"] + (block["last"] != next_value).cast("int")
        run_number = (
            1 + count_if(name).over(self._up_to(0)) + coalesce(_EARLIER, lit(0))
        )
        return self._adding(
            flagged._with_other_blocks(summary, F.sum(changes)), {name: run_number}
        )

    @property
    def _part(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _BLOCK)

    def _up_to(self, offset: int) -> WindowSpec:
        return self._part.orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, offset
        )

    def _adding(self, df: DataFrame, columns: dict[str, Column]) -> Self:
        return replace(
            self, blocks=df.withColumns(columns).drop(_GROUP, _EARLIER, _WHOLE)
        )

    def _with_other_blocks(self, partial_agg: Column, merge_agg: Column) -> DataFrame:
        """Add `merge_agg` over preceding blocks and over all blocks to each boundary group."""
        if self.block_count <= 1:
            return self.blocks.withColumns(dict.fromkeys((_EARLIER, _WHOLE), lit(None)))
        group_key = struct(*self.keys) if self.keys else lit(0)
        partials = self.blocks.groupBy(*self.keys, _BLOCK).agg(
            partial_agg.alias(_SUMMARY)
        )
        summary = struct(group_key.alias(_GROUP), _SUMMARY)
        ends = array_distinct(
            array(min_by(summary, group_key), max_by(summary, group_key))
        )
        boundaries = (
            partials.groupBy(_BLOCK)
            .agg(ends.alias("ends"))
            .select(_BLOCK, inline("ends"))
        )

        window = Window.partitionBy(_GROUP).orderBy(_BLOCK)
        frame_ends = {_EARLIER: -1, _WHOLE: Window.unboundedFollowing}
        cross_block_aggs = {
            name: merge_agg.over(window.rowsBetween(Window.unboundedPreceding, end))
            for name, end in frame_ends.items()
        }
        lookup_df = broadcast(boundaries.withColumns(cross_block_aggs).drop(_SUMMARY))
        return self.blocks.withColumn(_GROUP, group_key).join(
            lookup_df, [_BLOCK, _GROUP], "left"
        )


def number_rows(df: DataFrame, order: Sequence[str], name: str = "id") -> DataFrame:
    """Number all rows 1..N in the given order, regardless of input partitioning."""
    return OrderedGroups.of(df, [], order).with_running_total(name, lit(1)).rows
