"""Exact percentiles computed without collecting a group's values into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from garimpo.operators.ordered import OrderedGroups


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's `count` and a linearly interpolated percentile per `quantiles` entry.

    `histogram` has one row per group and non-null value, with a positive `count`. The cumulative
    count determines which sorted positions each value occupies.
    """
    cumulative = OrderedGroups.of(histogram, keys, [value_col]).with_running_total(
        "end", col("count"), "n"
    )
    end = col("end")
    start = end - col("count")

    def value_at(position: Column) -> Column:
        return F.max(
            when((start <= position) & (position < end), col(value_col).cast("double"))
        )

    def percentile(quantile: float) -> Column:
        position = (col("n") - 1) * quantile
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.rows.groupBy(*keys).agg(
        F.max("n").alias("count"),
        *(percentile(q).alias(name) for name, q in quantiles.items())
    )
