"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    trunc,
    xxhash64,
)

from garimpo.analytics.selection import filter_positive_salary, filter_non_empty
from garimpo.functions.dates import utc_day
from garimpo.functions.skills import skill_set

# HyperLogLog with 2^14 registers has a standard error of 0.8%. Small sets take far less space.
_PRECISION = 14


def employers_by_skill(postings: DataFrame) -> DataFrame:
    """Count postings (exact) and distinct employers (approximate) per skill and location."""
    sketch = hll_sketch_agg("empresa", _PRECISION)
    # Union the sketch with itself to make the estimate independent of insertion order.
    employer_count = hll_sketch_estimate(hll_union(sketch, sketch))
    return (
        filter_non_empty(postings, "empresa")
        .withColumn("skill", explode(skill_set()))
        .groupBy("skill", "localizacao")
        .agg(count("*").alias("postings"), employer_count.alias("employers"))
    )


def daily_summaries(bronze: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of posting URLs per job board and day."""
    # Hash the URL first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("url"), _PRECISION)
    return bronze.groupBy("site", utc_day("scraped_at").alias("day")).agg(
        sketch.alias("sketch")
    )


def posting_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct postings per job board by day, week and month from `daily_summaries`.

    A day may have multiple sketches, so sketches for late-arriving data can simply be appended.
    """
    period_starts = {
        "day": col("day"),
        "week": trunc("day", "week"),
        "month": trunc("day", "month"),
    }
    return (
        summaries.withColumns(period_starts)
        .unpivot(["site", "sketch"], list(period_starts), "grain", "period_start")
        .groupBy("site", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("postings"))
    )


def salary_quantiles(postings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate salary quantiles per location.

    Each estimate is an observed salary within `rank_error` of the target rank.
    """
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "salario", list(probabilities.values()), int(1 / rank_error)
    )
    quantile_cols = (
        quantiles[index].alias(name) for index, name in enumerate(probabilities)
    )
    return (
        filter_positive_salary(postings)
        .groupBy("localizacao")
        .agg(count("*").alias("postings"), *quantile_cols)
    )
