"""A forecast of daily postings per seniority, backtested on the most recent weeks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from garimpo.analytics.selection import filter_valid_date
from garimpo.models.learning import Predictions, report_metrics
from garimpo.operators.totals import count_by
from garimpo.sources.workspace import checkpoint

_SENIORITY_COLUMN = "nivel_experiencia"
# Slope shrinkage, equivalent to this many extra weeks with no trend. A slope fitted on only a few
# weeks is mostly noise.
_FLAT_WEEKS = 12


def forecast_demand(
    postings: DataFrame, days: int = 28, half_life_weeks: float = 52
) -> Predictions:
    """Forecast the last `days` days from earlier postings, alongside the `actual` counts.

    Fits a linear trend to each seniority's weekly totals, with weights that halve every
    `half_life_weeks`. Day-of-week seasonality is estimated from all seniorities together. The
    forecast is the approximate median of a Poisson distribution with the resulting mean, because
    the median minimises absolute error. Reports total absolute error alongside a baseline that
    predicts each seniority's mean over the preceding `days` days.
    """
    daily = checkpoint(count_by(filter_valid_date(postings), _SENIORITY_COLUMN, "day"))
    first_day, last_day = daily.agg(
        F.min(unix_date("day")), F.max(unix_date("day"))
    ).first()
    test_start = (last_day or 0) - days + 1

    # The test period starts at offset 0, so training days have negative offsets.
    daily = daily.withColumn("offset", unix_date("day") - test_start)
    offset = col("offset")
    week = floor(col("offset") / 7)
    history = when(
        offset < 0, col("postings") * F.pow(2, week / half_life_weeks)
    ).otherwise(0)
    recent = when(offset.between(-days, -1), col("postings")).otherwise(0)
    weekday_totals = dict(
        daily.groupBy(pmod(offset, lit(7))).agg(F.sum(history)).collect()
    )

    # Days without postings have no row, so sum the weights over the full date range.
    weeks, weekday = np.divmod(np.arange(min((first_day or 0) - test_start, -7), 0), 7)
    weights = 2 ** (weeks / half_life_weeks)
    rates = np.array([weekday_totals.get(n, 0) for n in range(7)]) / np.bincount(
        weekday, weights
    )
    shares = rates / rates.sum() if rates.any() else np.full(7, 1 / 7)
    weights *= shares[weekday]
    mean_week = float(np.average(weeks, weights=weights))
    sum_squares = (
        float(weights @ (weeks - mean_week) ** 2) + (_FLAT_WEEKS**3 - _FLAT_WEEKS) / 12
    )
    trends = daily.groupBy(_SENIORITY_COLUMN).agg(
        (F.sum(history) / float(weights.sum())).alias("level"),
        (F.sum(history * (week - mean_week)) / sum_squares).alias("slope"),
        (F.sum(recent) / days).alias("baseline"),
    )

    mean = (col("level") + col("slope") * (week - mean_week)) * lit(shares.tolist())[
        offset % 7
    ]
    results = checkpoint(
        trends.withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .join(daily.drop("day"), [_SENIORITY_COLUMN, "offset"], "left")
        .select(
            _SENIORITY_COLUMN,
            date_from_unix_date(offset + test_start).alias("day"),
            coalesce("postings", lit(0)).alias("actual"),
            greatest(floor(mean + 1 / 3), lit(0)).cast("double").alias("forecast"),
            "baseline",
        )
    )
    metrics = results.agg(
        F.sum(F.abs(col("actual") - col("forecast"))).alias("error"),
        F.sum(F.abs(col("actual") - col("baseline"))).alias("baseline_error"),
    )
    return report_metrics(
        "demand forecast", results.drop("baseline"), metrics.first().asDict()
    )
