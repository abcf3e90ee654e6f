"""Salary estimation for postings that do not state one."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    lit,
    log,
    lower,
    percentile_approx,
    when,
)

from garimpo.analytics.matching import employer_key
from garimpo.models.learning import (
    Predictions,
    held_out,
    posting_terms,
    report_metrics,
    training_rows,
)
from garimpo.operators.lookup import join_lookup
from garimpo.sources.workspace import checkpoint

_CATEGORICAL_COLUMNS = ("nivel_experiencia", "modelo_contrato")
_NUM_FEATURES = 1 << 15
_IRLS_ITERATIONS = 2
# Log-pay residuals up to this size get full weight; larger ones are downweighted.
_HUBER_DELTA = 0.25
# Shrink each location or employer offset as if it had this many extra zero-residual postings.
_PRIOR_POSTINGS = 2


def estimate_salaries(postings: DataFrame) -> Predictions:
    """Predict every posting's monthly salary from its text columns, excluding the salary text.

    Regresses log pay on hashed terms with Huber loss, which limits the impact of outliers such as
    annual figures and placeholders without dropping rows. Per-location and then per-employer
    offsets are estimated from the residuals and kept in lookup tables. Reports held-out median
    absolute error alongside a baseline that always predicts the training median.
    """
    categories = [
        concat_ws(":", lit(name), lower(name)) for name in _CATEGORICAL_COLUMNS
    ]
    examples = checkpoint(
        postings.select(
            "id",
            when(col("salario") > 0, col("salario")).alias("label"),
            lower("localizacao").alias("place"),
            employer_key().alias("employer"),
            concat(posting_terms(), array(*categories)).alias("terms"),
        ).withColumns({"held_out": held_out("id"), "log_pay": log("label")})
    )
    median = training_rows(examples).agg(percentile_approx("label", 0.5)).first()[0]
    if median is None:
        predictions = examples.withColumn("predicted", lit(None).cast("double"))
    else:
        predictions = _predict(examples, median)
    results = checkpoint(predictions.select("id", "label", "held_out", "predicted"))

    def median_absolute_error(prediction):
        return percentile_approx(F.abs(col("label").cast("double") - prediction), 0.5)

    metrics = results.filter("held_out").agg(
        count("*").alias("held_out"),
        median_absolute_error(col("predicted")).alias("median_error"),
        median_absolute_error(lit(median)).alias("baseline_median_error"),
    )
    return report_metrics("salary model", results, metrics.first().asDict())


def _predict(examples: DataFrame, median: int) -> DataFrame:
    """Add `predicted` salaries, minimising Huber loss by iteratively reweighted least squares."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    examples = hashing_tf.transform(examples)
    estimator = LinearRegression(
        labelCol="log_pay",
        weightCol="weight",
        predictionCol="estimate",
        regParam=0.001,
        standardization=False,
        maxIter=30,
        tol=1e-3,
    )
    scored = examples.withColumn("estimate", log(lit(median)))
    for _ in range(_IRLS_ITERATIONS):
        weighted = (
            training_rows(scored).withColumn("weight", _huber_weight()).drop("estimate")
        )
        scored = estimator.fit(weighted).transform(examples)
    scored = scored.drop("terms", "features")
    scored = _apply_group_offsets(
        _apply_group_offsets(checkpoint(scored), "place"), "employer"
    )
    return scored.withColumn("predicted", exp("estimate"))


def _residual() -> Column:
    return col("log_pay") - col("estimate")


def _huber_weight() -> Column:
    return _HUBER_DELTA / greatest(F.abs(_residual()), lit(_HUBER_DELTA))


def _apply_group_offsets(df: DataFrame, group_key: str) -> DataFrame:
    """Adjust `estimate` by the regularized, Huber-weighted mean training residual of its group."""
    offset = F.sum(_huber_weight() * _residual()) / (
        F.sum(_huber_weight()) + _PRIOR_POSTINGS
    )
    offsets = training_rows(df).groupBy(group_key).agg(offset.alias("offset"))
    adjusted = col("estimate") + coalesce("offset", lit(0.0))
    return (
        join_lookup(df, offsets, [group_key])
        .withColumn("estimate", adjusted)
        .drop("offset")
    )
