"""Robust Mahalanobis distances from minimum-covariance-determinant (MCD) estimates per group.

The MCD estimate is the mean and covariance of the subset of a group's rows with the smallest
covariance determinant. It is fit with concentration steps, or C-steps (Rousseeuw and Van Driessen,
1999): refit on the rows nearest to the current estimate until the determinant stops decreasing.

Each C-step is one aggregation over all rows. Rows are pre-aggregated by group and narrow distance
bin, so a group's task receives only a few hundred partial sums regardless of the group's size.
"""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import count, takewhile
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log1p, median, rint

from garimpo.operators.lookup import Lookup, join_lookup

_BINS_PER_LOG_UNIT = 32
_CONVERGENCE_TOLERANCE = 0.02
# Group size at which the ridge term doubles, since small samples give unreliable variances.
_FEW_ROWS = 10
_ESTIMATE_SCHEMA = (
    "group string, centre array<double>, whitening array<double>, log_det double"
)


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with `dof` degrees of freedom at `value`."""
    x, shape = value / 2, dof / 2
    powers = takewhile(lambda power: power < shape + 3 * x + 50, count(shape))
    return sum(math.exp(p * math.log(x) - x - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert `chi_square_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def fit_estimates(
    features: DataFrame, tolerances: Mapping[str, float], support: float = 0.75
) -> Lookup:
    """Estimate each `group`'s `centre`, flattened `whitening` matrix and covariance `log_det`.

    `features` is scanned once per C-step and must contain `group` and the columns in `tolerances`.
    A tolerance is a difference considered negligible. Its square is added to the variance so that
    the covariance stays nonsingular for near-constant columns and single-row groups. Only the
    nearest `support` fraction of a group's rows is used; the rest may be arbitrary outliers.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least one half and under one")
    columns = list(tolerances)
    min_std = np.array(list(tolerances.values()))
    upper_indices = np.triu_indices(len(columns))
    # Trimming normally distributed data underestimates the covariance by this factor.
    consistency_factor = (
        chi_square_cdf(chi_square_quantile(support, len(columns)), len(columns) + 2)
        / support
    )

    def run_c_step(bins: pa.Table) -> pa.Table:
        sums = np.array(bins.sort_by("shell")["sums"].to_pylist())
        counts = sums[:, 0]
        weights = np.clip(
            (math.ceil(support * counts.sum()) - counts.cumsum() + counts) / counts,
            0,
            1,
        )
        mean, products = np.split(
            (weights @ sums[:, 1:]) / (weights @ counts), [len(columns)]
        )
        second_moments = np.zeros((len(columns), len(columns)))
        second_moments[upper_indices] = second_moments.T[upper_indices] = products
        ridge = np.diag(min_std**2) * (1 + _FEW_ROWS / counts.sum())
        cholesky = np.linalg.cholesky(
            (second_moments - np.outer(mean, mean)) / consistency_factor + ridge
        )
        log_det = 2 * np.log(cholesky.diagonal()).sum()
        return pa.table(
            {
                "group": bins["group"][:1],
                "centre": [mean],
                "whitening": [np.linalg.inv(cholesky).ravel()],
                "log_det": [log_det],
                "gain": [bins["log_det"][0].as_py() - log_det],
            }
        )

    products = [col(columns[i]) * col(columns[j]) for i, j in zip(*upper_indices)]
    sums = array(*map(F.sum, [lit(1.0), *columns, *products])).alias("sums")
    distance_bin = floor(_BINS_PER_LOG_UNIT * log1p(squared_distance(columns))).alias(
        "shell"
    )
    active = Lookup.of(_initial_median_estimates(features, tolerances))
    converged = []
    while active.size:
        bins = join_lookup(features, active, ["group"], "inner").groupBy(
            "group", "log_det", distance_bin
        )
        grouped_sums = bins.agg(sums).groupBy("group")
        updated = Lookup.of(
            grouped_sums.applyInArrow(run_c_step, f"{_ESTIMATE_SCHEMA}, gain double")
        )
        converged.append(
            updated.table.filter(col("gain") < _CONVERGENCE_TOLERANCE).drop("gain")
        )
        active = Lookup.of(
            updated.table.filter(col("gain") >= _CONVERGENCE_TOLERANCE).drop("gain")
        )
    return Lookup.of(reduce(DataFrame.unionByName, converged, active.table))


def squared_distance(columns: list[str]) -> Column:
    """Compute the squared Mahalanobis distance of a row already joined to its group's estimate."""
    centered = [col(name) - col("centre")[index] for index, name in enumerate(columns)]
    whitened = (
        reduce(
            add,
            (
                col("whitening")[i * len(columns) + j] * centered[j]
                for j in range(i + 1)
            ),
        )
        for i in range(len(columns))
    )
    return reduce(add, (F.pow(value, 2) for value in whitened))


def _initial_median_estimates(
    features: DataFrame, tolerances: Mapping[str, float]
) -> DataFrame:
    """Initialize each group's estimate with its feature medians and a diagonal covariance.

    Values are quantized first to bound the size of the median's aggregation state.
    """
    medians = [
        median(rint(col(name) / (t / 4))) * (t / 4) for name, t in tolerances.items()
    ]
    whitening = np.diag([1 / tolerance for tolerance in tolerances.values()])
    return features.groupBy("group").agg(
        array(*medians).alias("centre"),
        lit(whitening.ravel().tolist()).alias("whitening"),
        lit(math.inf).alias("log_det"),
    )
