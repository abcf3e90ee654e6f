"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse `value` instead of recomputing it.

    The result is a single-row generator, so it must be a top-level expression in `select` or
    `withColumn`.
    """
    return explode(array(value))
