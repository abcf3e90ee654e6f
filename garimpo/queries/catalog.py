"""Query discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from garimpo.queries import (
    cleaning,
    extraction,
    history,
    layers,
    market,
    models,
    salaries,
    skills,
    streams,
)

_QUERY_MODULES = (
    extraction,
    layers,
    cleaning,
    skills,
    market,
    salaries,
    history,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
