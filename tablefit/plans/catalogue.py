"""Registry of predefined queries."""

from collections.abc import Callable
from inspect import getmodule, isfunction

from pyspark.sql import DataFrame, SparkSession

from tablefit.plans import (
    end_to_end,
    features,
    files,
    linear_models,
    model_runs,
    profiles,
    streams,
    trees,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    end_to_end,
    files,
    profiles,
    features,
    linear_models,
    trees,
    model_runs,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if isfunction(value) and getmodule(value) is module and not name.startswith("_")
    }
