"""Aggregate expressions with small, mergeable state, for both batch and streaming queries.

Missing values must be null. Constant columns are detected by comparing min and max, because
merging partial aggregates can introduce floating-point error into the variance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    size,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
    zip_with,
)

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
DEFAULT_RANK_ERROR = 0.01
MIN_RANK_ERROR = 0.0002


def has_multiple_values(value: Column) -> Column:
    """Return whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def mean(value: Column) -> Column:
    """Return the mean, with no rounding error for a constant column."""
    return when(has_multiple_values(value), avg(value)).otherwise(F.min(value))


def sum_squared_deviations(value: Column) -> Column:
    """Return the sum of squared deviations from the mean, exactly 0 for a constant column."""
    return when(has_multiple_values(value), var_pop(value) * count(value)).otherwise(
        0.0
    )


def basic_statistics(value: Column) -> list[Column]:
    """Return ``n, n_missing, mean, stddev, minimum, maximum``, using sample standard deviation."""
    n = count(value)
    return [
        n.alias("n"),
        (count("*") - n).alias("n_missing"),
        mean(value).alias("mean"),
        when(has_multiple_values(value), stddev_samp(value))
        .when(n > 1, 0.0)
        .alias("stddev"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    ]


def merge_statistics() -> list[Column]:
    """Merge partial `basic_statistics` aggregates. Expects a modest number of them per group."""
    n = F.sum("n")
    min_value = F.min("minimum")
    max_value = F.max("maximum")
    merged_mean = try_divide(F.sum(col("n") * col("mean")), n)

    def compute_sum_of_squares(partial: Column, overall_mean: Column) -> Column:
        within_ss = (partial["n"] - 1) * coalesce(partial["stddev"], lit(0.0)) ** 2
        return within_ss + partial["n"] * (partial["mean"] - overall_mean) ** 2

    partials = collect_list(when(col("n") > 0, struct("n", "mean", "stddev")))
    partial_ss = zip_with(
        partials, array_repeat(merged_mean, size(partials)), compute_sum_of_squares
    )
    stddev = sqrt(
        try_divide(aggregate(partial_ss, lit(0.0), lambda acc, x: acc + x), n - 1)
    )
    return [
        coalesce(n, lit(0)).alias("n"),
        coalesce(F.sum("n_missing"), lit(0)).alias("n_missing"),
        when(min_value < max_value, merged_mean).otherwise(min_value).alias("mean"),
        when(min_value < max_value, stddev).when(n > 1, 0.0).alias("stddev"),
        min_value.alias("minimum"),
        max_value.alias("maximum"),
    ]


def quantile_sketch(value: Column, rank_error: float) -> Column:
    """Build a KLL sketch whose quantiles are input values within `rank_error` of the target rank.

    The KLL sketch (Karnin, Lang and Liberty, 2016) retains its accuracy across repeated merges.
    Its error is random, and it is sized so that the tolerance is about nine standard errors.
    """
    return kll_sketch_agg_double(value, _sketch_size(rank_error))


def merge_sketches(sketch: Column, rank_error: float) -> Column:
    return kll_merge_agg_double(sketch, _sketch_size(rank_error))


def _sketch_size(rank_error: float) -> int:
    if not MIN_RANK_ERROR <= rank_error < 1:
        raise ValueError(
            f"rank_error must lie in [{MIN_RANK_ERROR}, 1), got {rank_error}"
        )
    return math.ceil(10 / rank_error)


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return ``mse, rmse, r2`` over non-null pairs. R2 is null if their actuals are constant."""
    residual = actual - predicted
    paired_actual = when(predicted.isNotNull(), actual)
    mse = avg(residual * residual)
    r2 = when(
        has_multiple_values(paired_actual), 1 - try_divide(mse, var_pop(paired_actual))
    )
    return [mse.alias("mse"), sqrt(mse).alias("rmse"), r2.alias("r2")]
