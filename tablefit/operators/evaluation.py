"""Evaluate predictions. All operators read the columns ``actual`` and ``predicted``.

A row is evaluated only if both values are finite. `group_cols` lists the columns that identify a run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from tablefit.functions.aggregates import DEFAULT_RANK_ERROR, error_metrics
from tablefit.functions.columns import column, to_columns
from tablefit.functions.formatting import format_fixed
from tablefit.functions.hashing import DEFAULT_SEED, digest
from tablefit.functions.numbers import finite_or_null
from tablefit.operators.grouping import first_per_group
from tablefit.operators.lookup import Lookup
from tablefit.operators.model import Model
from tablefit.operators.profile import column_statistics
from tablefit.operators.roles import complete_rows

# Maps each row label in a metrics table to its source column.
METRIC_COLUMNS = {"MSE": "mse", "RMSE": "rmse", "R2": "r2"}


def actual_and_predicted(
    model: Model, df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns, the target as ``actual`` and the model output as ``predicted``."""
    actual = finite_or_null(column(model.target)).alias("actual")
    scored_df = model.score(df, "_predicted")
    return scored_df.select(
        *to_columns(keep), actual, col("_predicted").alias("predicted")
    )


def filter_complete_pairs(df: DataFrame) -> DataFrame:
    return complete_rows(df, ["actual", "predicted"])


def regression_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n, n_skipped, mse, rmse, r2`` in one aggregation. Supports streaming input."""
    actual = col("actual")
    predicted = col("predicted")
    n = count(actual - predicted)
    cleaned_df = df.withColumns(
        {"actual": finite_or_null(actual), "predicted": finite_or_null(predicted)}
    )
    return cleaned_df.groupBy(*to_columns(group_cols)).agg(
        n.alias("n"),
        (count("*") - n).alias("n_skipped"),
        *error_metrics(actual, predicted),
    )


def unpivot_metrics(metrics_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the columns ``mse, rmse, r2`` into rows of ``metric, metric_value, shown``."""
    metric_structs = (
        struct(lit(label).alias("metric"), col(name).alias("metric_value"))
        for label, name in METRIC_COLUMNS.items()
    )
    unpivoted_df = metrics_df.select(inline(array(*metric_structs)), *to_columns(keep))
    formatted_value = format_fixed(col("metric_value"), 3).alias("shown")
    return unpivoted_df.select(
        "metric", "metric_value", formatted_value, *to_columns(keep)
    )


def errors_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n, mean_actual, mean_predicted, mse, rmse`` per group for error analysis."""
    mse, rmse, _ = error_metrics(col("actual"), col("predicted"))
    means = avg("actual").alias("mean_actual"), avg("predicted").alias("mean_predicted")
    grouped = filter_complete_pairs(df).groupBy(*to_columns(group_cols))
    return grouped.agg(count("*").alias("n"), *means, mse, rmse)


def ideal_line(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the endpoints of the y = x line over the actual values and over both columns."""
    grouped = filter_complete_pairs(df).groupBy(*to_columns(group_cols))
    return grouped.agg(
        F.min("actual").alias("actual_lo"),
        F.max("actual").alias("actual_hi"),
        F.min(least("actual", "predicted")).alias("both_lo"),
        F.max(greatest("actual", "predicted")).alias("both_hi"),
    )


def scatter_grid(
    df: DataFrame, lines_df: DataFrame, group_cols: Sequence[str] = (), cells: int = 50
) -> DataFrame:
    """Bin the pairs into a square grid and return the count ``n`` per ``actual_cell, predicted_cell``.

    The grid spans ``lo`` to ``hi`` on both axes, as given by each group's `ideal_line`.
    """
    lo, hi = col("lo"), col("hi")
    bounds_df = lines_df.select(
        *to_columns(group_cols), col("both_lo").alias("lo"), col("both_hi").alias("hi")
    )
    if group_cols:
        with_bounds_df = Lookup.build(bounds_df, group_cols).attach(
            filter_complete_pairs(df)
        )
    else:
        bounds = {
            name: lit(bound).cast("double")
            for name, bound in bounds_df.first().asDict().items()
        }
        with_bounds_df = filter_complete_pairs(df).withColumns(bounds)

    def to_cell_index(name: str) -> Column:
        scaled = coalesce(finite_or_null(try_divide(col(name) - lo, hi - lo)), lit(0.0))
        return (
            least(floor(scaled * cells), lit(cells - 1))
            .cast("int")
            .alias(f"{name}_cell")
        )

    grouped = with_bounds_df.groupBy(
        *to_columns(group_cols), to_cell_index("actual"), to_cell_index("predicted")
    )
    return grouped.agg(
        count("*").alias("n"), F.min(lo).alias("lo"), F.min(hi).alias("hi")
    )


def sample_pairs(
    df: DataFrame,
    key: str,
    group_cols: Sequence[str] = (),
    size: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample each group uniformly for plotting, taking the distinct pairs with the lowest key hashes."""
    key_hash = digest(column(key), seed)
    return first_per_group(
        filter_complete_pairs(df), group_cols, key_hash, key, size
    ).drop("place")


def get_largest_residuals(
    df: DataFrame, key: str, group_cols: Sequence[str] = (), limit: int = 20
) -> DataFrame:
    """Return each group's top distinct pairs by absolute ``residual``, with their rank as ``place``."""
    return first_per_group(
        _with_residuals(df), group_cols, F.abs("residual").desc(), key, limit
    )


def residual_statistics(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Compute the mean, spread, range and approximate quartiles of ``actual - predicted``."""
    stats_df = column_statistics(
        _with_residuals(df), ["residual"], group_cols, rank_error
    )
    return stats_df.drop("measure", "n_missing")


def _with_residuals(df: DataFrame) -> DataFrame:
    return filter_complete_pairs(df).withColumn(
        "residual", col("actual") - col("predicted")
    )
