"""Exact search over all distinct values for the split threshold that minimises squared error.

Equal values are pre-aggregated before the shuffle. The prefix sums that score each threshold are
then computed per range (see `ValueRanges`), so no task holds all values of a large feature.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lag, lit, row_number, when

from tablefit.operators.ranges import ValueRanges

FIRST = Window.unboundedPreceding
CURRENT = Window.currentRow
LAST = Window.unboundedFollowing

# Means within this relative tolerance differ only by rounding error and are treated as equal.
EQUAL_MEANS_TOLERANCE = 1e-13


def best_splits(
    values: DataFrame, by: Sequence[str], ranges: ValueRanges, ties: float
) -> DataFrame:
    """Find the best split for each `by` group, omitting groups that cannot be split.

    `values` holds a feature's ``position`` and ``value``, the ``weight`` of the rows with that
    value and the ``total`` of their targets. Include ``position`` in `by` for a split per feature.
    Reductions within the relative tolerance `ties` of the best are tied, and ties are broken by
    feature position and then by lowest threshold.

    The result has ``position, threshold, reduction`` and the weight and mean of the ``left_`` and
    ``right_`` sides. Values at or below the threshold go left.
    """
    feature_keys = list(dict.fromkeys([*by, "position"]))
    distinct_df = values.groupBy(*feature_keys, "value").agg(*weight_sums())
    if ranges.cuts:
        partition_keys = [*feature_keys, "range_no"]
        sums_df = _with_range_prefix_sums(ranges.assign(distinct_df), feature_keys)
    else:
        partition_keys = feature_keys
        full_window = (
            Window.partitionBy(*feature_keys).orderBy("value").rowsBetween(FIRST, LAST)
        )
        sums_df = distinct_df.select("*", *weight_sums(full_window, "all_"))
    candidates_df = _prune_candidates(
        _candidate_splits(sums_df, partition_keys), partition_keys, ties
    )

    window = Window.partitionBy(*by).orderBy("position", "threshold")
    return (
        candidates_df.withColumn(
            "best", F.max("reduction").over(window.rowsBetween(FIRST, LAST))
        )
        .filter(col("reduction") >= col("best") * (1 - ties))
        .withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("best", "place", "range_no", "value")
    )


def weight_sums(window: WindowSpec | None = None, prefix: str = "") -> list[Column]:
    """Return expressions that sum ``weight`` and ``total`` over a group or a window."""
    return [
        (F.sum(name) if window is None else F.sum(name).over(window)).alias(
            prefix + name
        )
        for name in ("weight", "total")
    ]


def _with_range_prefix_sums(
    distinct_df: DataFrame, feature_keys: Sequence[str]
) -> DataFrame:
    """Prepend a row to each range with the sums and maximum value of all preceding ranges.

    This prefix row also carries the totals for the whole feature, which avoids a join.
    """
    partition_keys = [*feature_keys, "range_no"]
    max_value = F.max("value")
    range_totals_df = distinct_df.groupBy(*partition_keys).agg(
        max_value.alias("value"), *weight_sums()
    )
    window = Window.partitionBy(*feature_keys).orderBy("range_no")
    preceding_window = window.rowsBetween(FIRST, -1)
    full_window = window.rowsBetween(FIRST, LAST)
    prefix_df = range_totals_df.select(
        *partition_keys,
        max_value.over(preceding_window).alias("value"),
        *weight_sums(preceding_window),
        *weight_sums(full_window, "all_"),
    )
    running_window = (
        Window.partitionBy(*partition_keys).orderBy("value").rowsBetween(FIRST, CURRENT)
    )
    feature_totals = {
        name: first(name).over(running_window) for name in ("all_weight", "all_total")
    }
    return prefix_df.unionByName(distinct_df, allowMissingColumns=True).withColumns(
        feature_totals
    )


def _candidate_splits(sums_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Generate and score a candidate split between each pair of consecutive values."""
    window = Window.partitionBy(*partition_keys).orderBy("value")
    prev_value = lag("value").over(window)
    left_sums = weight_sums(window.rowsBetween(FIRST, -1), "left_")
    candidates_df = (
        sums_df.select("*", prev_value.alias("below"), *left_sums)
        .filter("below IS NOT NULL")
        .selectExpr(
            *partition_keys,
            "value",
            # The midpoint of two adjacent doubles may round up to the larger one.
            "if(below / 2 + value / 2 < value, below / 2 + value / 2, below) AS threshold",
            "left_weight",
            "all_weight - left_weight AS right_weight",
            "try_divide(left_total, left_weight) AS left_mean",
            "try_divide(all_total - left_total, all_weight - left_weight) AS right_mean",
        )
    )
    mean_diff = expr("left_mean - right_mean")
    reduction = (
        mean_diff
        * mean_diff
        * expr("left_weight / (left_weight + right_weight) * right_weight")
    )
    means_differ = F.abs(mean_diff) > EQUAL_MEANS_TOLERANCE * F.abs("left_mean")
    return candidates_df.withColumn(
        "reduction", when(means_differ, reduction).otherwise(0.0)
    )


def _prune_candidates(
    candidates_df: DataFrame, partition_keys: Sequence[str], ties: float
) -> DataFrame:
    """Keep splits within `ties` of their partition's best that improve on all lower thresholds."""
    window = Window.partitionBy(*partition_keys).orderBy("value")
    reduction = col("reduction")
    best, prev_best = (
        F.max(reduction).over(window.rowsBetween(FIRST, end)) for end in (LAST, -1)
    )
    is_viable = (reduction >= best * (1 - ties)) & (
        reduction > coalesce(prev_best, lit(-1.0))
    )
    return (
        candidates_df.withColumn("contends", is_viable)
        .filter("contends")
        .drop("contends")
    )
