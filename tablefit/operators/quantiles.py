"""Exact quantiles per group, without sorting a large group in a single task."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, collect_list, lit, when

from tablefit.functions.columns import as_double, to_columns
from tablefit.operators.lookup import Lookup
from tablefit.operators.ranges import ROWS_PER_RANGE, ValueRanges
from tablefit.operators.roles import complete_rows
from tablefit.sources.workspace import materialize


def exact_quantiles(
    df: DataFrame,
    measure: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rows_per_task: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return ``n`` and the value at rank ceil(p * n) for each named probability p, per group.

    Values are never interpolated; probabilities 0 and 1 give the min and max. Missing values are
    skipped. The input is scanned more than once, so materialize it first if it is expensive.
    """
    if not by:
        raise ValueError("Name a grouping column; `summary` covers whole columns")
    values = complete_rows(df, [measure]).select(
        *to_columns(by), as_double(measure).alias("value"), lit(1).alias("weight")
    )
    return weighted_quantiles(values, by, probabilities, rows_per_task)


def weighted_quantiles(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rows_per_task: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Compute `exact_quantiles` with ``weight`` as the frequency of each ``value``.

    Groups of up to `rows_per_task` rows are sorted directly. Larger groups are first aggregated by
    value range, and only the few ranges that contain a target rank are expanded.
    """
    sizes_df = values.groupBy(*to_columns(by)).count()
    large_groups = Lookup.build(sizes_df.filter(col("count") > rows_per_task), by)
    if not large_groups.is_empty:
        values = _compress_large_groups(
            values,
            large_groups,
            max(1, rows_per_task // len(probabilities)),
            probabilities.values(),
        )
    return sorted_quantiles(values, by, probabilities)


def sorted_quantiles(
    values: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute `weighted_quantiles` by sorting each group. Only suitable for small groups."""
    quantiles = (
        F.min(when(_reaches_quantile(col("through"), p), col("value"))).alias(name)
        for name, p in probabilities.items()
    )
    return (
        _with_cumulative_weights(values, by)
        .groupBy(*to_columns(by))
        .agg(F.max("n").alias("n"), *quantiles)
    )


def _with_cumulative_weights(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the inclusive cumulative weight (``through``) and the group's total weight (``n``)."""
    window = Window.partitionBy(*to_columns(by)).orderBy("value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.sum("weight")
    return values.withColumns(
        {"through": weight.over(running_window), "n": weight.over(full_window)}
    )


def _reaches_quantile(rank: Column, probability: float) -> Column:
    """Check whether `rank` is at least the quantile's rank, using exact integer arithmetic."""
    fraction = Fraction(str(probability))
    return (rank > 0) & (rank * fraction.denominator >= col("n") * fraction.numerator)


def _compress_large_groups(
    values: DataFrame,
    large_groups: Lookup,
    rows_per_range: int,
    probabilities: Iterable[float],
) -> DataFrame:
    """Reduce each large group to a small set of weighted values with the same quantiles.

    A range without a target rank collapses to one row. Other ranges keep a row per distinct value.
    """
    group_cols = to_columns(large_groups.keys)
    large_groups_df = large_groups.attach(values).filter(col("count").isNotNull())
    ranges = ValueRanges.balanced(
        large_groups_df,
        large_groups.table.agg(F.sum("count")).first()[0],
        rows_per_range,
    )
    range_totals_df = (
        ranges.assign(large_groups_df)
        .groupBy(*group_cols, "range_no")
        .agg(F.max("value").alias("value"), F.sum("weight").alias("weight"))
    )
    end_rank = col("through")
    prev_end_rank = col("through") - col("weight")
    matches = array(
        *(
            _reaches_quantile(end_rank, p) & ~_reaches_quantile(prev_end_rank, p)
            for p in probabilities
        )
    )
    flagged_df = _with_cumulative_weights(
        range_totals_df, large_groups.keys
    ).withColumn("wanted", array_contains(matches, True))
    flagged_df = materialize(flagged_df, "quantile-ranges")

    target_ranges_df = (
        flagged_df.filter("wanted")
        .groupBy(*group_cols)
        .agg(collect_list("range_no").alias("wanted"))
    )
    joined_df = Lookup.build(target_ranges_df, large_groups.keys).attach(values)
    expanded_df = (
        ranges.assign(joined_df.filter("wanted IS NOT NULL"))
        .filter(array_contains("wanted", col("range_no")))
        .groupBy(*group_cols, "value")
        .agg(F.sum("weight").alias("weight"))
    )
    small_groups_df = joined_df.filter("wanted IS NULL").drop("wanted")
    collapsed_df = flagged_df.filter("NOT wanted").select(
        *group_cols, "value", "weight"
    )
    return small_groups_df.unionByName(expanded_df).unionByName(collapsed_df)
