"""Pearson correlations. A correlation is null if either column is constant."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    least,
    lit,
    row_number,
    signum,
    sqrt,
    try_divide,
    when,
)

from tablefit.functions.aggregates import sum_squared_deviations
from tablefit.functions.columns import as_double, column, to_columns
from tablefit.functions.formatting import format_fixed
from tablefit.functions.numbers import finite_or_null
from tablefit.operators.grouping import fill_missing_groups
from tablefit.operators.pair_moments import Pair, pair_moments
from tablefit.operators.roles import model_rows, require_numeric, validate_model_columns
from tablefit.sources.tables import from_records


def pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute the correlation from centred sums, clamped to [-1, 1]. Unlike ``corr``, it never raises."""
    ratio = try_divide(sxy, sqrt(sxx) * sqrt(syy))
    return finite_or_null(signum(ratio) * least(F.abs(ratio), lit(1.0)))


def triangular_pairs(names: Sequence[str]) -> list[Pair]:
    """Return the column pairs in the upper triangle of a symmetric matrix, including the diagonal."""
    return list(combinations_with_replacement(names, 2))


def correlation_matrix(
    df: DataFrame, names: Sequence[str], missing: str = "skip"
) -> DataFrame:
    """Compute ``measure_x, measure_y, n, correlation`` for every ordered column pair in one pass.

    With ``missing="skip"``, a missing value excludes the row only from that column's pairs (pairwise
    deletion). With ``"zero"``, it is treated as 0, as in `DataFrame.stat.corr`.
    """
    if missing not in ("skip", "zero"):
        raise ValueError(f"missing must be 'skip' or 'zero', got {missing!r}")
    require_numeric(df, names)
    if missing == "zero":
        df = df.select(
            *(coalesce(finite_or_null(column(n)), lit(0.0)).alias(n) for n in names)
        )
    return mirror_triangle(pair_moments(df, triangular_pairs(names)), names)


def correlation(df: DataFrame, x: str, y: str, missing: str = "skip") -> float | None:
    """Return the correlation of two columns as a scalar."""
    matrix_df = correlation_matrix(df, list(dict.fromkeys([x, y])), missing)
    return (
        matrix_df.filter((col("measure_x") == x) & (col("measure_y") == y))
        .first()
        .correlation
    )


def mirror_triangle(moments: DataFrame, names: Sequence[str]) -> DataFrame:
    """Build the full correlation matrix from the `pair_moments` of its `triangular_pairs`."""
    pair_index = {frozenset(pair): i for i, pair in enumerate(triangular_pairs(names))}
    pair_labels = [
        (pair_index[frozenset(pair)], *pair) for pair in product(names, names)
    ]
    return _label_pairs(moments, pair_labels)


def heat_map(
    matrix_df: DataFrame, names: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Pivot a `correlation_matrix` into formatted labels, with rows and columns in `names` order."""
    labelled_df = matrix_df.withColumn(
        "label", format_fixed(col("correlation"), decimals)
    )
    pivoted_df = labelled_df.groupBy(col("measure_x").alias("measure")).agg(
        *(
            F.max(when(col("measure_y") == name, col("label"))).alias(name)
            for name in names
        )
    )
    return pivoted_df.orderBy(array_position(lit(list(names)), col("measure")))


def rank_by_correlation(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Return ``feature, n, correlation, place``, ranked from 1 by strongest target correlation."""
    validate_model_columns(df, features, target)
    pairs = [(feature, target) for feature in features]
    corr_df = _label_pairs(
        pair_moments(df, pairs), [(i, *pair) for i, pair in enumerate(pairs)]
    )
    abs_corr_desc = F.abs("correlation").desc_nulls_last()
    rank_window = Window.partitionBy("measure_y").orderBy(abs_corr_desc, "measure_x")
    rank = row_number().over(rank_window).alias("place")
    return corr_df.select(col("measure_x").alias("feature"), "n", "correlation", rank)


def correlations_by_group(
    df: DataFrame, features: Sequence[str], target: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n`` and ``corr_<feature>`` against the target per group, using complete rows only."""
    n, y = count("*"), as_double(target)

    def correlate_with_target(feature: str) -> Column:
        x = as_double(feature)
        return pearson(
            covar_pop(x, y) * n, sum_squared_deviations(x), sum_squared_deviations(y)
        )

    corr_cols = (correlate_with_target(name).alias(f"corr_{name}") for name in features)
    return (
        model_rows(df, features, target)
        .groupBy(*to_columns(group_cols))
        .agg(n.alias("n"), *corr_cols)
    )


def _label_pairs(
    moments: DataFrame, pair_labels: Sequence[tuple[int, str, str]]
) -> DataFrame:
    schema = "pair int, measure_x string, measure_y string"
    pairs_df = fill_missing_groups(
        from_records(moments.sparkSession, pair_labels, schema),
        moments,
        ["pair"],
        ["n"],
    )
    on_diagonal = expr("measure_x = measure_y AND sxx > 0")
    corr = when(on_diagonal, 1.0).otherwise(pearson(col("sxy"), col("sxx"), col("syy")))
    return pairs_df.select("measure_x", "measure_y", "n", corr.alias("correlation"))
