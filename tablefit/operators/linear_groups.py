"""Per-group linear regression that scales to any number and size of groups."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, try_divide, when

from tablefit.functions.columns import to_columns
from tablefit.operators.moments import moment_aggregates
from tablefit.operators.roles import model_rows


def fit_by_group(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    group_by: Sequence[str],
    min_rows: int = 10,
    min_determinant: float = 1e-6,
) -> DataFrame:
    """Fit least squares on each group's complete rows and return ``n, intercept, coef_<feature>``.

    Groups are partially aggregated to moments before the shuffle, and the normal equations are solved
    with column expressions. The intercept and coefficients are null if a group has fewer than
    `min_rows` rows, a constant feature, or a feature correlation determinant below `min_determinant`.
    """
    n_features = len(features)
    group_cols = to_columns(group_by)
    grouped = model_rows(df, features, target).groupBy(*group_cols)
    solved_df = _solve_normal_equations(
        grouped.agg(*moment_aggregates([*features, target])), n_features
    )

    means = F.col("means")
    coefficients = [F.col(_cell_name(i, n_features)) for i in range(n_features)]
    intercept = means[n_features] - sum(
        coef * means[i] for i, coef in enumerate(coefficients)
    )
    is_reliable = (F.col("n") >= min_rows) & (F.col("determinant") >= min_determinant)
    models_df = solved_df.select(
        *group_cols,
        "n",
        *(when(is_reliable, term) for term in [intercept, *coefficients]),
    )
    return models_df.toDF(
        *group_by, "n", "intercept", *(f"coef_{name}" for name in features)
    )


def _cell_name(row: int, col: int) -> str:
    return f"_cell_{row}_{col}"


def _solve_normal_equations(moments_df: DataFrame, n_features: int) -> DataFrame:
    """Run Gauss-Jordan elimination, one projection per pivot, leaving coefficients in the last column.

    The matrix is positive semidefinite, so no row swaps are needed. The correlation matrix's
    ``determinant`` is the product of the pivots, each divided by its original diagonal entry.
    A zero pivot makes the whole solution null.
    """
    pair_index = {
        pair: i
        for i, pair in enumerate(
            combinations_with_replacement(range(n_features + 1), 2)
        )
    }

    def get_cross_product(i: int, j: int) -> Column:
        return get("triangle", pair_index[min(i, j), max(i, j)])

    matrix_cols = {
        _cell_name(i, j): get_cross_product(i, j)
        for i in range(n_features)
        for j in range(n_features + 1)
    }
    matrix_df = moments_df.withColumns(matrix_cols | {"determinant": lit(1.0)})
    for k in range(n_features):
        pivot = F.col(_cell_name(k, k))
        updates = {
            "determinant": F.col("determinant")
            * try_divide(pivot, get_cross_product(k, k))
        }
        for j in range(k + 1, n_features + 1):
            ratio = try_divide(_cell_name(k, j), pivot)
            for i in range(n_features):
                updates[_cell_name(i, j)] = (
                    F.col(_cell_name(i, j)) - F.col(_cell_name(i, k)) * ratio
                )
            updates[_cell_name(k, j)] = ratio
        matrix_df = matrix_df.withColumns(updates)
    return matrix_df
