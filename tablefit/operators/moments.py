"""Mergeable sufficient statistics for linear regression.

A single pass aggregates a table to moments per split, fold or year. Their size depends only on the
column count, so any number of models can then be fitted and evaluated without rescanning the data.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    collect_list,
    count,
    covar_pop,
    expr,
    struct,
    when,
)

from tablefit.functions.aggregates import mean, has_multiple_values
from tablefit.functions.columns import as_double
from tablefit.operators.pair_moments import FEW_PAIRS, pair_moments

MAX_GROUPS = 20_000


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, column means, and the matrix of centred sums of squares and cross-products."""

    names: tuple[str, ...]
    n: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def empty(cls, names: Sequence[str]) -> "Moments":
        return cls(
            tuple(names), 0, np.zeros(len(names)), np.zeros((len(names), len(names)))
        )

    @classmethod
    def from_triangle(
        cls,
        names: Sequence[str],
        n: int,
        means: Sequence[float],
        upper_triangle: Sequence[float],
    ) -> "Moments":
        products = np.zeros((len(names), len(names)))
        upper_indices = np.triu_indices(len(names))
        products[upper_indices] = products.T[upper_indices] = upper_triangle
        return cls(tuple(names), n, np.array(means), products)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan et al., 1979)."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.means - self.means
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(self.names, n, self.means + delta * (other.n / n), products)

    def select(self, names: Sequence[str]) -> "Moments":
        indices = [self.names.index(name) for name in names]
        return Moments(
            tuple(names),
            self.n,
            self.means[indices],
            self.products[np.ix_(indices, indices)],
        )

    @property
    def stddevs(self) -> np.ndarray:
        """Sample standard deviations; exactly 0 for a column with fewer than two distinct values."""
        return np.sqrt(np.diag(self.products) / max(self.n - 1, 1))


def moment_aggregates(names: Sequence[str]) -> list[Column]:
    """Return aggregates for ``n``, ``means`` and the row-major upper ``triangle`` of cross-products."""
    n = count("*")
    value_cols = [as_double(name) for name in names]
    operands = [(col, has_multiple_values(col)) for col in value_cols]
    products = (
        when(x_varies & y_varies, covar_pop(x, y) * n).otherwise(0.0)
        for (x, x_varies), (y, y_varies) in combinations_with_replacement(operands, 2)
    )
    means = array(*map(mean, value_cols))
    return [n.alias("n"), means.alias("means"), array(*products).alias("triangle")]


def collect_moments(
    df: DataFrame, names: Sequence[str], group_col: Column
) -> dict[int, Moments]:
    """Collect the moments of complete rows grouped by `group_col`, a low-cardinality integer column.

    Looking up a group with no rows returns empty moments.
    """
    pairs = list(combinations_with_replacement(names, 2))
    if len(pairs) <= FEW_PAIRS:
        moments_df = df.groupBy(group_col.cast("bigint").alias("group")).agg(
            *moment_aggregates(names)
        )
    else:
        sorted_pairs = array_sort(collect_list(struct("pair", "mean_x", "sxy")))
        diagonal_indices = (i for i, (x, y) in enumerate(pairs) if x == y)
        moments_df = pair_moments(df, pairs, group_col).groupBy("group")
        moments_df = moments_df.agg(
            F.max("n").alias("n"), sorted_pairs.alias("pairs")
        ).select(
            "group",
            "n",
            array(*(expr(f"pairs[{i}].mean_x") for i in diagonal_indices)).alias(
                "means"
            ),
            F.col("pairs.sxy").alias("triangle"),
        )
    return read_moments(moments_df, names)


def read_moments(moments_df: DataFrame, names: Sequence[str]) -> dict[int, Moments]:
    """Collect a DataFrame of ``group`` and `moment_aggregates` columns to the driver."""
    rows = moments_df.orderBy("group").limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise ValueError(
            f"More than {MAX_GROUPS} groups; `fit_by_group` is made for that many"
        )
    moments = {group: Moments.from_triangle(names, *stats) for group, *stats in rows}
    return defaultdict(lambda: Moments.empty(names), moments)
