"""Pairwise means and centred sums of products, used for correlations and linear regression.

The result has one row per group and pair that has any data, with the columns
``pair, n, mean_x, mean_y, sxx, syy, sxy``. ``pair`` is the index into the list of pairs, and a
row is included for a pair if both its values are finite. ``sxx`` and ``syy`` are exactly 0 for a
constant column.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, covar_pop, expr, inline, lit, when

from tablefit.functions.aggregates import mean, sum_squared_deviations
from tablefit.functions.columns import as_double
from tablefit.functions.numbers import all_finite
from tablefit.operators.roles import require_numeric

# Above this many pairs, matrix products on Arrow batches are faster than exploding to a row per pair.
FEW_PAIRS = 15
BLOCK_CELLS = 1 << 20
CANCELLATION = 1e-4
FIGURES = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy")

Pair = tuple[str, str]


def pair_moments(
    df: DataFrame, pairs: Sequence[Pair], group: Column | None = None
) -> DataFrame:
    """Compute the moments of each column pair per group in a single pass.

    ``group`` must evaluate to a non-null integer. Supports streaming DataFrames.
    """
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    require_numeric(df, names)
    values = df.select(
        (lit(0) if group is None else group).cast("bigint").alias("group"),
        *(as_double(name).alias(f"value{i}") for i, name in enumerate(names)),
    )
    index_pairs = [(names.index(x), names.index(y)) for x, y in pairs]
    if len(pairs) <= FEW_PAIRS or df.isStreaming:
        return _aggregate_pairs(values, index_pairs)
    return _merge_partial_moments(_compute_partial_moments(values, index_pairs))


def _aggregate_pairs(
    values: DataFrame, index_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    pair_structs = (
        expr(f"struct({pair_id} AS pair, value{i} AS x, value{j} AS y)")
        for pair_id, (i, j) in enumerate(index_pairs)
    )
    x, y = F.col("x"), F.col("y")
    return (
        values.select("group", inline(array(*pair_structs)))
        .filter(all_finite(["x", "y"]))
        .groupBy("group", "pair")
        .agg(
            count(x).alias("n"),
            mean(x).alias("mean_x"),
            mean(y).alias("mean_y"),
            sum_squared_deviations(x).alias("sxx"),
            sum_squared_deviations(y).alias("syy"),
            (covar_pop(x, y) * count(x)).alias("sxy"),
        )
    )


def _compute_partial_moments(
    values: DataFrame, index_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute partial moments for each partition, to be merged afterwards."""
    (x_idx, y_idx), pair_ids = np.array(index_pairs).T, np.arange(
        len(index_pairs), dtype="int32"
    )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for block in _blocks(batches):
            for group, matrix in _group_matrices(block):
                moments = _block_moments(matrix, x_idx, y_idx)
                totals[group] = (
                    _merge_moments(totals[group], moments)
                    if group in totals
                    else moments
                )
        if totals:
            keys = np.repeat(list(totals), len(pair_ids)), np.tile(
                pair_ids, len(totals)
            )
            moments = np.hstack(list(totals.values()))
            yield pa.record_batch([*keys, *moments], names=["group", "pair", *FIGURES])

    schema = "group bigint, pair int, " + ", ".join(
        f"{name} double" for name in FIGURES
    )
    return values.mapInArrow(reduce_partition, schema).filter(F.col("n") > 0)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer batches into blocks large enough to amortise the per-group overhead."""
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        n_cells += batch.num_rows * batch.num_columns
        if n_cells >= BLOCK_CELLS:
            yield pa.Table.from_batches(buffer)
            buffer, n_cells = [], 0
    if n_cells:
        yield pa.Table.from_batches(buffer)


def _group_matrices(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    groups, *columns = (col.to_numpy() for col in block.columns)
    order = np.argsort(groups, kind="stable")
    keys, starts = np.unique(groups[order], return_index=True)
    matrix = np.stack([col[order] for col in columns])
    return zip(keys, np.split(matrix, starts[1:], axis=1), strict=True)


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows, each given in `FIGURES` order."""
    n = first[0] + second[0]
    deltas = second[1:3] - first[1:3]
    weight = second[0] / np.maximum(n, 1)
    correction = deltas[[0, 1, 0]] * deltas[[0, 1, 1]] * (first[0] * weight)
    return np.vstack(
        [n, first[1:3] + deltas * weight, first[3:] + second[3:] + correction]
    )


def _block_moments(
    matrix: np.ndarray, x_idx: np.ndarray, y_idx: np.ndarray
) -> np.ndarray:
    """Compute the `FIGURES` moments of each pair from a matrix with one row per table column."""
    is_finite = np.isfinite(matrix)
    # Shift each column by one of its own values to remove large offsets and keep constants exact.
    offset = matrix[np.arange(len(matrix)), is_finite.argmax(axis=1)]
    shifted = np.subtract(
        matrix, offset[:, None], out=np.zeros_like(matrix), where=is_finite
    )
    mask = is_finite.astype("float64")
    n = (mask @ mask.T)[x_idx, y_idx]
    sums = shifted @ mask.T
    squares = np.square(shifted) @ mask.T
    products = shifted @ shifted.T
    dx = sums[x_idx, y_idx] / np.maximum(n, 1)
    dy = sums[y_idx, x_idx] / np.maximum(n, 1)
    sxx = squares[x_idx, y_idx] - n * dx * dx
    syy = squares[y_idx, x_idx] - n * dy * dy
    sxy = products[x_idx, y_idx] - n * dx * dy
    moments = np.where(
        n > 0, [n, offset[x_idx] + dx, offset[y_idx] + dy, sxx, syy, sxy], 0.0
    )
    # An offset far from a pair's valid rows causes catastrophic cancellation. Recompute those pairs.
    is_unstable = (sxx < CANCELLATION * squares[x_idx, y_idx]) | (
        syy < CANCELLATION * squares[y_idx, x_idx]
    )
    for pair_id in np.flatnonzero(is_unstable):
        indices = [x_idx[pair_id], y_idx[pair_id]]
        moments[:, pair_id] = _two_pass_moments(
            matrix[indices][:, is_finite[indices].all(axis=0)]
        )
    return moments


def _two_pass_moments(pair_values: np.ndarray) -> tuple[float, ...]:
    means = pair_values[:, 0] + (pair_values - pair_values[:, :1]).mean(axis=1)
    x, y = pair_values - means[:, None]
    return len(x), *means, x @ x, y @ y, x @ y


def _merge_partial_moments(partials_df: DataFrame) -> DataFrame:
    """Merge partial moments by summing within- and between-partition terms (Chan et al., 1979)."""
    n = F.col("n")
    pair_window = Window.partitionBy("group", "pair")

    def pooled_mean(name: str) -> Column:
        min_mean = F.min(name).over(pair_window)
        weighted_mean = F.sum(n * F.col(name)).over(pair_window) / F.sum(n).over(
            pair_window
        )
        return when(min_mean < F.max(name).over(pair_window), weighted_mean).otherwise(
            min_mean
        )

    dx = F.col("mean_x") - F.col("centre_x")
    dy = F.col("mean_y") - F.col("centre_y")
    return (
        partials_df.withColumns(
            {"centre_x": pooled_mean("mean_x"), "centre_y": pooled_mean("mean_y")}
        )
        .groupBy("group", "pair")
        .agg(
            F.sum(n).cast("bigint").alias("n"),
            F.min("centre_x").alias("mean_x"),
            F.min("centre_y").alias("mean_y"),
            F.sum(F.col("sxx") + n * dx * dx).alias("sxx"),
            F.sum(F.col("syy") + n * dy * dy).alias("syy"),
            F.sum(F.col("sxy") + n * dx * dy).alias("sxy"),
        )
    )
