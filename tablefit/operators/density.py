"""Gaussian kernel density estimation with Scott's bandwidth. Per-row cost is independent of grid size.

Cross joining rows with grid points would cost 500 exponentials per row. Instead, rows are
grouped into narrow cells. For a row at distance u from its cell's centre and a point at distance d,
both in bandwidths,

    exp(-(d - u)^2 / 2) = exp(-d^2 / 2) * sum over p of d^p / p! * u^p exp(-u^2 / 2),

so a few sums per cell give the cell's contribution to any point (the fast Gauss transform of
Greengard and Strain, 1991). Cells are narrow enough that |d u| <= 1/2 within the cutoff radius, and
the series is truncated once the remainder is below the requested relative error.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, count
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, expr, lit, sequence, when

from tablefit.functions.columns import literal_at
from tablefit.operators.grouping import fill_missing_groups
from tablefit.operators.histogram import ColumnStats
from tablefit.operators.profile import unpivot_values
from tablefit.sources.tables import from_records

DEFAULT_POINTS = 500
FULL_PRECISION = 1e-15
SMALLEST_DENSITY = 1e-30
MAX_PRODUCT = 0.5
GRID_VALUE_EXPR = "lo + point_no * step"


@dataclass(frozen=True)
class _Kernel:
    """Kernel parameters for one column. Rows beyond the cutoff radius `reach` are negligible."""

    lo: float
    step: float
    bandwidth: float
    reach: float
    cell_width: float
    height: float

    @classmethod
    def fit(cls, stats: ColumnStats, points: int, relative_error: float) -> "_Kernel":
        bandwidth = stats.stddev * stats.n**-0.2
        # Rows past the cutoff must be negligible relative to one nearby row and to SMALLEST_DENSITY.
        log_ratio = max(
            math.log(stats.n), -math.log(SMALLEST_DENSITY) - math.log(bandwidth)
        )
        cutoff = math.sqrt(2 * (log_ratio - math.log(relative_error))) + MAX_PRODUCT
        norm_factor = 1 / (stats.n * bandwidth * math.sqrt(math.tau))
        cell_width = 2 * MAX_PRODUCT / cutoff
        return cls(
            stats.lo,
            _grid_step(stats, points),
            bandwidth,
            cutoff,
            cell_width,
            norm_factor,
        )


def kernel_densities(
    df: DataFrame,
    stats_by_column: Mapping[str, ColumnStats],
    points: int = DEFAULT_POINTS,
    relative_error: float = FULL_PRECISION,
) -> DataFrame:
    """Return ``measure, point_no, x, density`` on a uniform grid over each column's inclusive range.

    By default the curve is exact to floating-point precision; a larger `relative_error` needs fewer
    sums. Densities below 1e-30 are reported as 0, and constant columns get null densities.
    """
    if points < 2 or not 0 < relative_error < 1:
        raise ValueError(
            "A curve needs two or more points and a relative error between 0 and 1"
        )
    kernels = {
        name: _Kernel.fit(stats, points, relative_error)
        for name, stats in stats_by_column.items()
        if 0 < (stats.stddev or 0) < math.inf
    }
    curve_params = {
        name: (position, kernels[name].height) for position, name in enumerate(kernels)
    }
    grid_df = from_records(
        df.sparkSession,
        [
            (
                name,
                stats.lo,
                _grid_step(stats, points),
                *curve_params.get(name, (None, None)),
            )
            for name, stats in stats_by_column.items()
        ],
        "measure string, lo double, step double, position int, height double",
    ).withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
    if kernels:
        n_terms = _series_length(relative_error)
        sums_df = _sum_kernels_on_grid(
            _cell_sums(df, kernels, n_terms), kernels, n_terms, points
        )
        grid_df = fill_missing_groups(
            grid_df, sums_df, ["position", "point_no"], ["kernel_sum"]
        )
    else:
        grid_df = grid_df.withColumn("kernel_sum", lit(0.0))
    raw_density = col("kernel_sum") * col("height")
    density = (
        when(raw_density < SMALLEST_DENSITY, 0.0)
        .otherwise(raw_density)
        .alias("density")
    )
    return grid_df.select(
        "measure", "point_no", expr(GRID_VALUE_EXPR).alias("x"), density
    )


def _grid_step(stats: ColumnStats, points: int) -> float:
    return (stats.hi - stats.lo) / (points - 1)


def _series_length(relative_error: float) -> int:
    """Return the number of Taylor terms of exp(z) needed to meet `relative_error` for |z| <= 1/2."""
    return next(
        n_terms
        for n_terms in count(1)
        if math.exp(MAX_PRODUCT) * MAX_PRODUCT**n_terms / math.factorial(n_terms)
        <= relative_error
    )


def _kernel_param_columns(
    kernels: Mapping[str, _Kernel], *names: str
) -> dict[str, Column]:
    position = col("position")
    return {
        name: literal_at([getattr(k, name) for k in kernels.values()], position)
        for name in names
    }


def _cell_sums(
    df: DataFrame, kernels: Mapping[str, _Kernel], n_terms: int
) -> DataFrame:
    """Sum u^p exp(-u^2 / 2) as ``sum<p>``, grouped by column and cell ``centre``."""
    offset = col("offset")
    powers = accumulate([col("bell"), *[offset] * (n_terms - 1)], mul)
    return (
        unpivot_values(df, list(kernels))
        .filter(col("value").isNotNull())
        .withColumns(_kernel_param_columns(kernels, "lo", "bandwidth", "cell_width"))
        .withColumn("scaled", expr("(value - lo) / bandwidth"))
        .withColumn("centre", expr("rint(scaled / cell_width) * cell_width"))
        .withColumn("offset", expr("scaled - centre"))
        .withColumn("bell", exp(offset * offset * -0.5))
        .groupBy("position", "centre")
        .agg(*(F.sum(power).alias(f"sum{p}") for p, power in enumerate(powers)))
    )


def _sum_kernels_on_grid(
    cells_df: DataFrame, kernels: Mapping[str, _Kernel], n_terms: int, points: int
) -> DataFrame:
    """Compute ``kernel_sum`` per column and grid point over the cells within the cutoff radius."""
    first = expr("greatest(ceil((centre - reach) * bandwidth / step), 0)")
    last = expr(f"least(floor((centre + reach) * bandwidth / step), {points - 1})")
    distance = col("distance")
    series = col(f"sum{n_terms - 1}")
    for p in reversed(range(1, n_terms)):
        series = col(f"sum{p - 1}") + series * distance * (1 / p)
    return (
        cells_df.withColumns(
            _kernel_param_columns(kernels, "lo", "step", "bandwidth", "reach")
        )
        .withColumn("point_no", explode(when(first <= last, sequence(first, last))))
        .withColumn(
            "distance", expr(f"(({GRID_VALUE_EXPR}) - lo) / bandwidth - centre")
        )
        .groupBy("position", "point_no")
        .agg(F.sum(exp(distance * distance * -0.5) * series).alias("kernel_sum"))
    )
