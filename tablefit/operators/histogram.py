"""Equal-width density histograms for any number of columns, counted in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    try_divide,
    when,
)

from tablefit.functions.columns import literal_at
from tablefit.operators.grouping import fill_missing_groups
from tablefit.operators.profile import column_statistics, unpivot_values
from tablefit.sources.tables import from_records

DEFAULT_BINS = 100
SCHEMA = "measure string, bin_no int, bin_lo double, bin_hi double, n_values bigint, density double"


@dataclass(frozen=True)
class ColumnStats:
    """Count, range and sample standard deviation of a column's finite values."""

    n: int
    lo: float
    hi: float
    stddev: float | None


@dataclass(frozen=True)
class Bins:
    """Equal-width bins that include their left edge; the last one also includes `hi`."""

    lo: float
    hi: float
    count: int

    @classmethod
    def spanning(cls, stats: ColumnStats, count: int = DEFAULT_BINS) -> "Bins":
        """Create bins over a column's range, padded by 0.5 on each side if the column is constant."""
        if count < 1:
            raise ValueError(f"A histogram needs at least one bin, got {count}")
        margin = 0.5 if stats.lo == stats.hi else 0.0
        return cls(stats.lo - margin, stats.hi + margin, count)

    @property
    def width(self) -> float:
        return (self.hi - self.lo) / self.count

    def edge(self, index: int) -> float:
        return self.hi if index == self.count else self.lo + index * self.width


def compute_column_stats(df: DataFrame, names: Sequence[str]) -> dict[str, ColumnStats]:
    """Return statistics for each named column that has at least one finite value."""
    stats_df = column_statistics(df, names).select(
        "measure", "n", "minimum", "maximum", "stddev"
    )
    column_stats = {name: ColumnStats(*stats) for name, *stats in stats_df.collect()}
    return {name: column_stats[name] for name in names if column_stats[name].n}


def count_in_bins(df: DataFrame, bin_specs: Mapping[str, Bins]) -> DataFrame:
    """Return ``position, bin_no, n_values`` for each column's non-empty bins. Supports streaming input.

    Out-of-range values are counted in underflow bin -1 or in an overflow bin after the last one.
    """
    position = col("position")
    value = col("value")
    bin_no = col("bin_no")
    spec_cols = {
        name: literal_at([getattr(spec, name) for spec in bin_specs.values()], position)
        for name in ("lo", "hi", "width", "count")
    }
    values_df = unpivot_values(df, list(bin_specs)).filter(value.isNotNull())
    values_df = values_df.withColumns(spec_cols | {"bin_no": lit(0)})
    # Binary search the bin edges, because dividing by the width can be off by one near an edge.
    for bit in reversed(
        range(max(spec.count - 1 for spec in bin_specs.values()).bit_length())
    ):
        at_or_above_edge = expr(f"lo + (bin_no + {1 << bit}) * width <= value")
        values_df = values_df.withColumn(
            "bin_no", bin_no + when(at_or_above_edge, 1 << bit).otherwise(0)
        )
    final_bin_no = (
        when(value < col("lo"), -1)
        .when(value > col("hi"), col("count"))
        .otherwise(least(bin_no, col("count") - 1))
    )
    # The explode blocks predicate pushdown: a filter pushed into the search would double in size per step.
    binned_df = values_df.select(position, explode(array(final_bin_no)).alias("bin_no"))
    return binned_df.groupBy(position, bin_no).agg(F.count("*").alias("n_values"))


def compute_histograms(
    df: DataFrame, column_stats: Mapping[str, ColumnStats], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return one row per bin for each column in `column_stats`, including empty bins; see `SCHEMA`."""
    spark = df.sparkSession
    if not column_stats:
        return from_records(spark, [], SCHEMA)
    bin_specs = {
        name: Bins.spanning(stats, bins) for name, stats in column_stats.items()
    }
    all_bins_df = from_records(
        spark,
        [
            (
                position,
                k,
                name,
                spec.edge(k),
                spec.edge(k + 1),
                column_stats[name].n * spec.width,
            )
            for position, (name, spec) in enumerate(bin_specs.items())
            for k in range(bins)
        ],
        "position int, bin_no int, measure string, bin_lo double, bin_hi double, area double",
    )
    observed_df = count_in_bins(df, bin_specs)
    counts_df = fill_missing_groups(
        all_bins_df, observed_df, ["position", "bin_no"], ["n_values"]
    )
    density = try_divide("n_values", "area").alias("density")
    return counts_df.select(
        "measure", "bin_no", "bin_lo", "bin_hi", "n_values", density
    )
