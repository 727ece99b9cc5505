"""Streaming data profiles whose state size does not grow with the row count."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tablefit.functions.aggregates import DEFAULT_RANK_ERROR
from tablefit.operators.correlation import mirror_triangle, triangular_pairs
from tablefit.operators.grouping import fill_missing_groups
from tablefit.operators.histogram import (
    DEFAULT_BINS,
    Bins,
    count_in_bins,
    compute_column_stats,
)
from tablefit.operators.pair_moments import pair_moments
from tablefit.operators.profile import column_statistics
from tablefit.sources.publishing import find_version, publish, read_published
from tablefit.sources.tables import from_records
from tablefit.streaming.runner import start_report


def start_summary(
    stream_df: DataFrame, names: Sequence[str], output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each column's count, mean, standard deviation, range and quartiles as ``summary``."""
    stats_df = column_statistics(stream_df, names, rank_error=DEFAULT_RANK_ERROR)
    return start_report(stats_df.drop("n_missing"), "summary", output, interval)


def start_correlations(
    stream_df: DataFrame, names: Sequence[str], output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the correlation matrix of the columns as ``correlations``."""
    moments_df = pair_moments(stream_df, triangular_pairs(names))
    to_matrix = partial(mirror_triangle, names=names)
    return start_report(moments_df, "correlations", output, interval, to_matrix)


def start_drift_histogram(
    stream_df: DataFrame,
    baseline: DataFrame,
    column: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish ``histogram``: ``bin_no, n_baseline, n_stream`` over the baseline's 100 bins.

    Bins -1 and 100 are the underflow and overflow bins. Bin edges are saved on the first run and
    reused on restart, because the running counts depend on them. A baseline with no values
    produces an empty histogram.
    """
    baseline_bins_df = _get_or_create_baseline(baseline, column, f"{output}/baseline")
    bounds = baseline_bins_df.select("lo", "hi").first() or (0.0, 1.0)
    counts_df = count_in_bins(stream_df, {column: Bins(*bounds, DEFAULT_BINS)})

    def join_baseline(batch_df: DataFrame) -> DataFrame:
        bins_df = read_published(batch_df.sparkSession, f"{output}/baseline", "bins")
        joined_df = fill_missing_groups(bins_df, batch_df, ["bin_no"], ["n_values"])
        return joined_df.select(
            "bin_no", "n_baseline", col("n_values").alias("n_stream")
        )

    return start_report(counts_df, "histogram", output, interval, join_baseline)


def _get_or_create_baseline(
    baseline: DataFrame, column: str, baseline_dir: str
) -> DataFrame:
    spark = baseline.sparkSession
    if find_version(spark, baseline_dir):
        return read_published(spark, baseline_dir, "bins")
    schema = "bin_no int, lo double, hi double"
    if stats := compute_column_stats(baseline, [column]).get(column):
        bins = Bins.spanning(stats)
        bin_rows = [(k, bins.lo, bins.hi) for k in range(-1, bins.count + 1)]
        nonempty_bins_df = count_in_bins(baseline, {column: bins})
        counts_df = nonempty_bins_df.selectExpr("bin_no", "n_values AS n_baseline")
        all_bins_df = from_records(spark, bin_rows, schema)
        histogram_df = fill_missing_groups(
            all_bins_df, counts_df, ["bin_no"], ["n_baseline"]
        )
    else:
        histogram_df = from_records(spark, [], f"{schema}, n_baseline bigint")
    return publish(baseline_dir, {"bins": histogram_df})["bins"]
