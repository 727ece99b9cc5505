"""Data profiling queries: schema, statistics, correlations and distributions."""

from pyspark.sql import DataFrame, SparkSession

from tablefit.functions.aggregates import DEFAULT_RANK_ERROR, QUARTILES
from tablefit.operators.correlation import (
    correlation_matrix,
    correlations_by_group,
    heat_map,
    rank_by_correlation,
)
from tablefit.operators.density import kernel_densities
from tablefit.operators.histogram import compute_histograms, compute_column_stats
from tablefit.operators.profile import column_statistics, profile_completeness, preview
from tablefit.operators.quantiles import exact_quantiles
from tablefit.operators.summary import summary
from tablefit.plans.inputs import current_order_lines, product_lines, store_measures
from tablefit.retail import (
    ALL_FEATURES,
    CORRELATION_ORDER,
    DERIVED_FEATURES,
    MAIN_FEATURES,
    MAIN_MEASURES,
    ROW_KEY,
    TARGET,
)
from tablefit.sources.tables import read_table
from tablefit.sources.workspace import materialize

# Too small an error to see on a chart, and needs a third as many sums as the exact density curve.
CHART_ERROR = 1e-3


def schema_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export's columns in order, with their types and missing value counts."""
    return profile_completeness(read_table(spark, data_dir, "order_lines"))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned lines, without the columns that the linear model does not use."""
    lines_df = read_table(spark, data_dir, "cleaned_lines").drop(*DERIVED_FEATURES)
    return preview(lines_df, order_by=[ROW_KEY])


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight summary statistics for the main measures, with exact quartiles."""
    return summary(
        read_table(spark, data_dir, "cleaned_lines"), MAIN_MEASURES, rank_error=0
    )


def summary_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight summary statistics for the main measures in one pass (1% quartile rank error)."""
    return summary(read_table(spark, data_dir, "cleaned_lines"), MAIN_MEASURES)


def correlation_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled correlation matrix of the main measures, treating missing values as zero."""
    lines_df = read_table(spark, data_dir, "cleaned_lines")
    return heat_map(
        correlation_matrix(lines_df, CORRELATION_ORDER, missing="zero"),
        CORRELATION_ORDER,
    )


def wide_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, missing count, mean, stddev, min and max of each `store_days` measure."""
    return column_statistics(*store_measures(spark, data_dir))


def wide_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each `store_days` measure, with 1% rank error."""
    stats_df = column_statistics(
        *store_measures(spark, data_dir), rank_error=DEFAULT_RANK_ERROR
    )
    return stats_df.select("measure", "n", *QUARTILES)


def wide_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the `store_days` measures over pairwise-complete rows."""
    return correlation_matrix(*store_measures(spark, data_dir))


def wide_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin density histogram for each `store_days` measure."""
    store_days_df, measures = store_measures(spark, data_dir)
    return compute_histograms(
        store_days_df, compute_column_stats(store_days_df, measures)
    )


def wide_densities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 500-point kernel density estimate per `store_days` measure (0.1% relative error)."""
    store_days_df, measures = store_measures(spark, data_dir)
    return kernel_densities(
        store_days_df,
        compute_column_stats(store_days_df, measures),
        relative_error=CHART_ERROR,
    )


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate features by absolute correlation with profit."""
    return rank_by_correlation(
        read_table(spark, data_dir, "cleaned_lines"), ALL_FEATURES, TARGET
    )


def region_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the raw export's main measures by region and segment."""
    raw_df = read_table(spark, data_dir, "order_lines")
    group_cols = ["region", "segment"]
    return column_statistics(
        raw_df, MAIN_MEASURES, group_cols, DEFAULT_RANK_ERROR
    ).drop("n_missing")


def customer_profit_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, quartiles and max of profit per customer, regardless of group size."""
    lines_df = current_order_lines(spark, data_dir, "customer_id", TARGET)
    # Large groups take several passes, so materialize to avoid repeating the deduplication.
    profits_df = materialize(lines_df.select("customer_id", TARGET), "customer-profits")
    probabilities = {"minimum": 0, **QUARTILES, "maximum": 1}
    return exact_quantiles(profits_df, TARGET, ["customer_id"], probabilities)


def product_profit_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of profit with sales, quantity and discount for each product."""
    lines_df = product_lines(spark, data_dir)
    return correlations_by_group(lines_df, MAIN_FEATURES, TARGET, ["product_id"])
