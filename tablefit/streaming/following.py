"""Entry points for file-based streaming jobs. Each processes files as they arrive in `source`."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablefit.retail import (
    CORRELATION_ORDER,
    MAIN_FEATURES,
    MAIN_MEASURES,
    ROW_KEY,
    TARGET,
)
from tablefit.sources.csv_lines import read_csv_lines
from tablefit.sources.tables import stream_parquet
from tablefit.streaming import ingest, models, profiles


def follow_csv_files(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest incoming cleaned CSV files into a typed table and quarantine malformed lines."""
    return ingest.start_csv_ingest(
        read_csv_lines(spark, source, streaming=True), output, interval
    )


def follow_order_lines(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming order lines, handling inserts, updates, duplicates and late data."""
    return ingest.start_order_upsert(stream_parquet(spark, source), output, interval)


def follow_summary(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain running summary statistics for sales, quantity, discount and profit."""
    return profiles.start_summary(
        stream_parquet(spark, source), MAIN_MEASURES, output, interval
    )


def follow_correlations(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a running correlation matrix of profit, sales, quantity and discount."""
    stream_df = stream_parquet(spark, source)
    return profiles.start_correlations(stream_df, CORRELATION_ORDER, output, interval)


def follow_profit_drift(
    spark: SparkSession,
    source: str,
    output: str,
    baseline: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Monitor profit drift by counting incoming values in a baseline table's histogram bins."""
    stream_df = stream_parquet(spark, source)
    baseline_df = spark.read.parquet(baseline)
    return profiles.start_drift_histogram(
        stream_df, baseline_df, TARGET, output, interval
    )


def follow_linear_model(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally refit the linear profit model on all cleaned order lines received so far."""
    stream_df = stream_parquet(spark, source)
    return models.start_linear_refit(
        stream_df, MAIN_FEATURES, TARGET, ROW_KEY, output, interval
    )


def follow_requests(
    spark: SparkSession,
    source: str,
    output: str,
    model: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each incoming what-if request exactly once with a published model."""
    return models.start_whatif(stream_parquet(spark, source), model, output, interval)


def follow_model_runs(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Update the daily MSE, RMSE and R2 of each model run from incoming actual/predicted pairs."""
    return models.start_daily_metrics(stream_parquet(spark, source), output, interval)
