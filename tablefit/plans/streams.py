"""Queries that run the streaming jobs on the retailer's tables until all input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablefit.jobs.training import publish_model
from tablefit.plans.inputs import fit_profit_model, profit_examples
from tablefit.sources.publishing import read_published
from tablefit.sources.tables import table_path
from tablefit.sources.workspace import scratch_path
from tablefit.streaming import following
from tablefit.streaming.ingest import order_lines_table, read_ingested
from tablefit.streaming.models import daily_metrics_table, read_answers


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the cleaned CSV files as they arrive and return per-file ingestion statistics."""
    output_path = _run_available_now(
        spark, following.follow_csv_files, table_path(data_dir, "cleaned_csv")
    )
    return read_ingested(spark, output_path)["files"]


def stream_prepared_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, updated, duplicate and late order lines and return the latest version of each."""
    output_path = _run_available_now(
        spark, following.follow_order_lines, table_path(data_dir, "order_lines")
    )
    return order_lines_table(output_path).read(spark)


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the main measures' summary statistics and return the final result."""
    output_path = _run_available_now(
        spark, following.follow_summary, table_path(data_dir, "cleaned_lines")
    )
    return read_published(spark, output_path, "summary")


def stream_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the main measures' correlation matrix and return the final result."""
    output_path = _run_available_now(
        spark, following.follow_correlations, table_path(data_dir, "cleaned_lines")
    )
    return read_published(spark, output_path, "correlations")


def stream_profit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin incoming profits using the cleaned table's bins and return baseline and stream counts."""
    source = table_path(data_dir, "order_lines")
    baseline = table_path(data_dir, "cleaned_lines")
    output_path = _run_available_now(
        spark, following.follow_profit_drift, source, baseline=baseline
    )
    return read_published(spark, output_path, "histogram")


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refit the linear profit model on all rows received and return the final fit."""
    output_path = _run_available_now(
        spark, following.follow_linear_model, table_path(data_dir, "cleaned_lines")
    )
    return read_published(spark, output_path, "fit")


def stream_whatif_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming what-if request exactly once with the published linear model."""
    source = table_path(data_dir, "scenario_inputs")
    model_path = scratch_path(spark, "linear-model")
    publish_model(spark, fit_profit_model(profit_examples(spark, data_dir)), model_path)
    output_path = _run_available_now(
        spark, following.follow_requests, source, model=model_path
    )
    return read_answers(spark, output_path).select(
        "scenario_id", "status", "prediction"
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily MSE, RMSE and R2 per model run, handling late and duplicate records."""
    output_path = _run_available_now(
        spark, following.follow_model_runs, table_path(data_dir, "holdout_pairs")
    )
    return daily_metrics_table(output_path).read(spark)


def _run_available_now(
    spark: SparkSession, job: Callable[..., StreamingQuery], source: str, **inputs: str
) -> str:
    """Run a streaming job on all currently available input and return its new output directory."""
    output_path = scratch_path(spark, job.__name__)
    job(spark, source, output_path, **inputs).awaitTermination()
    return output_path
