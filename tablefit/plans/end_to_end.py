"""End-to-end jobs over the retail tables. Each publishes to the shared scratch directory.

Archived CSV columns are read by position, so a header mismatch is reported without failing the job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.jobs.analysis import (
    run_description,
    run_distribution,
    run_profit_analysis,
)
from tablefit.jobs.loading import POSITIONAL, run_csv_import
from tablefit.jobs.preparation import run_cleaning, run_preparation, run_raw_to_model
from tablefit.jobs.scoring import run_batch_scoring
from tablefit.jobs.training import run_forest_training
from tablefit.retail import (
    ALL_FEATURES,
    CORRELATION_ORDER,
    CSV_HEADINGS,
    TARGET,
    get_csv_headings,
)
from tablefit.sources.tables import table_path
from tablefit.sources.workspace import scratch_path


def profit_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned CSV files, evaluate the linear profit model and return the overview."""
    source = table_path(data_dir, "cleaned_csv")
    output = scratch_path(spark, "profit-analysis")
    return run_profit_analysis(spark, source, output, POSITIONAL)["overview"]


def describe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned CSV files and return statistics and correlations per main measure."""
    source = table_path(data_dir, "cleaned_csv")
    output = scratch_path(spark, "description")
    results = run_description(spark, source, output, POSITIONAL)
    correlations = (
        results["correlations"]
        .groupBy("measure_x")
        .pivot("measure_y", get_csv_headings(CORRELATION_ORDER))
        .agg(F.max("correlation"))
        .toDF("measure", *(f"corr_{name}" for name in CORRELATION_ORDER))
    )
    return results["statistics"].drop("n_missing").join(correlations, "measure")


def distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the histogram and density curve of profit in the cleaned CSV files."""
    source = table_path(data_dir, "cleaned_csv")
    output = scratch_path(spark, "distribution")
    return run_distribution(spark, source, output, CSV_HEADINGS[TARGET], POSITIONAL)[
        "chart"
    ]


def forest_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest on all cleaned CSV features, and return its metrics."""
    source = table_path(data_dir, "cleaned_csv")
    output = scratch_path(spark, "forest-training")
    features = get_csv_headings(ALL_FEATURES)
    target = CSV_HEADINGS[TARGET]
    results = run_forest_training(
        spark, source, output, features, target, layout=POSITIONAL
    )
    return results["metrics"]


def raw_csv_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw CSV export and return the latest order lines with typed columns."""
    source = table_path(data_dir, "export_files")
    output = scratch_path(spark, "csv-import")
    return run_csv_import(spark, source, output)["lines"]


def raw_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export and return the latest order lines with validation errors and status."""
    source = table_path(data_dir, "order_lines")
    output = scratch_path(spark, "cleaning")
    return run_cleaning(spark, source, output)["lines"]


def prepare_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned CSV files from the raw export and return the rows read back from them."""
    source = table_path(data_dir, "order_lines")
    output = scratch_path(spark, "preparation")
    return run_preparation(spark, source, output)["cleaned"]


def raw_to_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model from the raw export and return its coefficients and test metrics."""
    source = table_path(data_dir, "order_lines")
    output = scratch_path(spark, "raw-to-model")
    return run_raw_to_model(spark, source, output)["figures"]


def derived_feature_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the eight-feature model and encodings, then use them to score the latest order lines."""
    source = table_path(data_dir, "order_lines")
    model_path = scratch_path(spark, "raw-to-model")
    run_raw_to_model(spark, source, model_path)
    results = run_batch_scoring(
        spark, source, scratch_path(spark, "derived-scores"), model_path
    )
    return results["scores"].drop("actual")
