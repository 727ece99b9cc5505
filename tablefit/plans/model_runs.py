"""Queries that evaluate model runs from logged pairs of actual and predicted profit."""

from pyspark.sql import DataFrame, SparkSession

from tablefit.operators.evaluation import (
    ideal_line,
    regression_metrics,
    residual_statistics,
    sample_pairs,
    scatter_grid,
    get_largest_residuals,
)
from tablefit.retail import PAIR_KEY
from tablefit.sources.tables import read_table

RUN = ["run_id"]


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MSE, RMSE, R2 and the number of skipped invalid pairs for each run."""
    return regression_metrics(
        _deduplicate_pairs(_read_prediction_pairs(spark, data_dir)), RUN
    )


def ideal_line_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identity line endpoints for each run.

    Duplicates do not affect the endpoints, so deduplication is skipped.
    """
    return ideal_line(_read_prediction_pairs(spark, data_dir), RUN)


def actual_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each run's pairs into a 50x50 histogram so that runs of any size can be plotted."""
    pairs = _read_prediction_pairs(spark, data_dir)
    return scatter_grid(_deduplicate_pairs(pairs), ideal_line(pairs, RUN), RUN)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible, unbiased sample of 200 pairs per run for a scatter plot."""
    return sample_pairs(_read_prediction_pairs(spark, data_dir), PAIR_KEY, RUN)


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 pairs with the largest absolute residuals in each run."""
    top_residuals = get_largest_residuals(
        _read_prediction_pairs(spark, data_dir), PAIR_KEY, RUN
    )
    return top_residuals.select(
        *RUN, "place", PAIR_KEY, "actual", "predicted", "residual"
    )


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual statistics for each run to help detect bias and long tails."""
    return residual_statistics(
        _deduplicate_pairs(_read_prediction_pairs(spark, data_dir)), RUN
    )


def _read_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = read_table(spark, data_dir, "holdout_pairs")
    return pairs.select(PAIR_KEY, *RUN, "actual", "predicted")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.dropDuplicates([PAIR_KEY])
