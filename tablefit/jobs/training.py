"""Train and publish a model for downstream scoring jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tablefit.jobs.loading import CLEANED, load_table
from tablefit.operators.evaluation import (
    actual_and_predicted,
    ideal_line,
    unpivot_metrics,
    regression_metrics,
)
from tablefit.operators.forest import (
    DEFAULT_SETTINGS,
    Forest,
    ForestSettings,
    fit_forest,
)
from tablefit.operators.linear import LinearModel
from tablefit.operators.model import Model, read_model_class_name
from tablefit.operators.profile import row_count, schema_table
from tablefit.operators.roles import model_rows, validate_model_columns
from tablefit.operators.split import (
    exact_split,
    holdout_rows,
    training_rows,
    with_row_numbers,
)
from tablefit.sources.publishing import new_version, version_folder, write_tables

RECORD_KEY = "_record"
MODEL_KINDS = {model_cls.__name__: model_cls for model_cls in (LinearModel, Forest)}


def publish_model(spark: SparkSession, model: Model, output: str) -> None:
    with new_version(spark, output) as version_dir:
        model.save(spark, f"{version_dir}/model")


def load_model(spark: SparkSession, output: str) -> Model:
    """Load the current published model from a job's output directory."""
    path = f"{version_folder(spark, output)}/model"
    return MODEL_KINDS[read_model_class_name(spark, path)].load(spark, path)


def run_forest_training(
    spark: SparkSession,
    source: str,
    output: str,
    features: Sequence[str],
    target: str,
    trees: int = DEFAULT_SETTINGS.trees,
    max_depth: int = DEFAULT_SETTINGS.max_depth,
    layout: str = CLEANED,
) -> dict[str, DataFrame]:
    """Train a random forest on selected CSV columns with an exact 80/20 train/test split.

    Publishes the ``model``, the input schema (``columns``), the row count (``loaded``), feature
    ``importances`` in ascending order, and the holdout ``predictions`` with their ``metrics`` and
    identity line (``ideal_line``).
    """
    df, file_reports = load_table(spark, source, layout)
    validate_model_columns(df, features, target)
    # Rows may be duplicated, including their keys, so the exact split needs a surrogate key.
    records_df = with_row_numbers(df, RECORD_KEY)
    split_df = exact_split(model_rows(records_df, features, target), RECORD_KEY)
    settings = ForestSettings(trees, max_depth)
    forest = fit_forest(training_rows(split_df), features, target, RECORD_KEY, settings)

    with new_version(spark, output) as version_dir:
        forest.save(spark, f"{version_dir}/model")
        outputs = {
            "columns": schema_table(df),
            "loaded": row_count(records_df),
            "importances": forest.importances(spark),
            "predictions": actual_and_predicted(
                forest, holdout_rows(split_df), df.columns[:1]
            ),
        }
        written_tables = write_tables(version_dir, outputs | file_reports)
        split_sizes = {
            "n_train": lit(forest.n_train).cast("bigint"),
            "n_test": expr("n + n_skipped"),
        }
        metrics_df = regression_metrics(written_tables["predictions"]).withColumns(
            split_sizes
        )
        reports = {
            "metrics": unpivot_metrics(metrics_df, keep=list(split_sizes)),
            "ideal_line": ideal_line(written_tables["predictions"]),
        }
        return written_tables | write_tables(version_dir, reports)
