"""Queries that train, explain and apply random forest and regression tree models of profit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit

from tablefit.functions.aggregates import error_metrics, mean
from tablefit.jobs.scoring import run_batch_scoring, run_whatif
from tablefit.jobs.training import publish_model
from tablefit.operators.evaluation import METRIC_COLUMNS, actual_and_predicted
from tablefit.operators.forest import Forest, fit_forest
from tablefit.operators.grouping import fill_missing_groups
from tablefit.operators.roles import model_rows
from tablefit.operators.split import exact_split, holdout_rows, training_rows
from tablefit.operators.tree import best_split_by_feature, tree_rules
from tablefit.plans.inputs import fit_profit_model
from tablefit.retail import ALL_FEATURES, MAIN_FEATURES, ROW_KEY, TARGET
from tablefit.sources.publishing import publish
from tablefit.sources.tables import from_records, read_table, table_path
from tablefit.sources.workspace import materialize, scratch_path

DISCOUNT_PERCENTS = list(range(0, 80, 10))


def forest_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual profit and the forest's prediction for each holdout row."""
    split = _materialize_split(spark, data_dir)
    return actual_and_predicted(
        _fit_profit_forest(split), holdout_rows(split), [ROW_KEY]
    )


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the forest's eight feature importances in ascending order."""
    forest = _fit_profit_forest(
        _materialize_split(spark, data_dir, ALL_FEATURES), ALL_FEATURES
    )
    published = publish(
        scratch_path(spark, "importances"), {"importances": forest.importances(spark)}
    )
    return published["importances"]


def forest_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forest, then use the saved model to score the latest version of each order line."""
    source = table_path(data_dir, "order_lines")
    output_path = scratch_path(spark, "forest-scores")
    return run_batch_scoring(
        spark, source, output_path, _publish_forest(spark, data_dir)
    )["scores"]


def forest_whatif_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forest, then score each user-entered what-if request or list its invalid fields."""
    source = table_path(data_dir, "scenario_inputs")
    output_path = scratch_path(spark, "forest-answers")
    return run_whatif(spark, source, output_path, _publish_forest(spark, data_dir))[
        "answers"
    ]


def forest_discount_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's mean predicted profit with all holdout rows set to each discount level."""
    split = _materialize_split(spark, data_dir)
    scenarios_df = holdout_rows(split).withColumn(
        "discount_pct", explode(lit(DISCOUNT_PERCENTS))
    )
    scored_df = _fit_profit_forest(split).score(
        scenarios_df.withColumn("discount", col("discount_pct") / 100)
    )
    means_df = scored_df.groupBy("discount_pct").agg(
        count("*").alias("n"), mean(col("predicted")).alias("mean_predicted")
    )
    discounts_df = from_records(spark, zip(DISCOUNT_PERCENTS), "discount_pct int")
    return fill_missing_groups(discounts_df, means_df, ["discount_pct"], ["n"])


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model and the forest on the same split and report which has lower MSE."""
    split = _materialize_split(spark, data_dir)
    models = {"linear": fit_profit_model(split), "forest": _fit_profit_forest(split)}
    scored_df, metrics = holdout_rows(split), []
    for model_name, model in models.items():
        scored_df = model.score(scored_df, model_name)
        named_metrics = zip(
            METRIC_COLUMNS.values(),
            error_metrics(col(TARGET), col(model_name)),
            strict=True,
        )
        metrics += [
            metric.alias(f"{model_name}_{name}") for name, metric in named_metrics
        ]
    n_train = lit(models["forest"].n_train).cast("bigint")
    comparison_df = scored_df.agg(
        n_train.alias("n_train"), count("*").alias("n_test"), *metrics
    )
    return comparison_df.withColumn(
        "better", expr("if(forest_mse < linear_mse, 'forest', 'linear')")
    )


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split threshold for each feature that minimizes the squared error of profit."""
    return best_split_by_feature(
        read_table(spark, data_dir, "cleaned_lines"), ALL_FEATURES, TARGET
    )


def regression_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a four-level regression tree for profit with exact thresholds and return readable rules."""
    rules_df = tree_rules(
        read_table(spark, data_dir, "cleaned_lines"), MAIN_FEATURES, TARGET
    )
    return rules_df.withColumnRenamed("mean_target", "mean_profit")


def _materialize_split(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MAIN_FEATURES
) -> DataFrame:
    """Materialize the exact train/test split so fitting and scoring each read only their partition."""
    lines_df = model_rows(
        read_table(spark, data_dir, "cleaned_lines"), features, TARGET
    )
    split = exact_split(lines_df.select(ROW_KEY, *features, TARGET), ROW_KEY)
    return materialize(split, "forest-split", partition_by="side")


def _fit_profit_forest(
    split: DataFrame, features: Sequence[str] = MAIN_FEATURES
) -> Forest:
    return fit_forest(training_rows(split), features, TARGET, ROW_KEY)


def _publish_forest(spark: SparkSession, data_dir: str) -> str:
    model_path = scratch_path(spark, "forest-model")
    publish_model(
        spark, _fit_profit_forest(_materialize_split(spark, data_dir)), model_path
    )
    return model_path
