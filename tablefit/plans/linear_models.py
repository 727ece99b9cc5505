"""Queries that fit, evaluate and apply linear profit models."""

from pyspark.sql import DataFrame, SparkSession

from tablefit.jobs.scoring import score_requests, run_batch_scoring
from tablefit.jobs.training import publish_model
from tablefit.operators.choices import evaluate_choices
from tablefit.operators.evaluation import (
    actual_and_predicted,
    errors_by_group,
    unpivot_metrics,
    regression_metrics,
)
from tablefit.operators.linear import (
    EVALUATION_SCHEMA,
    Evaluation,
    fit_and_evaluate,
    fit_mllib_linear,
)
from tablefit.operators.linear_groups import fit_by_group
from tablefit.operators.split import holdout_rows, training_rows, weighted_split
from tablefit.operators.validation import backtest, cross_validate, forward_selection
from tablefit.plans.inputs import (
    fit_profit_model,
    product_lines,
    profit_examples,
    split_cleaned_lines,
    store_measures,
)
from tablefit.retail import ALL_FEATURES, ALL_MEASURES, MAIN_FEATURES, ROW_KEY, TARGET
from tablefit.sources.tables import from_records, read_table, table_path
from tablefit.sources.workspace import scratch_path


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit model's raw and standardised coefficients and its scaling parameters."""
    return fit_profit_model(profit_examples(spark, data_dir)).terms(spark)


def linear_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted profit for each test row."""
    examples = profit_examples(spark, data_dir)
    return actual_and_predicted(
        fit_profit_model(examples), holdout_rows(examples), [ROW_KEY]
    )


def linear_errors_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the profit model's test errors by discount level."""
    examples = profit_examples(spark, data_dir)
    scored = actual_and_predicted(
        fit_profit_model(examples), holdout_rows(examples), ["discount"]
    )
    return errors_by_group(scored, ["discount"])


def linear_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the profit model and compute its test MSE, RMSE and R2 in a single pass."""
    _, evaluation = fit_and_evaluate(
        profit_examples(spark, data_dir), MAIN_FEATURES, TARGET
    )
    return unpivot_metrics(from_records(spark, [evaluation], EVALUATION_SCHEMA))


def linear_mllib_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the profit model as an MLlib pipeline and return its test MSE, RMSE and R2."""
    examples = profit_examples(spark, data_dir)
    train_df = training_rows(examples)
    test_df = holdout_rows(examples)
    if train_df.isEmpty():
        scored = test_df.selectExpr("*", "double(NULL) AS predicted")
    else:
        scored = fit_mllib_linear(train_df, MAIN_FEATURES, TARGET).transform(test_df)
    return unpivot_metrics(
        regression_metrics(scored.withColumnRenamed(TARGET, "actual"))
    )


def linear_wide_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily store profit on all other measures and return the test metrics.

    ``loyalty_score`` is excluded because it is never populated, which would leave no complete rows.
    """
    store_days, measures = store_measures(spark, data_dir)
    features = [name for name in measures if name not in (TARGET, "loyalty_score")]
    _, evaluation = fit_and_evaluate(
        weighted_split(store_days, ROW_KEY), features, TARGET
    )
    return from_records(spark, [evaluation], EVALUATION_SCHEMA)


def linear_fit_per_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per valid feature/target selection and return the test metrics."""
    choices = read_table(spark, data_dir, "column_choices")
    metrics = evaluate_choices(
        choices, split_cleaned_lines(spark, data_dir), ALL_MEASURES
    )
    return metrics.select("choice_id", *Evaluation._fields)


def linear_fit_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one profit model per product and return the coefficients."""
    return fit_by_group(
        product_lines(spark, data_dir), MAIN_FEATURES, TARGET, ["product_id"]
    )


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit model's five-fold cross-validation metrics."""
    lines = read_table(spark, data_dir, "cleaned_lines")
    return cross_validate(lines, MAIN_FEATURES, TARGET, ROW_KEY)


def linear_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the profit model by year, training on all preceding years."""
    lines = read_table(spark, data_dir, "cleaned_lines")
    return backtest(lines, MAIN_FEATURES, TARGET, "order_year")


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eight features by forward selection, with the train and test MSE at each step."""
    return forward_selection(split_cleaned_lines(spark, data_dir), ALL_FEATURES, TARGET)


def linear_whatif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each what-if request with the profit model, or report its invalid fields."""
    model = fit_profit_model(profit_examples(spark, data_dir))
    return score_requests(model, read_table(spark, data_dir, "scenario_inputs"))


def linear_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the profit model, then score the latest order lines with the saved model."""
    model_path = scratch_path(spark, "linear-model")
    output = scratch_path(spark, "linear-scores")
    publish_model(spark, fit_profit_model(profit_examples(spark, data_dir)), model_path)
    scores = run_batch_scoring(
        spark, table_path(data_dir, "order_lines"), output, model_path
    )["scores"]
    return scores.select(ROW_KEY, "predicted")
