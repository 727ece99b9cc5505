import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import expr, lit, when

from tablefit.operators import choices
from tablefit.operators.linear import (
    LinearModel,
    fit_and_evaluate,
    fit_linear,
    fit_mllib_linear,
)
from tablefit.operators.linear_groups import fit_by_group
from tablefit.operators.split import holdout_rows, training_rows
from tablefit.operators.validation import backtest, cross_validate, forward_selection
from tablefit.plans import linear_models
from tablefit.plans.inputs import profit_examples
from tablefit.retail import ALL_FEATURES, ALL_MEASURES, MAIN_FEATURES
from tablefit.sources.tables import from_records
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    least_squares,
    linear_evaluation,
    load_frame,
    reference_regression_metrics,
    trains,
)


@pytest.fixture
def points(spark):
    records = [
        (1.0, 2.0),
        (2.0, 4.0),
        (3.0, 5.0),
        (4.0, 4.0),
        (5.0, 5.0),
        (NAN, 1.0),
        (9.0, None),
    ]
    df = from_records(spark, records, "x double, y double")
    return df.selectExpr("*", "2 * x AS twice", "0.07D AS k")


def test_constant_and_collinear_features_yield_minimum_norm_solution(spark, points):
    model = fit_linear(points, ["x", "twice", "k"], "y")
    stddev = np.std([1, 2, 3, 4, 5], ddof=1).item()
    assert_same_rows(
        model.terms(spark).collect(),
        [
            ("x", 0.3, 0.3 * stddev, 3.0, stddev),
            ("twice", 0.15, 0.3 * stddev, 6.0, 2 * stddev),
            ("k", 0.0, 0.0, 0.07, 0.0),
            ("intercept", 2.2, 4.0, None, None),
        ],
    )
    predicted = [row.predicted for row in model.score(points).collect()]
    assert predicted == pytest.approx([2.8, 3.4, 4.0, 4.6, 5.2, None, 7.6])


@pytest.mark.parametrize("n_rows", [0, 1, 5])
def test_model_save_and_load_round_trip(spark, points, tmp_path, n_rows):
    model = fit_linear(points.limit(n_rows), ["k", "x"], "y")
    model.save(spark, f"{tmp_path}/model")
    assert LinearModel.load(spark, f"{tmp_path}/model") == model
    assert model.score(points).first().predicted == pytest.approx(
        {0: None, 1: 2.0, 5: 2.8}[n_rows]
    )


def test_undefined_metrics_are_none(points):
    def evaluate(test_predicate):
        split_col = when(expr(test_predicate), "test").otherwise("train")
        return fit_and_evaluate(points.withColumn("side", split_col), ["x"], "y")[1]

    assert evaluate("false") == (5, 0, None, None, None)
    assert evaluate("true") == (0, 5, None, None, None)
    constant_target_metrics = evaluate("y = 5")
    assert constant_target_metrics.mse > 0 and constant_target_metrics.r2 is None


def test_moment_based_fit_matches_mllib_model_and_metrics(spark, data_dir):
    examples = profit_examples(spark, data_dir)
    model, evaluation = fit_and_evaluate(examples, MAIN_FEATURES, "profit")
    pipeline_model = fit_mllib_linear(training_rows(examples), MAIN_FEATURES, "profit")
    scaled_coefficients = np.multiply(model.coefficients, model.stddevs)
    assert pipeline_model.stages[-1].coefficients.toArray() == pytest.approx(
        scaled_coefficients, rel=1e-9
    )
    evaluator = RegressionEvaluator(predictionCol="predicted", labelCol="profit")
    scored = pipeline_model.transform(holdout_rows(examples))
    for metric in ("rmse", "r2"):
        expected = evaluator.setMetricName(metric).evaluate(scored)
        assert getattr(evaluation, metric) == pytest.approx(expected, rel=1e-9)


def test_wide_table_fit_matches_reference_least_squares(spark, data_dir):
    store_days = load_frame(data_dir, "store_days")
    features = [
        name
        for name in store_days.columns[4:]
        if name not in ("profit", "loyalty_score")
    ]
    result = linear_models.linear_wide_metrics(spark, data_dir).collect()
    assert_same_rows(result, [linear_evaluation(store_days, features, "profit")])


@pytest.mark.parametrize("columns_per_pass", [12, 7])
def test_each_valid_column_choice_fits_on_its_own_complete_rows(
    spark, data_dir, monkeypatch, columns_per_pass
):
    monkeypatch.setattr(choices, "COLUMNS_PER_PASS", columns_per_pass)
    lines = load_frame(data_dir, "cleaned_lines")
    expected = []
    column_choices = spark.read.parquet(f"{data_dir}/column_choices.parquet").collect()
    for choice_id, features, target in column_choices:
        if (
            features
            and {*features, target} <= set(ALL_MEASURES)
            and target not in features
        ):
            expected.append(
                (choice_id, *linear_evaluation(lines, list(set(features)), target))
            )
    assert_same_rows(
        linear_models.linear_fit_per_choice(spark, data_dir).collect(), expected
    )


def test_forward_selection_matches_refitting_at_each_step(spark, data_dir):
    lines = load_frame(data_dir, "cleaned_lines").dropna()
    splits = lines[lines.row_id.map(trains)], lines[~lines.row_id.map(trains)]

    def compute_mses(features):
        intercept, slopes = least_squares(splits[0], features, "profit")
        return [
            reference_regression_metrics(
                pdf.profit, intercept + pdf[features].to_numpy() @ slopes
            )[0]
            for pdf in splits
        ]

    selected, expected = [], []
    for step in range(1, 9):
        selected.append(
            min(
                set(ALL_FEATURES) - set(selected),
                key=lambda name: compute_mses([*selected, name])[0],
            )
        )
        expected.append((step, selected[-1], *compute_mses(selected)))
    assert_same_rows(
        linear_models.forward_feature_selection(spark, data_dir).collect(), expected
    )


def test_forward_selection_breaks_ties_by_feature_name(points):
    steps = forward_selection(
        points.withColumn("side", lit("train")), ["x", "twice", "k"], "y"
    )
    expected = [(1, "twice", 0.48, None), (2, "k", 0.48, None), (3, "x", 0.48, None)]
    assert_same_rows(steps.collect(), expected)


def test_validation_metrics_are_undefined_for_empty_table(spark):
    df = from_records(spark, [], "id bigint, year int, x double, y double, side string")
    folds = cross_validate(df, ["x"], "y", "id")
    assert folds.collect() == [(k, 0, 0, None, None, None) for k in range(5)]
    assert backtest(df, ["x"], "y", "year").isEmpty()
    assert forward_selection(df, ["x"], "y").collect() == [(1, "x", None, None)]


def test_small_or_rank_deficient_groups_have_null_coefficients(spark):
    feature_fns = {
        "good": lambda i: i * i,
        "constant": lambda i: 0.1,
        "collinear": lambda i: 0.3 * i,
    }
    records = [
        (group, float(i), float(feature_fn(i)), 1 + 2.0 * i - 3 * feature_fn(i))
        for group, feature_fn in feature_fns.items()
        for i in range(10)
    ]
    records += [("short", *row[1:]) for row in records[:9]] + [("short", INF, 1.0, 1.0)]
    df = from_records(spark, records, "g string, a double, b double, y double")
    group_sizes = {"constant": 10, "collinear": 10, "short": 9}
    null_fits = [(group, n, None, None, None) for group, n in group_sizes.items()]
    fits = fit_by_group(df, ["a", "b"], "y", ["g"])
    assert_same_rows(fits.collect(), [("good", 10, 1.0, 2.0, -3.0), *null_fits])
