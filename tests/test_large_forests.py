"""Tests for the forest queries on the large-table code path."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor

from tablefit.operators import bagging
from tablefit.operators import forest as forests
from tablefit.plans.catalogue import all_queries


@pytest.fixture
def run(spark, data_dir, monkeypatch):
    monkeypatch.setattr(forests, "MAX_WALKED_ROWS", 1000)
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("Single rows were walked")
    )
    return lambda name: all_queries()[name](spark, data_dir).toPandas()


def test_large_forest_ranks_sales_and_discount_most_important(run):
    result = run("forest_importances").sort_values("place")
    assert np.isclose(result.importance.sum(), 1) and result.importance.min() >= 0
    assert (
        set(result.feature[6:]) == {"sales", "discount"}
        and result.importance[6:].sum() > 0.9
    )


def test_large_forest_has_low_test_error(run):
    result = run("forest_test_predictions")
    assert result.row_id.is_unique and result.predicted.notna().all()
    assert np.mean((result.actual - result.predicted) ** 2) < 0.2 * np.var(
        result.actual
    )


def test_large_forest_outperforms_linear_model(run):
    (result,) = run("model_comparison").itertuples()
    assert result.better == "forest" and result.forest_r2 > 0.8
    assert result.n_test == np.ceil((result.n_train + result.n_test) / 5)


def test_saved_large_forest_scores_order_lines(run):
    result = run("forest_batch_scoring")
    predictions = result.dropna()
    assert result.row_id.is_unique and len(predictions) > 0.9 * len(result)
    assert np.mean((predictions.actual - predictions.predicted) ** 2) < 0.2 * np.var(
        predictions.actual
    )


def test_large_forest_scores_exactly_the_valid_requests(run):
    result = run("forest_whatif_job")
    assert (
        result.prediction.isna().equals(result.bad_fields.notna())
        and result.prediction.nunique() > 100
    )
    assert result.shown.dropna().tolist() == [
        f"${x:,.2f}" for x in result.prediction.dropna()
    ]


def test_large_forest_predicts_lower_profit_at_higher_discounts(run):
    result = run("forest_discount_sweep").set_index("discount_pct")
    assert len(result) == 8 and result.n.nunique() == 1
    assert (
        result.mean_predicted[0] > result.mean_predicted[30] > result.mean_predicted[70]
    )


def test_large_forest_trains_on_csv_files(run):
    metrics = run("forest_training_job").set_index("metric").metric_value
    assert (
        metrics["RMSE"] ** 2 == pytest.approx(metrics["MSE"])
        and 0.8 < metrics["R2"] < 1
    )


@pytest.fixture
def run_both_plans(spark, run, monkeypatch):
    """Return a function that runs a query twice: range-partitioned by cell and aggregated map-side."""

    def run_both(name, key):
        with monkeypatch.context() as patch:
            patch.setattr(
                type(spark.range(0)),
                "repartitionByRange",
                lambda *_: pytest.fail("Rows moved"),
            )
            map_side_result = run(name)
        monkeypatch.setattr(bagging, "MAX_GRID_SUMS", 0)
        return [
            result.set_index(key).sort_index()
            for result in (run(name), map_side_result)
        ]

    return run_both


def test_map_side_aggregation_preserves_whatif_predictions(run_both_plans):
    pd.testing.assert_frame_equal(
        *run_both_plans("forest_whatif_job", "scenario_id"), rtol=1e-9
    )


def test_map_side_aggregation_preserves_discount_sweep_means(run_both_plans):
    pd.testing.assert_frame_equal(
        *run_both_plans("forest_discount_sweep", "discount_pct"), rtol=1e-9
    )
