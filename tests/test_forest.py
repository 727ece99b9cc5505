import math
import os
from bisect import bisect_right

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor

from tablefit.operators import forest as forests
from tablefit.operators.forest import Forest, ForestSettings, fit_forest
from tablefit.plans import files, trees
from tablefit.retail import MAIN_FEATURES, MAIN_MEASURES
from tablefit.sources.tables import from_records, read_table
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    least_squares,
    load_frame,
    md5_of,
    reference_regression_metrics,
)

FAST_FOREST_SETTINGS = ForestSettings(trees=20)


@pytest.fixture(scope="module")
def data_dir(data_dir):
    """Use the largest dataset (sf0.1), which provides tens of thousands of training rows."""
    return os.path.join(os.path.dirname(data_dir), "sf0.1")


@pytest.fixture(scope="module")
def sides(data_dir):
    """Return the train and test sets of the exact 80/20 split, computed in pandas."""
    lines = load_frame(data_dir, "cleaned_lines").dropna(subset=MAIN_MEASURES)
    shuffled = lines.sort_values("row_id", key=lambda ids: ids.map(md5_of))
    n_test = math.ceil(len(lines) / 5)
    return shuffled[n_test:], shuffled[:n_test]


@pytest.fixture(scope="module")
def second_opinion(spark, sides):
    """Return a predict function for a depth-12 reference MLlib forest trained on unbinned rows."""
    assembler = VectorAssembler(inputCols=MAIN_FEATURES, outputCol="features")

    def assemble_features(pdf):
        schema = ", ".join(f"{name} double" for name in pdf)
        return assembler.transform(
            from_records(spark, pdf.to_numpy(float).tolist(), schema)
        )

    estimator = RandomForestRegressor(
        labelCol="profit", maxDepth=12, maxBins=128, featureSubsetStrategy="all", seed=1
    )
    model = estimator.fit(assemble_features(sides[0][MAIN_MEASURES]))

    def predict(pdf):
        return [
            row.prediction
            for row in model.transform(assemble_features(pdf[MAIN_FEATURES])).collect()
        ]

    return predict


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return read_table(spark, data_dir, "cleaned_lines")


@pytest.fixture(scope="module")
def forest(lines):
    return fit_forest(lines, MAIN_FEATURES, "profit", "row_id", FAST_FOREST_SETTINGS)


def collect_predictions(model, lines):
    return (
        model.score(lines)
        .select("row_id", "predicted")
        .orderBy("row_id")
        .toPandas()
        .predicted
    )


@pytest.mark.parametrize(
    "broadcast_cells", [10**5, 0], ids=["all cells", "occupied cells"]
)
def test_cell_lookup_matches_direct_tree_predictions(
    forest, lines, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(forests, "MAX_BROADCAST_CELLS", broadcast_cells)
    scored = forest.score(lines).toPandas()
    assert len(scored) == lines.count()
    for _, row in (
        scored.dropna(subset="predicted").sample(200, random_state=0).iterrows()
    ):
        bins = map(bisect_right, forest.thresholds, row[MAIN_FEATURES])
        assert row.predicted == forest.trees.predict(Vectors.dense(*bins))


def test_cells_are_sorted_within_partitions_before_scoring(forest, lines, monkeypatch):
    captured, transform = [], forest.trees.transform
    monkeypatch.setattr(forests, "MAX_BROADCAST_CELLS", 0)
    monkeypatch.setattr(
        forest.trees, "transform", lambda df: captured.append(df) or transform(df)
    )
    forest.score(lines)
    (cells_df,) = captured
    rows = cells_df.drop("_vector").selectExpr("spark_partition_id()", "*").collect()
    assert len(rows) > 1000 and rows == sorted(rows)


def test_forest_save_and_load_preserves_predictions(spark, forest, lines, tmp_path):
    forest.save(spark, f"{tmp_path}/model")
    loaded = Forest.load(spark, f"{tmp_path}/model")
    assert collect_predictions(loaded, lines).equals(collect_predictions(forest, lines))


def test_estimator_receives_one_unweighted_example_per_row(lines, monkeypatch):
    captured = []
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda estimator, examples: captured.extend(
            [estimator, examples.select("label").toPandas()]
        ),
    )
    fit_forest(lines, MAIN_FEATURES, "profit", "row_id")
    estimator, examples = captured
    complete_pdf = (
        lines.toPandas().replace([INF, -INF], NAN).dropna(subset=MAIN_MEASURES)
    )
    assert len(complete_pdf) > 50_000 and sorted(examples.label) == sorted(
        complete_pdf.profit
    )
    assert (
        estimator.getNumTrees(),
        estimator.getMaxDepth(),
        estimator.getBootstrap(),
    ) == (200, 8, True)
    assert not estimator.isSet("weightCol")


def test_forest_is_independent_of_parallelism_and_partitioning(
    spark, forest, lines, settings, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    settings("spark.sql.shuffle.partitions", "3")
    refitted = fit_forest(
        lines.repartition(13), MAIN_FEATURES, "profit", "row_id", FAST_FOREST_SETTINGS
    )
    assert refitted.thresholds == forest.thresholds
    assert np.allclose(
        collect_predictions(refitted, lines),
        collect_predictions(forest, lines),
        equal_nan=True,
    )


@pytest.mark.parametrize(("n_rows", "expected"), [(0, None), (1, 0.1), (9, 0.1)])
def test_forest_without_splits_has_zero_importances(spark, n_rows, expected):
    records = [(i, 1.0, 0.1) for i in range(n_rows)]
    train_df = from_records(spark, records, "id int, `a.b` double, y double")
    model = fit_forest(train_df, ["id", "a.b"], "y", "id", FAST_FOREST_SETTINGS)
    assert model.importances(spark).collect() == [
        ("a.b", 0.0, 1, "0.000"),
        ("id", 0.0, 2, "0.000"),
    ]
    test_records = [(1, 1e300), (None, 1.0), (1, NAN), (1, INF)]
    test_df = from_records(spark, test_records, "id int, `a.b` double")
    assert [row.predicted for row in model.score(test_df).collect()] == [
        expected,
        None,
        None,
        None,
    ]


def test_predictions_cover_exactly_the_test_set_with_high_r2(spark, data_dir, sides):
    train_pdf, test_pdf = sides
    result = trees.forest_test_predictions(spark, data_dir).toPandas()
    assert dict(zip(result.row_id, result.actual)) == dict(
        zip(test_pdf.row_id, test_pdf.profit)
    )
    assert result.predicted.between(
        train_pdf.profit.min(), train_pdf.profit.max()
    ).all()
    assert reference_regression_metrics(result.actual, result.predicted)[2] > 0.9


def test_sales_and_discount_have_highest_importance(spark, data_dir):
    result = trees.forest_importances(spark, data_dir).orderBy("place").toPandas()
    assert (
        result.place.tolist() == list(range(1, 9))
        and result.importance.is_monotonic_increasing
    )
    assert (
        result.importance.sum() == pytest.approx(1)
        and result.importance[6:].sum() > 0.9
    )
    assert set(result.feature[6:]) == {"sales", "discount"}
    assert result.shown.tolist() == [
        f"{importance:.3f}" for importance in result.importance
    ]


def test_forest_outperforms_linear_model_on_same_split(spark, data_dir, sides):
    train_pdf, test_pdf = sides
    intercept, slopes = least_squares(train_pdf, MAIN_FEATURES, "profit")
    linear_metrics = reference_regression_metrics(
        test_pdf.profit, intercept + test_pdf[MAIN_FEATURES].to_numpy() @ slopes
    )
    (result,) = trees.model_comparison(spark, data_dir).collect()
    assert_same_rows([result[:5]], [(len(train_pdf), len(test_pdf), *linear_metrics)])
    assert result.better == "forest" and result.forest_r2 > 0.9
    assert result.forest_rmse == math.sqrt(result.forest_mse)


def test_batch_scoring_covers_latest_version_of_each_order_line(spark, data_dir):
    export = load_frame(data_dir, "order_lines").sort_values("exported_at")
    latest_pdf = (
        export.drop_duplicates("row_id", keep="last").set_index("row_id").sort_index()
    )
    result = (
        trees.forest_batch_scoring(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert result.actual.equals(latest_pdf.profit)
    assert result.predicted.isna().equals(latest_pdf[MAIN_FEATURES].isna().any(axis=1))
    assert (
        reference_regression_metrics(result.dropna().actual, result.dropna().predicted)[
            2
        ]
        > 0.9
    )


def test_whatif_predictions_correlate_with_reference_forest(
    spark, data_dir, sides, second_opinion
):
    scenarios = (
        files.scenario_parsing(spark, data_dir)
        .toPandas()
        .set_index("scenario_id")
        .sort_index()
    )
    predictions_df = trees.forest_whatif_job(spark, data_dir)
    result = predictions_df.toPandas().set_index("scenario_id").sort_index()
    assert result.bad_fields.equals(scenarios.bad_fields)
    assert result.prediction.isna().equals(scenarios.bad_fields.notna())
    assert result.shown.dropna().tolist() == [
        f"${x:,.2f}" for x in result.prediction.dropna()
    ]
    inputs = scenarios[MAIN_FEATURES]
    train_features = sides[0][MAIN_FEATURES]
    in_range = (
        (inputs >= train_features.min()) & (inputs <= train_features.max())
    ).all(axis=1)
    assert (
        np.corrcoef(result.prediction[in_range], second_opinion(scenarios[in_range]))[
            0, 1
        ]
        > 0.97
    )


def test_discount_sweep_is_close_to_reference_forest(
    spark, data_dir, sides, second_opinion
):
    result = (
        trees.forest_discount_sweep(spark, data_dir).orderBy("discount_pct").toPandas()
    )
    expected = [
        np.mean(second_opinion(sides[1].assign(discount=step / 10)))
        for step in range(8)
    ]
    assert result.n.tolist() == [len(sides[1])] * 8
    assert result.mean_predicted.tolist() == pytest.approx(
        expected, abs=np.ptp(expected) / 8
    )
