import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql.functions import array

from tablefit.operators import bagging
from tablefit.operators import forest as forests
from tablefit.operators.forest import ForestSettings, fit_forest
from tablefit.operators.forest_export import as_mllib_forest
from tablefit.sources.tables import from_records

BINS = ["a", "b", "c"]
SMALL_FOREST_SETTINGS = ForestSettings(trees=3, max_depth=3)


@pytest.fixture(autouse=True)
def sums_at_any_size(monkeypatch):
    monkeypatch.setattr(forests, "MAX_WALKED_ROWS", 0)
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("Single rows were walked")
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Build data with duplicate keys, a third of the rows in one cell, a gap in `b` and an early leaf."""
    rng, n = np.random.default_rng(0), 3000
    a, b, c = rng.integers(6, size=(3, n)) * (np.arange(n) % 3 > 0)
    b = np.where((a > 2) & (b == 3), 0, b)
    label = np.where(
        a == 5, -500, 60 * (a > 2) + 25 * (b > 2) + a * c + rng.normal(size=n)
    )
    return spark.createDataFrame(
        pa.table([np.arange(n) % 50, label, a, b, c], ["draw", "label", *BINS])
    )


def test_each_tree_matches_mllib_on_same_bootstrap_sample(spark, examples):
    nodes = bagging.grow_trees(
        examples, BINS, examples.count(), trees=2, max_depth=4, seed=7
    )
    model = as_mllib_forest(spark, nodes, len(BINS), {})
    table = bagging._with_sampling_keys(examples, BINS).toArrow()
    assert len(table["ticket"].unique()) == examples.count()
    grid = [Vectors.dense(cell) for cell in np.ndindex(6, 6, 6)]
    bootstrap_counts = bagging._bootstrap_counts(
        table["ticket"].to_numpy(), range(2), 7
    )
    for tree, counts in zip(model.trees, bootstrap_counts, strict=True):
        sample_df = spark.createDataFrame(
            table.take(np.repeat(np.arange(len(table)), counts))
        )
        train_df = sample_df.withColumn("features", array_to_vector(array(*BINS)))
        expected = DecisionTreeRegressor(maxDepth=4, minInfoGain=1e-6).fit(train_df)
        assert list(map(tree.predict, grid)) == pytest.approx(
            list(map(expected.predict, grid)), rel=1e-9
        )
        assert tree.featureImportances.toArray() == pytest.approx(
            expected.featureImportances.toArray()
        )


def test_bootstrap_counts_are_poisson_and_independent_across_trees():
    sampling_keys = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    counts = np.array(list(bagging._bootstrap_counts(sampling_keys, range(200), 42)))
    poisson_pmf = [1 / (math.e * math.factorial(count)) for count in range(7)]
    assert np.bincount(counts.ravel())[:7] / counts.size == pytest.approx(
        poisson_pmf, abs=1e-3
    )
    assert np.abs(np.corrcoef(counts) - np.eye(200)).max() < 0.025


def test_block_and_histogram_sizes_do_not_grow_with_rows_per_cell():
    roots = pd.DataFrame({"tree": range(3), "depth": 0, **bagging._LEAF})

    def measure_sizes(n):
        sampling_keys = np.random.default_rng(0).integers(-(2**63), 2**63, n)
        batch = pa.record_batch(
            {"ticket": sampling_keys, "label": np.ones(n), "a": np.arange(n) * 4 // n}
        )
        (block,) = bagging._pack_cells(3, 42, [batch])
        return block.nbytes, sum(
            map(len, bagging._compute_level_histograms(roots, 42, [block]))
        )

    assert measure_sizes(100_000) == measure_sizes(1000)


def test_cell_aggregation_is_independent_of_row_order():
    roots = pd.DataFrame({"tree": range(3), "depth": 0, **bagging._LEAF})
    sampling_keys = np.random.default_rng(0).integers(-(2**63), 2**63, 1000)
    idx = np.arange(1000)
    unsorted = pa.record_batch(
        {"ticket": sampling_keys, "label": idx / 4, "a": idx % 3 * 256, "b": idx % 2}
    )

    def aggregate(batch):
        (block,) = bagging._pack_cells(3, 42, [batch])
        return (
            block.nbytes,
            pa.Table.from_batches(
                bagging._compute_level_histograms(roots, 42, [block])
            ).to_pylist(),
        )

    assert aggregate(unsorted) == aggregate(
        unsorted.sort_by([("a", "ascending"), ("b", "ascending")])
    )


@pytest.fixture(scope="module")
def scattered():
    """Build an eight-feature batch with most rows in sparse cells and some in dense cells."""
    rng, n = np.random.default_rng(0), 20_000
    bins = np.minimum(rng.geometric(0.6, size=(8, n)), 4) * np.array(
        [[1], [3], *[[1]] * 6]
    )
    columns = [
        rng.integers(-(2**63), 2**63, n),
        rng.integers(-99, 99, n) / 4,
        *bins[:, np.lexsort(bins)],
    ]
    return pa.record_batch(columns, names=["ticket", "label", *"abcdefgh"])


@pytest.mark.parametrize("node_bins", [0, 50, 1024])
def test_level_histograms_match_row_level_aggregation(
    scattered, monkeypatch, node_bins
):
    monkeypatch.setattr(bagging, "MAX_NODE_BINS", node_bins)
    splits = {
        "left": [1, 3, -1, -1, -1],
        "position": [7, 1, -1, -1, -1],
        "threshold": [2.5, 3.5, 0, 0, 0],
    }
    nodes = pd.DataFrame({"tree": 0, "depth": [0, 1, 1, 2, 2], **splits})
    (histograms,) = bagging._compute_level_histograms(
        nodes, 42, bagging._pack_cells(200, 42, [scattered])
    )
    actual = (
        histograms.to_pandas()
        .query("weight > 0")
        .set_index(["node", "position", "value"])
        .sort_index()
    )

    pdf = scattered.to_pandas()
    (counts,) = bagging._bootstrap_counts(pdf.ticket.to_numpy(), [0], 42)
    pdf = pdf.assign(
        node=3 + (pdf.b > 3.5), weight=counts * 1.0, total=counts * pdf.label
    )[pdf.h < 2.5]
    pdf = pdf.rename(
        columns={name: position for position, name in enumerate("abcdefgh")}
    )
    melted_pdf = pdf.melt(["node", "weight", "total"], range(8), "position")
    assert (
        actual.to_dict()
        == melted_pdf.groupby(["node", "position", "value"]).sum().to_dict()
    )


def test_low_cardinality_features_share_bincount_passes(scattered, monkeypatch):
    root = pd.DataFrame({"tree": [0], "depth": 0, **bagging._LEAF})
    blocks = list(bagging._pack_cells(200, 42, [scattered]))
    calls = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(args) or original_bincount(*args)
    )
    (histograms,) = bagging._compute_level_histograms(root, 42, blocks)
    assert len(histograms["position"].unique()) == 8 and len(calls) == 4


def test_trees_are_independent_of_partitioning(examples, monkeypatch):
    def fit_and_predict(train_df):
        scored_df = fit_forest(
            train_df, BINS, "label", "draw", SMALL_FOREST_SETTINGS
        ).score(examples)
        return scored_df.toPandas().sort_values(BINS).predicted.tolist()

    expected = fit_and_predict(examples)
    monkeypatch.setattr(bagging, "ROWS_PER_TASK", 250)
    assert fit_and_predict(examples.repartition(5)) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("n_rows", [1, 9])
def test_constant_target_gives_constant_predictions(spark, n_rows):
    df = from_records(
        spark, [(i, 1.0, 0.1) for i in range(n_rows)], "id int, `a.b` double, y double"
    )
    model = fit_forest(df, ["id", "a.b"], "y", "id", SMALL_FOREST_SETTINGS)
    assert [row.importance for row in model.importances(spark).collect()] == [0, 0]
    assert [row.predicted for row in model.score(df).collect()] == [0.1] * n_rows


def test_fit_succeeds_when_target_sums_overflow(spark):
    records = [(i, i % 4, [1.7e308, -1.7e308, 1.0, 2.0][i % 4]) for i in range(40)]
    df = from_records(spark, records, "id int, x int, y double")
    assert (
        len(fit_forest(df, ["x"], "y", "id", SMALL_FOREST_SETTINGS).score(df).collect())
        == 40
    )


def test_rejects_max_depth_above_limit(examples):
    with pytest.raises(ValueError, match="depth from 0 to 30"):
        fit_forest(examples, BINS, "label", "draw", ForestSettings(max_depth=31))


def test_small_and_large_grid_paths_produce_same_trees(examples):
    params = {"n_rows": examples.count(), "trees": 12, "max_depth": 4, "seed": 7}
    actual = bagging.grow_trees(examples, BINS, shape=[6, 7, 8], **params)
    pd.testing.assert_frame_equal(
        actual, bagging.grow_trees(examples, BINS, **params), rtol=1e-9
    )


def test_small_grid_histograms_match_row_level_aggregation(scattered, monkeypatch):
    monkeypatch.setattr(bagging, "ROWS_PER_TASK", 3000)
    monkeypatch.setattr(bagging, "ROWS_PER_SLICE", 700)
    table = pa.table(scattered).select(["ticket", "label", "a", "b"])
    shape = [5, 13]
    partitions = [table[:7500].to_batches(1000), table[7500:].to_batches(1000), []]
    partials = [
        partial
        for batches in partitions
        for partial in bagging._aggregate_grid(shape, 3, 42, batches)
    ]
    roots = pd.DataFrame({"tree": range(3), "depth": 0, **bagging._LEAF})

    def get_histograms(blocks):
        return pa.Table.from_batches(
            bagging._compute_level_histograms(roots, 42, blocks)
        ).to_pylist()

    assert get_histograms(bagging._pack_trees(shape, partials)) == get_histograms(
        bagging._pack_cells(200, 42, table.to_batches())
    )


def test_small_grid_histograms_have_no_duplicate_keys_across_tasks(
    examples, monkeypatch
):
    level_histograms = []
    original_best_splits = bagging.best_splits

    def spy_best_splits(histograms_df, *args):
        level_histograms.append(histograms_df.toPandas())
        return original_best_splits(histograms_df, *args)

    monkeypatch.setattr(bagging, "ROWS_PER_TASK", 250)
    monkeypatch.setattr(bagging, "best_splits", spy_best_splits)
    fit_forest(examples, BINS, "label", "draw", SMALL_FOREST_SETTINGS)
    assert [
        pdf.duplicated(["node", "position", "value"]).sum() for pdf in level_histograms
    ] == [0, 0, 0]
