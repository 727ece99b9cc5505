import pytest

from tablefit.operators.evaluation import (
    ideal_line,
    unpivot_metrics,
    regression_metrics,
    sample_pairs,
    scatter_grid,
    get_largest_residuals,
)
from tablefit.sources.tables import from_records
from tests.support import INF, NAN, assert_same_rows, md5_of

RUNS = {
    "worse than the mean": [(1.0, 3.0), (3.0, 1.0), (100.0, None)],
    "constant": [(0.1, 0.1), (0.1, 0.1), (7.0, NAN)],
    "unusable": [(INF, 1.0)],
}


@pytest.fixture
def pairs(spark):
    rows = [(run, *pair) for run, run_pairs in RUNS.items() for pair in run_pairs]
    records = [(row_id, *row) for row_id, row in enumerate(rows)]
    return from_records(
        spark, records, "id int, run string, actual double, predicted double"
    )


def test_metrics_use_complete_pairs_only(pairs):
    assert_same_rows(
        regression_metrics(pairs, ["run"]).collect(),
        [
            ("worse than the mean", 2, 1, 4.0, 2.0, -3.0),
            ("constant", 2, 1, 0.0, 0.0, None),
            ("unusable", 0, 1, None, None, None),
        ],
    )


def test_unpivoted_metrics_are_formatted_to_three_decimals(pairs):
    metrics = unpivot_metrics(regression_metrics(pairs.filter("id < 3"))).collect()
    assert metrics == [
        ("MSE", 4.0, "4.000"),
        ("RMSE", 2.0, "2.000"),
        ("R2", -3.0, "-3.000"),
    ]


def test_scatter_grid_clamps_to_last_cell_and_handles_single_point(pairs):
    grid_df = scatter_grid(pairs, ideal_line(pairs, ["run"]), ["run"]).drop("run")
    expected = [(0, 49, 1, 1.0, 3.0), (49, 0, 1, 1.0, 3.0), (0, 0, 2, 0.1, 0.1)]
    assert_same_rows(grid_df.collect(), expected)


def test_grouping_columns_are_optional(pairs):
    assert ideal_line(pairs).collect() == [(0.1, 3.0, 0.1, 3.0)]
    grid_df = scatter_grid(pairs, ideal_line(pairs), cells=2).drop("lo", "hi")
    assert_same_rows(grid_df.collect(), [(0, 0, 2), (0, 1, 1), (1, 0, 1)])
    residuals_df = get_largest_residuals(pairs, "id", limit=2).select(
        "place", "id", "residual"
    )
    assert_same_rows(residuals_df.collect(), [(1, 0, -2.0), (2, 1, 2.0)])
    sampled_ids = {row.id for row in sample_pairs(pairs, "id", size=3).collect()}
    assert sampled_ids == set(sorted([0, 1, 3, 4], key=md5_of)[:3])
