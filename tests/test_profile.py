import math
from fractions import Fraction

import numpy as np
import pytest

from tablefit.operators import lookup
from tablefit.operators.profile import (
    column_statistics,
    profile_completeness,
    schema_table,
)
from tablefit.operators.quantiles import exact_quantiles
from tablefit.operators.summary import BRACKET_ENDS, SUMMARY_ROWS, summary
from tablefit.plans import model_runs, profiles, streams
from tablefit.sources.tables import from_records
from tests.support import (
    INF,
    NAN,
    assert_quartiles_within_one_percent,
    assert_same_rows,
    load_frame,
    explain_plan,
)

SCHEMA = "i int, `x.y z` double, constant double, blank double, single double"
ROWS = [
    (1, 1.0, 0.07, None, None),
    (2, NAN, 0.07, NAN, 5.0),
    (3, -INF, 0.07, None, None),
    (4, 10.0, None, INF, None),
]


def reference_quantile(share, values):
    position = math.ceil(Fraction(str(share)) * len(values))
    return sorted(values)[max(position, 1) - 1]


def assert_summary_matches(row, values):
    values = np.asarray(values, float)
    n, *figures = (row[name] for name in SUMMARY_ROWS.values())
    assert n == len(values)
    if not n:
        assert figures == [None] * 7
        return
    stddev = values.std(ddof=1) if n > 1 else None
    assert_same_rows(
        [figures[:4]], [(values.mean(), stddev, values.min(), values.max())]
    )
    assert_quartiles_within_one_percent(figures[4:], values)


@pytest.mark.parametrize("rank_error", [0, 0.01])
def test_summary_skips_gaps_by_column_and_never_interpolates(spark, rank_error):
    rows = from_records(spark, ROWS, SCHEMA)
    found = summary(rows, rows.columns, rank_error).collect()
    expected = [
        ("count", 4.0, 2.0, 3.0, 0.0, 1.0),
        ("mean", 2.5, 5.5, 0.07, None, 5.0),
        ("stddev", math.sqrt(5 / 3), math.sqrt(40.5), 0.0, None, None),
        ("min", 1.0, 1.0, 0.07, None, 5.0),
        ("max", 4.0, 10.0, 0.07, None, 5.0),
        ("Q1", 1.0, 1.0, 0.07, None, 5.0),
        ("Q2", 2.0, 1.0, 0.07, None, 5.0),
        ("Q3", 3.0, 10.0, 0.07, None, 5.0),
    ]
    assert [row.summary for row in found] == [row[0] for row in expected]
    assert_same_rows(found, expected, rel=1e-14, absolute=0)


@pytest.mark.parametrize(
    "override",
    [{}, {"ROWS_PER_RANGE": 1}, {"BRACKET_ENDS": dict.fromkeys(BRACKET_ENDS, 0.4)}],
    ids=["small brackets", "large brackets", "brackets that miss"],
)
def test_the_exact_summary_equals_a_sort(spark, monkeypatch, override):
    for name, value in override.items():
        monkeypatch.setattr(f"tablefit.operators.summary.{name}", value)
    rows = spark.range(40_001).selectExpr(
        "tan(id) AS tailed", "greatest(sin(id), 0) AS tied"
    )
    expected = np.sort(rows.toPandas(), axis=0)[[10_000, 20_000, 30_000]]
    quartiles = summary(rows, rows.columns, rank_error=0).drop("summary").collect()[5:]
    assert np.array_equal(quartiles, expected)


def test_the_approximate_summary_scans_four_columns_once(spark, data_dir):
    table = profiles.summary_table_approx(spark, data_dir)
    assert explain_plan(table).count("FileScan") == 1
    assert (
        "struct<sales:double,quantity:int,discount:double,profit:double>"
        in explain_plan(table)
    )
    lines = load_frame(data_dir, "cleaned_lines")
    for measure, figures in table.toPandas().set_index("summary").items():
        assert_summary_matches(figures.rename(SUMMARY_ROWS), lines[measure].dropna())


@pytest.mark.parametrize("width", [2, 9])
def test_an_empty_table_still_lists_its_measures(spark, width):
    rows = from_records(spark, [], ", ".join(f"c{i} double" for i in range(width)))
    found = column_statistics(rows, rows.columns, rank_error=0.01).collect()
    assert_same_rows(found, [(name, 0, 0, *[None] * 7) for name in rows.columns])


def test_completeness_tells_nulls_from_other_gaps(spark):
    rows = from_records(
        spark, [("", NAN), ("NA", None), (None, 1.0)], "text string, `a.b` double"
    )
    assert schema_table(rows).collect() == [(1, "text", "string"), (2, "a.b", "double")]
    assert [row[3:] for row in profile_completeness(rows).collect()] == [
        (3, 1, 0, 2),
        (3, 1, 1, 1),
    ]
    assert [row[3:] for row in profile_completeness(rows.limit(0)).collect()] == [
        (0, 0, 0, 0)
    ] * 2


@pytest.mark.parametrize(
    ("rows_per_task", "broadcast"), [(10**6, 2**20), (100, 2**20), (100, 0)]
)
def test_exact_quantiles_equal_a_sort_on_every_route(
    spark, monkeypatch, rows_per_task, broadcast
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast)
    random = np.random.default_rng(5)
    groups = {
        "hot": random.standard_cauchy(3000).tolist(),
        None: random.choice([-0.0, 0.0, 0.0, 1.0, 2.5], 900).tolist(),
        "constant": [7.0] * 500,
        **{f"small {n}": random.normal(size=n).tolist() for n in range(1, 40)},
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None, NAN]
    ]
    rows = from_records(spark, [*records, ("no values", INF)], "key string, v double")
    shares = {"lowest": 0, "tenth": 0.1, "median": 0.5, "seventh": 0.7, "highest": 1}
    expected = [
        (key, len(values))
        + tuple(reference_quantile(share, values) for share in shares.values())
        for key, values in groups.items()
    ]
    found = exact_quantiles(rows, "v", ["key"], shares, rows_per_task).collect()
    assert_same_rows(found, expected, rel=0, absolute=0)


def test_wide_quartiles_meet_their_rank_bound(spark, data_dir):
    days = load_frame(data_dir, "store_days")
    found = profiles.wide_quartiles_approx(spark, data_dir).collect()
    assert len(found) == 24
    for measure, n, *quartiles in found:
        assert n == days[measure].count()
        if n:
            assert_quartiles_within_one_percent(quartiles, days[measure].dropna())
        else:
            assert quartiles == [None] * 3


def test_every_region_and_segment_is_summarised(spark, data_dir):
    export = load_frame(data_dir, "order_lines")
    groups = export.groupby([export.region.map(repr), export.segment.map(repr)])
    found = profiles.region_segment_summary(spark, data_dir).collect()
    assert len(found) == 4 * len(groups)
    for row in found:
        members = groups.get_group((repr(row.region), repr(row.segment)))
        assert_summary_matches(row, members[row.measure].dropna())


def test_residuals_are_summarised_per_run(spark, data_dir):
    pairs = load_frame(data_dir, "holdout_pairs").drop_duplicates("pair_id")
    residuals = (pairs.actual - pairs.predicted).dropna().groupby(pairs.run_id)
    found = model_runs.residual_summary(spark, data_dir).collect()
    assert len(found) == len(residuals)
    for row in found:
        assert_summary_matches(row, residuals.get_group(row.run_id))


def test_the_streamed_summary_covers_every_row(spark, data_dir):
    lines = load_frame(data_dir, "cleaned_lines")
    found = streams.stream_summary(spark, data_dir).collect()
    assert [row.measure for row in found] == ["sales", "quantity", "discount", "profit"]
    for row in found:
        assert_summary_matches(row, lines[row.measure].dropna())


@pytest.mark.parametrize("n_columns", [2, 8])
def test_statistics_merged_in_two_steps_equal_those_of_all_values(
    spark, monkeypatch, n_columns
):
    monkeypatch.setattr("tablefit.operators.profile.TASKS_PER_MERGE", 2)
    shifts = (f"if(id < 3000, NULL, 1e9 + id * {k}) AS x{k}" for k in range(n_columns))
    rows = spark.range(0, 10_000, numPartitions=9).selectExpr(*shifts)
    for k, row in enumerate(
        sorted(column_statistics(rows, rows.columns, rank_error=0.01).collect())
    ):
        values = 1e9 + np.arange(3_000, 10_000) * k
        figures = map(
            float, (values.mean(), values.std(ddof=1), values.min(), values.max())
        )
        assert_same_rows([row[:7]], [(f"x{k}", 7_000, 3_000, *figures)])
        assert_quartiles_within_one_percent(row[7:], values)
