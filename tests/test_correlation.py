import numpy as np
import pandas as pd
import pytest

from tablefit.operators import pair_moments
from tablefit.operators.correlation import (
    correlation,
    correlation_matrix,
    correlations_by_group,
    heat_map,
    rank_by_correlation,
)
from tablefit.sources.tables import from_records
from tests.support import INF, NAN, assert_same_rows, explain_plan


@pytest.fixture
def small(spark):
    records = [(1, 1.0, 5.0), (2, 2.0, 5.0), (3, None, 5.0), (4, 10.0, 5.0)]
    return from_records(spark, records, "i int, x double, k double")


def reference_correlation(x, y):
    valid = np.isfinite(x) & np.isfinite(y)
    is_defined = x[valid].nunique() > 1 and y[valid].nunique() > 1
    return int(valid.sum()), (
        float(np.corrcoef(x[valid], y[valid])[0, 1]) if is_defined else None
    )


@pytest.mark.parametrize("few_pairs", [0, 1000], ids=["matrix products", "aggregates"])
def test_both_strategies_handle_missing_values_offsets_and_constants(
    spark, settings, monkeypatch, few_pairs
):
    monkeypatch.setattr(pair_moments, "FEW_PAIRS", few_pairs)
    monkeypatch.setattr(pair_moments, "BLOCK_CELLS", 1)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = np.random.default_rng(6)
    base = rng.normal(size=600)
    missing_mask = np.arange(600) % 3 == 0
    pdf = pd.DataFrame(
        {
            "base": base,
            "offset": 1e8 + 100 * base + rng.normal(size=600),
            "gappy": np.where(missing_mask, NAN, base**3),
            "wild_in_gaps": np.where(missing_mask, 1e15, base + rng.normal(size=600)),
            "constant_outside_gaps": np.where(missing_mask, base, 0.1),
            "constant": 0.07,
            "infinite": INF,
        }
    )
    df = from_records(
        spark, pdf.to_numpy().tolist(), ", ".join(f"{name} double" for name in pdf)
    )
    expected = [
        (x, y, *reference_correlation(pdf[x], pdf[y])) for x in pdf for y in pdf
    ]
    assert_same_rows(correlation_matrix(df, df.columns).collect(), expected)
    empty_input_result = correlation_matrix(df.where("base > 99"), df.columns).collect()
    assert_same_rows(empty_input_result, [(x, y, 0, None) for x in pdf for y in pdf])


def test_missing_values_are_skipped_or_zero_filled(small):
    assert correlation(small, "i", "x") == pytest.approx(0.973223, abs=1e-6)
    assert correlation(small, "i", "x", missing="zero") == pytest.approx(
        small.stat.corr("i", "x")
    )
    assert correlation(small, "i", "k") is None


def test_heat_map_preserves_column_order(small):
    columns = ["x", "k", "i"]
    assert heat_map(correlation_matrix(small, columns), columns).collect() == [
        ("x", "1.00", None, "0.97"),
        ("k", None, None, None),
        ("i", "0.97", None, "1.00"),
    ]


def test_ranks_features_by_absolute_correlation_then_name_with_nulls_last(small):
    df = small.selectExpr("*", "-x AS against")
    ranked = (
        rank_by_correlation(df, ["k", "x", "against"], "i").orderBy("place").collect()
    )
    assert [row.feature for row in ranked] == ["against", "x", "k"]


def test_zero_variance_groups_have_null_correlation(spark):
    records = [
        ("a", 1.0, 3.0),
        ("a", 2.0, 1.0),
        ("a", NAN, 9.0),
        ("b", 0.1, 1.0),
        ("b", 0.1, 2.0),
    ]
    df = from_records(
        spark, [*records, ("c", 1.0, 1.0)], "g string, x double, y double"
    )
    actual = correlations_by_group(df, ["x"], "y", ["g"]).collect()
    assert_same_rows(actual, [("a", 2, -1.0), ("b", 2, None), ("c", 1, None)])


def test_correlation_matrix_scans_input_once(spark, data_dir):
    days_df = spark.read.parquet(f"{data_dir}/store_days.parquet")
    for n_columns in (4, 24):
        assert (
            explain_plan(
                correlation_matrix(days_df, days_df.columns[-n_columns:])
            ).count("FileScan")
            == 1
        )
