"""Physical plan tests: column pruning, predicate pushdown, and scan and shuffle counts."""

import re

import pytest
from pyspark.sql import DataFrameReader

from tablefit.plans.catalogue import all_queries
from tests.support import explain_plan

# Expected (columns scanned, shuffles) for queries that build a single lazy plan.
BUDGETS = {
    "table_preview": (5, 0),
    "weighted_split": (1, 0),
    "feature_vectors": (5, 0),
    "amount_formatting": (2, 0),
    "upload_row_counts": (2, 0),
    "upload_schema_inference": (2, 1),
    "scenario_parsing": (4, 1),
    "region_segment_summary": (6, 2),
    "ideal_line_ends": (3, 1),
    "run_metrics": (4, 2),
    "largest_errors": (4, 2),
    "shipping_days_by_year": (5, 2),
    "product_profit_correlations": (7, 2),
    "linear_fit_per_product": (7, 2),
}


@pytest.mark.parametrize("name", BUDGETS)
def test_query_matches_column_and_shuffle_budget(spark, data_dir, name):
    plan = explain_plan(all_queries()[name](spark, data_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (len(scanned_columns.split(",")), plan.count("Exchange")) == BUDGETS[name]
    assert "Python" not in plan


# Expected number of full table scans for queries that fit a model.
PASSES = {
    "summary_table_approx": 1,
    "linear_metrics": 1,
    "linear_mllib_metrics": 2,
    "regression_tree_rules": 2,
    "forest_test_predictions": 3,
    "model_comparison": 3,
}


@pytest.mark.parametrize("name", PASSES)
def test_query_has_expected_table_scan_count(spark, data_dir, monkeypatch, name):
    n_rows = spark.read.parquet(f"{data_dir}/cleaned_lines.parquet").count()
    rows_read = spark.sparkContext.accumulator(0)
    read_parquet = DataFrameReader.parquet

    def count_rows(batches):
        for batch in batches:
            yield batch
            rows_read.add(len(batch))

    def read_with_row_count(reader, path):
        df = read_parquet(reader, path)
        return df.mapInArrow(count_rows, df.schema) if path.startswith(data_dir) else df

    monkeypatch.setattr(DataFrameReader, "parquet", read_with_row_count)
    all_queries()[name](spark, data_dir).collect()
    assert rows_read.value // n_rows == PASSES[name]


def test_missing_value_filter_is_pushed_down_to_scan(spark, data_dir, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    assert "LessThan(sales,Infinity)" in explain_plan(
        all_queries()["feature_vectors"](spark, data_dir)
    )


def test_upload_is_split_into_lines_only_once(spark, data_dir):
    plan = explain_plan(all_queries()["upload_cells"](spark, data_dir))
    assert plan.count("regexp_replace(csv_text") == 1
