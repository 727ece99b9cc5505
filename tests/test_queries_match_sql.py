"""Check that each query with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from tablefit.plans import (
    end_to_end,
    end_to_end_sql,
    features,
    features_sql,
    files,
    files_sql,
    linear_models,
    linear_models_sql,
    model_runs,
    model_runs_sql,
    profiles,
    profiles_sql,
    streams,
    streams_sql,
    trees,
    trees_sql,
)
from tests.support import assert_same_rows, run_sql

MODULES = {
    end_to_end: end_to_end_sql,
    features: features_sql,
    files: files_sql,
    linear_models: linear_models_sql,
    model_runs: model_runs_sql,
    profiles: profiles_sql,
    streams: streams_sql,
    trees: trees_sql,
}
CASES = [
    pytest.param(getattr(query_module, name.lower()), statement, id=name.lower())
    for query_module, sql_module in MODULES.items()
    for name, statement in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    expected_columns, expected_rows = run_sql(statement, data_dir)
    actual_df = query(spark, data_dir)
    assert actual_df.columns == expected_columns
    assert expected_rows
    assert_same_rows(actual_df.collect(), expected_rows)
