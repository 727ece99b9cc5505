import pytest

from tablefit.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["archived_pages", "repeated_passages", "exact_duplicate_groups"]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    columns, expected = run_sql(getattr(queries_sql, name.upper()), data_dir)
    result_df = getattr(queries, name)(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)
