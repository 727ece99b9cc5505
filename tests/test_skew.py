"""Check that operators keep partitions balanced when the input is skewed."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tablefit.operators import lookup
from tablefit.operators.grouping import (
    GROUP_LIMIT_SETTING,
    first_per_group,
    latest_versions,
)
from tablefit.operators.ranges import ValueRanges
from tablefit.sources.tables import from_records
from tests.support import assert_same_rows, explain_plan

N = 8000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END AS key"
    return spark.range(0, N, 1, 8).selectExpr("id", key_expr)


def test_small_lookup_uses_broadcast_join(skewed):
    joined_df = lookup.Lookup.build(skewed.groupBy("key").count(), ["key"]).attach(
        skewed
    )
    assert "BroadcastHashJoin" in explain_plan(
        joined_df
    ) and "hashpartitioning" not in explain_plan(joined_df)


def test_lookup_size_includes_key_length(spark):
    df = spark.range(10).selectExpr("repeat(string(id), 100000) AS key")
    assert lookup.Lookup.build(df, ["key"]).size_bytes > 1_000_000


def test_large_lookup_distributes_hot_keys_and_preserves_rows(
    skewed, settings, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    settings("spark.sql.adaptive.enabled", "false")
    joined_df = lookup.Lookup.build(skewed.groupBy("key").count(), ["key"]).attach(
        skewed
    )
    actual = joined_df.withColumn("task", spark_partition_id()).orderBy("id").toPandas()
    assert "Broadcast" not in explain_plan(joined_df)
    assert actual["count"].tolist() == [N // 2, 1, N // 2, N // 4] * (N // 4)
    assert actual.task.value_counts().max() < N / 3


def test_latest_versions_keeps_entire_row_and_deduplicates_before_shuffle(spark):
    versions = [(1, 2, None), (1, 1, "old"), (1, 2, None), (2, 1, "only")]
    df = from_records(spark, versions, "key int, v int, note string")
    latest_df = latest_versions(df, ["key"], "v")
    assert "partial_max_by" in explain_plan(latest_df)
    assert_same_rows(latest_df.collect(), [(1, 2, None), (2, 1, "only")])


@pytest.mark.parametrize(
    ("threshold", "early_trim"), [("1000", "Partial"), ("1", "_task")]
)
def test_first_per_group_deduplicates_and_limits_before_shuffle(
    skewed, settings, threshold, early_trim
):
    settings(GROUP_LIMIT_SETTING, threshold)
    duplicated_df = skewed.selectExpr("explode(array(id, id)) AS id", "key")
    top_df = first_per_group(duplicated_df, ["key"], desc("id"), "id", 2)
    *_, second_stage, first_stage = explain_plan(top_df).split("Exchange")
    assert "partial_first" in first_stage and early_trim in second_stage
    assert_same_rows(top_df.where("key = 0").collect(), [(N - 2, 0, 1), (N - 4, 0, 2)])


def test_value_ranges_are_ordered_and_balanced_for_long_tailed_data(spark):
    df = spark.range(N).selectExpr("exp(id / 100) AS value")
    actual = ValueRanges.balanced(df, N, 500).assign(df).orderBy("value").toPandas()
    assert actual.range_no.is_monotonic_increasing
    assert actual.range_no.value_counts().max() < 1000
