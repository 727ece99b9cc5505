import hashlib
import math

import pytest
from pyspark.sql.functions import col, count, count_if, lit, udf, year

from tablefit.operators import split
from tablefit.plans import features
from tests.support import assert_same_rows, md5_of, explain_plan, run_sql, trains


def held_out(df):
    return {row.id for row in split.holdout_rows(df).collect()}


def assert_test_fraction_near_20_percent(df, *group_cols):
    counts_df = df.groupBy(*group_cols).agg(count("*"), count_if(df.side == "test"))
    for *_, n, n_test in counts_df.collect():
        assert abs(n_test - 0.2 * n) <= 2 + 2 * math.sqrt(n)


def test_weighted_split_depends_only_on_key(spark):
    expected = {key for key in range(-300, 300) if not trains(key)}
    assert (
        held_out(split.weighted_split(spark.range(-300, 300).repartition(7), "id"))
        == expected
    )


@pytest.mark.parametrize("n", [0, 1, 5, 6, 15, 999])
def test_exact_split_holds_out_lowest_20_percent_by_hash(spark, n):
    expected = sorted(range(n), key=md5_of)[: -(-n // 5)]
    assert held_out(split.exact_split(spark.range(n), "id")) == set(expected)


def test_exact_split_handles_large_tables_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(split, "SORTABLE_ROWS", 1)
    df = split.exact_split(spark.range(50_000), "id", test_share=0.07)
    assert held_out(df) == set(sorted(range(50_000), key=md5_of)[:3500])
    assert "Exchange" not in explain_plan(df)


def test_exact_split_hashes_each_key_once_to_find_cutoff(spark, monkeypatch):
    hash_count = spark.sparkContext.accumulator(0)

    @udf
    def counting_digest(key):
        hash_count.add(1)
        return hashlib.md5(f"42|{key}".encode()).hexdigest()

    monkeypatch.setattr(split, "digest", lambda key, _: counting_digest(key))
    df = split.exact_split(spark.range(5000), "id")
    assert hash_count.value == 5000
    assert held_out(df) == set(sorted(range(5000), key=md5_of)[:1000])


@pytest.mark.parametrize(
    ("side", "first", "last"), [("test", 0, 200), ("train", 1000, 1800)]
)
def test_nested_exact_split_handles_non_uniform_hashes(spark, side, first, last):
    df = (
        split.exact_split(spark.range(5000), "id")
        .filter(col("side") == side)
        .select("id")
    )
    assert held_out(split.exact_split(df, "id")) == set(
        sorted(range(5000), key=md5_of)[first:last]
    )


def test_exact_split_handles_duplicates_keyed_by_row_number(spark):
    duplicates_df = split.with_row_numbers(
        spark.range(101).select(lit(1).alias("same")), "id"
    )
    assert len(held_out(split.exact_split(duplicates_df, "id"))) == 21


def test_random_split_ignores_partitioning_and_assigns_duplicates_independently(
    spark, settings, tmp_path
):
    df = spark.range(40_000).selectExpr("id", "1 AS same")
    df.write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/t")
    baseline_ids = held_out(split.random_split(spark.read.parquet(f"{tmp_path}/t")))
    settings("spark.sql.files.maxPartitionBytes", "8192")
    assert (
        held_out(split.random_split(spark.read.parquet(f"{tmp_path}/t")))
        == baseline_ids
    )
    assert_test_fraction_near_20_percent(
        split.random_split(spark.read.parquet(f"{tmp_path}/t").select("same"))
    )
    assert_test_fraction_near_20_percent(
        split.random_split(spark.range(5000).selectExpr("1 AS same"))
    )


def test_keyless_split_preserves_rows_and_test_fraction_per_group(spark, data_dir):
    df = features.keyless_split(spark, data_dir)
    _, expected = run_sql(
        "SELECT row_id, order_date, region, profit FROM order_lines", data_dir
    )
    assert_same_rows(df.drop("side").collect(), expected, rel=0, absolute=0)
    for group_cols in ([], ["region"], [year("order_date")], [col("profit") < 0]):
        assert_test_fraction_near_20_percent(df, *group_cols)


@pytest.mark.parametrize("share", [0, 1, -0.2])
def test_weighted_split_rejects_out_of_range_fraction(spark, share):
    with pytest.raises(ValueError):
        split.weighted_split(spark.range(1), "id", share)
