"""Per-key operations that remain parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, max_by, row_number, spark_partition_id, struct

from tablefit.functions.columns import column, to_columns

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where Spark cannot choose one adaptively.

    An explicit session setting takes precedence. Otherwise, a fixed-size cluster gets one per core.
    """
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    if uses_dynamic_allocation or spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(spark.conf.get(SHUFFLE_PARTITIONS))
    return spark.sparkContext.defaultParallelism


def latest_versions(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the full row with the highest `version_col` for each key. Prune unused columns first.

    Uses an aggregate instead of a window so that rows are partially deduplicated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_record = max_by(struct(*to_columns(value_cols)), column(version_col))
    latest_df = df.groupBy(*to_columns(keys)).agg(latest_record.alias("_newest"))
    return latest_df.select(*to_columns(keys), "_newest.*").select(
        *to_columns(df.columns)
    )


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Column, key: str, limit: int
) -> DataFrame:
    """Deduplicate on `key` and return the top `limit` rows per group, with their rank in ``place``.

    Rows are partially deduplicated before the first shuffle, and each partition applies the group
    limit before the second. Spark pushes down small limits itself; larger ones are applied explicitly.
    """

    def apply_group_limit(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(order_by, column(key))
        )
        return input_df.withColumn("place", rank).filter(col("place") <= limit)

    df = df.dropDuplicates([key])
    group_cols = to_columns(group_by)
    if limit >= int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        df = apply_group_limit(
            df.withColumn("_task", spark_partition_id()), *group_cols, "_task"
        )
    return apply_group_limit(df.drop("_task"), *group_cols)


def fill_missing_groups(
    expected_df: DataFrame,
    observed_df: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per expected group. Unmatched groups get 0 in `count_cols` and null elsewhere."""
    joined_df = expected_df.join(observed_df, list(keys), "left")
    return joined_df.fillna(0, list(count_cols)) if count_cols else joined_df
