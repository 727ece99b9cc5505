"""Skew mitigation for windows and joins that would otherwise bottleneck on a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tablefit.llm.scratch import materialize

LANE_ROWS = 200
MAX_HOT_KEYS = 100_000


def find_hot_keys(counts: DataFrame, lane_rows: int = LANE_ROWS) -> DataFrame:
    """Return keys whose ``count`` is too high for one task, with their number of salt buckets (``lanes``).

    The bucket size grows with the table, so there are at most `MAX_HOT_KEYS` hot keys and the result
    is safe to broadcast.
    """
    n_rows = counts.agg(F.sum("count")).first()[0] or 0
    bucket_size = max(lane_rows, n_rows // MAX_HOT_KEYS + 1)
    hot_keys = counts.filter(col("count") > bucket_size).withColumn(
        "lanes", ceil(col("count") / bucket_size)
    )
    return broadcast(hot_keys.drop("count"))


def lane(*id_columns: Column | str) -> Column:
    """Hash a row to one of its key's ``lanes`` salt buckets, or return 0 if the key is not hot."""
    return pmod(xxhash64(*id_columns), coalesce("lanes", lit(1)))


def with_exclusive_prefix_sums(
    df: DataFrame, order: Sequence[Column | str], **sums: Column
) -> DataFrame:
    """Add a column for each named expression in `sums`, summed over all preceding rows in `order`.

    Rows are range-partitioned and summed within each partition. Only the per-partition totals pass
    through a single task, and the resulting offsets are broadcast.
    """

    def sum_preceding(value: Column, window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(v).alias(name) for name, v in sums.items())
    )
    global_window = Window.orderBy("_range")
    local_window = Window.partitionBy("_range").orderBy(*order)
    offsets = struct(
        *(sum_preceding(col(name), global_window).alias(name) for name in sums)
    )
    joined = partitioned.join(
        broadcast(totals.select("_range", offsets.alias("_base"))), "_range"
    )
    prefix_sums = {
        name: col("_base")[name] + sum_preceding(value, local_window)
        for name, value in sums.items()
    }
    return joined.withColumns(prefix_sums).drop("_range", "_base")
