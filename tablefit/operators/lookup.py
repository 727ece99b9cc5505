"""Skew-tolerant left joins to a lookup table of any size with one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from tablefit.functions.columns import column, to_columns
from tablefit.operators.grouping import SHUFFLE_PARTITIONS
from tablefit.sources.workspace import materialize

BROADCAST_BYTES = 64 << 20
ENTRY_BYTES = 32
# The minimum support that Spark's `freqItems` accepts.
MIN_HOT_SHARE = 1e-4


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with unique keys, and its estimated in-memory size."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def build(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        materialized_df = materialize(table, "lookup")
        return cls(
            materialized_df,
            keys,
            materialized_df.agg(estimate_size_bytes(materialized_df)).first()[0],
        )

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def attach(self, df: DataFrame, on: Sequence[Column] = ()) -> DataFrame:
        """Left join the lookup's non-key columns onto `df`, with nulls for unmatched rows.

        `on` gives the join keys for `df`, defaulting to the lookup's key names. The join is null-safe.
        A small lookup is broadcast. A large one uses a sort-merge join, with hot keys salted across
        all partitions and only their lookup rows replicated for each salt value.
        """
        on = list(on) or to_columns(self.keys)
        lookup_keys = [f"_key{i}" for i in range(len(on))]
        lookup_df = self.table.withColumnsRenamed(
            dict(zip(self.keys, lookup_keys, strict=True))
        )
        join_conditions = [
            key.eqNullSafe(col(name)) for key, name in zip(on, lookup_keys, strict=True)
        ]
        if self.size_bytes <= BROADCAST_BYTES:
            return df.join(broadcast(lookup_df), join_conditions, "left").drop(
                *lookup_keys
            )

        n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        # A key is hot if it alone would fill a quarter of an average partition.
        min_support = max(0.25 / n_partitions, MIN_HOT_SHARE)
        hot_key_hashes = (
            df.select(xxhash64(*on).alias("key"))
            .freqItems(["key"], min_support)
            .first()[0]
        )

        def get_salt_count(keys: Sequence[Column | str]) -> Column:
            return when(xxhash64(*keys).isin(hot_key_hashes), n_partitions).otherwise(1)

        salted_df = df.withColumn("_salt", spark_partition_id() % get_salt_count(on))
        replicated_df = lookup_df.withColumn(
            "_copy", explode(sequence(lit(0), get_salt_count(lookup_keys) - 1))
        )
        join_conditions.append(col("_salt") == col("_copy"))
        # Without the hint, Spark might still broadcast the lookup based on its compressed size on disk.
        return salted_df.join(
            replicated_df.hint("merge"), join_conditions, "left"
        ).drop(*lookup_keys, "_salt", "_copy")


def estimate_size_bytes(table: DataFrame) -> Column:
    """Return an aggregate estimating the hash join size in bytes of scalar and numeric array columns."""
    row_bytes = sum(map(_field_bytes, table.schema), lit(ENTRY_BYTES).cast("bigint"))
    return coalesce(F.sum(row_bytes), lit(0))


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return coalesce(octet_length(column(field.name)), lit(0)) + 16
    if isinstance(field.dataType, ArrayType):
        return coalesce(array_size(column(field.name)), lit(0)) * 8 + 24
    return lit(8)
