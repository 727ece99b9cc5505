"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

A text's key is a hash of its bytes with whitespace removed. The directory maps the leading bits of a
key to a bucket, and doubles until no bucket is over capacity and needs to split. Each bucket is a key
range processed by one task. The task sorts its texts by key, compares the bytes of those with equal
keys, and chains the ones that differ, so a hash collision never merges two distinct texts.

Hot keys are salted across several lanes that are partitioned separately, and only the first entry of
each lane's chains is compared again to merge the results. Everything uses the DataFrame API.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    first,
    length,
    lit,
    min_by,
    replace,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tablefit.llm.corpus import WHITESPACE, filter_documents_by_id, texts
from tablefit.llm.scratch import materialize, materialize_with_cleanup, write_table
from tablefit.llm.spreading import LANE_ROWS, find_hot_keys, lane
from tablefit.operators.lookup import Lookup
from tablefit.sources.workspace import scratch_path

BUCKET_KEYS = 512
# Cap the directory at about a million slots so it can be broadcast. Buckets then grow past capacity.
MAX_DEPTH = 20

_ENTRIES = (
    "bucket long, key long, lane long, chain int, doc_id long, n_chars int, text_sha256 string,"
    " keep_id long, group_size long, kept boolean, bytes binary, hot string"
)


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored under `path` as a ``directory`` table and an ``entries`` table."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        bucket_keys: int = BUCKET_KEYS,
        lane_rows: int = LANE_ROWS,
    ) -> "HashIndex":
        """Write an index of all rows to a new folder, with at most `bucket_keys` keys per bucket."""
        index = cls(docs.sparkSession, path)
        hashed = _with_content_hash(docs)
        key_counts = materialize(hashed.groupBy("key").count(), "text-keys")
        write_table(_build_hash_directory(key_counts, bucket_keys), f"{path}/directory")
        bucketed = index._with_bucket(hashed).join(
            find_hot_keys(key_counts, lane_rows), "key", "left"
        )
        partitioned = bucketed.withColumn("lane", lane("doc_id")).repartition(
            "bucket", "lane"
        )
        write_table(_resolve_hash_collisions(partitioned), f"{path}/entries", "hot")
        return index

    def directory(self) -> DataFrame:
        """Return one row per ``slot``, with its ``bucket``, local ``depth`` and ``global_depth``."""
        return self.spark.read.parquet(f"{self.path}/directory")

    def entries(self) -> DataFrame:
        """Return one entry per indexed row. Each duplicate group's ``kept`` entry stores its ``bytes``."""
        entries = self.spark.read.schema(_ENTRIES).parquet(f"{self.path}/entries")
        group_window = Window.partitionBy("key", "bytes")
        keep_id = min_by("doc_id", struct(-col("n_chars"), "doc_id")).over(group_window)
        hot_entries = entries.filter("hot = 'true'")
        join_keys = ["key", "lane", "chain"]
        group_size = F.sum("group_size").over(group_window)
        merged = hot_entries.filter("kept").select(
            *join_keys, keep_id.alias("keep_id"), group_size.alias("group_size")
        )
        hot_entries = Lookup.build(merged, join_keys).attach(
            hot_entries.drop("keep_id", "group_size")
        )
        hot_entries = hot_entries.withColumn(
            "kept", col("kept") & (col("doc_id") == col("keep_id"))
        )
        return entries.filter("hot = 'false'").unionByName(hot_entries).drop("hot")

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up new documents, returning ``doc_id`` and the matching ``keep_id`` (null if unmatched)."""
        join_keys = ["bucket", "key", "bytes"]
        indexed = self.entries().filter("kept").select(*join_keys, "keep_id")
        probes = self._with_bucket(_with_content_hash(docs))
        hot_keys = find_hot_keys(
            materialize(probes.groupBy("key").count(), "text-keys")
        )
        probes = probes.join(hot_keys, "key", "left").withColumn("lane", lane("doc_id"))
        all_salts = explode(sequence(lit(0), coalesce("lanes", lit(1)) - 1))
        indexed = indexed.join(hot_keys, "key", "left").withColumn("lane", all_salts)
        return probes.join(indexed, [*join_keys, "lane"], "left").select(
            "doc_id", "keep_id"
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        directory = self.directory()
        with_slot = df.withColumn(
            "slot", _key_prefix(directory.first()["global_depth"])
        )
        return with_slot.join(
            broadcast(directory.select("slot", "bucket")), "slot", "left"
        )


def exact_duplicates(docs: DataFrame, **index_options: int) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared and hashed with whitespace removed, so null, empty and blank texts form one
    duplicate group. Each group keeps its longest original text, with ties broken by the smallest id.
    Repeated rows count towards the group size, but only one row is kept.
    """

    def find_duplicate_groups() -> DataFrame:
        index = HashIndex.build(
            docs, scratch_path(docs.sparkSession, "hash-index"), **index_options
        )
        return index.entries().select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    return materialize_with_cleanup(
        docs.sparkSession, find_duplicate_groups, "exact-duplicates"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate with `exact_duplicates`. Different texts sharing an id are kept or dropped together."""
    return filter_documents_by_id(docs, exact_duplicates(docs).filter("kept"))


def hash_key(content: Column) -> Column:
    return xxhash64(content)


def _with_content_hash(docs: DataFrame) -> DataFrame:
    normalized = reduce(
        lambda text, char: replace(text, lit(char)), WHITESPACE, col("text")
    )
    content = normalized.cast("binary").alias("bytes")
    n_chars = length("text").alias("n_chars")
    return (
        texts(docs)
        .select("doc_id", n_chars, content)
        .withColumn("key", hash_key(col("bytes")))
    )


def _key_prefix(depth: int) -> Column:
    """Return the leading `depth` bits of ``key``."""
    return shiftrightunsigned(shiftrightunsigned("key", 1), 63 - depth)


def _build_hash_directory(keys: DataFrame, capacity: int) -> DataFrame:
    """Split overfull buckets in two, doubling the directory each time, until all keys fit.

    Starts at the minimum depth required for the number of keys. A bucket is identified by its first
    slot.
    """
    depth = min(math.ceil(math.log2(max(keys.count() / capacity, 1))), MAX_DEPTH)
    pending = keys.sparkSession.range(1 << depth).toDF("prefix")
    finalized = []
    while True:
        bucket_sizes = keys.groupBy(_key_prefix(depth).alias("prefix")).count()
        bucket_sizes = materialize(
            pending.join(bucket_sizes, "prefix", "left").fillna(0), "bucket-loads"
        )
        needs_split = (col("count") > capacity) & lit(depth < MAX_DEPTH)
        finalized.append(
            bucket_sizes.filter(~needs_split).select(
                "prefix", lit(depth).alias("depth")
            )
        )
        child_prefixes = array(col("prefix") * 2, col("prefix") * 2 + 1)
        pending = bucket_sizes.filter(needs_split).select(
            explode(child_prefixes).alias("prefix")
        )
        if pending.isEmpty():
            break
        depth += 1
    n_slots = F.pow(2, depth - col("depth")).cast("bigint")
    first_slot = col("prefix") * n_slots
    slots = explode(sequence(first_slot, first_slot + n_slots - 1)).alias("slot")
    buckets = reduce(DataFrame.unionByName, finalized)
    return buckets.select(
        slots, first_slot.alias("bucket"), "depth", lit(depth).alias("global_depth")
    )


def _resolve_hash_collisions(partitioned: DataFrame) -> DataFrame:
    """Within each bucket and lane, number each key's distinct texts and select one row to keep per text."""
    key_window = Window.partitionBy("bucket", "lane", "key")
    chained = partitioned.withColumn(
        "chain", dense_rank().over(key_window.orderBy("bytes"))
    )
    group_keys = ["bucket", "lane", "key", "chain"]
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("n_chars"), "doc_id")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = chained.select(
        *group_keys,
        "doc_id",
        "n_chars",
        "bytes",
        sha2("bytes", 256).alias("text_sha256"),
        first("doc_id").over(group_window).alias("keep_id"),
        count("*").over(group_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("kept"),
        col("lanes").isNotNull().alias("hot"),
    )
    return ranked.withColumn("bytes", when(col("kept"), col("bytes")))
