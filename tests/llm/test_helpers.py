import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_set, desc

from tablefit.llm import spreading, words
from tablefit.llm.arrays import lengths_to_offsets, pack_varints, unpack_varints
from tablefit.llm.components import find_connected_components
from tablefit.llm.scratch import WRITE_SETTINGS, materialize
from tablefit.sources.tables import from_records
from tablefit.sources.workspace import shared_folder
from tests.llm.samples import split_words

hypothesis_settings = settings(database=None, deadline=None)


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1))
def test_varint_round_trip(sequences):
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    packed = pack_varints(
        values, lengths_to_offsets([len(sequence) for sequence in sequences])
    )
    assert [
        unpack_varints(packed.slice(i, 1)).tolist() for i in range(len(sequences))
    ] == sequences


@hypothesis_settings
@given(st.lists(st.text(" \t\n\v\f\r\x1c\x85\xa0aé😀"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    actual, lengths = words.split_words(pa.array(texts))
    assert actual.to_pylist() == [word for text in texts for word in split_words(text)]
    assert lengths.tolist() == [len(split_words(text)) for text in texts]


def test_texts_are_not_split_across_blocks(monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 1_000)
    texts = ["x" * size for size in (0, 300, 5_000, 10, 700, 700, 0)]
    blocks = list(words.iter_text_blocks([pa.record_batch({"text": texts})]))
    assert (
        len(blocks) > 2
        and [text for block in blocks for text in block["text"].to_pylist()] == texts
    )


def test_prefix_sums_span_range_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual_df = spreading.with_exclusive_prefix_sums(
        spark.range(500), [desc("id")], above=col("id")
    )
    assert dict(actual_df.collect()) == {i: sum(range(i + 1, 500)) for i in range(500)}


def test_hot_key_count_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(spreading, "MAX_HOT_KEYS", 10)
    counts_df = from_records(
        spark, enumerate([500, *[10] * 50]), "key long, count long"
    )
    assert spreading.find_hot_keys(counts_df, lane_rows=1).collect() == [(0, 5)]


def test_materialize_writes_to_checkpoint_dir_and_preserves_session_conf(spark):
    original_conf = list(map(spark.conf.get, WRITE_SETTINGS))
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(shared_folder(spark).removeprefix("file:") in path for path in files)
    assert list(map(spark.conf.get, WRITE_SETTINGS)) == original_conf


@pytest.mark.parametrize("shuffled", [False, True])
def test_finds_connected_components_of_path_star_and_pair(spark, shuffled):
    node_ids = (
        random.Random(1).sample(range(400), 400) if shuffled else list(range(400))
    )
    edges = [(i, i + 1) for i in range(59)] + [(399, i) for i in range(100, 399)]
    edges += [(70, 71), (71, 70), (80, 80)]
    edges_df = from_records(
        spark, [(node_ids[a], node_ids[b]) for a, b in edges], "a long, b long"
    )
    actual = (
        find_connected_components(edges_df)
        .groupBy("root")
        .agg(collect_set("node"))
        .collect()
    )
    expected = [node_ids[:60], node_ids[70:72], node_ids[100:]]
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(map(sorted, expected))
    assert all(root in nodes for root, nodes in actual)
