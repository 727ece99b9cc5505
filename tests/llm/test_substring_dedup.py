import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tablefit.llm import substring_dedup, tiers
from tablefit.llm.arrays import unpack_binary
from tablefit.llm.queries import repeated_passages
from tablefit.llm.substring_dedup import remove_repeats
from tablefit.llm.words import windows
from tests.llm.samples import (
    documents,
    make_edge_case_corpus,
    random_text,
    read_stored_rows,
    split_words,
)


def reference_substring_dedup(rows, width):
    first_doc_by_window = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + width))
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text


def test_repeated_passages_match_reference(spark, corpus_dir):
    reference_rows = reference_substring_dedup(read_stored_rows(corpus_dir), 13)
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in reference_rows
    ]
    assert sorted(repeated_passages(spark, corpus_dir).collect()) == expected
    assert sum(row[2] > 0 for row in expected) > 50


@pytest.mark.parametrize("width", [1, 7, 13])
def test_overlapping_repeats_across_many_shards(spark, width):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(["a", "aa"], k=rng.randint(0, 60))) for _ in range(150)
    ]
    rows = [(rng.randrange(120), text) for text in texts]
    actual = remove_repeats(documents(spark, rows), width, shard_bytes=500).collect()
    assert sorted(actual) == sorted(reference_substring_dedup(rows, width))


@pytest.mark.parametrize("fan_in", [3, 12])
def test_finds_first_occurrences_across_regions(spark, monkeypatch, fan_in):
    monkeypatch.setattr(tiers, "FAN_IN", fan_in)
    rows = make_edge_case_corpus()
    actual = remove_repeats(
        documents(spark, rows).repartition(20), shard_bytes=10_000
    ).collect()
    assert sorted(actual) == sorted(reference_substring_dedup(rows, 13))


def test_fingerprint_collisions_do_not_remove_extra_words(spark, monkeypatch):
    def hash_windows_with_collisions(words, width):
        fingerprints, counts = windows(words, width)
        return fingerprints & np.uint64(0xFF << 56), counts

    monkeypatch.setattr(substring_dedup, "windows", hash_windows_with_collisions)
    rows = make_edge_case_corpus()
    actual = sorted(remove_repeats(documents(spark, rows)).collect())
    assert all(
        row.n_removed <= expected[2]
        for row, expected in zip(actual, reference_substring_dedup(rows, 13))
    )


def test_emits_repeated_window_once_per_document():
    input_batch = pa.record_batch({"doc_id": [1], "text": ["tick tock " * 50_000]})
    (output_batch,) = substring_dedup._emit_window_occurrences(
        13, tiers.Tier(1, 1), [input_batch]
    )
    assert len(unpack_binary(output_batch["fingerprints"], np.uint64)) == 2


def test_removes_repeated_phrases_regardless_of_context(spark, monkeypatch):
    monkeypatch.setattr(tiers, "FAN_IN", 5)
    rng = random.Random(2)
    phrases = [random_text(rng, rng.randint(3, 6)) for _ in range(6)]

    def make_repetitive_text():
        phrase = rng.choice(phrases)
        return " ".join(
            f"{random_text(rng, rng.randint(0, 2))} {phrase}"
            for _ in range(rng.randint(1, 9))
        )

    rows = [(rng.randrange(70), make_repetitive_text()) for _ in range(80)]
    actual = remove_repeats(
        documents(spark, rows).repartition(20), 3, shard_bytes=500
    ).collect()
    assert sorted(actual) == sorted(reference_substring_dedup(rows, 3))
