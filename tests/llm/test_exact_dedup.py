import hashlib
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft, xxhash64

from tablefit.llm import exact_dedup
from tablefit.llm.exact_dedup import HashIndex, drop_exact_duplicates, exact_duplicates
from tablefit.llm.queries import exact_duplicate_groups
from tests.llm.samples import (
    documents,
    make_edge_case_corpus,
    read_stored_rows,
    split_words,
)


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for _, doc_id in group
    )


def test_duplicate_groups_match_reference(spark, corpus_dir):
    actual = sorted(exact_duplicate_groups(spark, corpus_dir).collect())
    assert actual == reference_duplicate_groups(read_stored_rows(corpus_dir))


def test_chains_hash_collisions_and_merges_salted_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "hash_key", lambda content: shiftleft(xxhash64(content), 60)
    )
    rows = make_edge_case_corpus()
    actual_df = exact_duplicates(documents(spark, rows), bucket_keys=2, lane_rows=12)
    assert sorted(actual_df.collect()) == reference_duplicate_groups(rows)


def test_hash_index_doubles_directory_until_buckets_fit_and_supports_lookups(
    spark, tmp_path
):
    rows = [(i, f"text {i}") for i in range(500)]
    HashIndex.build(documents(spark, rows), str(tmp_path / "index"), bucket_keys=8)
    index = HashIndex(spark, str(tmp_path / "index"))
    slots = index.directory().toPandas()
    (global_depth,) = set(slots.global_depth)
    assert (
        sorted(slots.slot) == list(range(2**global_depth)) and slots.depth.nunique() > 1
    )
    assert (
        slots.groupby("bucket").slot.transform("size")
        == 2 ** (global_depth - slots.depth)
    ).all()
    assert index.entries().groupBy("bucket").count().agg(F.max("count")).first()[0] <= 8
    lookup_rows = [(0, "unseen"), (1, None), *((i, " te xt7\n") for i in range(2, 500))]
    expected = [(0, None), (1, None), *((i, 7) for i in range(2, 500))]
    assert sorted(index.find(documents(spark, lookup_rows)).collect()) == expected


def test_keeps_exactly_one_of_identical_rows(spark):
    docs_df = documents(spark, [(2, "a b"), (2, "a b"), (1, "ab"), (3, "a\tb")])
    actual = sorted(row[:4] for row in exact_duplicates(docs_df).collect())
    assert actual == [
        (1, 2, 4, False),
        (2, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and [
        row[:2] for row in deduped_df.collect()
    ] == [(2, "a b")]
