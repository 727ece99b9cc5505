import random
from itertools import combinations

import pytest

from tablefit.llm import gram_counts, jaccard_join
from tablefit.llm.jaccard_join import JaccardJoin
from tablefit.llm.queries import near_duplicate_components
from tablefit.operators import lookup
from tests.llm.samples import (
    ascii_lower,
    documents,
    apply_random_edits,
    random_text,
    read_stored_rows,
    split_words,
)


def shingle_sets(rows, width):
    words_by_doc = {doc_id: split_words(ascii_lower(text)) for doc_id, text, *_ in rows}
    return {
        doc_id: frozenset(
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        )
        - {()}
        for doc_id, words in words_by_doc.items()
    }


def reference_similar_pairs(shingles_by_doc, threshold_percent):
    for a, b in combinations(sorted(shingles_by_doc), 2):
        sizes = len(shingles_by_doc[a]), len(shingles_by_doc[b])
        if 100 * min(sizes) >= threshold_percent * max(sizes) > 0:
            overlap = len(shingles_by_doc[a] & shingles_by_doc[b])
            if 100 * overlap >= threshold_percent * (sum(sizes) - overlap):
                yield a, b, overlap


def reference_components(rows, width, threshold_percent):
    shingles_by_doc = shingle_sets(rows, width)
    components = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for a, b, _ in reference_similar_pairs(shingles_by_doc, threshold_percent):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles_by_doc[doc_id]), min(components[doc_id]))
        for doc_id in shingles_by_doc
    )


def make_near_duplicate_clusters(seed):
    """Build two similar clusters of near-duplicates, plus a chain of edits that diverges from its first text."""
    rng = random.Random(seed)
    base = random_text(rng, 120)
    bases = [base, apply_random_edits(rng, base, 12)]
    texts = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 6))
        for _ in range(300)
    ]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_components_match_all_pairs_reference(spark, corpus_dir):
    actual = sorted(near_duplicate_components(spark, corpus_dir).collect())
    assert actual == reference_components(read_stored_rows(corpus_dir), 3, 90)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_finds_all_similar_pairs_in_dense_clusters(spark, monkeypatch, width, percent):
    monkeypatch.setattr(gram_counts, "BUCKET_GRAMS", 3_000)
    monkeypatch.setattr(jaccard_join, "GROUP_MEMBERS", 8)
    if width == 5:
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    rows = make_near_duplicate_clusters(width)
    join = JaccardJoin.of(documents(spark, rows), width, percent)
    assert sorted(join.components().collect()) == reference_components(
        rows, width, percent
    )
    shingles_by_doc = shingle_sets(rows, width)
    representatives = {
        shingles_by_doc[doc_id]: doc_id
        for doc_id in sorted(shingles_by_doc, reverse=True)
    }
    distinct_sets = {doc_id: shingles for shingles, doc_id in representatives.items()}
    assert sorted(join.pairs().collect()) == list(
        reference_similar_pairs(distinct_sets, percent)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    words_by_doc = {
        2**63 - 1: words,
        1: words[:18],
        2: words[3:],
        3: ["Short"],
        4: ["short"],
        5: [],
        6: [],
    }
    rows = [(doc_id, " ".join(doc_words)) for doc_id, doc_words in words_by_doc.items()]
    components_df = JaccardJoin.of(
        documents(spark, rows), words=1, percent=90
    ).components()
    assert [row.component_id for row in sorted(components_df.collect())] == [
        1,
        2,
        3,
        3,
        5,
        6,
        1,
    ]
