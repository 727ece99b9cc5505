import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tablefit.llm import gram_counts
from tablefit.llm.language_model import fit_mixture, score_documents
from tablefit.llm.queries import language_model_scores
from tests.llm.samples import ascii_lower, documents, read_stored_rows, split_words
from tests.support import assert_same_rows


def reference_tokens(text):
    return [*split_words(ascii_lower(text)), None]


def trigrams(text):
    padded = [0, 0, *reference_tokens(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def reference_ngram_counts(texts):
    ngrams = [
        trigram[3 - n :]
        for text in texts
        for trigram in trigrams(text)
        for n in (1, 2, 3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def reference_token_estimates(text, counts, vocab_size):
    """Yield each token's bucket and probability estimates, skipping n-gram orders with an unseen context."""
    ngram_counts, context_counts = counts
    for trigram in trigrams(text):
        ngrams = [
            ngram
            for ngram in (trigram[2:], trigram[1:], trigram)
            if context_counts[ngram[:-1]]
        ]
        estimates = [
            1 / vocab_size,
            *(ngram_counts[ngram] / context_counts[ngram[:-1]] for ngram in ngrams),
        ]
        yield (len(ngrams), context_counts[ngrams[-1][:-1]].bit_length()), estimates


def reference_scores(train_texts, texts):
    vocab_size = (
        len({token for text in train_texts for token in reference_tokens(text)}) + 1
    )
    held_out_estimates = {}
    for i, text in enumerate(train_texts):
        leave_one_out_counts = reference_ngram_counts(
            train_texts[:i] + train_texts[i + 1 :]
        )
        for bucket, estimates in reference_token_estimates(
            text, leave_one_out_counts, vocab_size
        ):
            held_out_estimates.setdefault(bucket, []).append(estimates)
    weights = {
        b: fit_mixture(np.array(rows), np.ones(len(rows)))
        for b, rows in held_out_estimates.items()
    }
    counts = reference_ngram_counts(train_texts)
    for text in texts:
        token_estimates = reference_token_estimates(text, counts, vocab_size)
        yield sum(
            math.log10(np.average(p, weights=weights.get(bucket)))
            for bucket, p in token_estimates
        )


def make_markov_text(rng, n_words):
    """Generate a text of numeric tokens from a second-order Markov chain."""
    numbers = [rng.randrange(12), rng.randrange(12)]
    while len(numbers) < n_words:
        numbers.append(
            sum(numbers[-2:]) % 12 if rng.random() < 0.8 else rng.randrange(12)
        )
    return " ".join(map(str, numbers))


def test_counts_and_base_scores_match_reference(spark, corpus_dir):
    rows = read_stored_rows(corpus_dir)
    held_out_ids = {
        doc_id for doc_id, *_ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        t
        for doc_id, text, _ in rows
        if doc_id not in held_out_ids
        for t in reference_tokens(text)
    )
    total, expected = counts.total(), []
    for doc_id, text, _ in rows:
        freqs = [counts[token] for token in reference_tokens(text)]
        base_score = math.fsum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in freqs
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(freqs),
                sum(n > 0 for n in freqs),
                total,
                base_score,
            )
        )
    actual = language_model_scores(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_scores_match_reference_deleted_interpolation_across_many_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(gram_counts, "BUCKET_GRAMS", 200)
    rng = random.Random(8)
    texts = [make_markov_text(rng, 60) for _ in range(70)]
    actual = sorted(
        score_documents(
            documents(spark, enumerate(texts)), col("doc_id") < 60
        ).collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        list(reference_scores(texts[:60], texts)), rel=0.02
    )
    assert all(row.score > 0.8 * row.base_score for row in actual[60:])


def test_held_out_texts_do_not_affect_model(spark):
    rng = random.Random(9)
    texts = [make_markov_text(rng, 40) for _ in range(30)]
    scores = (
        sorted(
            score_documents(
                documents(spark, enumerate(corpus)), col("doc_id") < 25
            ).collect()
        )
        for corpus in (texts, texts + ["1 1 1 new"] * 50)
    )
    assert_same_rows(next(scores), next(scores)[:30])


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(None), order=2
    )
    assert sorted(scores_df.collect()) == [
        (1, True, 3, 0, 0, 0.0, 0.0),
        (2, True, 1, 0, 0, 0.0, 0.0),
    ]


def test_fit_mixture_recovers_known_weights():
    components = np.random.default_rng(10).dirichlet(np.full(30, 0.3), 3).T
    weights = np.array([0.2, 0.5, 0.3])
    assert fit_mixture(components, 1e6 * components @ weights) == pytest.approx(
        weights, abs=1e-3
    )
