"""Score documents with an n-gram language model smoothed by deleted interpolation.

A token's probability is a weighted mean of a uniform distribution and the maximum-likelihood estimates
of each order (Jelinek and Mercer, 1980). The weights are bucketed by the length and frequency of the
longest context seen in training. They are learned by leave-one-out estimation: each training document
is removed from the counts and predicted from the rest, and expectation-maximization fits the weights
to those held-out predictions.

Counts cover every training token and are never pruned. N-grams are identified by 64-bit fingerprints.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.arrays import lengths_to_offsets, segment_ids, segment_sums
from tablefit.llm.gram_counts import DocumentBlock, BlockedCorpus, count_distinct
from tablefit.llm.scratch import materialize, materialize_with_cleanup
from tablefit.llm.words import hash_ngrams, hash_texts, lag_within_text

MAX_ORDER = 4
# Context frequencies are bucketed by bit length.
OCTAVES = 64
# Held-out predictions are counted per cell of a log-scale grid over their estimates, with two steps
# per power of two. The last step represents an estimate of zero.
GRID_STEPS = 128
GRID_STEPS_PER_OCTAVE = 2
EM_ITERATIONS = 200
EM_TOLERANCE = 1e-6

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


class _TrainingStats(NamedTuple):
    documents: int
    tokens: int
    distinct_tokens: int


def score_documents(docs: DataFrame, trains: Column, order: int = 3) -> DataFrame:
    """Train a model of the given `order` on the rows where `trains` is true, and score every row.

    A text's tokens are its ASCII-lowercased words plus an end-of-text token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one unigram model) and ``score`` (under this model).

    Held-out rows, including those where `trains` is null, affect neither counts nor weights.
    An empty text has only the end-of-text token. Duplicate rows are counted separately. All
    out-of-vocabulary words share one outcome, so with no training rows every token has probability 1
    and both scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}")
    return materialize_with_cleanup(
        docs.sparkSession, partial(_fit_and_score, docs, trains, order), "scores"
    )


def fit_mixture(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the columns of `estimates` by EM, weighting each row by `counts`.

    Each component gets a pseudocount of one, so no weight reaches zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(EM_ITERATIONS):
        expected_counts = 1 + weights * ((counts / (estimates @ weights)) @ estimates)
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def _fit_and_score(docs: DataFrame, trains: Column, order: int) -> DataFrame:
    corpus = BlockedCorpus.of(docs, trains)
    totals = [corpus.totals(partial(_count_ngrams, n)) for n in range(1, order + 1)]
    n_tokens = corpus.counted_words + corpus.counted_docs
    training = _TrainingStats(corpus.counted_docs, n_tokens, count_distinct(totals[0]))
    weights = _fit_interpolation_weights(corpus, totals, training)
    return corpus.map_with(
        totals, partial(_score_block, training, weights), _SCORES_SCHEMA
    )


def _fit_interpolation_weights(
    corpus: BlockedCorpus, totals: Sequence[DataFrame], training: _TrainingStats
) -> np.ndarray:
    """Fit one row of weights per bucket. Buckets with no held-out events weight their estimates equally."""
    order = len(totals)

    def fit_bucket(cells: pa.Table) -> pa.Table:
        bucket = cells["bucket"][0].as_py()
        steps = np.unravel_index(cells["cell"].to_numpy(), (GRID_STEPS,) * order)
        estimates = [np.full(len(cells), 1 / (training.distinct_tokens + 1))]
        for step in steps[: bucket // OCTAVES]:
            estimates.append(
                np.where(step < GRID_STEPS - 1, 2 ** (-step / GRID_STEPS_PER_OCTAVE), 0)
            )
        bucket_weights = fit_mixture(np.column_stack(estimates), cells["n"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

    cells = corpus.map_with(
        totals,
        partial(_count_leave_one_out_cells, training),
        "bucket long, cell long, n long",
    )
    cells = cells.groupBy("bucket", "cell").agg(F.sum("n").alias("n"))
    weights_df = cells.groupBy("bucket").applyInArrow(
        fit_bucket, "bucket long, weights array<double>"
    )
    order_mask = np.repeat(np.tri(order + 1), OCTAVES, axis=0)
    weights = order_mask / order_mask.sum(axis=1, keepdims=True)
    for bucket, bucket_weights in materialize(weights_df, "mixture-weights").collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def _extract_ngrams(block: DocumentBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct n-grams and the index of the n-gram ending at each token."""
    end_token = hash_texts(pa.array([""]))
    tokens = np.insert(block.hashes, np.cumsum(block.lengths), end_token)
    return np.unique(hash_ngrams(tokens, block.lengths + 1, n), return_inverse=True)


def _count_ngrams(n: int, block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
    distinct, ngram_indices = _extract_ngrams(block, n)
    train_mask = np.repeat(block.counted, block.lengths + 1)
    return distinct, np.bincount(ngram_indices[train_mask], minlength=len(distinct))


def _estimate_probabilities(
    counts: Sequence[np.ndarray],
    lengths: np.ndarray,
    n_docs: int,
    n_tokens: int | np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each token's bucket and per-order probability estimates from its n-gram counts.

    A context's count is the count of the (n-1)-gram ending at the previous token.
    """
    context_counts = [
        n_tokens,
        *(lag_within_text(lower_order, lengths, n_docs) for lower_order in counts[:-1]),
    ]
    buckets = np.zeros(len(counts[0]), np.int64)
    for n, context_count in enumerate(context_counts, start=1):
        buckets = np.where(
            context_count > 0, n * OCTAVES + np.frexp(context_count)[1], buckets
        )
    return buckets, [
        count / np.maximum(context_count, 1)
        for count, context_count in zip(counts, context_counts)
    ]


def _count_leave_one_out_cells(
    training: _TrainingStats, block: DocumentBlock, totals: Sequence[np.ndarray]
) -> pa.Table:
    """Count the block's training tokens by the bucket and grid cell of their leave-one-document-out estimates."""
    train_mask = np.repeat(block.counted, block.lengths + 1)
    lengths = block.lengths[block.counted] + 1
    doc_indices, loo_counts = segment_ids(lengths), []
    for n, total in enumerate(totals, start=1):
        indices = _extract_ngrams(block, n)[1][train_mask]
        _, inverse, in_doc_counts = np.unique(
            doc_indices * len(total) + indices, return_inverse=True, return_counts=True
        )
        loo_counts.append(total[indices] - in_doc_counts[inverse])
    loo_tokens = training.tokens - lengths[doc_indices]
    buckets, estimates = _estimate_probabilities(
        loo_counts, lengths, training.documents - 1, loo_tokens
    )
    min_estimate = 2 ** (-(GRID_STEPS - 1) / GRID_STEPS_PER_OCTAVE)
    keys = buckets
    for estimate in estimates:
        steps = np.rint(
            -GRID_STEPS_PER_OCTAVE * np.log2(np.maximum(estimate, min_estimate))
        )
        keys = keys * GRID_STEPS + steps.astype(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    buckets, cells = np.divmod(keys, GRID_STEPS ** len(totals))
    return pa.table({"bucket": buckets, "cell": cells, "n": counts})


def _score_block(
    training: _TrainingStats,
    weights: np.ndarray,
    block: DocumentBlock,
    totals: Sequence[np.ndarray],
) -> pa.Table:
    lengths = block.lengths + 1
    vocab_size = training.distinct_tokens + 1
    counts = [
        total[_extract_ngrams(block, n)[1]] for n, total in enumerate(totals, start=1)
    ]
    buckets, estimates = _estimate_probabilities(
        counts, lengths, training.documents, training.tokens
    )
    interpolated_probs = sum(
        weight[buckets] * p
        for weight, p in zip(weights.T, [1 / vocab_size, *estimates])
    )
    add_one_probs = (counts[0] + 1) / (training.tokens + vocab_size)
    starts = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.counted,
            "n_tokens": lengths,
            "n_known": segment_sums(counts[0] > 0, lengths),
            "train_tokens": np.full(len(lengths), training.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), starts),
        }
    )
