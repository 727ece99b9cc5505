"""Detect personally identifiable information (PII) using weak supervision, without labeled data.

High-recall regexes generate candidate spans, and format, gazetteer, context and boundary labelers vote
on each. Expectation-maximisation over the votes of the whole corpus estimates each labeler's reliability.
The resulting soft labels train one logistic classifier per detector, which also uses span shape and
neighbouring words as features. Each example is included twice, once with its votes masked, so the
classifier can recognise spans on which all labelers abstain.

All text processing uses row-level DataFrame expressions. Only vote pattern counts and the features of
a bounded sample of spans are collected to the driver.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_sort,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    floor,
    forall,
    from_json,
    get,
    inline,
    left,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablefit.llm.corpus import let, texts
from tablefit.llm.label_model import (
    estimate_reliabilities,
    fit_classifier,
    log_odds,
    logistic,
)
from tablefit.llm.pii_labelers import CONTEXT_CHARS, DETECTORS, LABELERS, PiiDetector
from tablefit.llm.scratch import materialize

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
MAX_EXAMPLES = 2_000
MIN_PROBABILITY = 0.55
# Soft label assigned to a span when all labelers abstain.
ABSTAIN_LABEL = 0.1
HASHED_FEATURES = 256

_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,certain:boolean,probability:double>>"


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities and per-detector weights for features, votes and the all-abstain flag."""

    reliabilities: dict[str, float]
    weights: list[list[float]]

    @classmethod
    def fit(
        cls, candidates: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "SpanClassifier":
        """Estimate labeler reliability on all candidates, then train on up to `max_examples` per detector."""
        spans = candidates.select("doc_id", inline("candidates"))
        vote_patterns = sorted(spans.groupBy("finder", "votes").count().collect())
        counts = np.array([row["count"] for row in vote_patterns], float)
        reliabilities = estimate_reliabilities(
            _build_vote_matrix(vote_patterns), counts
        )

        n_spans = [
            sum(n for detector_id, _, n in vote_patterns if detector_id == i)
            for i in range(len(DETECTORS))
        ]
        bucket = pmod(xxhash64("doc_id", "start"), get(lit(n_spans), "finder"))
        example = F.min(struct("votes", "features")).alias("example")
        # Take one example from each of the lowest hash buckets, so collisions cannot inflate the sample.
        sampled_df = (
            spans.filter(bucket < max_examples).groupBy("finder", bucket).agg(example)
        )
        sample = sorted(sampled_df.select("finder", "example.*").collect())
        by_detector = (
            [row for row in sample if row["finder"] == i] for i in range(len(DETECTORS))
        )
        weights = [
            _fit_detector_weights(examples, log_odds(reliabilities)).tolist()
            for examples in by_detector
        ]
        return cls(dict(zip(LABELERS, reliabilities.tolist())), weights)

    def decide(self, candidates: DataFrame) -> DataFrame:
        """Replace the ``candidates`` column with the accepted ``spans``, sorted by kind and start."""
        all_weights = from_json(lit(json.dumps(self.weights)), "array<array<double>>")

        def classify_span(span: Column) -> Column:
            detector_id, votes = span["finder"], span["votes"]
            weights = all_weights[detector_id]
            vote_features = array_append(
                votes, forall(votes, lambda vote: vote == 0).cast("int")
            )
            terms = concat(
                transform(span["features"], lambda feature: weights[feature]),
                transform(
                    vote_features, lambda value, i: value * weights[HASHED_FEATURES + i]
                ),
            )
            probability = 1 / (
                1 + exp(-aggregate(terms, lit(0.0), lambda acc, x: acc + x))
            )
            is_certain = lit([detector.certain for detector in DETECTORS])[detector_id]
            scored_span = struct(
                lit([PII_KINDS.index(detector.kind) for detector in DETECTORS])[
                    detector_id
                ].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                is_certain.alias("certain"),
                when(is_certain, 1.0).otherwise(probability).alias("probability"),
            )
            is_accepted = when(is_certain, votes[0] == 1).otherwise(
                probability >= MIN_PROBABILITY
            )
            return when(is_accepted, scored_span)

        def decode_kind(span: Column) -> Column:
            return span.withField("kind", lit(list(PII_KINDS))[span["kind"]])

        spans = array_sort(array_compact(transform("candidates", classify_span)))
        spans = transform(let(spans, _drop_overlapping_spans), decode_kind).cast(
            _SPANS_TYPE
        )
        return candidates.withColumn("spans", spans).drop("candidates")


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``candidates`` (detector index, offsets, votes and features)."""
    candidate_arrays = (
        _find_candidates(detector_id, detector)
        for detector_id, detector in enumerate(DETECTORS)
    )
    return texts(docs).withColumn(
        "candidates", flatten(array_compact(array(*candidate_arrays)))
    )


def find_personal_data(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for each input row.

    Each span has ``kind``, ``start``, ``end``, ``certain`` and ``probability``. Offsets are zero-based,
    end-exclusive and measured in code points. Well-formed email and IP addresses, card numbers and
    international phone numbers are `certain` and always reported. Spans from the other detectors are
    scored by a classifier trained on at most `max_examples` spans per detector. Null or empty text has
    no spans, and duplicate rows get identical spans.
    """
    candidates = materialize(find_candidate_spans(docs).drop("text"), "candidate-spans")
    return SpanClassifier.fit(candidates, max_examples).decide(candidates)


def _build_vote_matrix(rows: list[Row]) -> np.ndarray:
    return np.array([row["votes"] for row in rows], float).reshape(-1, len(LABELERS))


def _fit_detector_weights(
    examples: list[Row], labeler_weights: np.ndarray
) -> np.ndarray:
    """Fit one detector's weights, falling back to the labelers' weighted vote if there are no examples."""
    votes = _build_vote_matrix(examples)
    features = np.zeros((len(examples), HASHED_FEATURES))
    for row, example in zip(features, examples):
        np.add.at(row, example["features"], 1)

    def build_inputs(vote_matrix: np.ndarray) -> np.ndarray:
        return np.column_stack([features, vote_matrix, ~vote_matrix.any(axis=1)])

    prior = np.concatenate(
        [np.zeros(HASHED_FEATURES), labeler_weights, [log_odds(ABSTAIN_LABEL)]]
    )
    labels = np.tile(logistic(build_inputs(votes) @ prior), 2)
    return fit_classifier(
        np.vstack([build_inputs(votes), build_inputs(0 * votes)]), labels, prior
    )


def _cumulative_sums(values: Column) -> Column:
    """Compute an array's prefix sums by stride doubling; appending would take quadratic time."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    levels = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(levels, values.cast("array<bigint>"), scan_step)


def _find_candidates(detector_id: int, detector: PiiDetector) -> Column:
    """Return the detector's candidate spans in ``text``, or null if there are none.

    Offsets and context are derived from the gaps between matches.
    """

    def build_candidates(matched_texts: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            match_with_context = matched_texts[i], gaps[i], gaps[i + 1]
            return struct(
                lit(detector_id).alias("finder"),
                (end - length(matched_texts[i])).alias("start"),
                end.alias("end"),
                array(*detector.votes(*match_with_context)).alias("votes"),
                array(*_extract_span_features(*match_with_context)).alias("features"),
            )

        offset_deltas = transform(
            matched_texts, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(_cumulative_sums(offset_deltas), build_candidate)

    def locate_matches(matched_texts: Column) -> Column:
        gaps = split("text", detector.pattern)
        return when(
            size(matched_texts) > 0,
            let(gaps, lambda parts: build_candidates(matched_texts, parts)),
        )

    matches = regexp_extract_all("text", lit(detector.pattern), 0)
    return when(col("text").rlike(detector.needs), let(matches, locate_matches))


def _extract_span_features(
    span_text: Column, before: Column, after: Column
) -> list[Column]:
    """Return hashed features: a bias term, the span's shape and length bucket, and the adjacent words.

    The span's own letters are excluded to prevent the classifier from memorising the gazetteers.
    """
    shape = regexp_replace(regexp_replace(span_text, r"\p{L}+", "a"), "[0-9]+", "9")
    prev_word = regexp_extract(
        right(before, lit(CONTEXT_CHARS)), r"(\p{L}++)\P{L}*+\z", 1
    )
    next_word = regexp_extract(left(after, lit(CONTEXT_CHARS)), r"\p{L}+", 0)
    values = lit(1), shape, floor(log2(length(span_text))), lower(prev_word), next_word
    hashes = (xxhash64(lit(i), value) for i, value in enumerate(values))
    return [pmod(hashed, lit(HASHED_FEATURES)).cast("int") for hashed in hashes]


def _drop_overlapping_spans(spans: Column) -> Column:
    """Drop non-`certain` spans that overlap the previous span of the same kind, e.g. part of a number."""

    def should_keep(span: Column, i: Column) -> Column:
        previous = get(spans, i - 1)
        overlaps = (previous["kind"] == span["kind"]) & (
            previous["end"] > span["start"]
        )
        return span["certain"] | ~coalesce(overlaps, lit(False))

    return F.filter(spans, should_keep)
