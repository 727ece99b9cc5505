"""Quality filters: reject short or repetitive documents and remove per-host boilerplate lines.

Boilerplate such as menus, notices and signatures is detected by its document frequency within a host.
Lines are normalised and hashed, and the distinct documents containing each are counted per host. Lines
above the thresholds are removed, and documents with too little remaining text are rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablefit.functions.columns import column
from tablefit.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_ids,
    segment_sums,
)
from tablefit.llm.corpus import let, texts
from tablefit.llm.scratch import materialize
from tablefit.llm.words import (
    MIXER,
    EncodedWords,
    coverage_mask,
    encode_words,
    hash_texts,
    iter_text_blocks,
    windows,
)
from tablefit.operators.lookup import Lookup

SYMBOL_PATTERN = "[#*$%&|<>]"

_ROW_KEY_COLUMNS = ["doc_id", "host_key", "text_key"]
_METRICS_SCHEMA = (
    "doc_id long, host_key long, text_key long, words_key long, n_words long, word_chars long,"
    " n_symbols long, n_dup_lines long, n_repeat_words long,"
    " line_keys array<long>, line_words array<long>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document length, repetition, per-host line frequency and boilerplate removal.

    A line is boilerplate if it appears in more than `max_line_documents` of a host's documents and
    in more than `max_line_share` of them.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.005
    max_removed_percent: int = 50


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return quality metrics and filter results for each row, without shuffling the text.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and
      `SYMBOL_PATTERN` matches.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line in the document.
    * ``n_repeat_words``: number of words covered by an n-gram that repeats within the document.
    * ``base_failed``: whether the document is too short or too repetitive. Empty documents fail.
    * ``removed_lines``, ``removed_words``: zero-based boilerplate line indices and their total word count.
    * ``kept``: whether the document passes the base checks and has enough text left without boilerplate.

    Lines are compared after normalising case, whitespace and digits. Documents with the same word
    sequence, including duplicate rows, count once, so copies are not mistaken for boilerplate.
    """
    keyed = texts(docs, xxhash64(column(host)).alias("host_key"))
    keyed = keyed.withColumn("text_key", xxhash64("text"))
    metrics = materialize(
        keyed.mapInArrow(partial(_compute_quality_metrics, rules), _METRICS_SCHEMA),
        "text-measures",
    )
    joined = metrics.join(
        _find_boilerplate_lines(metrics, rules), _ROW_KEY_COLUMNS, "left"
    ).fillna(0, "removed_words")
    n_words = col("n_words")
    n_removed = col("removed_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed > rules.max_removed_percent * n_words
    result_columns = {
        "removed_lines": coalesce("removed_lines", array()),
        "base_failed": base_failed,
        "kept": ~base_failed
        & ~exceeds_removal_limit
        & (n_words - n_removed >= rules.min_words),
    }
    return joined.withColumns(result_columns).drop(
        "words_key", "line_keys", "line_words"
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass `evaluate_document_quality`, keeping all columns and removing boilerplate."""
    passed = (
        evaluate_document_quality(docs, rules, host)
        .filter("kept")
        .select(*_ROW_KEY_COLUMNS, "removed_lines")
    )
    keyed = texts(
        docs, xxhash64(column(host)).alias("host_key"), struct("*").alias("row")
    )
    keyed = keyed.withColumn("text_key", xxhash64("text")).drop("text")
    removed_lines = col("removed_lines")
    text = col("row.text")
    text = when(size(removed_lines) > 0, _remove_lines(text, removed_lines)).otherwise(
        text
    )
    joined = keyed.join(passed.dropDuplicates(_ROW_KEY_COLUMNS), _ROW_KEY_COLUMNS)
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at `line_indices`, in linear time regardless of how many are removed."""

    def get_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return transform(remaining_indices, lambda i: lines[i])

    return array_join(let(split(text, "\n"), get_remaining_lines), "\n")


def _find_boilerplate_lines(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``removed_lines`` and ``removed_words`` for the rows that contain boilerplate."""
    exploded = posexplode(arrays_zip("line_keys", "line_words")).alias("place", "line")
    lines = metrics.select(*_ROW_KEY_COLUMNS, "words_key", exploded).filter(
        "line.line_words > 0"
    )
    lines = lines.withColumn("line_key", col("line.line_keys"))
    doc_count = count_distinct("words_key")
    host_counts = metrics.groupBy("host_key").agg(doc_count.alias("host_documents"))
    host_counts = host_counts.filter(col("host_documents") > rules.max_line_documents)
    line_counts = lines.groupBy("host_key", "line_key").agg(
        doc_count.alias("documents")
    )
    line_counts = line_counts.filter(col("documents") > rules.max_line_documents)
    line_counts = Lookup.build(host_counts, ["host_key"]).attach(line_counts)
    frequent_lines = line_counts.filter(
        col("documents") > rules.max_line_share * col("host_documents")
    )
    joined = Lookup.build(frequent_lines, ["host_key", "line_key"]).attach(lines)
    boilerplate = sort_array(collect_set(struct("place", "line.line_words"))).alias(
        "gone"
    )
    per_row = (
        joined.filter(col("documents").isNotNull())
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(boilerplate)
    )
    n_words = aggregate(
        "gone.line_words", lit(0).cast("bigint"), lambda total, n: total + n
    )
    line_indices = col("gone.place")
    return per_row.select(
        *_ROW_KEY_COLUMNS,
        line_indices.alias("removed_lines"),
        n_words.alias("removed_words")
    )


def _compute_quality_metrics(
    rules: QualityRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        doc_lines = pc.split_pattern(block["text"], "\n")
        lines = doc_lines.flatten()
        n_lines = doc_lines.value_lengths().to_numpy()
        words_by_line = encode_words(lines)
        words = words_by_line._replace(
            lengths=segment_sums(words_by_line.lengths, n_lines)
        )
        vocabulary, codes = words.vocabulary, words.codes
        symbol_counts = pc.count_substring_regex(vocabulary, SYMBOL_PATTERN).to_numpy()
        normalised_vocabulary = pc.replace_substring_regex(
            pc.utf8_lower(vocabulary), "[0-9]+", "0"
        )
        line_keys = _hash_sequences(
            hash_texts(normalised_vocabulary)[codes], words_by_line.lengths
        )
        yield pa.record_batch(
            {
                **{name: block[name] for name in _ROW_KEY_COLUMNS},
                "words_key": _hash_sequences(words.hashes(), words.lengths),
                "n_words": words.lengths,
                "word_chars": segment_sums(
                    pc.utf8_length(vocabulary).to_numpy()[codes], words.lengths
                ),
                "n_symbols": segment_sums(symbol_counts[codes], words.lengths),
                "n_dup_lines": _count_duplicate_lines(
                    lines, n_lines, words_by_line.lengths > 0
                ),
                "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
                "line_keys": to_list_array(line_keys, lengths_to_offsets(n_lines)),
                "line_words": to_list_array(
                    words_by_line.lengths, lengths_to_offsets(n_lines)
                ),
            }
        )


def _hash_sequences(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive fingerprint for each word sequence."""
    positional_hashes = (hashes + concat_ranges(0, lengths).view(np.uint64)) * MIXER
    return segment_sums(
        (positional_hashes ^ positional_hashes >> 32) * MIXER, lengths
    ).view(np.int64)


def _count_duplicate_lines(
    lines: pa.Array, n_lines: np.ndarray, has_word: np.ndarray
) -> np.ndarray:
    doc_line_keys = (
        segment_ids(n_lines) * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(doc_line_keys, return_index=True)[1]] = False
    return segment_sums(is_duplicate, n_lines)


def _count_repeated_words(words: EncodedWords, window_size: int) -> np.ndarray:
    fingerprints, n_windows = windows(words, window_size)
    doc_window_keys = fingerprints + segment_ids(n_windows).view(np.uint64) * MIXER
    _, inverse, counts = np.unique(
        doc_window_keys, return_inverse=True, return_counts=True
    )
    starts = concat_ranges(lengths_to_offsets(words.lengths)[:-1], n_windows)[
        counts[inverse] > 1
    ]
    return segment_sums(
        coverage_mask(starts, starts + window_size, len(words.codes)), words.lengths
    )
