"""Compute 64-bit fingerprints of words and word n-grams, a few megabytes of text at a time."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablefit.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)

BLOCK_BYTES = 4 << 20
ROW_BYTES = 256
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
MIXER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: the word count per text, and each word's index in `vocabulary`."""

    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        return hash_texts(self.vocabulary)[self.codes]


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows in blocks of about `BLOCK_BYTES` of ``text``, without splitting any document."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        n_blocks = max(1, round(byte_offsets[-1] / BLOCK_BYTES))
        block_offsets = find_run_offsets(
            byte_offsets[:-1] * n_blocks // max(byte_offsets[-1], 1)
        )
        for start, length in zip(block_offsets, np.diff(block_offsets)):
            yield batch.slice(start, length)
    # The worker outlives its task, and would hold on to this memory while the JVM needs it.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words in order and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    lengths = segment_sums(non_empty, word_lists.value_lengths().to_numpy())
    return (words if non_empty.all() else words.filter(non_empty)), lengths


def encode_words(texts: pa.Array) -> EncodedWords:
    words, lengths = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(lengths, encoded.indices.to_numpy(), encoded.dictionary)


def hash_texts(texts: pa.Array) -> np.ndarray:
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def lag_within_text(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return the previous word's value for each word, or `fill_value` for the first word of a text."""
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(lengths[lengths > 0])[:-1]] = fill_value
    return shifted


def hash_ngrams(hashes: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint the n-gram ending at each word. N-grams are truncated at the start of a text."""
    ngram_hashes = hashes
    for _ in range(n - 1):
        ngram_hashes = lag_within_text(ngram_hashes, lengths, 0)
        ngram_hashes *= MIXER
        ngram_hashes += hashes
    return ngram_hashes


def windows(words: EncodedWords, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all sliding windows of `n` words in order, and the count per text."""
    counts = np.maximum(words.lengths - n + 1, 0)
    ends = concat_ranges(lengths_to_offsets(words.lengths)[:-1] + n - 1, counts)
    return hash_ngrams(words.hashes(), words.lengths, n)[ends], counts


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
