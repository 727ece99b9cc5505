"""Pack documents into training sequences along a space-filling curve.

Each document's hashed bag of tokens is projected to a few dimensions, and its Hilbert curve index in
that space is used as the sort key. Documents are concatenated in that order and split every
`sequence_length` tokens. As a result, adjacent documents are similar and only the final sequence needs
padding.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tablefit.functions.hashing import DEFAULT_SEED
from tablefit.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    segment_ids,
    unpack_binary,
)
from tablefit.llm.corpus import texts
from tablefit.llm.scratch import materialize
from tablefit.llm.spreading import with_exclusive_prefix_sums
from tablefit.llm.tokenizing import WordwiseEncoder, get_token_id_dtype
from tablefit.llm.words import MIXER, iter_text_blocks

FEATURE_BITS = 9
DIMENSIONS = 4
BITS_PER_DIMENSION = 15

_TOKENS_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_CHUNKS_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,"
    " offset long, curve_key long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Pack documents into sequences, with one row per chunk. The tokenizer file is read on the driver.

    Returns ``doc_id``, the chunk's ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, the document's ``curve_key``, the chunk's ``ids`` as
    little-endian 32-bit integers, and their checksum ``ids_crc32``.

    Every document ends with `end_id`, so an empty text yields only that id. Ties on the curve key are
    broken by document id, and duplicate rows are packed separately.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    dtype = get_token_id_dtype(tokenizer, end_id)
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer.to_str()})
    tokens = texts(docs).mapInArrow(
        partial(_tokenize, shared, end_id, seed), _TOKENS_SCHEMA
    )
    tokens = materialize(
        tokens.withColumn("row", monotonically_increasing_id()), "tokens"
    )
    sort_keys = ["curve_key", "doc_id", "doc_tokens", "row"]
    doc_offsets = with_exclusive_prefix_sums(
        tokens.drop("ids"), sort_keys, first=col("doc_tokens")
    )
    tokens = tokens.join(doc_offsets.select("row", "first").hint("shuffle_hash"), "row")
    return tokens.mapInArrow(
        partial(_split_at_sequence_boundaries, dtype, sequence_length), _CHUNKS_SCHEMA
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets`` in order."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index for each row of grid coordinates (Skilling, 2004)."""
    axes = points.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def compute_document_curve_keys(
    ids: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Compute each document's Hilbert key from a random projection of its normalized hashed token counts."""
    features = np.split(
        ids * np.uint32(MIXER >> 32) >> 32 - FEATURE_BITS, np.cumsum(lengths)[:-1]
    )
    counts = np.array(
        [
            np.bincount(doc_features, minlength=1 << FEATURE_BITS)
            for doc_features in features
        ]
    )
    projection_matrix = np.random.default_rng(seed).standard_normal(
        (1 << FEATURE_BITS, DIMENSIONS)
    )
    projected = (
        np.einsum("df,fk->dk", np.sqrt(counts), projection_matrix)
        / np.sqrt(lengths)[:, None]
    )
    grid_coords = (np.tanh(projected) + 1) / 2 * ((1 << BITS_PER_DIMENSION) - 1)
    return hilbert_keys(np.rint(grid_coords), BITS_PER_DIMENSION)


def _tokenize(
    shared: Broadcast, end_id: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Each Python worker keeps its copy of a broadcast between tasks, so the encoder's word cache is reused.
    worker_state = shared.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = WordwiseEncoder(
            Tokenizer.from_str(worker_state["tokenizer"]), end_id
        )
    for batch in iter_text_blocks(batches):
        ids, lengths = worker_state["encoder"].encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": compute_document_curve_keys(ids, lengths, seed),
                "doc_tokens": lengths,
                "ids": pack_binary(ids, lengths_to_offsets(lengths)),
            }
        )


def _split_at_sequence_boundaries(
    dtype: np.dtype, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at multiples of `size` in the token stream, given their start offsets in ``first``."""
    for batch in batches:
        doc_starts = batch["first"].to_numpy()
        n_tokens = batch["doc_tokens"].to_numpy()
        n_chunks = (doc_starts + n_tokens - 1) // size - doc_starts // size + 1
        doc_indices = segment_ids(n_chunks)
        sequence_ids = concat_ranges(doc_starts // size, n_chunks)
        chunk_starts = np.maximum(doc_starts[doc_indices], sequence_ids * size)
        chunk_lengths = (
            np.minimum((doc_starts + n_tokens)[doc_indices], (sequence_ids + 1) * size)
            - chunk_starts
        )
        ids, offsets = unpack_binary(batch["ids"], dtype).astype(
            "<u4"
        ), lengths_to_offsets(chunk_lengths)
        checksums = (
            zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_starts - doc_starts[doc_indices],
                "length": chunk_lengths,
                "ids_crc32": np.fromiter(checksums, np.int64),
                "doc_tokens": n_tokens[doc_indices],
                "sequence_id": sequence_ids,
                "offset": chunk_starts - sequence_ids * size,
                "curve_key": batch["curve_key"].take(doc_indices),
                "ids": pack_binary(ids, offsets),
            }
        )
