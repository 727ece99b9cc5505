"""Remove passages that occur in an earlier document, using Aho-Corasick automata.

1. Fingerprint every sliding window of words. A window whose fingerprint also occurs in an earlier
   document gets a pointer to that origin, and consecutive pointers merge into a duplicate passage.
2. Extract each passage from its origin, which confirms its exact text and the document it came from.
3. Hash-partition the documents into shards. Each shard compiles the passages its documents reference
   into one automaton, and scans all its documents with it to locate every occurrence.

Each document is therefore scanned by one small automaton, however many passages the corpus has. Words
are removed only on an exact text match, so a 64-bit fingerprint collision can at worst leave a
duplicate in place.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tablefit.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    pack_varints,
    concat_ranges,
    find_run_offsets,
    segment_ids,
    segment_sums,
    unpack_binary,
    unpack_varints,
)
from tablefit.llm.corpus import texts
from tablefit.llm.scratch import materialize, materialize_with_cleanup
from tablefit.llm.tiers import Tier, plan_tiers
from tablefit.llm.words import (
    coverage_mask,
    encode_words,
    split_words,
    iter_text_blocks,
    windows,
)

SHARD_BYTES = 2 << 20
# An origin's text is fetched once per this many shards, which bounds the passage requests per row.
SHARDS_PER_FETCH = 256
# Sentinel position for a frequent window. No real position is adjacent, so its pointer never merges.
NOWHERE = -(2**62)

_SIGHTINGS = "bucket long, fingerprints binary, doc_ids binary, places binary"
_POINTERS = "doc_id long, origin long, shift long, start long"
_ORDERS = "doc_id long, origin long, start long, end long"
_PASSAGES = "shard long, origin long, passage string"
_CLEANED = "doc_id long, n_words long, n_removed long, text string"


class _Sightings(NamedTuple):
    """Window occurrences, each with its fingerprint, document id and starting word position.

    A frequent window is one that repeats many times in one document. It is recorded once, with the
    bitwise complement of its position, and becomes a separate passage. The automaton then finds all
    its occurrences.
    """

    fingerprints: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray

    @classmethod
    def received(cls, rows: pa.Table) -> "_Sightings":
        """Deserialize a bucket's occurrences and sort them by fingerprint."""
        fingerprints = unpack_binary(rows["fingerprints"], np.uint64)
        occurrences = cls(
            fingerprints,
            unpack_varints(rows["doc_ids"]),
            unpack_varints(rows["places"]),
        )
        return occurrences.take(np.argsort(fingerprints))

    def take(self, selection: np.ndarray) -> "_Sightings":
        return _Sightings(*(values[selection] for values in self))

    def sent_to(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialize the occurrences into one row per run of equal `buckets`."""
        offsets = find_run_offsets(buckets)
        return pa.record_batch(
            {
                "bucket": buckets[offsets[:-1]],
                "fingerprints": pack_binary(self.fingerprints, offsets),
                "doc_ids": pack_varints(self.doc_ids, offsets),
                "places": pack_varints(self.places, offsets),
            }
        )


def remove_repeats(
    docs: DataFrame, window: int = 13, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row.

    A word is removed if it is part of a sequence of `window` words that also occurs in a document with
    a smaller id. Sequences are compared on the original input, and the remaining words are joined by
    spaces. Texts shorter than `window` and repeats within one document are preserved, and rows with
    the same id are not deduplicated against each other.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    rows = texts(docs)
    n_bytes = rows.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_shards = n_bytes // shard_bytes + 1
    shard = pmod(xxhash64("doc_id"), lit(n_shards)).alias("shard")
    find_passages = partial(
        _find_duplicate_passages, rows, window, shard, plan_tiers(n_shards)
    )
    passages = materialize_with_cleanup(docs.sparkSession, find_passages, "passages")
    shards = rows.select("*", shard).groupBy("shard").cogroup(passages.groupBy("shard"))
    return shards.applyInArrow(_deduplicate_shard, _CLEANED)


def _find_duplicate_passages(
    rows: DataFrame, window: int, shard: Column, tiers: Sequence[Tier]
) -> DataFrame:
    """Return each ``passage`` that a document in a ``shard`` shares with an earlier ``origin``."""
    occurrences = rows.mapInArrow(
        partial(_emit_window_occurrences, window, tiers[0]), _SIGHTINGS
    )
    pointers = materialize(_resolve_origin_pointers(occurrences, tiers), "pointers")
    sorted_pointers = pointers.repartition("doc_id").sortWithinPartitions(
        *pointers.columns
    )
    requests = sorted_pointers.mapInArrow(partial(_merge_pointers, window), _ORDERS)
    requests = requests.select("origin", shard, "start", "end").distinct()

    fetches = requests.groupBy("origin", floor(col("shard") / SHARDS_PER_FETCH))
    fetches = fetches.agg(collect_list(struct("shard", "start", "end")).alias("orders"))
    origins = rows.withColumnRenamed("doc_id", "origin")
    joined = origins.join(fetches.select("origin", "orders"), "origin")
    return joined.mapInArrow(_extract_passages, _PASSAGES)


def _resolve_origin_pointers(sightings: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """Link duplicate windows to an origin document, tier by tier.

    Any earlier document is a valid origin, so only a region's earliest is forwarded to the next tier.
    """
    if len(tiers) == 1:
        return sightings.groupBy("bucket").applyInArrow(_link_to_origins, _POINTERS)
    buckets = materialize(sightings, "sightings").groupBy("bucket")
    forwarded = buckets.applyInArrow(
        lambda rows: _forward_unmatched_occurrences(*tiers[:2], rows), _SIGHTINGS
    )
    return buckets.applyInArrow(_link_to_origins, _POINTERS).unionByName(
        _resolve_origin_pointers(forwarded, tiers[1:])
    )


def _emit_window_occurrences(
    window: int, tier: Tier, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each window occurrence to the same bucket as its origin, if it has one.

    Within a block, only a window's earliest document uses the fingerprint's unsalted bucket. Later
    documents go to a salted bucket with a copy of that occurrence, so common passages cause no skew.
    """
    for rows in iter_text_blocks(batches):
        fingerprints, counts = windows(encode_words(rows["text"]), window)
        if not len(fingerprints):
            continue
        order = np.argsort(fingerprints)
        doc_ids = np.repeat(rows["doc_id"].to_numpy(), counts)
        positions = concat_ranges(0, counts)
        earliest = np.empty_like(order)
        earliest[order] = order[
            _find_earliest_occurrences(fingerprints[order], doc_ids[order])
        ]
        is_duplicate = doc_ids > doc_ids[earliest]
        copies = np.flatnonzero(np.bincount(earliest[is_duplicate]))
        is_frequent = (
            ~is_duplicate & (np.bincount(earliest[~is_duplicate]) > window)[earliest]
        )
        positions[is_frequent] = ~positions[is_frequent]
        retained = np.flatnonzero(~is_frequent | (earliest == np.arange(len(earliest))))
        emitted = np.concatenate([retained, copies])
        salt = np.concatenate([is_duplicate[retained], np.ones(len(copies), bool)]) * (
            doc_ids[0] % tier.n_ranges
        )
        buckets = tier.buckets(
            tier.draw_region(doc_ids[0]), fingerprints[emitted], salt
        )
        # Keep occurrences in document order within each bucket so that their ids compress well.
        buckets, bucket_order = np.divmod(
            np.sort(buckets * len(emitted) + np.arange(len(emitted))), len(emitted)
        )
        yield _Sightings(fingerprints, doc_ids, positions).take(
            emitted[bucket_order]
        ).sent_to(buckets)


def _find_earliest_occurrences(
    fingerprints: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Map each occurrence to the index of one in the earliest document with the same fingerprint.

    The input must be sorted by fingerprint.
    """
    offsets = find_run_offsets(fingerprints)
    run_ids = segment_ids(np.diff(offsets))
    earliest = np.flatnonzero(
        doc_ids == np.minimum.reduceat(doc_ids, offsets[:-1])[run_ids]
    )
    return earliest[find_run_offsets(run_ids[earliest])[:-1]][run_ids]


def _forward_unmatched_occurrences(
    tier: Tier, above: Tier, sightings: pa.Table
) -> pa.Table:
    """Forward occurrences with no origin in their region. Salted ones are copies, so they are skipped."""
    bucket = sightings["bucket"][0].as_py()
    occurrences = _Sightings.received(sightings)
    region = tier.region_of(bucket)
    is_earliest = (
        occurrences.doc_ids
        == occurrences.doc_ids[
            _find_earliest_occurrences(occurrences.fingerprints, occurrences.doc_ids)
        ]
    )
    occurrences = occurrences.take(
        is_earliest & (tier.buckets(region, occurrences.fingerprints) == bucket)
    )
    return pa.table(
        occurrences.sent_to(above.buckets(region, occurrences.fingerprints))
    )


def _link_to_origins(sightings: pa.Table) -> pa.Table:
    """Link each window to its ``start`` in the earliest document, unless it is in that document."""
    fingerprints, doc_ids, positions = _Sightings.received(sightings)
    earliest = _find_earliest_occurrences(fingerprints, doc_ids)
    duplicates = np.flatnonzero(doc_ids > doc_ids[earliest])
    origin = earliest[duplicates]
    start = np.maximum(positions[origin], ~positions[origin])
    shift = np.where(positions[duplicates] < 0, NOWHERE, positions[duplicates]) - start
    return pa.table(
        {
            "doc_id": doc_ids[duplicates],
            "origin": doc_ids[origin],
            "shift": shift,
            "start": start,
        }
    )


def _merge_pointers(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge sorted, consecutive pointers into passages. A run is split at batch boundaries."""
    for rows in batches:
        doc_id, origin, shift, start = (values.to_numpy() for values in rows.columns)
        offsets = find_run_offsets(doc_id, origin, shift, start - np.arange(len(start)))
        first, last = offsets[:-1], offsets[1:] - 1
        spans = {"start": start[first], "end": start[last] + window}
        yield pa.record_batch(
            {"doc_id": doc_id[first], "origin": origin[first], **spans}
        )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in iter_text_blocks(batches):
        words, lengths = split_words(rows["text"])
        row_indices = segment_ids(rows["orders"].value_lengths().to_numpy())
        shard, start, end = (
            values.to_numpy() for values in rows["orders"].flatten().flatten()
        )
        # A request can be out of bounds only if it refers to another text with the same id.
        valid = np.flatnonzero(end <= lengths[row_indices])
        # One text can be requested many times, so emit passages in chunks of about the block's size.
        chunk_offsets = find_run_offsets(
            lengths_to_offsets((end - start)[valid])[:-1] // max(len(words), 1)
        )
        for chunk in np.split(valid, chunk_offsets[1:-1]):
            sizes = end[chunk] - start[chunk]
            passage_words = words.take(
                concat_ranges(
                    lengths_to_offsets(lengths)[row_indices[chunk]] + start[chunk],
                    sizes,
                )
            )
            yield pa.record_batch(
                {
                    "shard": shard[chunk],
                    "origin": rows["origin"].take(row_indices[chunk]),
                    "passage": _join_words(passage_words, sizes),
                }
            )


def _deduplicate_shard(rows: pa.Table, passages: pa.Table) -> pa.Table:
    words, lengths = split_words(rows["text"].combine_chunks())
    automaton = ahocorasick.Automaton()
    # Adding a passage again overwrites its value, so add the earliest origin last.
    passages = passages.sort_by([("origin", "descending")])
    for origin, passage in zip(
        passages["origin"].to_pylist(), passages["passage"].to_pylist()
    ):
        automaton.add_word(f" {passage} ", (origin, len(passage) + 1))
    automaton.make_automaton()

    # In the concatenated text, one space precedes each word. Matches start and end on these spaces.
    space_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    doc_offsets = space_offsets[lengths_to_offsets(lengths)].tolist()
    documents = zip(
        rows["doc_id"].to_pylist(), doc_offsets, _join_words(words, lengths).to_pylist()
    )
    matches = [
        (doc_offset + end - width, doc_offset + end)
        for doc_id, doc_offset, text in (documents if len(automaton) else ())
        for end, (origin, width) in automaton.iter(f" {text} ")
        if origin < doc_id
    ]
    starts, ends = np.searchsorted(
        space_offsets, np.array(matches, np.int64).reshape(-1, 2).T
    )
    removed = coverage_mask(starts, ends, len(words))
    n_removed = segment_sums(removed, lengths)
    text = _join_words(words.filter(~removed), lengths - n_removed)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": lengths,
            "n_removed": n_removed,
            "text": text,
        }
    )


def _join_words(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(
        to_list_array(words, lengths_to_offsets(lengths)), pa.scalar(" ", words.type)
    )
