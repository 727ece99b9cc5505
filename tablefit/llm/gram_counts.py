"""Compute the corpus-wide frequency of each document's n-grams.

This is a grouped sum joined back to its input, optimized for a table with a hundred times more
n-grams than documents. Documents are stored in blocks. Each block pre-aggregates its n-grams, so even
the most frequent is shuffled only once per block, and sends them to buckets by fingerprint. Each bucket
sums the counts and responds to each block with only the totals, in request order. In a large corpus,
a bucket holds only its region's partial sums and requests the totals from the next tier in the same way.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from tablefit.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    pack_varints,
    find_run_offsets,
    unpack_binary,
    unpack_varints,
)
from tablefit.llm.corpus import texts
from tablefit.llm.scratch import materialize
from tablefit.llm.tiers import Tier, plan_tiers
from tablefit.llm.words import encode_words, hash_texts, iter_text_blocks

BUCKET_GRAMS = 500_000

_BLOCK = (
    "doc_ids binary, counted binary, lengths binary, codes binary, vocabulary binary,"
    " n_items long, counted_docs long, counted_words long"
)
_QUESTION = "asker long, bucket long, grams binary, counts binary"
_ANSWER = "asker long, bucket long, totals binary, n_distinct long"


class DocumentBlock(NamedTuple):
    """A batch of documents: their ids, whether each is counted, their lengths and their word hashes."""

    doc_ids: np.ndarray
    counted: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


GramCounter = Callable[[DocumentBlock], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus materialized in blocks and tokenized into ASCII-lowercased words."""

    blocks: DataFrame
    n_buckets: int
    counted_docs: int
    counted_words: int

    @classmethod
    def of(cls, docs: DataFrame, counted: Column) -> "BlockedCorpus":
        flagged_docs = texts(docs, coalesce(counted, lit(False)).alias("counted"))
        blocks = flagged_docs.mapInArrow(_encode_blocks, _BLOCK)
        blocks = materialize(
            blocks.withColumn("block", monotonically_increasing_id()), "word-blocks"
        )
        sums = (
            blocks.groupBy()
            .sum("n_items", "counted_docs", "counted_words")
            .fillna(0)
            .first()
        )
        return cls(blocks, sums[0] // BUCKET_GRAMS + 1, sums[1], sums[2])

    def totals(self, counter: GramCounter) -> DataFrame:
        """Sum counts across all blocks. `counter` must return sorted distinct fingerprints and counts."""
        tiers = plan_tiers(self.n_buckets)

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                block_id = row["block"][0].as_py()
                yield _build_count_requests(
                    tiers[0],
                    block_id,
                    tiers[0].draw_region(block_id),
                    *counter(_decode_block(row)),
                )

        return _resolve_count_requests(
            self.blocks.mapInArrow(emit_requests, _QUESTION), tiers
        )

    def map_with(
        self,
        totals: Sequence[DataFrame],
        func: Callable[[DocumentBlock, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and its fingerprints' totals, passed as one array per counter."""
        n_counters = len(totals)

        def process_block(row: pa.Table, answers: pa.Table) -> pa.Table:
            per_counter = (
                answers.filter(pc.field("tally") == i) for i in range(n_counters)
            )
            block_totals = [
                unpack_varints(table.sort_by("bucket")["totals"])
                for table in per_counter
            ]
            return func(_decode_block(row), block_totals)

        labelled = (df.withColumn("tally", lit(i)) for i, df in enumerate(totals))
        responses = reduce(DataFrame.unionByName, labelled).groupBy("asker")
        return (
            self.blocks.groupBy("block")
            .cogroup(responses)
            .applyInArrow(process_block, schema)
        )


def count_distinct(totals: DataFrame) -> int:
    """Count the distinct fingerprints with a positive total."""
    return totals.agg(F.sum("n_distinct")).first()[0] or 0


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in iter_text_blocks(batches):
        lengths, codes, vocabulary = encode_words(pc.ascii_lower(rows["text"]))
        counted = rows["counted"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pack_binary(rows["doc_id"].to_numpy(), [0, len(rows)]),
                "counted": pack_binary(counted, [0, len(rows)]),
                "lengths": pack_varints(lengths, [0, len(rows)]),
                "codes": pack_varints(codes, [0, len(codes)]),
                "vocabulary": pack_binary(hash_texts(vocabulary), [0, len(vocabulary)]),
                "n_items": [len(codes) + len(rows)],
                "counted_docs": [int(counted.sum())],
                "counted_words": [int(lengths[counted].sum())],
            }
        )


def _decode_block(row: pa.Table | pa.RecordBatch) -> DocumentBlock:
    return DocumentBlock(
        unpack_binary(row["doc_ids"], np.int64),
        unpack_binary(row["counted"], bool),
        unpack_varints(row["lengths"]),
        unpack_binary(row["vocabulary"], np.uint64)[unpack_varints(row["codes"])],
    )


def _resolve_count_requests(questions: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """Return corpus-wide totals for the count requests sent to the first of `tiers`."""
    if len(tiers) == 1:
        return materialize(
            questions.groupBy("bucket").applyInArrow(_respond_with_totals, _ANSWER),
            "gram-totals",
        )
    buckets = materialize(questions, "gram-questions").groupBy("bucket")
    forwarded = buckets.applyInArrow(
        lambda requests: _forward_requests(*tiers[:2], requests), _QUESTION
    )
    responses = _resolve_count_requests(forwarded, tiers[1:]).groupBy("asker")
    return materialize(
        buckets.cogroup(responses).applyInArrow(_relay_responses, _ANSWER),
        "gram-totals",
    )


def _build_count_requests(
    tier: Tier, asker: int, region: int, grams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    buckets = tier.buckets(region, grams)
    offsets = find_run_offsets(buckets)
    return pa.record_batch(
        {
            "asker": np.full(len(offsets) - 1, asker),
            "bucket": buckets[offsets[:-1]],
            "grams": pack_binary(grams, offsets),
            "counts": pack_varints(counts, offsets),
        }
    )


def _sum_by_fingerprint(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct fingerprints, their summed counts and the inverse indices."""
    distinct, inverse = np.unique(
        unpack_binary(questions["grams"], np.uint64), return_inverse=True
    )
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, inverse, unpack_varints(questions["counts"]))
    return distinct, sums, inverse


def _forward_requests(tier: Tier, above: Tier, questions: pa.Table) -> pa.Table:
    bucket = questions["bucket"][0].as_py()
    distinct, sums, _ = _sum_by_fingerprint(questions)
    return pa.table(
        _build_count_requests(above, bucket, tier.region_of(bucket), distinct, sums)
    )


def _respond_with_totals(questions: pa.Table) -> pa.Table:
    _, totals, inverse = _sum_by_fingerprint(questions)
    return _build_responses(questions, totals[inverse], np.count_nonzero(totals))


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    _, inverse = np.unique(
        unpack_binary(questions["grams"], np.uint64), return_inverse=True
    )
    totals = unpack_varints(answers.sort_by("bucket")["totals"])
    return _build_responses(
        questions, totals[inverse], pc.sum(answers["n_distinct"]).as_py()
    )


def _build_responses(
    questions: pa.Table, totals: np.ndarray, n_distinct: int
) -> pa.Table:
    """Build one response row per request. Only the first carries `n_distinct`, so it can be summed."""
    offsets = lengths_to_offsets(
        pc.binary_length(questions["grams"]).to_numpy() // np.uint64().itemsize
    )
    return pa.table(
        {
            "asker": questions["asker"],
            "bucket": questions["bucket"],
            "totals": pack_varints(totals, offsets),
            "n_distinct": np.where(np.arange(len(questions)) == 0, n_distinct, 0),
        }
    )
