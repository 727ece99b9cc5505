import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablefit.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from tablefit.llm.queries import packed_pieces, tokenizer_path
from tablefit.llm.tokenizing import WordwiseEncoder
from tests.llm.samples import documents, random_text, read_stored_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
    "\x00",
    "᠎",
]
TEXT_FRAGMENTS += [
    "a",
    "the",
    "'s",
    "'",
    "é",
    "ß",
    "😀",
    "配",
    "12",
    ".",
    ",",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordwiseEncoder(tokenizer, end_id=1)


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_wordwise_encoding_matches_tokenizer(tokenizer, encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr("tablefit.llm.tokenizing.MEMORY_BYTES", 1_000)
    for seed in range(5):
        text = random_text(random.Random(seed), 500)
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            tokenizer, text
        )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_token_exactly_once_without_gaps(spark, corpus_dir, tokenizer):
    tokens_by_doc = {
        doc_id: reference_token_ids(tokenizer, text)
        for doc_id, text, _ in read_stored_rows(corpus_dir)
    }
    pieces = packed_pieces(spark, corpus_dir).orderBy("sequence_id", "offset").collect()
    doc_offsets, global_offset = defaultdict(int), 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 2048)
        assert 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        piece_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(piece_tokens)
        doc_offsets[piece.doc_id] += piece.length
        global_offset += piece.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sort_keys = [(piece.curve_key, piece.doc_id) for piece in pieces]
    assert sort_keys == sorted(sort_keys)


def test_packs_same_topic_documents_together(spark, tokenizer):
    rng = random.Random(3)
    topics = [
        "sun moon star sky",
        "oak elm pine fir",
        "red blue green pink",
        "cat dog cow hen",
    ]
    rows = [(i, " ".join(rng.choices(topics[i % 4].split(), k=60))) for i in range(200)]
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer_path(), 1, sequence_length=256
    )
    sequences = assemble_sequences(pieces_df).orderBy("sequence_id").collect()
    doc_ids = list(
        dict.fromkeys(doc_id for sequence in sequences for doc_id in sequence.doc_ids)
    )
    assert np.mean(np.diff(doc_ids) % 4 == 0) > 0.85
    stream = np.frombuffer(b"".join(sequence.ids for sequence in sequences), "<u4")
    assert stream.tolist() == [
        token
        for doc_id in doc_ids
        for token in reference_token_ids(tokenizer, rows[doc_id][1])
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    unsupported_path = os.path.join(
        os.path.dirname(tokenizer_path()), "word_bpe_49k.json"
    )
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(documents(spark, []), unsupported_path, 1)
