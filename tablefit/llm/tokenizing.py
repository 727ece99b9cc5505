"""Batched byte-level BPE encoding, with a cache so that each distinct word is tokenized only once."""

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tablefit.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary

MEMORY_BYTES = 48 << 20
WORDS_PER_CALL = 500


def get_token_id_dtype(tokenizer: Tokenizer, end_id: int) -> np.dtype:
    """Validate that `WordwiseEncoder` supports the tokenizer and return the narrowest dtype for its ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer or prefix space is supported"
        )
    if any(
        token.lstrip or token.rstrip or re.search(r"[^!-~]|[.,]", token.content)
        for token in added_tokens
    ):
        raise ValueError(
            "Added tokens must be ASCII, without white space, full stops or commas"
        )
    return np.dtype(
        "<u2" if max(tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    )


class WordwiseEncoder:
    """Caching encoder that matches the tokenizer exactly, as it splits only at token boundaries."""

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._end_id = end_id
        self._dtype = get_token_id_dtype(tokenizer, end_id)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the count per text."""
        data = unpack_binary(texts, np.uint8)
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = _token_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary(data, word_offsets).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        n_ids = pc.binary_length(ids_per_word).to_numpy() // self._dtype.itemsize
        id_offsets = lengths_to_offsets(n_ids)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        ids = np.insert(
            unpack_binary(ids_per_word, self._dtype), id_offsets[1:], self._end_id
        )
        return ids, np.diff(id_offsets) + 1

    def _look_up(self, words: pa.Array) -> pa.ChunkedArray:
        """Return the token ids of distinct words via the cache. A full cache evicts its newer half."""
        cache = self._known
        if cache.nbytes > MEMORY_BYTES:
            cache = cache.slice(0, len(cache) // 2)
        word_indices = pc.index_in(cache["word"], value_set=words)
        cache_rows = np.full(len(words), -1)
        cache_rows[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid().to_numpy()
        )
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(cache) + np.arange(len(misses))
        new_words = words.take(misses)
        new_entries = pa.table(
            {"word": new_words, "ids": self._ask_tokenizer(new_words)}
        )
        self._known = pa.concat_tables([cache, new_entries]).combine_chunks()
        return self._known["ids"].take(cache_rows)

    def _ask_tokenizer(self, words: pa.Array) -> pa.Array:
        """Tokenize words. Calls are slow, so words are concatenated wherever no token can span them."""
        data = unpack_binary(words, np.uint8)
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        needs_split = ~_token_boundaries(data)[offsets]
        needs_split[::WORDS_PER_CALL] = True
        texts = pack_binary(data, offsets[needs_split]).cast(pa.string()).to_pylist()
        results = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in results), self._dtype
        )
        return pack_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a token always starts, regardless of context.

    These are a space or line feed after a visible character of one or two bytes, and a full stop or
    comma after a lowercase ASCII letter.
    """
    second_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_visible = (previous > 0x20) & (previous < 0x7F) | (
        second_previous >= 0xC3
    ) & (second_previous <= 0xDF)
    after_lowercase = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[2:-1] |= after_lowercase & (
        (current == ord(".")) | (current == ord(","))
    )
    return is_boundary
