"""Cache token ids per distinct word for byte-level tokenizers using the standard split pattern."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meteolake.llm.texts import (
    BATCH_BYTES,
    unflatten_bytes,
    flatten_bytes,
    release_memory,
)

# Byte-level BPE pre-tokenization regex: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Every lookup scans the entire cache, so size chunks to fit a whole batch.
CHUNK_BYTES = 2 * BATCH_BYTES

_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 4096


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where ``SPLIT_PATTERN`` starts a match regardless of wider context.

    Besides text boundaries, these are the first and last characters of an interior whitespace
    run, and a symbol or digit immediately following a letter.
    """
    is_whitespace = (data == 0x20) | (data == 0x0A)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = is_whitespace[1:-1] & (is_visible[:-2] | is_visible[2:])
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & (data[1:] < 0x41)
    # Don't split at a text's last byte: its visible neighbour may belong to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat, dictionary-encoded word array and each text's start index within it."""
    data, text_offsets = flatten_bytes(texts)
    offsets = _word_offsets(data, text_offsets)
    return unflatten_bytes(data, offsets).dictionary_encode(), np.searchsorted(
        offsets, text_offsets
    )


class WordCache:
    """Tokenize texts using a size-bounded cache that maps words to token ids.

    When used as a broadcast variable, the cache persists across tasks in each Python worker.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Sequence[Sequence[int]]]
    ) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        words, first_word_indices = _split(texts)
        release_memory()
        token_ids = self._look_up(words)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(first_word_indices), token_ids.values
        )

    def _look_up(self, wanted: pa.DictionaryArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached early.
            midpoint = len(self._words) // 2
            self._words, self._ids = self._words[:midpoint], self._ids[:midpoint]
        # Index only the requested words: a hash table of the cache would be several times its size.
        match_indices = pc.index_in(self._words, wanted.dictionary)
        cache_indices = np.full(len(wanted.dictionary), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        cache_misses = wanted.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        id_chunks = [self._ids]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch = cache_misses[start : start + _WORDS_PER_CALL].cast(pa.string())
            batch_words = batch.to_numpy(zero_copy_only=False).tolist()
            id_chunks.append(pa.array(self._encode_words(batch_words), self._ids.type))
        self._words, self._ids = pa.concat_arrays(
            [self._words, cache_misses]
        ), pa.concat_arrays(id_chunks)
        return self._ids.take(cache_indices).take(wanted.indices)
