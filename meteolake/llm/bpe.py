"""Byte-level BPE encoding and decoding with a pretrained rank table.

Merging uses a segment tree over a piece's byte positions. Each leaf stores the rank and position of
the pair that starts there, so the root is the leftmost pair with the lowest rank. A merge updates
three leaves, so a piece of n bytes takes O(n log n) time even when it is highly repetitive.

Encoding and decoding each take a single pass over the rows, with no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex, normalizers

from meteolake.llm import arrays, word_cache
from meteolake.llm.texts import (
    Columns,
    unflatten_bytes,
    flatten_bytes,
    sanitize_text,
    with_computed_columns,
)

_IDS = "token_ids ARRAY<INT>"
_BYTES = "decoded BINARY"
_SPLIT = regex.compile(word_cache.SPLIT_PATTERN)
# The character classes that the split pattern distinguishes, each with an ASCII placeholder.
_CHAR_CLASS_PLACEHOLDERS = {
    r"[^\s\p{L}\p{N}]": "!",
    r"\p{L}": "a",
    r"\p{N}": "0",
    r"\s": "\t",
}
# Sentinel for a pair that is not in the vocabulary; greater than every valid rank.
_NO_RANK = 1 << 24


class _CharClassMap(dict[int, str]):
    """Maps each code point to an ASCII character of the same class, as tokenizers classify it.

    ``regex`` uses a newer Unicode version than tokenizer libraries do, with thousands more letters
    and digits.
    """

    def __init__(self) -> None:
        super().__init__((code_point, chr(code_point)) for code_point in range(128))
        rules = [
            normalizers.Replace(Regex(pattern), char)
            for pattern, char in _CHAR_CLASS_PLACEHOLDERS.items()
        ]
        self._by_kind = normalizers.Sequence(rules)

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._by_kind.normalize_str(chr(code_point)))


_CHAR_CLASS_MAP = _CharClassMap()


def split(text: str) -> list[str]:
    """Pre-tokenize ``text`` with the split pattern. The pieces cover the entire text."""
    if text.isascii():
        return _SPLIT.findall(text)
    pieces, end = [], 0
    for match in _SPLIT.findall(text.translate(_CHAR_CLASS_MAP)):
        start, end = end, end + len(match)
        pieces.append(text[start:end])
    return pieces


def _set_leaf(tree: list[int], node: int, key: int) -> None:
    """Update a leaf and propagate the minimum upwards, stopping at the first unchanged node."""
    while node and tree[node] != key:
        tree[node] = key
        if tree[node ^ 1] < key:
            key = tree[node ^ 1]
        node >>= 1


@dataclass(frozen=True)
class Vocabulary:
    """Maps tokens to ranks, which also serve as token ids. Every single byte must be a token."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(self.ranks.values()) >= _NO_RANK:
            raise ValueError(f"ranks must be below {_NO_RANK}")

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, merging each pre-tokenized piece independently."""
        return [
            [
                token_id
                for piece in split(text)
                for token_id in self.merge(piece.encode())
            ]
            for text in texts
        ]

    def merge(self, piece: bytes) -> list[int]:
        """Merge the leftmost lowest-rank pair until none remains, and return the token ids."""
        get_rank, size = self.ranks.get, len(piece)
        if (piece_rank := get_rank(piece)) is not None:
            return [piece_rank]
        n_leaves = 1 << (size - 1).bit_length()
        sentinel = _NO_RANK * n_leaves
        tree = [sentinel] * (2 * n_leaves)
        for pos in range(size - 1):
            key = get_rank(piece[pos : pos + 2], _NO_RANK) * n_leaves + pos
            node = n_leaves + pos
            while node and key < tree[node]:
                tree[node] = key
                node >>= 1
        # Doubly linked list of the current tokens' start positions.
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        while tree[1] < sentinel:
            pos = tree[1] % n_leaves
            right, left = next_pos[pos], prev_pos[pos]
            end = next_pos[pos] = next_pos[right]
            prev_pos[end] = pos
            _set_leaf(tree, n_leaves + right, sentinel)
            if pos:
                rank = get_rank(piece[left:end], _NO_RANK)
                _set_leaf(tree, n_leaves + left, rank * n_leaves + left)
            rank = (
                get_rank(piece[pos : next_pos[end]], _NO_RANK)
                if end < size
                else _NO_RANK
            )
            _set_leaf(tree, n_leaves + pos, rank * n_leaves + pos)

        ids, pos = [], 0
        while pos < size:
            ids.append(self.ranks[piece[pos : next_pos[pos]]])
            pos = next_pos[pos]
        return ids


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], Columns]:
    cache = spark.sparkContext.broadcast(word_cache.WordCache(vocabulary.encode_texts))
    return lambda texts: {"token_ids": cache.value.encode(texts)}


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], Columns]:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    unk_id = max(id_to_token) + 1
    tokens = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(unk_id + 1)]
    )
    tokens_bc = spark.sparkContext.broadcast(tokens)

    def decode_batch(id_lists: pa.Array) -> Columns:
        ids = (
            id_lists.flatten()
            .fill_null(unk_id)
            .to_numpy()
            .astype("uint32")
            .clip(max=unk_id)
        )
        data, token_offsets = flatten_bytes(tokens_bc.value.take(ids))
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return {
            "decoded": unflatten_bytes(
                data, token_offsets[arrays.sizes_to_offsets(sizes)]
            )
        }

    return decode_batch


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full ``text`` of each row.

    Null or empty text yields no ids, and special token strings are treated as ordinary text. Rows
    are encoded independently, so duplicates and nulls in other columns are preserved. An existing
    ``token_ids`` column is replaced.
    """
    encoder = _make_encoder(docs.sparkSession, vocabulary)
    return with_computed_columns(
        docs, sanitize_text(), encoder, _IDS, word_cache.CHUNK_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from ``token_ids``.

    A null list decodes to empty bytes, as does a null or out-of-vocabulary id, such as a
    separator. An existing ``decoded`` column is replaced.
    """
    return with_computed_columns(
        df, col("token_ids"), _make_decoder(df.sparkSession, vocabulary), _BYTES
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` then :func:`decode` without sending the ids to a second Python worker."""
    encoder, decoder = (
        make(docs.sparkSession, vocabulary) for make in (_make_encoder, _make_decoder)
    )

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoded = encoder(texts)
        return {**encoded, **decoder(encoded["token_ids"])}

    return with_computed_columns(
        docs,
        sanitize_text(),
        encode_and_decode,
        f"{_IDS}, {_BYTES}",
        word_cache.CHUNK_BYTES,
    )
