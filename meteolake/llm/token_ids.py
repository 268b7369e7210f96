"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from meteolake.llm.word_cache import SPLIT_PATTERN, WordCache

_DEFAULT_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_MODEL_EXTRAS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
# tiktoken's regex engine fails on about a million consecutive whitespace characters.
_MAX_RANK_ENCODE_LENGTH = 100_000


def _token_bytes(tokens: list[str]) -> list[bytes]:
    """Decode tokens from the byte-level alphabet, which maps unprintable bytes to U+0100 and up."""
    unprintable = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    codepoint_to_byte = dict(enumerate(unprintable, 0x100))
    return [token.translate(codepoint_to_byte).encode("latin-1") for token in tokens]


def _as_rank_table(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE tokenizer to a tiktoken encoding; otherwise return None.

    Merging by token rank is equivalent to applying the merge list if the ids follow the order of
    that list and every token encodes to itself. Both conditions are verified.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or any(map(model.get, _MODEL_EXTRAS))
        or any(
            pre_tokenizer.get(name) != value
            for name, value in _DEFAULT_PRE_TOKENIZER.items()
        )
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return None
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    tokens = [token for token in vocab if len(token) == 1] + merged_tokens
    if (
        len(set(tokens)) != 256 + len(merged_tokens)
        or merged_tokens != sorted(merged_tokens, key=vocab.get)
        or any(len(tokenizer.model.tokenize(token)) != 1 for token in merged_tokens)
    ):
        return None
    ranks = dict(zip(_token_bytes(tokens), map(vocab.get, tokens), strict=True))
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class _TextEncoder:
    """Encodes texts one at a time."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        self._definition = tokenizer.to_str()
        # tiktoken produces the same ids about six times as fast.
        self.rank_table = _as_rank_table(tokenizer)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _ids(self, text: str) -> list[int]:
        if self.rank_table is not None and len(text) <= _MAX_RANK_ENCODE_LENGTH:
            return self.rank_table.encode_ordinary(text)
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def lists(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text."""
        return list(map(self._ids, texts))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text as an Arrow list array."""
        return pa.array(self.lists(texts.to_pylist()), pa.list_(pa.int32()))


def load_encoder(path: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a broadcastable function that encodes whole texts as token ids.

    No special tokens are added, and special-token strings in the input are encoded as plain text.
    """
    encoder = _TextEncoder(path)
    return (
        encoder.encode
        if encoder.rank_table is None
        else WordCache(encoder.lists).encode
    )
