"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from meteolake.llm import bpe, corpus, word_cache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    make_documents_from_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\r\x0b\x1c\x85 　'stlvre1.!é東🙂", max_size=30)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(corpus.tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=word_cache.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_splitting_on_whitespace_preserves_token_ids(vocabulary, library, texts):
    encoded = word_cache.WordCache(vocabulary.encode_texts).encode(
        pa.array(["x", *texts])[1:]
    )
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_unicode_character_classes_match_tiktoken(vocabulary, library):
    # The trailing contraction is split off only if the character is not punctuation or a symbol.
    samples = [
        f"{chr(code_point)}'s"
        for code_point in [*range(0xD800), *range(0xE000, 0x40000)]
    ]
    texts = [
        "".join(samples[start : start + 64]) for start in range(0, len(samples), 64)
    ]
    for text, token_ids in zip(texts, vocabulary.encode_texts(texts), strict=True):
        assert token_ids == library.encode_ordinary(text)


def test_split_keeps_long_non_latin_runs_intact():
    run_length = 2_000_000
    pieces = bpe.split("東" * run_length + "\u3000" * run_length + "🙂" * run_length)
    assert list(map(len, pieces)) == [run_length, run_length - 1, 1, run_length]


def test_cache_eviction_preserves_token_ids(vocabulary, library, monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 500)
    cache = word_cache.WordCache(vocabulary.encode_texts)
    rng = random.Random(0)
    for text in (random_text(rng, 100) for _ in range(10)):
        assert cache.encode(pa.array([text])).to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_merge_breaks_ties_by_leftmost_pair():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ba": 257,
        b"aab": 258,
    }
    assert bpe.Vocabulary(ranks).merge(b"aaa") == [256, ord("a")]
    assert bpe.Vocabulary(ranks).merge(b"baaaab") == [ord("b"), 256, 258]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, library
):
    rng = random.Random(0)
    long_texts = [
        random_text(rng, 100_000),
        "a" * 20_000,
        random_text(rng, 4000).replace(" ", ""),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>", *long_texts]),
        (None, "no id"),
        (4, "x"),
    ]
    docs = with_conflicting_columns(
        make_documents_from_rows(spark, rows), "token_ids decoded other"
    )
    actual = collect_sorted_by_id(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert len(actual) == len(rows) and actual == collect_sorted_by_id(
        bpe.round_trip(docs, vocabulary)
    )
    for row in actual:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert (row["decoded"].decode(), row["other"]) == (row["text"] or "", "mine")


def test_decode_ignores_null_and_unknown_token_ids(spark, vocabulary):
    rows = [(0, None), (1, []), (2, [None, -1, 50_256, 10**9, vocabulary.ranks[b"ok"]])]
    df = spark.createDataFrame(rows, "doc_id BIGINT, token_ids ARRAY<INT>")
    assert [
        row["decoded"] for row in collect_sorted_by_id(bpe.decode(df, vocabulary))
    ] == [b"", b"", b"ok"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
