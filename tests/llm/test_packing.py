"""Tests for packing: each token is in one chunk, and sequences are contiguous and nearly full."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meteolake.llm import corpus, packing
from meteolake.llm.packing import BestFitPacker, DocumentChunk
from meteolake.llm.token_ids import load_encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    make_documents_from_rows,
    with_conflicting_columns,
)


def make_piece(doc_id: int, size: int) -> DocumentChunk:
    return DocumentChunk(doc_id, 0, size, np.arange(size))


def window_contents(windows) -> list[list[tuple[int, int]]]:
    return [
        [(chunk.doc_id, len(chunk.ids)) for chunk in window.pieces]
        for window in windows
    ]


def sequence_sizes(chunks) -> list[int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(chunks, key=lambda row: row["offset"]):
        assert row["offset"] == sum(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(row["length"])
    return [sum(lengths) for lengths in sequences.values()]


def test_uses_best_fit_and_emits_fullest_window_when_none_fits():
    packer = BestFitPacker(length=10, max_open=2, max_padding=9)
    assert [
        w for i, n in enumerate([5, 7, 2]) for w in packer.place(make_piece(i, n))
    ] == []
    assert window_contents(packer.place(make_piece(3, 6))) == [[(1, 7), (2, 2)]]
    assert window_contents(packer.drain()) == [[(3, 6)], [(0, 5)]]


def test_fills_window_exceeding_max_padding_before_emitting():
    packer = BestFitPacker(length=10, max_open=1, max_padding=1)
    assert window_contents(packer.place(make_piece(0, 26))) == [[(0, 10)], [(0, 10)]]
    assert window_contents(packer.place(make_piece(1, 7))) == [[(0, 6), (1, 4)]]
    assert [chunk.start for chunk in packer.windows[0].pieces] == [4]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_chunks_match_tokenizer_output(spark, name):
    rng = random.Random(0)
    path = corpus.tokenizer_file(name)
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", random_text(rng, 20_000)]
    texts += [random_text(rng, rng.randint(1, 150)) for _ in range(400)]
    docs = make_documents(spark, texts).repartition(10)
    chunks = collect_sorted_by_id(
        packing.pack(docs, path, 1, length=256, open_windows=4, max_padding=2)
    )

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        expected_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        doc_chunks = sorted(
            (row for row in chunks if row["doc_id"] == doc_id), key=lambda r: r["start"]
        )
        assert (
            np.frombuffer(b"".join(row["ids"] for row in doc_chunks), "<u4").tolist()
            == expected_ids
        )
        assert [*(r["start"] for r in doc_chunks), len(expected_ids)] == [
            0,
            *accumulate(r["length"] for r in doc_chunks),
        ]
        assert {row["doc_tokens"] for row in doc_chunks} == {len(expected_ids)}
    sizes = sequence_sizes(chunks)
    assert max(sizes) == 256
    assert sum(size < 254 for size in sizes) <= 2


def test_fast_encoder_matches_tokenizer_on_unicode_and_whitespace():
    path = corpus.tokenizer_file("byte_bpe_50k.json")
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    encode = load_encoder(path)
    alphabet = [
        *" \n\t's1a.\xa0\xad\x85" * 3000,
        *map(chr, range(0x3100)),
        *"東京🙂\U00010d50",
    ]
    for text in ("".join(rng.choices(alphabet, k=100_000)), " " * 1_100_000 + "x"):
        assert encode(pa.array([text])).to_pylist() == [tokenizer.encode(text).ids]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = make_documents_from_rows(spark, [(1, "same"), (1, "same"), (None, None)])
    docs = with_conflicting_columns(docs, "ids start length offset leftover")
    chunks = collect_sorted_by_id(
        packing.pack(docs, corpus.tokenizer_file("byte_bpe_50k.json"), 1)
    )
    assert [(row["doc_id"], row["length"]) for row in chunks] == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
    assert sequence_sizes(chunks) == [5]


def test_empty_input_returns_no_rows(spark):
    path = corpus.tokenizer_file("byte_bpe_50k.json")
    assert packing.pack(make_documents(spark, []), path, 1).collect() == []
