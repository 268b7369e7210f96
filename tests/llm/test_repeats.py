"""Tests for suffix-array deduplication against brute-force sliding-window counts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meteolake.llm import anchors, arrays, bwt, repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    random_text,
    make_documents_from_rows,
    with_conflicting_columns,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes)
HYPOTHESIS_SETTINGS = settings(max_examples=200, deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(SMALL_ALPHABET_BYTES.filter(len), st.integers(1, 20))
def test_lcp_array_matches_common_prefix_lengths_up_to_threshold(text, threshold):
    block = np.frombuffer(text, np.uint8)
    suffix_array = bwt.suffix_array(block, threshold)
    rotations = [
        (text * (threshold + 1))[start : start + threshold] for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert bwt.lcp_array(block[suffix_array - 1], threshold).tolist() == [
        0,
        *prefix_lengths,
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5),
    st.integers(1, 8),
    st.integers(0, 8),
)
def test_each_window_is_in_one_segment_and_equal_windows_share_anchor(
    texts, anchor_size, extra_length
):
    length = anchor_size + extra_length
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = arrays.sizes_to_offsets([*map(len, texts)])
    positions = []
    anchors_by_window = defaultdict(set)
    segments = anchors.segment_texts(data, offsets, length, anchor_size)
    for text_index, start, count, anchor, _ in zip(*segments, strict=True):
        for position in range(start, start + count):
            positions.append((text_index, position))
            anchors_by_window[texts[text_index][position : position + length]].add(
                anchor
            )
    assert positions == [
        (i, p) for i, t in enumerate(texts) for p in range(len(t) - length + 1)
    ]
    assert all(
        len(window_anchors) == 1 for window_anchors in anchors_by_window.values()
    )


def assert_matches_brute_force(docs, length, **options):
    rows = collect_sorted_by_id(repeats.remove_repeats(docs, length, **options))
    assert len(rows) == docs.count()
    texts = [(row["text"] or "").encode() for row in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for row, text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        spans = [(span["begin"], span["end"]) for span in row["removed_spans"]]
        assert spans == [match.span() for match in re.finditer(b"\1+", mask)]
        assert row["kept_bytes"] == bytes(
            b for b, is_removed in zip(text, mask) if not is_removed
        )
    return rows


def test_removes_duplicates_shared_passages_and_periodic_texts_at_typical_length(spark):
    rng = random.Random(1)
    passage = random_text(rng, 120)
    long_text = random_text(rng, 30_000)
    at_threshold = "".join(rng.choices("abcdef", k=400))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[90_000:91_000],
        "ab" * 50_000,
        "z" * 401,
        "y" * 400,
    ]
    texts += [
        f"{random_text(rng, 50)} {passage} {random_text(rng, 50)}" for _ in range(20)
    ]
    texts += [apply_random_edits(rng, passage, 2) for _ in range(10)] + [
        random_text(rng, 200)
    ] * 3
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{at_threshold[1:]}6",
        at_threshold[:200],
        at_threshold[200:],
    ]
    assert_matches_brute_force(make_documents(spark, texts), 400)


@pytest.mark.parametrize(
    ("length", "group_bytes"), [(1, 1000), (14, 100_000), (20, 60)]
)
def test_splitting_skewed_anchors_does_not_change_result(spark, length, group_bytes):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 90))) for _ in range(150)
    ]
    assert_matches_brute_force(
        make_documents(spark, [*texts, "c"]), length, group_bytes=group_bytes
    )


def test_handles_edge_case_ids_conflicting_columns_and_split_utf8_characters(spark):
    rows = [(1, "a repeated row"), (1, "a repeated row"), (1, "another text, same id")]
    rows += [(None, "1 shared start é"), (None, "2 shared start è"), (None, None)]
    docs = with_conflicting_columns(
        make_documents_from_rows(spark, rows),
        "source data copies removed_spans kept_bytes",
    )
    deduplicated = assert_matches_brute_force(docs, 10)
    assert sorted(row["kept_text"] for row in deduplicated) == [
        "",
        "",
        "",
        "1",
        "2",
        rows[2][1],
    ]
    assert {(row["source"], row["data"]) for row in deduplicated} == {("mine", "mine")}


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(make_documents(spark, [])).collect() == []


def test_word_and_byte_level_repeats_merge_into_maximal_spans(spark):
    rng, min_words, length = random.Random(7), 5, 24
    vocabulary = ["a ", "b ", "c\n", "é ", "de  ", "longer ", "muchlongerword "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(80)),
    ]
    encoded = [(text or "").encode() for text in texts]
    occurrences = defaultdict(list)
    for doc_id, data in enumerate(encoded):
        word_matches = list(re.finditer(rb"\S+", data))
        word_spans = [
            (a.start(), b.end())
            for a, b in zip(word_matches, word_matches[min_words - 1 :])
        ]
        byte_spans = [
            (begin, begin + length) for begin in range(len(data) - length + 1)
        ]
        for rule, spans in enumerate([word_spans, byte_spans]):
            for begin, end in spans:
                occurrences[rule, data[begin:end]].append((doc_id, begin, end))
    masks = [bytearray(len(data)) for data in encoded]
    for doc_id, begin, end in (
        occurrence
        for group in occurrences.values()
        if group[1:]
        for occurrence in group
    ):
        masks[doc_id][begin:end] = b"x" * (end - begin)
    deduplicated = collect_sorted_by_id(
        repeats.remove_repeats(
            make_documents(spark, texts), length, min_words=min_words
        )
    )
    expected = [[match.span() for match in re.finditer(b"x+", mask)] for mask in masks]
    assert [
        [tuple(span.values()) for span in row["removed_spans"]] for row in deduplicated
    ] == expected


def test_periodic_text_yields_one_row_per_distinct_phrase():
    batch = pa.record_batch(
        {"source": [0, 1], "data": [b"a b " * 500, b"a b a longerword a b a"]}
    )
    rows = (
        pa.table(repeats._short_phrases(3, 6, batch)).drop_columns("digest").to_pylist()
    )
    actual = sorted(tuple(row.values()) for row in rows)
    assert actual == [
        (0, 0, 1997, 499),
        (0, 2, 1999, 499),
        (1, 0, 5, 1),
        (1, 17, 22, 1),
    ]


def test_self_overlapping_phrase_counts_as_repeat(spark):
    docs = make_documents(spark, ["x a a a a y", "x b b b y", "c d c d c", "e f e f"])
    deduplicated = collect_sorted_by_id(repeats.remove_repeats(docs, 100, min_words=3))
    assert [row["kept_text"] for row in deduplicated] == [
        "x  y",
        "x b b b y",
        "",
        "e f e f",
    ]
