"""Tests for the quality classifier: held-out accuracy and a reference k-NN vote."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from meteolake.llm import quality
from meteolake.llm.training import draw_sample
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents,
    labels,
    random_text,
    make_documents_from_rows,
    with_conflicting_columns,
)

JUNK_GENERATORS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " > ".join(words),
    lambda words: " ".join(words[:2] * len(words)),
)


def examples(rng, count):
    targets = rng.choices([1, 0], [4, 1], k=count)
    texts = [random_text(rng, rng.randint(20, 200)) for _ in targets]
    return [
        t if is_clean else rng.choice(JUNK_GENERATORS)(t.split())
        for t, is_clean in zip(texts, targets)
    ], targets


@pytest.fixture(scope="module")
def model(spark):
    texts, targets = examples(random.Random(0), 400)
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, None, "a", "b"]), "label draw terms"
    )
    return quality.fit(docs, labels(spark, [*targets, 1, None, 7]), per_label=100)


def test_distinguishes_junk_from_prose_on_held_out_texts(spark, model):
    texts, targets = examples(random.Random(1), 700)
    scored_rows = collect_sorted_by_id(
        model.score(make_documents(spark, texts).coalesce(1))
    )
    assert [int(row["score"] >= 0.3) for row in scored_rows] == targets


def test_score_is_similarity_weighted_vote_of_ten_nearest_neighbours(model):
    rng = random.Random(2)
    mixed_texts = [
        f"{random_text(rng, 60 - n)} {JUNK_GENERATORS[0](random_text(rng, n).split())}"
        for n in range(5, 55, 2)
    ]
    expected = []
    for vector in quality.term_vectors(pa.array(mixed_texts)) @ model.axes:
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:10]
        weights = similarities[nearest] ** 8 * model.weights[nearest]
        expected.append(np.average(model.labels[nearest], weights=weights))
    assert any(0 < score < 1 for score in expected)
    assert model.vote(pa.array(mixed_texts)) == pytest.approx(expected, abs=1e-8)


def test_vote_includes_examples_tied_with_kth_neighbour(spark):
    tied_model = quality.fit(
        make_documents(spark, ["a b"] * 2), labels(spark, [0, 1]), neighbours=1
    )
    assert tied_model.vote(pa.array(["a b"])) == [0.5]


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(3)
    clean_text = random_text(rng, 200)
    text_with_junk = (
        f"{clean_text} {JUNK_GENERATORS[0](random_text(rng, 100_000).split())}"
    )
    rows = [
        (0, None),
        (1, " \n"),
        (2, text_with_junk),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
    ]
    scored_rows = collect_sorted_by_id(
        model.score(
            with_conflicting_columns(make_documents_from_rows(spark, rows), "score")
        )
    )
    assert [row["score"] for row in scored_rows] == [0, 0, 0, 1, 1, 1]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = quality.fit(make_documents(spark, []), labels(spark, []))
    assert [
        row["score"]
        for row in collect_sorted_by_id(
            empty_model.score(make_documents(spark, ["a", ""]))
        )
    ] == [0.5, 0]
    assert model.score(make_documents(spark, [])).collect() == []


def test_sample_is_bounded_deterministic_and_has_no_conflicting_labels(spark):
    docs = make_documents(spark, map(str, range(1000)))
    labels_df = labels(spark, [0] * 10 + [1] * 2000).union(labels(spark, [1, 0]))
    first, second = (
        draw_sample(df, labels_df, per_label=50) for df in (docs, docs.repartition(7))
    )
    assert first.population == {0: 9, 1: 990}
    assert dict(first.rows.groupBy("label").count().collect()) == {0: 9, 1: 50}
    assert sorted(first.rows.collect()) == sorted(second.rows.collect())
