"""Tests for language identification: held-out accuracy and a reference kernel implementation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from meteolake.llm import language
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents,
    random_text,
    make_documents_from_rows,
    with_conflicting_columns,
)

# Synthetic languages that share most of their letters.
LANGUAGES = {
    "aa": "ka ri to mu se na".split(),
    "bb": "ak ir to um se an".split(),
    "cc": "kra rit sto mu é 東".split(),
}


def make_labelled_documents(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")


def examples(rng, count):
    langs = rng.choices(list(LANGUAGES), [20, 3, 1], k=count)
    return [
        (random_text(rng, rng.randint(10, 60), LANGUAGES[lang]), lang) for lang in langs
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "zz"), ("ka ri", None)]
    return language.fit(
        make_labelled_documents(
            spark, examples(random.Random(0), 600) + invalid_examples
        ),
        40,
        30,
    )


def test_classifies_held_out_texts_including_rare_language(spark, model):
    predictions = model.predict(
        make_labelled_documents(spark, examples(random.Random(1), 300))
    ).collect()
    assert model.languages == tuple(LANGUAGES)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def char_ngrams(text):
        return {
            f" {text} "[i : i + n]
            for n in (1, 2, 3, 4)
            for i in range(len(text) + 3 - n)
        }

    def kernel(rows, columns):
        pairs = [[(char_ngrams(a), char_ngrams(b)) for b in columns] for a in rows]
        return np.array(
            [[len(a & b) / math.sqrt(len(a) * len(b)) for a, b in r] for r in pairs]
        )

    rng = random.Random(2)
    train_pairs = [
        (random_text(rng, 4, LANGUAGES[lang]), lang) for lang in [*LANGUAGES] * 4
    ]
    train_texts = [text for text, _ in train_pairs]
    test_texts = [random_text(rng, 4, s) for s in LANGUAGES.values()]
    targets = np.array(
        [[label == lang for lang in LANGUAGES] for _, label in train_pairs], float
    )
    coefficients = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)), targets
    )
    predictions = collect_sorted_by_id(
        language.fit(make_labelled_documents(spark, train_pairs)).predict(
            make_documents(spark, test_texts)
        )
    )
    expected = (kernel(test_texts, train_texts) @ coefficients).max(axis=1)
    assert [row["score"] for row in predictions] == pytest.approx(expected, abs=0.03)


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = "1 " * 100_000 + random_text(random.Random(3), 50, LANGUAGES["bb"])
    rows = [
        (0, None),
        (1, ""),
        (2, "123 !? 🙂"),
        (3, long_text),
        (3, long_text),
        (None, long_text),
    ]
    predictions = collect_sorted_by_id(
        model.predict(
            with_conflicting_columns(
                make_documents_from_rows(spark, rows), "lang_pred score label"
            )
        )
    )
    assert [row["lang_pred"] for row in predictions] == ["und"] * 3 + ["bb"] * 3
    assert [row["score"] for row in predictions] == [0] * 3 + [
        predictions[3]["score"]
    ] * 3


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = language.fit(
        with_conflicting_columns(make_labelled_documents(spark, []), "label draw")
    )
    assert empty_model.predict(make_documents(spark, ["ka ri"])).collect() == [
        (0, "ka ri", "und", 0.0)
    ]
    assert model.predict(make_documents(spark, [])).collect() == []
