"""Tests for toxicity scoring. All insults and example sentences are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meteolake.llm import toxic_terms, training
from meteolake.llm.lexicon import FuzzyLexicon, allowed_edits
from meteolake.llm.toxicity import ToxicityModel
from tests.llm.support import (
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    labels,
    random_text,
    make_documents_from_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

KNOWN_TERMS_MODEL = ToxicityModel.from_terms(["grobnik", "snarfle*", "zog"])


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(st.from_regex(r"[ab]{1,10}\*?", fullmatch=True)),
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=10),
)
def test_automaton_matches_exactly_the_terms_within_allowed_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words:
        prefixes = [word[:end] for end in range(1, len(word) + 1)]
        distances = {
            term: min(
                edit_distance(term.strip("*"), candidate)
                for candidate in (prefixes if "*" in term else [word])
            )
            for term in terms
        }
        assert lexicon.matches(word) == {
            t: n for t, n in distances.items() if n <= allowed_edits(t)
        }


def test_evidence_depends_on_spelling_and_context():
    expected = {
        "a Grobnik.": 1.0,
        "a gr0bn1k,snarflesome": 1.0,
        "a grobnick": 0.7,
        "a zag and a grabnick": 0.0,
        "you": 0.0,
        "zog": 1.0,
        "you are a grobnik": 2.0,
        "you, one two three four five six grobnik": 1.0,
        'it reads "you are a grobnik".': 0.2,
        '"hello" you grobnik "bye"': 2.0,
        "somebody said grobnik": 0.5,
    }
    assert (
        dict(
            zip(expected, KNOWN_TERMS_MODEL.judge(pa.array(list(expected)))["evidence"])
        )
        == expected
    )


def test_flags_abuse_including_misspellings_but_not_quotations():
    texts = ["you grobnick", "grobnik snarfles", 'the sign read "you grobnik snarfles"']
    assert (KNOWN_TERMS_MODEL.judge(pa.array(texts))["score"] >= 0.7).tolist() == [
        True,
        True,
        False,
    ]


def examples(rng, count):
    targets = rng.choices([0, 1], [5, 1], k=count)
    texts = []
    for is_toxic in targets:
        insults = [
            rng.choice(["grobnik", f"snarf{random_text(rng, 1)}"])
            for _ in range(3 * is_toxic)
        ]
        # A benign word that is one edit away from an insult.
        benign_words = ["grobnix"] * rng.randint(0, 4)
        words = [
            *random_text(rng, rng.randint(10, 150)).split(),
            *insults,
            *benign_words,
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
    return texts, targets


@pytest.fixture(scope="module")
def learned(spark):
    texts, targets = examples(random.Random(0), 500)
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, None, "", "a"]), "label term hits"
    )
    return toxic_terms.fit(
        docs, labels(spark, [*targets, 1, 0, None]), known_terms=["zog"]
    )


def test_learned_terms_detect_held_out_toxic_documents(spark, learned):
    texts, targets = examples(random.Random(1), 400)
    scored_rows = collect_sorted_by_id(learned.score(make_documents(spark, texts)))
    assert [int(row["score"] >= 0.7) for row in scored_rows] == targets
    assert {term for term, _ in learned.weights} == {"grobnik", "snarf*", "zog"}
    assert ("snarf*", 1) in learned.weights and ("grobnik", 1) not in learned.weights


def rare_words(rng, count):
    return ["".join(rng.choices("cqwxyzmtlr", k=10)) for _ in range(count)]


def test_near_duplicates_of_long_toxic_text_do_not_bias_learned_terms(spark):
    rng = random.Random(3)
    texts, targets = examples(rng, 500)
    benign_words = rare_words(rng, 400)
    near_duplicates = [
        apply_random_edits(rng, " ".join([*benign_words, "you grobnik"]), 3)
        for _ in range(250)
    ]
    model = toxic_terms.fit(
        make_documents(spark, texts + near_duplicates),
        labels(spark, targets + [1] * 250),
    )
    assert {term for term, _ in model.weights} == {"grobnik", "snarf*"}
    test_texts, test_targets = examples(rng, 200)
    flagged = (
        model.judge(pa.array([*test_texts, " ".join(benign_words)]))["score"] >= 0.7
    )
    assert flagged.tolist() == [*test_targets, 0]


def test_large_lexicon_is_not_truncated(spark):
    rng = random.Random(4)
    insults = [
        a + b + c for a in "cqwxyzmtlrs" for b in "cqwxyzmtlr" for c in "cqwxyzmtlr"
    ]
    toxic_words = [
        word for _ in range(12) for word in rng.sample(insults, len(insults))
    ]
    toxic_texts = [
        " ".join(toxic_words[start : start + 5])
        for start in range(0, len(toxic_words), 5)
    ]
    clean_texts = [random_text(rng, 5) for _ in range(4000)]
    targets = [1] * len(toxic_texts) + [0] * len(clean_texts)
    model = toxic_terms.fit(
        make_documents(spark, toxic_texts + clean_texts), labels(spark, targets)
    )
    assert len(model.weights) == len(insults)
    assert {term for term, _ in model.weights} == set(insults)


def test_multi_pass_fit_matches_single_pass_fit(spark, monkeypatch):
    rng = random.Random(5)
    insults = [stem + suffix for stem in rare_words(rng, 4) for suffix in ("", "s")]
    targets = rng.choices([0, 1], [3, 1], k=300)
    texts = [
        " ".join([random_text(rng, 40), *rng.sample(insults, 3 * is_toxic)])
        for is_toxic in targets
    ]
    single_pass_model = toxic_terms.fit(
        make_documents(spark, texts), labels(spark, targets)
    )
    monkeypatch.setattr(toxic_terms, "_TERMS_PER_PASS", 3)
    assert (
        toxic_terms.fit(make_documents(spark, texts), labels(spark, targets))
        == single_pass_model
    )
    assert single_pass_model.judge(pa.array(insults))["evidence"].all()


def test_near_duplicates_count_once_per_label(spark):
    rng = random.Random(6)
    text = random_text(rng, 200)
    texts = [
        text,
        f"{text} hello",
        f"{text} grobnik",
        f"{text} you grobnik",
        random_text(rng, 200),
    ]
    sample = training.draw_sample(
        make_documents(spark, texts), labels(spark, [0, 0, 1, 1, 1]), 10
    )
    deduplicated = training.deduplicate_sample(sample).rows.collect()
    assert sorted(row.label for row in deduplicated) == [0, 1, 1]


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    long_text = random_text(random.Random(2), 200_000) + " you grobnik"
    rows = [
        (0, None),
        (1, ""),
        (2, "x" * 100_000),
        (3, long_text),
        (3, long_text),
        (None, long_text),
    ]
    scored_rows = collect_sorted_by_id(
        KNOWN_TERMS_MODEL.score(
            with_conflicting_columns(
                make_documents_from_rows(spark, rows), "score evidence n_words"
            )
        )
    )
    assert [row["score"] for row in scored_rows[:3]] == [0, 0, 0]
    assert [row["score"] > 0.7 for row in scored_rows[3:]] == [True] * 3


def test_handles_empty_training_set_and_empty_input(spark):
    empty_model = toxic_terms.fit(make_documents(spark, []), labels(spark, []))
    assert empty_model.score(make_documents(spark, ["you grobnik"])).first().score == 0
    assert KNOWN_TERMS_MODEL.score(make_documents(spark, [])).collect() == []
    blank_text_model = toxic_terms.fit(
        make_documents(spark, [None, ""]), labels(spark, [0, 1])
    )
    assert not blank_text_model.weights


def test_filter_on_score_evaluates_udf_once(spark):
    flagged_df = KNOWN_TERMS_MODEL.score(
        make_documents(spark, ["you grobnik", "hello"])
    ).filter("score >= 0.7")
    assert get_physical_plan(flagged_df).count("ArrowEvalPython") == 1
    assert [row.doc_id for row in flagged_df.collect()] == [0]
