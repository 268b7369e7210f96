"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import duckdb
import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from meteolake.llm import corpus, queries, stages
from tests.llm.support import (
    collect_sorted_by_id,
    apply_random_edits,
    random_text,
    make_documents_from_rows,
    with_conflicting_columns,
    write_corpus,
)

PER_DOCUMENT_QUERIES = [
    queries.bpe_round_trip,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.license_findings,
    queries.repeated_passages,
]


@pytest.fixture(scope="module")
def no_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus with known defects.

    IDs ending in 1 are junk, 2 are toxic, 3 are near-duplicates and 4 share a passage.
    """
    rng, texts = random.Random(0), []
    passage = random_text(rng, 150)
    for doc_id in range(300):
        text = random_text(rng, 150)
        # The insult is made up for the test.
        variants = {
            1: text.upper().replace(" ", "!! "),
            2: f"grobnik {text} grobnik grobnik",
        }
        variants |= {
            3: texts[2:] and apply_random_edits(rng, texts[-3], 1),
            4: f"{text}.\n{passage}",
        }
        texts.append(variants.get(doc_id % 10, text))
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            {"doc_id": i, "text": t, "n_chars": len(t)} for i, t in enumerate(texts)
        ],
        labels=[
            {"doc_id": i, "quality": int(i % 10 != 1), "toxic": int(i % 10 == 2)}
            for i in range(200)
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        *PER_DOCUMENT_QUERIES,
        queries.packed_pieces,
        queries.embedding_neighbours,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert collect_sorted_by_id(result_df) == expected.sort_by("doc_id").to_pylist()


def test_near_duplicate_groups_count_every_link(spark, tmp_path):
    rng = random.Random(3)
    text = random_text(rng, 200)
    texts = [text, text, f"{text} one", f"{text} two", random_text(rng, 200), None]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    results = collect_sorted_by_id(
        queries.near_duplicate_groups(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [row["n_links"] for row in results] == [3, 3, 3, 3, 0, 0]


def test_bpe_round_trip_preserves_all_sample_documents(spark, sample_dir):
    docs = corpus.read(spark, sample_dir, "documents")
    rows = queries.bpe_round_trip(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()
        for row in rows
    )


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "telling"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", "true"),
        # Junk documents inherit their source text's toxic label, even if its words are gone.
        (
            queries.toxicity_scores,
            "labels",
            "toxic",
            "predicted",
            "toxic = 0 OR quality = 1",
        ),
        (queries.quality_scores, "labels", "quality", "predicted", "true"),
    ],
)
def test_held_out_accuracy_per_label(
    spark, largest_dir, query, table, truth, guess, telling
):
    held_out_df = query(spark, largest_dir).filter("held_out")
    labels_df = corpus.read(spark, largest_dir, table).filter(telling)
    by_label = held_out_df.join(labels_df, "doc_id").groupBy(truth)
    accuracies = by_label.agg(expr(f"avg(int({truth} = {guess}))")).collect()
    assert len(accuracies) >= 2 and min(accuracy for _, accuracy in accuracies) >= 0.95


def test_license_findings_count_only_base_phrases(spark, tmp_path):
    texts = ["x MIT-License; CC0, Apache license, mit license", None]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    findings = [
        row[:7] for row in sorted(queries.license_findings(spark, corpus_dir).collect())
    ]
    assert findings == [
        (0, 8, 3, 1, 6, "apache,mit", "apache,cc0,mit"),
        (1, 0, 0, None, None, "", ""),
    ]


def test_pipeline_packs_documents_that_pass_all_stages(spark, planted):
    chunks = corpus_pipeline.run(spark, planted).collect()
    original_token_counts = dict(
        queries.packed_pieces(spark, planted).select("doc_id", "doc_tokens").collect()
    )
    assert {row.doc_id for row in chunks} == {
        i for i in range(300) if i % 10 not in (1, 2, 3)
    }
    assert all(
        (row.doc_tokens < original_token_counts[row.doc_id]) == (row.doc_id % 10 == 4)
        for row in chunks
    )
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in chunks)


def test_removes_repeats_over_fifty_words_regardless_of_byte_length(spark, no_corpus):
    rng = random.Random(2)
    over_limit, at_limit = (
        " ".join(rng.choices("abcdefgh", k=n_words)) for n_words in (51, 50)
    )
    texts = [
        f"one {over_limit} two",
        f"three {over_limit}",
        over_limit,
        f"four {at_limit} five",
        f"six {at_limit} ten",
    ]
    result_df = stages.cut_repeated_passages(
        spark, make_documents_from_rows(spark, enumerate(texts)), no_corpus
    )
    assert [row["text"] for row in collect_sorted_by_id(result_df)] == [
        "one  two",
        "three ",
        *texts[3:],
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [3, 3, 4, None]),
        ("toxicity", [1, 2, 3, 3, 4, None]),
        ("near_duplicates", [1, 2, 3, 4, None]),
        ("repeated_passages", [1, 2, 4, None]),
    ],
)
def test_stage_returns_retained_edge_case_rows_unchanged(spark, planted, name, kept):
    rng = random.Random(1)
    duplicate_text = random_text(rng, 150)
    long_text = random_text(rng, 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, long_text),
        (None, random_text(rng, 150)),
    ]
    docs = with_conflicting_columns(
        make_documents_from_rows(spark, rows),
        "score row kept_text component_id col1 a.b",
    )
    docs = docs.withColumn("n_chars", lit(None).cast("bigint"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, planted)
    assert result_df.dtypes == docs.dtypes
    assert [row["doc_id"] for row in collect_sorted_by_id(result_df)] == kept
    assert set(result_df.collect()) <= set(docs.collect())
