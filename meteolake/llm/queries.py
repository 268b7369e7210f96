"""Queries that run each corpus operator on a data directory and summarize its output.

The classifiers are trained on all but one fold of the documents. That fold is flagged as
``held_out``, so test accuracy can be computed from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meteolake.llm import (
    bpe,
    corpus,
    jaccard,
    language,
    licenses,
    neighbours,
    repeats,
    stages,
)

# Notice phrases for the three most common licences, which the licence report counts separately.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read(spark, data_dir, "documents").select("doc_id", "text")


def _to_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    new_columns = {"held_out": held_out, "predicted": predicted}
    return scored_df.withColumns(new_columns).select(
        "doc_id", "held_out", "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(
        corpus.tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.round_trip(_read_documents(spark, data_dir), vocabulary).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.in_fold(0, 5)
    predictions_df = language.fit(docs.filter(~held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 90% Jaccard similarity on three-word shingles."""
    return jaccard.find_similar_documents(
        _read_documents(spark, data_dir), width=3, percent=90
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i:i + 2], ' '))) AS shingles
    FROM split
),
shingles AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = _read_documents(spark, data_dir)
    scored_df = stages.toxicity_model(spark, data_dir).score(docs)
    return _to_predictions(
        scored_df, corpus.in_fold(*stages.TOXICITY_TEST_FOLD), stages.TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    docs = _read_documents(spark, data_dir)
    scored_df = stages.quality_model(spark, data_dir).score(docs)
    return _to_predictions(
        scored_df, corpus.in_fold(*stages.QUALITY_TEST_FOLD), stages.QUALITY_THRESHOLD
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed training sequences."""
    return stages.pack_sequences(
        spark, _read_documents(spark, data_dir), data_dir
    ).drop("ids")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document names and positions of the three most common notices."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return (
        licenses.scan(_read_documents(spark, data_dir))
        .withColumn("base", base_notices)
        .selectExpr(
            "doc_id",
            "n_words",
            "CAST(size(base) AS BIGINT) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
            "terms",
        )
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each with an id divisible by 100."""
    vectors_df = corpus.read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), k=10
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes and return per-document counts and a digest of what remains."""
    return repeats.remove_repeats(
        _read_documents(spark, data_dir), min_length=400
    ).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "CAST(size(removed_spans) AS BIGINT) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
