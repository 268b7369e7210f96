"""Pipeline stages that turn a data directory's documents into training sequences.

Each stage takes a session, the previous stage's documents and the data directory. All but the last
preserve their input columns, regardless of name, and all accept an empty DataFrame. The classifiers
are trained on the labelled documents in the data directory, so a text's score does not depend on
upstream stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size, struct, when

from meteolake.llm import corpus, jaccard, packing, quality, repeats, toxic_terms
from meteolake.llm.toxicity import ToxicityModel

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
# (held-out fold, number of folds) for each classifier.
QUALITY_TEST_FOLD = (0, 5)
TOXICITY_TEST_FOLD = (1, 3)

# A repeated passage is removed if it reaches either the word or the byte threshold.
REPEAT_WORDS = 51
REPEAT_BYTES = 250
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1

# The columns that operators read. Others are nested or renamed so outputs cannot overwrite them.
_INPUT_COLUMNS = ("doc_id", "text")


def _training_data(
    spark: SparkSession, data_dir: str, label_col: str, test_fold: tuple[int, int]
) -> tuple[DataFrame, DataFrame]:
    labels_df = corpus.read(spark, data_dir, "labels").filter(
        ~corpus.in_fold(*test_fold)
    )
    docs = corpus.read(spark, data_dir, "documents")
    return docs, labels_df.selectExpr("doc_id", f"{label_col} AS label")


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    return quality.fit(*_training_data(spark, data_dir, "quality", QUALITY_TEST_FOLD))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in ``data_dir``."""
    return toxic_terms.fit(
        *_training_data(spark, data_dir, "toxic", TOXICITY_TEST_FOLD)
    )


def _nest_original_row(docs: DataFrame) -> DataFrame:
    return docs.select(*_INPUT_COLUMNS, struct("*").alias("row"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that score below the quality threshold, including null and blank texts."""
    scored_df = quality_model(spark, data_dir).score(_nest_original_row(docs))
    return scored_df.filter(col("score") >= QUALITY_THRESHOLD).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null and blank texts are kept."""
    scored_df = toxicity_model(spark, data_dir).score(_nest_original_row(docs))
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Documents are linked by at least 80% Jaccard similarity on five-word shingles. Rows with the
    same id are deduplicated to one. Rows with a null id or no words are never grouped.
    """
    groups_df = jaccard.find_similar_documents(
        docs, width=5, percent=80, count_links=False
    )
    canonical_ids_df = groups_df.filter("doc_id = component_id").select("doc_id")
    max_hash_row = expr(
        "max_by(struct(*), struct(sha2(coalesce(text, ''), 256))) AS row"
    )
    unique_docs_df = docs.groupBy("doc_id").agg(max_hash_row)
    deduplicated_df = unique_docs_df.join(
        canonical_ids_df, "doc_id", "left_semi"
    ).select("row.*")
    return deduplicated_df.unionAll(docs.filter("doc_id IS NULL"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur more than once and update ``n_chars``.

    Documents that become empty are dropped. Documents without repeats pass through unchanged,
    including those with null text.
    """
    temp_names = {
        name: f"_{i}"
        for i, name in enumerate(docs.columns)
        if name not in _INPUT_COLUMNS
    }
    renamed_df = docs.toDF(*(temp_names.get(name, name) for name in docs.columns))
    cleaned_df = repeats.remove_repeats(
        renamed_df, REPEAT_BYTES, min_words=REPEAT_WORDS
    )
    has_repeats = size("removed_spans") > 0
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}

    def build_column(name: str) -> Column:
        old = col(temp_names.get(name, name))
        return (
            when(has_repeats, updates[name]).otherwise(old) if name in updates else old
        ).alias(name)

    return cleaned_df.filter(~has_repeats | (col("kept_text") != "")).select(
        *map(build_column, docs.columns)
    )


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its ``ids`` and checksum."""
    tokenizer_path = corpus.tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return packing.pack(docs, tokenizer_path, SEPARATOR_ID, SEQUENCE_TOKENS).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
