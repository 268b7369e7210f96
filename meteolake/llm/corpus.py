"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from meteolake.sources import tables


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(tables.path(data_dir, table))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for the documents in ``fold``, assigned by the CRC32 of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
