"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r",
    "x",
    "12345 !!!",
    "naïve café 東京 🙂🙂",
    "nul\x00inside\x1cand\x85odd spaces  ",
    "twice the same",
    "twice the same",
]

CORPUS_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

SYLLABLES = "ba ke di fo gu ha je li mo nu pa re si to vu".split()


def random_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``num_words`` words of one to three random syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions to ``text``."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_documents_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with three partitions from ``(doc_id, text)`` pairs."""
    table = pa.Table.from_pylist(
        [{"doc_id": i, "text": t} for i, t in rows], CORPUS_SCHEMAS["documents"]
    )
    return spark.createDataFrame(table.select(["doc_id", "text"])).repartition(3)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return make_documents_from_rows(spark, enumerate(texts))


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    """Create a labels DataFrame from ``values``, with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(values)), "doc_id BIGINT, label INT")


def with_conflicting_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return docs.withColumns({name: lit("mine") for name in column_names.split()})


def collect_sorted_by_id(df: DataFrame) -> list[dict[str, Any]]:
    """Collect the rows as dicts sorted by ``doc_id``, with nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def write_corpus(data_dir: Path, **rows_by_table: list[dict[str, Any]]) -> str:
    """Write the corpus tables to ``data_dir``. Omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
