"""Utilities for passing texts to Python workers as Arrow arrays and splitting them there."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meteolake.llm import arrays
from meteolake.workspace import ship_package

Columns = Mapping[str, Any]

# Intermediate arrays are tens of times larger than the text, so tasks process batches in chunks.
CHUNK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the Arrow batch size unless already configured.

    A running task holds several off-heap copies of a batch, and text batches reach Spark's default
    size limit.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Spark reuses its Python workers, so each would otherwise retain its peak memory allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def iter_chunks(
    values: pa.Array | pa.RecordBatch, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield slices of ``values`` that fit in ``max_bytes`` or contain a single row."""
    if len(values) > 1 and values.nbytes > max_bytes:
        middle = len(values) // 2
        yield from iter_chunks(values[:middle], max_bytes)
        yield from iter_chunks(values[middle:], max_bytes)
    elif len(values):
        yield values


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from ``input_col``, one value per row.

    Existing columns with the names in ``schema`` are replaced; all others stay in the JVM.
    """
    configure_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_udf(values: pa.Array) -> pa.Array:
        parts = (compute(chunk) for chunk in iter_chunks(values, chunk_bytes))
        result = pa.concat_arrays(
            [pa.record_batch(p, arrow_schema).to_struct_array() for p in parts]
        )
        release_memory()
        return result

    temp_col = f"_{uuid.uuid4().hex}"
    output_columns = {name: col(temp_col)[name] for name in spark_schema.names}
    # The generator blocks predicate pushdown, which would rerun the UDF in a second worker.
    pushdown_barrier = explode(array(compute_udf(input_col)))
    return (
        df.withColumn(temp_col, pushdown_barrier)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def map_chunks(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to each chunk of ``df``. Each call may return any number of rows."""
    configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, CHUNK_BYTES):
                yield pa.record_batch(compute(chunk), arrow_schema)
            release_memory()

    return df.mapInArrow(process_batches, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """Flattened words of a text batch, dictionary-encoded to process each distinct word once."""

    vocabulary: pa.Array
    entry: np.ndarray
    text: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split on ASCII whitespace. Word ``i`` is ``vocabulary[entry[i]]``, from ``text[i]``."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.not_equal(words, "")
        encoded = words.filter(non_empty).dictionary_encode()
        text_idx = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        word_counts = np.bincount(text_idx, minlength=len(texts))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_idx, word_counts
        )

    def phrase_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``width``-word n-gram.

        A text with at least one but fewer than ``width`` words produces a single n-gram.
        """
        positions = np.arange(len(self.entry)) + self.text * (width - 1)
        padded = np.zeros(
            len(self.entry) + (len(self.per_text) + 1) * (width - 1), np.uint64
        )
        padded[positions] = (hash_strings(self.vocabulary) | np.uint64(1))[self.entry]
        hashes = padded
        for shift in range(1, width):
            hashes = arrays.mix64(hashes[:-1]) + padded[shift:]
        is_phrase_start = padded[positions + width - 1] != 0
        is_phrase_start[arrays.run_starts(self.text)] = True
        return self.text[is_phrase_start], arrays.mix64(
            hashes[positions[is_phrase_start]]
        )
