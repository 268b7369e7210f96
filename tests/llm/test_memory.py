"""Tests for the memory overhead of tasks."""

from __future__ import annotations

import mmap
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from meteolake.llm import repeats
from meteolake.llm.texts import BATCH_BYTES, map_chunks, with_computed_columns
from meteolake.llm.word_cache import WordCache
from tests.llm.support import collect_sorted_by_id, make_documents
from tests.support import get_physical_plan, settings


@pytest.mark.parametrize("per_row", [False, True])
def test_worker_releases_memory_after_each_batch(spark, per_row):
    def get_rss_mb():
        return (
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20
        )

    def measure_rss_growth(chunk):
        baseline_mb = get_rss_mb()
        allocations = [pa.repeat(1, 1 << 17) for _ in range(200)]
        growth_mb = get_rss_mb() - baseline_mb
        return {"share": np.full(len(chunk), growth_mb / len(allocations))}

    df = spark.range(30_000, numPartitions=1)
    schema = "share DOUBLE"
    if per_row:
        result_df = with_computed_columns(df, col("id"), measure_rss_growth, schema)
    else:
        result_df = map_chunks(df, measure_rss_growth, schema)
    # Memory retained from the previous batch would be reused, so the worker's RSS would not grow.
    assert result_df.collect()[-1].share > 0.75


def test_lookup_does_not_index_entire_word_cache():
    cache = WordCache(lambda words: [[int(word)] for word in words])
    numbers = list(range(100_000, 300_000))
    text = "".join(f" {number}" for number in numbers)
    assert cache.encode(pa.array([text])).to_pylist() == [numbers]
    allocated_before = pa.default_memory_pool().total_bytes_allocated()
    encoded = cache.encode(pa.array([" 7 123456 7", "", " 299999"]))
    assert (
        pa.default_memory_pool().total_bytes_allocated() - allocated_before
        < 5 * len(text)
    )
    assert encoded.to_pylist() == [[7, 123456, 7], [], [299999]]


def test_long_text_segments_are_emitted_in_bounded_batches(spark, monkeypatch):
    # Synthetic random hex digits with no repeated passages.
    passage = random.Random(1).randbytes(1_500_000).hex()
    docs = make_documents(spark, [f"<{passage}>", f"[{passage}]"])
    emitted_bytes = spark.sparkContext.accumulator(0)
    excess_bytes = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs).mapInArrow

    def record_batch_size(batch):
        emitted_bytes.add(batch.nbytes)
        excess_bytes.add(max(0, batch.nbytes - BATCH_BYTES))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: map(record_batch_size, func(batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", spy_map_in_arrow)
    deduplicated = collect_sorted_by_id(
        repeats.remove_repeats(docs).select("doc_id", "kept_text")
    )
    assert [row["kept_text"] for row in deduplicated] == ["<>", "[]"]
    assert emitted_bytes.value > BATCH_BYTES
    assert excess_bytes.value == 0


def test_texts_are_shuffled_once_to_fetch_segments(spark, monkeypatch):
    plans = []
    original_materialize = repeats.materialize_measured

    def spy_materialize(df, *args):
        plans.append(get_physical_plan(df))
        return original_materialize(df, *args)

    monkeypatch.setattr(repeats, "materialize_measured", spy_materialize)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated = collect_sorted_by_id(
            repeats.remove_repeats(
                make_documents(spark, ["1 shared 2", "3 shared 4"]), 8
            )
        )
    assert [row["kept_text"] for row in deduplicated] == ["12", "34"]
    assert [len(re.findall(r"Exchange \S+source#", plan)) for plan in plans] == [1]
