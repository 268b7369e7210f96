"""Suffix-array deduplication: remove every long passage that occurs more than once.

An index of the whole corpus does not fit in one task, so it is sharded without losing matches:

1. Split texts into segments by anchor. Identical windows have the same anchor (see ``anchors``).
2. Drop segments whose anchor is unique, since they cannot contain a repeat. This only shuffles
   keys. Deduplicate identical segments into one row with a count.
3. Partition the remaining segments into blocks by anchor. Build a suffix array per block and find
   identical windows by interval expansion on its Burrows-Wheeler transform (see ``bwt``).
4. Repeat these steps with longer anchors for segments whose anchor is too frequent for one block.
   The longest anchor is the whole window, at which point a group deduplicates to a single row.

Passages that only meet the word-count threshold are rare, and are matched by a 128-bit hash.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from meteolake.llm import anchors, arrays, bwt
from meteolake.llm.texts import (
    CHUNK_BYTES,
    Columns,
    flatten_bytes,
    map_chunks,
    configure_workers,
    release_memory,
    with_computed_columns,
)
from meteolake.workspace import (
    materialize,
    materialize_measured,
    materialize_with_cleanup,
)

_MAX_LENGTH = 1 << 16
_BLOCK_BYTES = 1 << 19
_WHITE_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# Nullable to match a materialized key: casting the join key would shuffle and sort all texts again.
_SOURCE_TYPE = "STRUCT<id: BIGINT, checksum: BIGINT>"
_WINDOW_RUNS = pa.schema(
    {"digest": pa.binary(), "first": pa.int64(), "count": pa.int64()}
)


def _compute_segments(length: int, anchor_bytes: int, texts: pa.RecordBatch) -> Columns:
    data, offsets = flatten_bytes(texts["data"])
    segments = anchors.segment_texts(data, offsets, length, anchor_bytes)
    starts = offsets[segments.text] + segments.start
    spans = zip(
        starts.tolist(), (starts + segments.windows + length - 1).tolist(), strict=True
    )
    content = memoryview(data)
    return {
        "source": texts["source"].take(segments.text),
        "start": segments.start,
        "windows": segments.windows,
        "anchor": segments.anchor,
        "digest": [xxhash.xxh3_128_digest(content[start:end]) for start, end in spans],
        "copies": texts["copies"].take(segments.text),
        "recurs": segments.recurs,
    }


def _candidate_segments(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in ``texts``."""
    schema = (
        f"source {texts.schema['source'].dataType.simpleString()}, start INT, windows INT,"
        " anchor BIGINT, digest BINARY, copies BIGINT, recurs BOOLEAN"
    )
    segment_chunk = partial(_compute_segments, length, anchor_bytes)
    segments_df = materialize(map_chunks(texts, segment_chunk, schema), "segments")
    anchors_df = segments_df.groupBy("anchor").agg(
        expr("sum(copies) > 1 OR any(recurs) AS shared")
    )
    # Materialize first: Spark only splits a skewed join if neither side aggregates by the join key.
    shared_anchors_df = materialize(anchors_df.filter("shared"), "shared-anchors")
    return segments_df.join(shared_anchors_df, "anchor", "left_semi").drop("recurs")


def _slice_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``wanted`` segments in chunks, as overlap makes them larger than their texts."""
    for texts in batches:
        data, offsets = flatten_bytes(texts["data"])
        requested = pa.RecordBatch.from_struct_array(texts["wanted"].flatten())
        text_idx = pc.list_parent_indices(texts["wanted"]).to_numpy()
        starts = offsets[text_idx] + requested["start"].to_numpy()
        ends = starts + requested["windows"].to_numpy() + length - 1
        segments = requested.select(["anchor", "digest", "copies", "crowded"])
        for chunk in arrays.batch_slices(ends - starts, CHUNK_BYTES):
            spans = zip(starts[chunk].tolist(), ends[chunk].tolist(), strict=True)
            content = pa.array(
                [data[start:end].tobytes() for start, end in spans], pa.binary()
            )
            yield segments[chunk].append_column("data", content)
        release_memory()


def _distinct_segments(
    texts: DataFrame, candidates_df: DataFrame, length: int, group_bytes: float
) -> DataFrame:
    """Return each distinct candidate's bytes, occurrence count and anchor skew flag ``crowded``."""
    deduplicated_df = candidates_df.groupBy("anchor", "digest", "windows").agg(
        F.sum("copies").alias("copies"), F.min(struct("source", "start")).alias("place")
    )
    deduplicated_df = materialize(deduplicated_df, "folded-segments")
    skew_df = deduplicated_df.groupBy("anchor").agg(
        (F.sum(col("windows") + length - 1) > group_bytes).alias("crowded")
    )
    segment = struct("anchor", "digest", "copies", "crowded", "place.start", "windows")
    requested_df = (
        deduplicated_df.join(
            materialize(skew_df.filter("crowded"), "crowded-anchors"), "anchor", "left"
        )
        .fillna({"crowded": False})
        .groupBy("place.source")
        .agg(collect_list(segment).alias("wanted"))
    )
    joined_df = (
        texts.select("source", "data")
        .dropDuplicates(["source"])
        .join(requested_df, "source")
    )
    configure_workers(texts.sparkSession)
    return joined_df.mapInArrow(
        partial(_slice_segments, length),
        "anchor BIGINT, digest BINARY, copies BIGINT, crowded BOOLEAN, data BINARY",
    )


def _search_block(segments: pa.Table, length: int) -> pa.RecordBatch:
    """Find runs of windows that occur more than once in ``segments``, weighted by ``copies``."""
    block, offsets = flatten_bytes(segments["data"].combine_chunks())
    window_counts = np.diff(offsets) - length + 1
    # No full window starts in a segment's trailing bytes, so give them zero weight.
    weights = np.repeat(
        np.column_stack(
            [segments["copies"].to_numpy(), np.zeros_like(window_counts)]
        ).ravel(),
        np.column_stack(
            [window_counts, np.full_like(window_counts, length - 1)]
        ).ravel(),
    )
    repeated = np.flatnonzero(
        (bwt.count_occurrences(block, weights, length) > 1) & (weights > 0)
    )
    segment_idx = np.searchsorted(offsets, repeated, "right") - 1
    run_starts = arrays.run_starts(segment_idx, repeated - np.arange(len(repeated)))
    columns = {
        "digest": segments["digest"].combine_chunks().take(segment_idx[run_starts]),
        "first": repeated[run_starts] - offsets[segment_idx[run_starts]],
        "count": np.diff(run_starts, append=len(repeated)),
    }
    return pa.record_batch(columns, _WINDOW_RUNS)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group anchor-sorted segments into blocks of bounded size, splitting only between anchors."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        bounds = np.append(arrays.run_starts(table["anchor"].to_numpy()), len(table))
        group_sizes = np.add.reduceat(
            pc.binary_length(table["data"]).to_numpy(), bounds[:-1]
        )
        slices = arrays.batch_slices(group_sizes, _BLOCK_BYTES)
        *full_blocks, last_block = (
            table[bounds[part.start] : bounds[part.stop]] for part in slices
        )
        yield from full_blocks
        pending = last_block.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _search_segments(segments_df: DataFrame, length: int) -> DataFrame:
    """Repartition segments by anchor and search each block for repeated windows."""
    partitioned_df = segments_df.repartition("anchor").sortWithinPartitions("anchor")
    return partitioned_df.mapInArrow(
        lambda batches: (
            _search_block(block, length) for block in _iter_blocks(batches)
        ),
        "digest BINARY, first BIGINT, count BIGINT",
    )


def _maximal_spans(runs_df: DataFrame, length: int) -> DataFrame:
    """Merge runs of ``length``-byte windows into maximal ``spans`` for each ``source``."""

    def get_end(run: Column) -> Column:
        return run["first"] + run["count"] + length - 1

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(get_end(earlier) < later["first"], lit(True))

    spans = zip_with(
        F.filter("runs", lambda run, index: has_gap(get("runs", index - 1), run)),
        F.filter("runs", lambda run, index: has_gap(run, get("runs", index + 1))),
        lambda first_run, last_run: struct(
            first_run["first"].alias("begin"), get_end(last_run).alias("end")
        ),
    )
    sorted_runs = sort_array(collect_set(struct("first", "count"))).alias("runs")
    return (
        runs_df.groupBy("source")
        .agg(sorted_runs)
        .select("source", spans.alias("spans"))
    )


def _repeated_windows(
    texts: DataFrame, length: int, anchor_sizes: Sequence[int], group_bytes: int
) -> DataFrame:
    """Return the runs (``first``, ``count``) of repeated windows for each ``source``.

    ``texts`` must have the columns ``source``, ``data`` and ``copies``.
    """
    spark, (anchor_bytes, *next_sizes) = texts.sparkSession, anchor_sizes
    candidates_df = materialize_with_cleanup(
        spark, "candidates", partial(_candidate_segments, texts, length, anchor_bytes)
    )
    distinct_df, has_skew = materialize_measured(
        _distinct_segments(
            texts, candidates_df, length, group_bytes if next_sizes else math.inf
        ),
        "distinct-segments",
        bool_or("crowded"),
    )

    def search_skewed_segments() -> DataFrame:
        skewed_df = distinct_df.filter("crowded").selectExpr(
            "digest AS source", "data", "copies"
        )
        # Smaller segments fragment the runs, so merge them before joining back to every copy.
        merged_df = _maximal_spans(
            _repeated_windows(skewed_df, length, next_sizes, group_bytes), 1
        )
        spans_df = merged_df.selectExpr("source AS digest", "inline(spans)")
        return spans_df.selectExpr(
            "digest", "`begin` AS first", "`end` - `begin` AS count"
        )

    runs_df = _search_segments(distinct_df.filter("NOT crowded"), length)
    if has_skew:
        runs_df = runs_df.union(
            materialize_with_cleanup(spark, "refined", search_skewed_segments)
        )
    return candidates_df.join(runs_df, "digest").selectExpr(
        "source", "start + first AS first", "count"
    )


def _short_phrases(words: int, length: int, texts: pa.RecordBatch) -> Columns:
    """Extract every phrase of ``words`` consecutive words that is shorter than ``length`` bytes.

    Overlapping occurrences of a phrase, as in periodic text, are merged into one row that spans
    them all and counts them in ``copies``.
    """
    data, offsets = flatten_bytes(texts["data"])
    # Pad each text with spaces so that words do not merge across text boundaries.
    data = np.insert(data, offsets, ord(" "))
    offsets = offsets + np.arange(len(offsets)) + 1
    word_bounds = np.flatnonzero(np.diff(_WHITE_SPACE[data])) + 1
    ends = word_bounds[1::2][words - 1 :]
    starts = word_bounds[::2][: len(ends)]
    is_short = ends - starts < length
    starts, ends = starts[is_short], ends[is_short]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    within_text = ends < offsets[text_idx + 1]
    starts = starts[within_text]
    ends = ends[within_text]
    text_idx = text_idx[within_text]
    content = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = [xxhash.xxh3_128_digest(content[start:end]) for start, end in spans]
    encoded_digests = pa.array(digests, pa.binary()).dictionary_encode()
    phrase_ids = encoded_digests.indices.to_numpy()
    order = np.argsort(phrase_ids, kind="stable")
    run_starts = arrays.run_starts(
        phrase_ids[order], np.cumsum(starts[order] > np.roll(ends[order], 1))
    )
    copies = np.diff(run_starts, append=len(order))
    first = order[run_starts]
    last = order[run_starts + copies - 1]
    return {
        "source": texts["source"].take(text_idx[first]),
        "begin": starts[first] - offsets[text_idx[first]],
        "end": ends[last] - offsets[text_idx[first]],
        "digest": encoded_digests.dictionary.take(phrase_ids[first]),
        "copies": copies,
    }


def _repeated_phrases(texts: DataFrame, words: int, length: int) -> DataFrame:
    """Return the ``source``, ``begin`` and ``end`` of short phrases that occur more than once."""
    schema = (
        f"source {texts.schema['source'].dataType.simpleString()}, `begin` BIGINT, `end` BIGINT,"
        " digest BINARY, copies BIGINT"
    )
    extract_phrases = partial(_short_phrases, words, length)
    phrases_df = materialize(map_chunks(texts, extract_phrases, schema), "phrases")
    counts_df = phrases_df.groupBy("digest").agg(F.sum("copies").alias("copies"))
    repeated_df = materialize(counts_df.filter("copies > 1"), "shared-phrases")
    return phrases_df.join(repeated_df, "digest", "left_semi").drop("digest", "copies")


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge (``begin``, ``end``) intervals into maximal ``spans`` for each ``source``."""
    # Sorting starts and ends independently covers the same bytes and eliminates nested spans.
    bounds = (sort_array(collect_list(name)).alias(name) for name in ("begin", "end"))
    intervals = inline(arrays_zip("begin", "end"))
    runs_df = spans_df.groupBy("source").agg(*bounds).select("source", intervals)
    runs_df = runs_df.selectExpr(
        "source", "`begin` AS first", "`end` - `begin` AS count"
    )
    return _maximal_spans(runs_df, 1)


def _remove_spans(marked: pa.StructArray) -> Columns:
    kept_bytes, kept_texts = [], []
    for row in marked.to_pylist():
        bounds = [
            0,
            *(offset for span in row["spans"] or [] for offset in span.values()),
            None,
        ]
        parts = [
            row["data"][start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        kept_bytes.append(b"".join(parts))
        kept_texts.append("".join(part.decode(errors="ignore") for part in parts))
    return {"kept_bytes": kept_bytes, "kept_text": kept_texts}


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    group_bytes: int = _BLOCK_BYTES // 8,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once.

    Matches may overlap or occur within one document, but never cross document boundaries. All
    occurrences are removed, including the first, so no tie-breaking is needed. An anchor whose
    distinct segments exceed ``group_bytes`` is split further, which affects performance but not the
    result. If ``min_words`` is set, byte-identical repeats of that many words are also removed,
    regardless of their byte length. Words are separated by ASCII whitespace.

    Returns ``docs`` with ``removed_spans`` (maximal removed byte ranges, as ``begin`` and ``end``),
    ``kept_bytes`` and ``kept_text`` (which also omits any character split by a span boundary).
    Existing columns with those names are replaced. Null text is treated as empty. Every row counts
    as a document, even if its id is null or duplicated, so duplicate rows count as repeats.
    """
    if not (0 < min_length <= _MAX_LENGTH and group_bytes <= _BLOCK_BYTES):
        raise ValueError(
            f"the limits are {_MAX_LENGTH} bytes a window, {_BLOCK_BYTES} a group"
        )
    if min_words is not None and min_words < 1:
        raise ValueError("a passage has at least one word")
    anchor_sizes = sorted(
        {math.ceil(min_length * fraction) for fraction in (0.25, 0.75, 0.95, 1)}
    )
    data = coalesce(col("text"), lit("")).cast("binary")
    # The checksum distinguishes the texts of rows with null or duplicate ids.
    source = struct("doc_id", xxhash64(data)).cast(_SOURCE_TYPE)
    texts = docs.select(
        source.alias("source"), data.alias("data"), lit(1).alias("copies")
    )

    def find_repeated_spans() -> DataFrame:
        runs_df = _repeated_windows(texts, min_length, anchor_sizes, group_bytes)
        merged_df = _maximal_spans(runs_df, min_length)
        if min_words is not None:
            phrases_df = _repeated_phrases(texts, min_words, min_length)
            merged_df = _merge_spans(
                merged_df.selectExpr("source", "inline(spans)").unionByName(phrases_df)
            )
        return merged_df.withColumnRenamed("spans", "removed_spans")

    join_key = f"_{uuid.uuid4().hex}"
    spans_df = materialize_with_cleanup(docs.sparkSession, "spans", find_repeated_spans)
    marked_df = (
        docs.drop("removed_spans")
        .withColumn(join_key, source)
        .join(spans_df.withColumnRenamed("source", join_key), join_key, "left")
        .drop(join_key)
    )
    # Only send texts with spans to remove to the Python workers.
    has_repeats = col("removed_spans").isNotNull()
    payload = when(has_repeats, data).otherwise(lit(b"")).alias("data")
    udf_input = struct(payload, col("removed_spans").alias("spans"))
    return with_computed_columns(
        marked_df, udf_input, _remove_spans, "kept_bytes BINARY, kept_text STRING"
    ).withColumns(
        {
            "kept_bytes": when(has_repeats, col("kept_bytes")).otherwise(data),
            "kept_text": when(has_repeats, col("kept_text")).otherwise(
                data.cast("string")
            ),
            "removed_spans": coalesce("removed_spans", array()),
        }
    )
