"""Window operations on time series that are too long for a single task.

A window partitioned only by site would send the busiest site's entire history to one task. These
operators split each series into chunks, process the chunks in parallel, and then reconcile chunk
boundaries using at most two rows per chunk. A series has one point per timestamp and sensors
report at one-second resolution, so a daily chunk stays under 100,000 points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from meteolake.functions.clock import DAY, period_index


def sharded(rows: DataFrame, *keys: str) -> DataFrame:
    """Add a hash of ``keys`` as ``shard`` and repartition by it.

    With floating-point keys, Spark reshuffles for every window and aggregation. Those that include
    ``shard`` in their keys reuse this partitioning, and sort faster if it is the first key.
    """
    return rows.withColumn("shard", xxhash64(*keys)).repartition("shard")


def assign_overlapping_day_chunks(
    points: DataFrame, look_back: int, look_ahead: int = 0
) -> DataFrame:
    """Add a ``chunk`` per UTC day, replicating points into the chunks that need them as context.

    For each row with ``is_own``, a window partitioned by the series key and ``chunk`` includes all
    points from ``look_back`` microseconds before its ``timestamp`` to ``look_ahead`` after it.
    """
    first_chunk = period_index(
        f"timestamp_micros(unix_micros(timestamp) - {look_ahead})", DAY
    )
    last_chunk = period_index(
        f"timestamp_micros(unix_micros(timestamp) + {look_back})", DAY
    )
    replicated = points.withColumn("chunk", explode(sequence(first_chunk, last_chunk)))
    return replicated.withColumn(
        "is_own", col("chunk") == period_index("timestamp", DAY)
    )


def find_gaps(
    rows: DataFrame, keys: Sequence[str], order: str, chunk: Column, is_gap: Column
) -> DataFrame:
    """Return the rows that satisfy ``is_gap``, with the following row in a ``next`` struct.

    Rows must be unique by ``keys`` and ``order``, and ``chunk`` must be non-decreasing in
    ``order``. ``next`` is null for the last row of each key.
    """
    row_struct = struct(*(name for name in rows.columns if name not in keys))
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(order)
    return (
        rows.withColumn("_chunk", chunk)
        .withColumns(
            {
                "next": lead(row_struct).over(chunk_window),
                "_place": row_number().over(chunk_window),
            }
        )
        # The first and last rows of all chunks share one window partition per key (null _lane).
        .withColumn("_lane", expr("IF(_place = 1 OR next IS NULL, NULL, _chunk)"))
        .filter(col("_lane").isNull() | is_gap)
        .withColumn("next", coalesce("next", lead(row_struct).over(boundary_window)))
        .filter(is_gap)
        .drop("_chunk", "_place", "_lane")
    )


def find_runs(
    points: DataFrame,
    keys: Sequence[str],
    value_col: str,
    keep: Column,
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Return the maximal runs of consecutive points with equal ``value_col`` that satisfy ``keep``.

    Points must be unique by ``keys`` and ``timestamp``. Each run has the keys, the value,
    ``started_at``, ``ended_at``, ``point_count``, ``next_at`` (the next point's timestamp, if any)
    and the maximum of each column in ``peaks``.
    """
    max_exprs = [F.max(name).alias(name) for name in peaks]
    partition_keys = ", ".join(["shard", *keys])
    chunk_window = f"OVER (PARTITION BY {partition_keys}, _chunk ORDER BY timestamp)"
    partial_runs = (
        sharded(
            points.withColumn("_chunk", period_index("timestamp", DAY)), *keys, "_chunk"
        )
        .selectExpr(
            "*",
            f"NOT {value_col} <=> lag({value_col}) {chunk_window} AS _opens",
            f"lead(timestamp) {chunk_window} AS next_at",
        )
        .selectExpr("*", f"count_if(_opens) {chunk_window} AS _piece")
        .groupBy("shard", *keys, "_chunk", "_piece", value_col)
        .agg(
            expr("min(timestamp) AS started_at"),
            expr("max(timestamp) AS ended_at"),
            expr("count(*) AS point_count"),
            expr("max_by(next_at, timestamp) AS next_at"),
            *max_exprs,
        )
    )
    # Each day's first and last runs get a null _lane to merge across days; the rest are complete.
    boundary_window = f"OVER (PARTITION BY {partition_keys}, _lane ORDER BY started_at)"
    return (
        partial_runs.selectExpr(
            "*", "IF(_piece = 1 OR next_at IS NULL, NULL, _chunk) AS _lane"
        )
        .filter(col("_lane").isNull() | keep)
        .transform(sharded, *keys, "_lane")
        .selectExpr(
            "*",
            f"NOT (_piece = 1 AND {value_col} <=> lag({value_col}) {boundary_window}) AS _opens",
            f"coalesce(next_at, lead(started_at) {boundary_window}) AS _next_at",
        )
        .selectExpr("*", f"count_if(_opens) {boundary_window} AS _run")
        .groupBy("shard", *keys, "_lane", "_run", value_col)
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(point_count) AS point_count"),
            expr("max_by(_next_at, started_at) AS next_at"),
            *max_exprs,
        )
        .filter(keep)
        .drop("shard", "_lane", "_run")
    )
