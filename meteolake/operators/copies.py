"""Recognising copies of a reading: rows equal in time, place and all four measures.

Null equals null and NaN equals NaN throughout.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, struct, unix_micros

from meteolake.functions.clock import HOUR, MINUTE, period_index
from meteolake.operators.joins import Lookup, null_safe_join
from meteolake.schemas import MEASURES, OBSERVATION_SCHEMA, READING_SCHEMA, SITE_KEY

_MAX_TIME_RANGES = 32


def deduplicate_readings(readings: DataFrame, *placed_by: str) -> DataFrame:
    """The earliest ingested row of every set of copies, with the set's size as ``copies``.

    If the rows are partitioned by columns in which copies agree, naming them saves the shuffle.
    """
    if placed_by:
        # With no shuffle to combine for, a window is cheaper: it sorts once, the aggregate twice.
        copies = Window.partitionBy(*SITE_KEY, "timestamp", *placed_by, *MEASURES)
        by_ingest = copies.orderBy("ingested_at", "city")
        whole = by_ingest.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        numbered = readings.withColumns(
            {"copy": row_number().over(by_ingest), "copies": count("*").over(whole)}
        )
        # A measure of -0.0 becomes 0.0, as it does in a grouping key.
        unsigned = {name: col(name) + 0.0 for name in ("temperature", "feels_like")}
        first = numbered.filter("copy = 1").withColumns(unsigned)
        return first.select(*READING_SCHEMA.names, "copies", *placed_by)
    sets = readings.groupBy(*OBSERVATION_SCHEMA.names).agg(
        expr("min(struct(ingested_at, city)) AS first"), expr("count(*) AS copies")
    )
    return sets.select("*", "first.*").select(*READING_SCHEMA.names, "copies")


def build_time_range_filter(rows: DataFrame) -> Column:
    """A test that every ``timestamp`` of ``rows`` passes: a few ranges that Parquet can skip by."""
    hours = rows.groupBy(period_index("timestamp", HOUR))
    # One row per hour of the calendar at most.
    ends = hours.agg(
        unix_micros(F.min("timestamp")), unix_micros(F.max("timestamp"))
    ).collect()
    spans = sorted((low, high) for _, low, high in ends if low is not None)
    tests = ["timestamp IS NULL" if len(spans) < len(ends) else "false"]
    if spans:
        gaps = sorted((a[1] - b[0], a[1], b[0]) for a, b in pairwise(spans))[
            : _MAX_TIME_RANGES - 1
        ]
        edges = sorted(
            [spans[0][0], spans[-1][1], *(edge for gap in gaps for edge in gap[1:])]
        )
        tests += (
            f"timestamp >= timestamp_micros({low}) AND timestamp <= timestamp_micros({high})"
            for low, high in zip(edges[::2], edges[1::2], strict=True)
        )
    return expr(" OR ".join(tests))


def _possible_duplicates(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct stored observations, cut down to the candidates' minutes before any shuffle."""
    # Structs are equal if their fields are, null ones too.
    minute = struct(period_index("timestamp", MINUTE).alias("index")).alias("minute")
    minutes = Lookup.of(candidates.select(minute).distinct(), ["minute"])
    if minutes.is_small:
        stored = minutes.join(stored.select("*", minute), "left_semi")
    return stored.select(*OBSERVATION_SCHEMA.names).distinct()


def filter_new_observations(distinct: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows that ``stored`` lacks. ``distinct`` has no copies and is cheap to read again."""
    known = _possible_duplicates(distinct, stored)
    return null_safe_join(distinct, known, OBSERVATION_SCHEMA.names, "left_anti")


def exclude_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Like :func:`new_observations`, for candidates of which any number may be copies."""
    observation = struct(*OBSERVATION_SCHEMA.names).alias("_key")
    known = Lookup.stored(
        _possible_duplicates(candidates, stored).select(observation), ["_key"]
    )
    return known.join(candidates.select("*", observation), "left_anti").drop("_key")
