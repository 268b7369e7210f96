"""Materialized views updated by streaming queries, so dashboards need not wait for a batch run.

Every view accepts arbitrarily late and out-of-order readings. Spark's state store would either grow
without bound or drop them at a watermark, so each view keeps its state in its own table and reads
only the part affected by a micro-batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from meteolake.functions.cities import built_in_city_label
from meteolake.functions.clock import HOUR, period_start
from meteolake.functions.measures import is_finite
from meteolake.operators import wire
from meteolake.operators.boxes import (
    BOXED_READINGS_SQL,
    BUILT_IN_READINGS_SQL,
    BoxIndex,
)
from meteolake.operators.copies import filter_new_observations, build_time_range_filter
from meteolake.operators.daily import (
    DAILY_AGGREGATES_SQL,
    DAILY_TOTALS,
    add_totals,
    labelled_totals,
)
from meteolake.schemas import (
    DAILY_SCHEMA,
    DAILY_KEY,
    DOUBLE,
    LONG,
    OBSERVATION_SCHEMA,
    SITE_KEY,
    SITE_COLUMNS,
    STRING,
    TIMESTAMP,
    make_schema,
)
from meteolake.sources import tables
from meteolake.sources.folded_log import CompactedLog
from meteolake.sources.keyed_table import KeyedTable
from meteolake.sources.topic import Topic
from meteolake.streaming import lateness
from meteolake.streaming.runs import BatchKey, Run
from meteolake.workspace import new_scratch_path

log = logging.getLogger(__name__)

_SILENCE_THRESHOLD = 4 * HOUR

_HEALTH_COUNTS = {
    "message_count": f"count_if({wire.IS_FIRST_ITEM})",
    "byte_count": f"sum(IF({wire.IS_FIRST_ITEM}, size, 0))",
    "dropped_count": "count_if(item_index IS NULL)",
    "reading_count": "count(item_index)",
    "undated_count": "count(item_index) - count(timestamp)",
    "late_count": f"count_if({lateness.TOO_LATE})",
}


def daily_table(path: str) -> KeyedTable:
    """Return the output table of :func:`start_daily_stats`."""
    return KeyedTable(path, DAILY_TOTALS, DAILY_KEY, "date")


def start_daily_stats(
    spark: SparkSession, topic: Topic, run: Run, path: str, boxes: BoxIndex
) -> StreamingQuery:
    """Start a query that aggregates timestamped readings by event date, with no lateness limit."""

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        daily_table(path).merge(
            labelled_totals(batch_df, boxes), add_totals, step=list(batch_key)
        )

    decoded = wire.decode(topic.stream(spark, run.checkpoint))
    return run.for_each_batch(decoded.filter("timestamp IS NOT NULL"), process_batch)


def deduplicated_table(path: str) -> KeyedTable:
    """Return the output table of :func:`start_deduplication`."""
    return KeyedTable(
        path,
        OBSERVATION_SCHEMA,
        tuple(OBSERVATION_SCHEMA.names),
        "timestamp",
        period="hour",
    )


def start_deduplication(
    spark: SparkSession, topic: Topic, run: Run, path: str
) -> StreamingQuery:
    """Start a query that appends only readings not yet in the table, so replays are idempotent.

    Each batch scans only its own hourly partitions, and only files that overlap its time range.
    """
    table = deduplicated_table(path)

    def process_batch(batch_df: DataFrame, _: BatchKey) -> None:
        staged, hours = table.stage(batch_df.distinct())
        existing = table.read_folders(batch_df.sparkSession, hours).filter(
            build_time_range_filter(staged)
        )
        table.append(filter_new_observations(staged, existing))

    decoded = wire.decode(topic.stream(spark, run.checkpoint))
    return run.for_each_batch(decoded.select(*OBSERVATION_SCHEMA.names), process_batch)


def _panel_table(path: str) -> KeyedTable:
    schema = make_schema(
        city=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        reading_count=LONG,
        avg_temperature=DOUBLE,
        min_temperature=DOUBLE,
        max_temperature=DOUBLE,
        sum_temperature=DOUBLE,
        too_late=LONG,
        too_early=LONG,
    )
    return KeyedTable(path, schema, ("window_start", "city"), "window_start")


def _aggregate_windows(partial_aggs: DataFrame) -> DataFrame:
    sum_cols = ("reading_count", "sum_temperature", "too_late", "too_early")
    return partial_aggs.groupBy("city", "window_start", "window_end").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        expr("try_divide(sum(sum_temperature), sum(reading_count)) AS avg_temperature"),
        expr("min(min_temperature) AS min_temperature"),
        expr("max(max_temperature) AS max_temperature"),
    )


def start_sliding_panel(
    spark: SparkSession, topic: Topic, run: Run, path: str
) -> StreamingQuery:
    """Start a query that aggregates temperature per city in 1-hour windows with a 15-minute slide.

    Windows stay open regardless of partition lag. Readings that are too late or too early are
    excluded from the statistics and counted separately by arrival time.
    """

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        windowed = batch_df.withColumn(
            "window", window("event_time", "1 hour", "15 minutes")
        )
        partial_aggs = windowed.selectExpr(
            "*", "window.start AS window_start", "window.end AS window_end"
        )
        _panel_table(path).merge(
            _aggregate_windows(partial_aggs),
            lambda old, new: _aggregate_windows(old.unionByName(new)),
            list(batch_key),
        )

    on_time_temperature = f"IF({lateness.ON_TIME}, temperature, NULL)"
    readings = (
        wire.decode(topic.stream(spark, run.checkpoint))
        .filter(is_finite("temperature") & isnotnull("timestamp"))
        .withColumn("city", built_in_city_label())
        .selectExpr(
            "city",
            f"IF({lateness.ON_TIME}, timestamp, received_at) AS event_time",
            f"bigint({lateness.ON_TIME}) AS reading_count",
            *(
                f"{on_time_temperature} AS {statistic}_temperature"
                for statistic in ("sum", "min", "max")
            ),
            f"bigint({lateness.TOO_LATE}) AS too_late",
            f"bigint({lateness.TOO_EARLY}) AS too_early",
        )
    )
    return run.for_each_batch(readings, process_batch)


def read_sliding_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored windows that contain at least one on-time reading."""
    windows = _panel_table(path).read(spark).filter("reading_count > 0")
    return windows.drop("sum_temperature", "too_late", "too_early")


def read_dropped_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row counting the readings the panel dropped as ``too_late`` and ``too_early``."""
    total_exprs = (
        f"coalesce(sum({name}), 0) AS {name}" for name in ("too_late", "too_early")
    )
    # Hour-aligned windows do not overlap, so each reading is counted exactly once.
    is_hour_aligned = col("window_start") == period_start("window_start", HOUR)
    return (
        _panel_table(path).read(spark).filter(is_hour_aligned).selectExpr(*total_exprs)
    )


def _aggregate_site_status(rows: DataFrame) -> DataFrame:
    sites = rows.groupBy(*SITE_KEY).agg(
        expr("max(struct(timestamp, received_at, temperature)) AS newest"),
        expr("sum(reading_count) AS reading_count"),
        expr("max(last_received_at) AS last_received_at"),
    )
    return sites.select(*SITE_KEY, "newest.*", "reading_count", "last_received_at")


def _status_table(path: str) -> CompactedLog:
    schema = make_schema(
        **SITE_COLUMNS,
        timestamp=TIMESTAMP,
        received_at=TIMESTAMP,
        temperature=DOUBLE,
        reading_count=LONG,
        last_received_at=TIMESTAMP,
    )
    return CompactedLog(path, schema, _aggregate_site_status)


def start_site_status(
    spark: SparkSession, topic: Topic, run: Run, path: str
) -> StreamingQuery:
    """Start a query that tracks the latest temperature per site.

    A late reading never overwrites a newer one.
    """
    valid_readings = (
        wire.decode(topic.stream(spark, run.checkpoint))
        .filter(is_finite(*SITE_KEY, "temperature"))
        .filter("timestamp <= received_at")
        .selectExpr("*", "1L AS reading_count", "received_at AS last_received_at")
    )
    return run.for_each_batch(
        valid_readings,
        lambda rows, batch_key: _status_table(path).add(rows, list(batch_key)),
    )


def read_site_status(spark: SparkSession, path: str) -> DataFrame:
    """Read each site's status, flagging sites inactive for more than four hours as ``silent``.

    Inactivity is measured against the latest arrival across all sites, so an outage of the whole
    stream does not flag every site.
    """
    sites = _status_table(path).read(spark).drop("received_at")
    latest_arrival = sites.selectExpr("unix_micros(max(last_received_at))").scalar()
    return sites.withColumn(
        "silent", latest_arrival - unix_micros("last_received_at") > _SILENCE_THRESHOLD
    )


def health_table(path: str) -> KeyedTable:
    """Return the output table of :func:`start_topic_health`."""
    schema = make_schema(
        partition_id=LONG, hour_start=TIMESTAMP, **dict.fromkeys(_HEALTH_COUNTS, LONG)
    )
    return KeyedTable(
        path, schema, ("hour_start", "partition_id"), "hour_start", period="month"
    )


def start_topic_health(
    spark: SparkSession, topic: Topic, run: Run, path: str
) -> StreamingQuery:
    """Start a query that maintains topic health metrics per partition and arrival hour.

    The metrics include counts of messages, bytes, dropped messages and late readings.
    """
    table = health_table(path)

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = existing.unionByName(updates).groupBy(*table.keys)
        return grouped.agg(*(F.sum(name).alias(name) for name in _HEALTH_COUNTS))

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        hour = period_start("received_at", HOUR).alias("hour_start")
        counts = (
            expr(count_expr).alias(name) for name, count_expr in _HEALTH_COUNTS.items()
        )
        table.merge(
            batch_df.groupBy("partition_id", hour).agg(*counts),
            merge_counts,
            step=list(batch_key),
        )

    messages = topic.stream(spark, run.checkpoint)
    messages_with_size = messages.selectExpr("*", "coalesce(length(value), 0) AS size")
    return run.for_each_batch(
        wire.decode(messages_with_size, keep_rejected=True), process_batch
    )


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in ``data_dir`` and return daily stats labelled by city bounding box."""
    path = new_scratch_path(spark, "daily-stats")
    boxes = BoxIndex(tables.read(spark, data_dir, "city_boxes"))
    query = start_daily_stats(
        spark, tables.open_topic(data_dir), Run.once(spark), path, boxes
    )
    query.awaitTermination()
    return daily_table(path).read(spark).select(*DAILY_SCHEMA.names)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in ``data_dir`` and return readings, deduplicating retries and resends."""
    path = new_scratch_path(spark, "distinct-readings")
    start_deduplication(
        spark, tables.open_topic(data_dir), Run.once(spark), path
    ).awaitTermination()
    return deduplicated_table(path).read(spark)


def stream_sliding_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in ``data_dir`` and return sliding-window aggregates per city."""
    path = new_scratch_path(spark, "sliding-panel")
    start_sliding_panel(
        spark, tables.open_topic(data_dir), Run.once(spark), path
    ).awaitTermination()
    log.info(
        "left out of the panel: %s", read_dropped_counts(spark, path).first().asDict()
    )
    return read_sliding_panel(spark, path)


def stream_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in ``data_dir`` and return the status of each site."""
    path = new_scratch_path(spark, "site-status")
    start_site_status(
        spark, tables.open_topic(data_dir), Run.once(spark), path
    ).awaitTermination()
    return read_site_status(spark, path)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in ``data_dir`` and return hourly health metrics per partition."""
    path = new_scratch_path(spark, "topic-health")
    start_topic_health(
        spark, tables.open_topic(data_dir), Run.once(spark), path
    ).awaitTermination()
    return health_table(path).read(spark)


STREAM_DAILY_STATS_SQL = f"""
WITH {BOXED_READINGS_SQL}
SELECT "timestamp"::DATE AS date, city, {DAILY_AGGREGATES_SQL}
FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

STREAM_DEDUPLICATE_SQL = f"""
WITH {wire.MEASUREMENTS_SQL}
SELECT DISTINCT "timestamp", longitude, latitude, temperature, feels_like, humidity, pressure
FROM measurements"""

STREAM_SLIDING_PANEL_SQL = f"""
WITH {BUILT_IN_READINGS_SQL},
windowed AS (
    SELECT city, temperature,
           time_bucket(INTERVAL 15 MINUTE, "timestamp") - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM readings WHERE isfinite(temperature) AND {lateness.ON_TIME_SQL}
)
SELECT city, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS reading_count,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM windowed GROUP BY ALL"""

STREAM_SITE_STATUS_SQL = f"""
WITH {wire.MEASUREMENTS_SQL},
sites AS (
    SELECT longitude, latitude, max(m."timestamp") AS "timestamp",
           last(m.temperature ORDER BY m."timestamp", received_at, m.temperature) AS temperature,
           count(*) AS reading_count, max(received_at) AS last_received_at
    FROM measurements m
    WHERE isfinite(longitude) AND isfinite(latitude) AND isfinite(m.temperature)
      AND m."timestamp" <= received_at
    GROUP BY 1, 2
)
SELECT *, last_received_at < max(last_received_at) OVER () - INTERVAL 4 HOUR AS silent FROM sites"""

STREAM_TOPIC_HEALTH_SQL = f"""
WITH {wire.MEASUREMENTS_SQL},
yields AS (
    SELECT partition_id, msg_offset, count(*) AS readings,
           count(*) FILTER ("timestamp" IS NULL) AS undated,
           count(*) FILTER ("timestamp" < received_at - INTERVAL 2 HOUR) AS late
    FROM measurements GROUP BY ALL
)
SELECT partition_id, date_trunc('hour', received_at) AS hour_start, count(*) AS message_count,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS byte_count,
       count(*) FILTER (readings IS NULL) AS dropped_count,
       coalesce(sum(readings), 0)::BIGINT AS reading_count,
       coalesce(sum(undated), 0)::BIGINT AS undated_count,
       coalesce(sum(late), 0)::BIGINT AS late_count
FROM messages LEFT JOIN yields USING (partition_id, msg_offset) GROUP BY 1, 2"""
