"""Ingestion health reports: offset gaps, stalls, replayed micro-batches and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meteolake.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    elapsed_micros,
    period_index,
    utc_date,
)
from meteolake.operators.joins import dispatch_by_group_size, find_skewed_keys
from meteolake.operators.ranks import values_at_ranks
from meteolake.operators.sequences import find_gaps
from meteolake.schemas import READING_SCHEMA
from meteolake.sources import tables

_OFFSETS_PER_CHUNK = 2**14
_LAG_GROUP_KEY = ("ingest_date", "city")
_LAG_COUNTS = {
    "reading_count": "count(*)",
    "future_count": "count_if(signed_lag < 0)",
    "earlier_day_count": "count_if(date < ingest_date)",
}
# 1-based ranks among n sorted lags: ceil(n / 2), ceil(95 * n / 100) and n.
_LAG_RANKS = {
    "p50_lag": "(n + 1) div 2",
    "p95_lag": "(95L * n + 99) div 100",
    "max_lag": "n",
}


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the arrival times before and after each."""
    gaps = find_gaps(
        messages.select("partition_id", "msg_offset", "received_at"),
        keys=["partition_id"],
        order="msg_offset",
        chunk=expr(f"msg_offset div {_OFFSETS_PER_CHUNK}"),
        is_gap=expr("next.msg_offset - 1 > msg_offset"),
    )
    return gaps.selectExpr(
        "partition_id",
        "msg_offset + 1 AS first_missing",
        "next.msg_offset - 1 AS last_missing",
        "next.msg_offset - 1 - msg_offset AS missing_count",
        "received_at AS before_at",
        "next.received_at AS after_at",
    )


def find_ingest_stalls(
    readings: DataFrame, threshold_micros: int = 15 * MINUTE
) -> DataFrame:
    """Find gaps between micro-batches that exceed the threshold, with the next batch's row count."""
    gap_micros = elapsed_micros("ingested_at", "next.ingested_at")
    stalls = find_gaps(
        readings.groupBy("ingested_at").count(),
        keys=[],
        order="ingested_at",
        chunk=period_index("ingested_at", DAY),
        is_gap=gap_micros > threshold_micros,
    )
    return stalls.select(
        expr("ingested_at AS stalled_at"),
        expr("next.ingested_at AS resumed_at"),
        (gap_micros / SECOND).alias("stall_seconds"),
        expr("next.count AS backlog_rows"),
    )


def find_replayed_batches(readings: DataFrame) -> DataFrame:
    """Find micro-batches in which every row appears at least twice.

    A micro-batch is all rows with the same ``ingested_at``. Sensor retries duplicate individual
    rows, so a single non-duplicated row proves that the batch was not replayed.
    """
    batches = readings.groupBy(*READING_SCHEMA.names).count().groupBy("ingested_at")
    return batches.agg(
        expr("sum(count) AS row_count"),
        expr("count(*) AS distinct_count"),
        expr("min(count) AS times_written"),
    ).filter("times_written > 1")


def _aggregate_lags_single_task(lags: DataFrame) -> DataFrame:
    count_exprs = (
        expr(count_sql).alias(name) for name, count_sql in _LAG_COUNTS.items()
    )
    aggregated = lags.groupBy(*_LAG_GROUP_KEY).agg(
        *count_exprs,
        expr("sort_array(collect_list(lag)) AS lags"),
        expr("count(lag) AS n"),
    )
    percentile_exprs = (
        f"get(lags, int({rank}) - 1) AS {name}" for name, rank in _LAG_RANKS.items()
    )
    return aggregated.selectExpr(*_LAG_GROUP_KEY, *_LAG_COUNTS, *percentile_exprs)


def _aggregate_lags_distributed(lags: DataFrame) -> DataFrame:
    count_exprs = (
        expr(count_sql).alias(name) for name, count_sql in _LAG_COUNTS.items()
    )
    lag_bucket = expr(f"lag div {SECOND}")
    percentiles = values_at_ranks(
        lags, _LAG_GROUP_KEY, "lag", lag_bucket, _LAG_RANKS
    ).drop("n")
    return (
        lags.groupBy(*_LAG_GROUP_KEY)
        .agg(*count_exprs)
        .join(percentiles, list(_LAG_GROUP_KEY), "left")
    )


def build_lag_report(readings: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion lag, in seconds, per ingest date and city.

    Readings with an event time after their ingestion time count towards ``future_count`` and have
    no lag. ``earlier_day_count`` counts readings ingested after their UTC event date ended.
    """
    lags = readings.select(
        utc_date("ingested_at").alias("ingest_date"),
        "city",
        utc_date("timestamp").alias("date"),
        elapsed_micros("timestamp", "ingested_at").alias("signed_lag"),
    ).selectExpr("*", "IF(signed_lag >= 0, signed_lag, NULL) AS lag")
    skewed_keys = find_skewed_keys(lags, _LAG_GROUP_KEY)
    report = dispatch_by_group_size(
        lags, skewed_keys, _aggregate_lags_single_task, _aggregate_lags_distributed
    )
    return report.withColumns({name: expr(f"{name} / {SECOND}") for name in _LAG_RANKS})


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets missing from the topic, which ingestion skips silently."""
    return find_offset_gaps(tables.read(spark, data_dir, "topic_messages"))


def ingest_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of more than 15 minutes in which the speed layer wrote nothing."""
    return find_ingest_stalls(tables.read(spark, data_dir, "lake_readings"))


def replayed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report micro-batches written to the lake more than once because of a restart."""
    return find_replayed_batches(tables.read(spark, data_dir, "lake_readings"))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and how many readings arrive too late for their daily batch."""
    return build_lag_report(tables.read(spark, data_dir, "lake_readings"))


OFFSET_GAPS_SQL = """
SELECT partition_id, msg_offset + 1 AS first_missing, lead(msg_offset) OVER log - 1 AS last_missing,
       lead(msg_offset) OVER log - msg_offset - 1 AS missing_count,
       make_timestamp(epoch_us(received_at)) AS before_at,
       make_timestamp(epoch_us(lead(received_at) OVER log)) AS after_at
FROM topic_messages
WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0"""

INGEST_STALLS_SQL = f"""
WITH {tables.LAKE_SQL},
batches AS (
    SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS stalled_at, ingested_at AS resumed_at,
           count(*) AS backlog_rows
    FROM lake GROUP BY ingested_at
)
SELECT stalled_at, resumed_at, (epoch_us(resumed_at) - epoch_us(stalled_at)) / 1e6 AS stall_seconds,
       backlog_rows
FROM batches WHERE resumed_at > stalled_at + INTERVAL 15 MINUTE"""

REPLAYED_BATCH_AUDIT_SQL = f"""
WITH {tables.LAKE_SQL}
SELECT ingested_at, sum(n)::BIGINT AS row_count, count(*) AS distinct_count, min(n) AS times_written
FROM (SELECT *, count(*) AS n FROM lake GROUP BY ALL)
GROUP BY ingested_at HAVING min(n) >= 2"""

INGEST_LAG_REPORT_SQL = f"""
WITH {tables.LAKE_SQL},
per_day AS (
    SELECT ingested_at::DATE AS ingest_date, city, count(*) AS reading_count,
           count(*) FILTER ("timestamp" > ingested_at) AS future_count,
           count(*) FILTER ("timestamp"::DATE < ingested_at::DATE) AS earlier_day_count,
           list_sort(list((epoch_us(ingested_at) - epoch_us("timestamp")) / 1e6)
                     FILTER ("timestamp" <= ingested_at)) AS lags
    FROM lake GROUP BY 1, 2
)
SELECT * EXCLUDE (lags), lags[ceil(0.5 * len(lags))::BIGINT] AS p50_lag,
       lags[ceil(0.95 * len(lags))::BIGINT] AS p95_lag, lags[-1] AS max_lag
FROM per_day"""
