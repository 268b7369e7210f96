"""Revise the daily view to apply corrections and exclude readings from faulty sensors."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    isnotnull,
    rank,
    struct,
    when,
    xxhash64,
)

from meteolake.functions.clock import HOUR, period_index, utc_date
from meteolake.functions.measures import is_finite
from meteolake.operators.copies import deduplicate_readings
from meteolake.operators.daily import DAILY_AGGREGATES_SQL, daily_stats
from meteolake.operators.joins import Lookup, dispatch_by_duplication
from meteolake.plans.batch_layer import daily_view, recompute_view
from meteolake.plans.lake_upkeep import LAKE_DEDUPLICATE_SQL
from meteolake.schemas import (
    DAILY_SCHEMA,
    DAILY_KEY,
    MEASURES,
    READING_SCHEMA,
    SITE_KEY,
)
from meteolake.sources import files, tables
from meteolake.sources.keyed_table import KeyedTable
from meteolake.sources.lake import Lake
from meteolake.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Longer spans shuffle fewer partial daily aggregates; shorter ones reduce skew from busy sites.
_SHARD_SPAN = 6 * HOUR


@dataclass(frozen=True)
class CorrectionReport:
    """Counts of lake rows read, deduplicated and superseded, and of view rows written."""

    rows_read: int = 0
    copies_dropped: int = 0
    readings_replaced: int = 0
    rows_written: int = 0


def get_latest_versions(deduplicated: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the most recently ingested readings for each site and timestamp.

    Readings without a timestamp or finite coordinates never supersede others. Each task drops
    superseded rows locally before the shuffle, so a sensor with a stuck clock does not cause skew.
    If the input is already partitioned by columns that are equal across versions, pass them as
    ``partition_cols`` to avoid the shuffle.
    """
    has_valid_key = is_finite(*SITE_KEY) & isnotnull("timestamp")
    if partition_cols:
        # Unlike rank, max can reuse the sort order from deduplicate_readings.
        latest_ingested_at = F.max("ingested_at").over(
            Window.partitionBy(*SITE_KEY, "timestamp", *partition_cols)
        )
        is_latest = when(has_valid_key, expr("ingested_at <=> last")).otherwise(True)
        return (
            deduplicated.withColumn("last", latest_ingested_at)
            .filter(is_latest)
            .drop("last")
        )
    fallback_key = when(has_valid_key, None).otherwise(struct("ingested_at", *MEASURES))
    version_window = Window.partitionBy(*SITE_KEY, "timestamp", fallback_key).orderBy(
        desc("ingested_at")
    )
    return (
        deduplicated.withColumn("age", rank().over(version_window))
        .filter("age = 1")
        .drop("age")
    )


def recompute_corrected_view(
    spark: SparkSession, lake: Lake, view: KeyedTable
) -> CorrectionReport:
    """Rebuild the view with retries deduplicated and corrections applied.

    Versions are ordered by their first ingestion time, so a retry does not undo a correction.
    """
    lake.require_apart(spark, view.path)
    observations: list[Observation] = []

    def resolve_versions(df: DataFrame, *partition_cols: str) -> DataFrame:
        observations.append(Observation())
        deduplicated = deduplicate_readings(df, *partition_cols).observe(
            observations[-1],
            expr("coalesce(sum(copies), 0) AS rows"),
            count("*").alias("readings"),
        )
        return get_latest_versions(deduplicated, *partition_cols).select(
            *READING_SCHEMA.names
        )

    # All duplicates and versions of a reading hash to the same shard. Partitioning by this hash
    # lets the windows share a shuffle, which floating-point keys would not. The column is added
    # after the shuffle to keep the shuffled rows narrow.
    shard = xxhash64(*SITE_KEY, period_index("timestamp", _SHARD_SPAN))

    def resolve_versions_by_shard(df: DataFrame, _count: int) -> DataFrame:
        return resolve_versions(
            df.repartition(shard).withColumn("shard", shard), "shard"
        )

    latest_readings = dispatch_by_duplication(
        lake.read(spark),
        group=[shard],
        keys=[*SITE_KEY, "timestamp"],
        in_place=resolve_versions_by_shard,
        combining=resolve_versions,
        ungrouped="timestamp IS NULL",
    )
    write_metrics = view.replace_all(
        daily_stats(latest_readings),
        F.sum("record_count").alias("readings"),
        count("*").alias("rows"),
    )
    report = CorrectionReport()
    if write_metrics["rows"]:
        rows_read = sum(observation.get["rows"] for observation in observations)
        distinct_count = sum(
            observation.get["readings"] for observation in observations
        )
        replaced_count = distinct_count - write_metrics["readings"]
        report = CorrectionReport(
            rows_read, rows_read - distinct_count, replaced_count, write_metrics["rows"]
        )
    log.info("recomputed %s: %s", view.path, report)
    return report


def find_faulty_days(sites: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return the distinct coordinates and dates of failed inspections at registered sites."""
    failed_inspections = (
        inspections.filter("faulty")
        .selectExpr("site_id", "inspected_on AS date")
        .distinct()
    )
    site_coords = sites.selectExpr("site_id", "lon AS longitude", "lat AS latitude")
    return (
        failed_inspections.join(site_coords.filter(is_finite(*SITE_KEY)), "site_id")
        .drop("site_id")
        .distinct()
    )


def _write_if_absent(readings: DataFrame, target_path: str) -> DataFrame:
    """Write ``target_path`` atomically unless it already exists, and return its contents."""
    spark = readings.sparkSession
    if not files.exists(spark, target_path):
        staging_path = f"{target_path.rstrip('/')}.unfinished-{uuid.uuid4().hex}"
        readings.select(*READING_SCHEMA.names).write.parquet(staging_path)
        files.publish(spark, staging_path, target_path)
    return files.read_tree(spark, READING_SCHEMA, target_path)


def quarantine_faulty_readings(
    lake: Lake,
    faulty_days: DataFrame,
    view: KeyedTable,
    target_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Write faulty readings to ``quarantine_path`` and the rest of the lake to ``target_path``.

    ``faulty_days`` is the output of :func:`find_faulty_days`. Affected view rows are replaced, or
    deleted if no readings remain, and returned with their ``withdrawn_count``. The operation is
    idempotent and safe to rerun after an interruption.
    """
    spark = faulty_days.sparkSession
    lake.require_apart(spark, view.path, target_path, quarantine_path)
    files.require_apart(spark, target_path, quarantine_path)
    faulty_lookup = Lookup.stored(faulty_days, [*SITE_KEY, "date"])
    readings = lake.read(spark).withColumn("date", utc_date("timestamp"))
    quarantined = _write_if_absent(
        faulty_lookup.join(readings, "left_semi"), quarantine_path
    )
    remaining = _write_if_absent(faulty_lookup.join(readings, "left_anti"), target_path)
    if quarantined.count() + remaining.count() != readings.count():
        raise ValueError(
            f"{target_path} and {quarantine_path} hold another lake's rows; name new folders"
        )

    affected_days = quarantined.groupBy(
        utc_date("timestamp").alias("date"), "city"
    ).agg(count("*").alias("withdrawn_count"))
    revised = affected_days.join(daily_stats(remaining), list(DAILY_KEY), "left")
    revised = revised.fillna({"record_count": 0}).select(
        *DAILY_SCHEMA.names, "withdrawn_count"
    )
    revised = materialize(revised, "revised-days")

    def upsert_or_delete(existing: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = existing.join(changes, list(DAILY_KEY), "left_anti")
        return unchanged.unionByName(changes.filter("record_count > 0"))

    view.merge(revised.select(*DAILY_SCHEMA.names), upsert_or_delete)
    return revised


def corrected_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a daily view with retries deduplicated and corrections applied."""
    view = daily_view(new_scratch_path(spark, "daily-view"))
    recompute_corrected_view(spark, tables.lake(data_dir), view)
    return view.read(spark)


def faulty_reading_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings from days a site failed inspection and return the affected view rows."""
    lake = tables.lake(data_dir)
    view = daily_view(new_scratch_path(spark, "daily-view"))
    recompute_view(spark, lake, view)
    faulty_days = find_faulty_days(
        tables.read(spark, data_dir, "sensor_sites"),
        tables.read(spark, data_dir, "site_inspections"),
    )
    return quarantine_faulty_readings(
        lake,
        faulty_days,
        view,
        new_scratch_path(spark, "lake"),
        new_scratch_path(spark, "quarantine"),
    )


CORRECTED_DAILY_STATS_SQL = f"""
WITH survivors AS (
    FROM ({LAKE_DEDUPLICATE_SQL})
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY longitude, latitude, "timestamp")
         OR ("timestamp" IS NOT NULL AND isfinite(longitude) AND isfinite(latitude)) IS NOT TRUE
)
SELECT "timestamp"::DATE AS date, city, {DAILY_AGGREGATES_SQL} FROM survivors GROUP BY ALL"""

FAULTY_READING_WITHDRAWAL_SQL = f"""
WITH {tables.LAKE_SQL},
judged AS (
    SELECT *, "timestamp"::DATE AS date, EXISTS (
        FROM sensor_sites JOIN site_inspections USING (site_id)
        WHERE faulty AND isfinite(lon) AND isfinite(lat) AND lon = longitude AND lat = latitude
          AND inspected_on = "timestamp"::DATE) AS withdrawn
    FROM lake
),
touched AS (
    SELECT date, city, count(*) AS withdrawn_count FROM judged WHERE withdrawn GROUP BY ALL
),
remaining AS (
    SELECT date, city, {DAILY_AGGREGATES_SQL} FROM judged WHERE NOT withdrawn GROUP BY ALL
)
SELECT date, city, remaining.* EXCLUDE (date, city, record_count),
       coalesce(record_count, 0) AS record_count, withdrawn_count
FROM touched LEFT JOIN remaining USING (date, city)"""
