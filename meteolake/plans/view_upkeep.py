"""Incremental maintenance of the daily view, and reconciliation against the lake."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from meteolake.operators import wire
from meteolake.operators.boxes import BOXED_READINGS_SQL, BoxIndex
from meteolake.operators.daily import (
    DAILY_AGGREGATES_SQL,
    DAILY_TOTALS,
    add_totals,
    daily_stats,
    daily_totals,
    labelled_totals,
)
from meteolake.operators.joins import null_safe_join
from meteolake.plans.batch_layer import BATCH_DAILY_STATS_SQL, daily_view
from meteolake.schemas import DAILY_SCHEMA, DAILY_KEY
from meteolake.sources import files, tables
from meteolake.sources.keyed_table import KeyedTable
from meteolake.sources.lake import Lake
from meteolake.sources.offsets import OffsetLedger
from meteolake.workspace import materialize, materialize_measured, new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertReport:
    """Counts of the rows updated and inserted by an upsert."""

    updated: int
    inserted: int


def totals_view(path: str) -> KeyedTable:
    """Return a daily view that also stores sums and counts, compatible with daily view readers."""
    return KeyedTable(path, DAILY_TOTALS, DAILY_KEY, time_column="date", period="month")


def bootstrap_totals_view(spark: SparkSession, lake: Lake, view: KeyedTable) -> None:
    """Build a :func:`totals_view` from the lake, unless it is already populated."""
    lake.require_apart(spark, view.path)
    view.recover(spark)
    existing_df = view.read(spark)
    if existing_df.isEmpty():
        view.replace_all(daily_totals(lake.read(spark)))
    elif not existing_df.filter("count_temperature IS NULL").isEmpty():
        raise ValueError(
            f"{view.path} has rows without their sums and counts; name a new folder"
        )


def apply_messages(
    messages: DataFrame, box_index: BoxIndex, view: KeyedTable
) -> DataFrame:
    """Merge new readings into a :func:`totals_view` without a lake scan; return their totals.

    Applied offsets are committed atomically with the rows, so each message is counted exactly
    once, even if topic dumps are replayed, overlap or arrive out of order.
    """
    spark = messages.sparkSession
    committed_step = view.recover(spark) or 0
    ledger = OffsetLedger(f"{view.path}/_applied")
    unapplied_df = wire.decode(
        ledger.unseen(messages, committed_step), keep_rejected=True
    )
    # Materialize so that the ledger and the totals see the same snapshot of a growing topic.
    decoded_df = materialize(unapplied_df, "unapplied")
    ledger.record(decoded_df, committed_step + 1)
    totals_df = labelled_totals(decoded_df.filter("item_index IS NOT NULL"), box_index)
    increments_df = materialize(totals_df, "daily-additions")
    view.merge(increments_df, add_totals, step=committed_step + 1)
    return increments_df


def copy_view(spark: SparkSession, source_path: str, view: KeyedTable) -> None:
    """Copy a view with any directory layout into a table that can be updated month by month."""
    files.require_apart(spark, source_path, view.path)
    view.replace_all(files.read_tree(spark, DAILY_SCHEMA, source_path))


def read_date_range(
    spark: SparkSession, lake: Lake, first: date, last: date
) -> DataFrame:
    """Return the readings for the UTC dates from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the range from {first} to {last} is empty")
    start, end = (
        datetime.combine(day, time(), UTC) for day in (first, last + timedelta(days=1))
    )
    in_range = (col("timestamp") >= start) & (col("timestamp") < end)
    return lake.read_around(spark, start, end).filter(in_range)


def backfill_view(
    spark: SparkSession, lake: Lake, view: KeyedTable, first: date, last: date
) -> None:
    """Recompute the UTC dates from ``first`` to ``last``, inclusive, leaving others unchanged."""
    stats_df = daily_stats(read_date_range(spark, lake, first, last))
    view.replace_where(stats_df, col("date").between(first, last))


def upsert_view(
    readings: DataFrame, view: KeyedTable
) -> tuple[UpsertReport, DataFrame]:
    """Upsert daily statistics with non-null keys; return the row counts and each key's action."""
    spark = readings.sparkSession
    view.recover(spark)
    stats_df = daily_stats(
        readings.filter("timestamp IS NOT NULL AND city IS NOT NULL")
    )
    existing_keys_df = view.read(spark).selectExpr(*DAILY_KEY, "'updated' AS action")
    changes_df, counts = materialize_measured(
        stats_df.join(existing_keys_df, list(DAILY_KEY), "left").fillna(
            {"action": "inserted"}
        ),
        "upsert",
        expr("array(count_if(action = 'updated'), count_if(action = 'inserted'))"),
    )
    view.upsert(changes_df.drop("action"))
    report = UpsertReport(*counts)
    log.info("merged into %s: %s", view.path, report)
    return report, changes_df.select(*DAILY_KEY, "action")


def reconcile(view_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the view's and the lake's record count and mean temperature per date and city.

    ``status`` is view_only, lake_only, same_count or different_count. The join is null-safe, so
    null dates match.
    """

    def select_metrics(daily_df: DataFrame, prefix: str) -> DataFrame:
        return daily_df.selectExpr(
            *DAILY_KEY,
            f"record_count AS {prefix}_count",
            f"avg_temperature AS {prefix}_avg",
        )

    left = select_metrics(view_df, "view")
    right = select_metrics(daily_stats(readings), "lake")
    status = """
        CASE WHEN lake_count IS NULL THEN 'view_only'
             WHEN view_count IS NULL THEN 'lake_only'
             WHEN view_count = lake_count THEN 'same_count'
             ELSE 'different_count' END AS status"""
    joined_df = null_safe_join(left, right, DAILY_KEY, "full")
    return joined_df.selectExpr(
        *DAILY_KEY, "view_count", "lake_count", "view_avg", "lake_avg", status
    )


def merge_batch_and_speed_layers(view_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Combine the layers, cutting over to readings on each city's last, maybe partial, view day."""
    columns = (
        *DAILY_KEY,
        "avg_temperature",
        "min_temperature",
        "max_temperature",
        "record_count",
    )
    batch_df = view_df.selectExpr(*columns, "'batch' AS layer")
    speed_df = daily_stats(readings).selectExpr(*columns, "'speed' AS layer")
    # Skew in the readings does not affect the window: a city has at most two rows per day here.
    return (
        batch_df.unionByName(speed_df)
        .filter("date IS NOT NULL")
        .selectExpr(
            "*",
            "max(IF(layer = 'batch', date, NULL)) OVER (PARTITION BY city) AS cutover",
        )
        .filter("layer = IF(date < cutover, 'batch', 'speed')")
        .drop("cutover")
    )


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a view from the lake, apply the topic's messages and return the affected rows."""
    view = totals_view(new_scratch_path(spark, "daily-view"))
    bootstrap_totals_view(spark, tables.lake(data_dir), view)
    box_index = BoxIndex(tables.read(spark, data_dir, "city_boxes"))
    increments_df = apply_messages(
        tables.open_topic(data_dir).read(spark), box_index, view
    )
    new_counts_df = increments_df.selectExpr(*DAILY_KEY, "record_count AS new_count")
    return null_safe_join(
        view.read(spark).select(*DAILY_SCHEMA.names), new_counts_df, DAILY_KEY, "inner"
    )


def scheduled_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 5, 20),
    last: date = date(2025, 6, 8),
) -> DataFrame:
    """Backfill a date range in a copy of the daily view in ``data_dir``; return the full copy."""
    view = daily_view(new_scratch_path(spark, "daily-view"))
    copy_view(spark, tables.path(data_dir, "daily_view"), view)
    backfill_view(spark, tables.lake(data_dir), view, first, last)
    return view.read(spark)


def daily_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lake statistics into a copy of the daily view; return it with each row's action."""
    view = daily_view(new_scratch_path(spark, "daily-view"))
    view.replace_all(
        tables.read(spark, data_dir, "daily_view").filter("date IS NOT NULL")
    )
    _, actions_df = upsert_view(tables.read(spark, data_dir, "lake_readings"), view)
    return (
        view.read(spark)
        .join(actions_df, list(DAILY_KEY), "left")
        .fillna({"action": "kept"})
    )


def view_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily view with the lake to flag stale or missing rows on either side."""
    view_df = tables.read(spark, data_dir, "daily_view")
    return reconcile(view_df, tables.read(spark, data_dir, "lake_readings"))


def merged_batch_speed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete days from the daily view and later days from the live readings."""
    view_df = tables.read(spark, data_dir, "daily_view")
    return merge_batch_and_speed_layers(
        view_df, tables.read(spark, data_dir, "lake_readings")
    )


INCREMENTAL_DAILY_REFRESH_SQL = f"""
WITH {tables.LAKE_SQL}, {BOXED_READINGS_SQL}
SELECT "timestamp"::DATE AS date, city, {DAILY_AGGREGATES_SQL}, count(msg_offset) AS new_count
FROM (FROM lake UNION ALL BY NAME FROM readings)
GROUP BY 1, 2 HAVING count(msg_offset) > 0"""

SCHEDULED_DAILY_BACKFILL_SQL = f"""
FROM daily_view WHERE date IS NULL OR date NOT BETWEEN DATE '2025-05-20' AND DATE '2025-06-08'
UNION ALL
FROM ({BATCH_DAILY_STATS_SQL}) WHERE date BETWEEN DATE '2025-05-20' AND DATE '2025-06-08'"""

DAILY_STATS_UPSERT_SQL = f"""
WITH fresh AS (FROM ({BATCH_DAILY_STATS_SQL}) WHERE date IS NOT NULL)
SELECT *, 'updated' AS action FROM fresh SEMI JOIN daily_view USING (date, city)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN daily_view USING (date, city)
UNION ALL
SELECT *, 'kept' FROM daily_view ANTI JOIN fresh USING (date, city) WHERE date IS NOT NULL"""

VIEW_RECONCILIATION_SQL = f"""
SELECT coalesce(v.date, l.date) AS date, coalesce(v.city, l.city) AS city,
       v.record_count AS view_count, l.record_count AS lake_count,
       v.avg_temperature AS view_avg, l.avg_temperature AS lake_avg,
       CASE WHEN l.city IS NULL THEN 'view_only' WHEN v.city IS NULL THEN 'lake_only'
            WHEN v.record_count = l.record_count THEN 'same_count'
            ELSE 'different_count' END AS status
FROM daily_view v FULL JOIN ({BATCH_DAILY_STATS_SQL}) l
  ON v.date IS NOT DISTINCT FROM l.date AND v.city = l.city"""

MERGED_BATCH_SPEED_VIEW_SQL = f"""
WITH cutovers AS (SELECT city, max(date) AS cutover FROM daily_view GROUP BY city)
SELECT date, city, avg_temperature, min_temperature, max_temperature, record_count, 'batch' AS layer
FROM daily_view JOIN cutovers USING (city) WHERE date < cutover
UNION ALL
SELECT date, city, avg_temperature, min_temperature, max_temperature, record_count, 'speed'
FROM ({BATCH_DAILY_STATS_SQL}) LEFT JOIN cutovers USING (city)
WHERE date >= coalesce(cutover, date)"""
