"""Sensor health reports for maintenance crews: outages, stuck values, spikes and outliers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    row_number,
)

from meteolake import session
from meteolake.functions.cities import in_known_city
from meteolake.functions.clock import (
    DAY,
    HOUR,
    elapsed_micros,
    hour_bit,
    period_index,
    period_start,
    utc_date,
    elapsed_seconds,
)
from meteolake.functions.measures import is_finite
from meteolake.operators.joins import Lookup, dispatch_by_duplication, find_skewed_keys
from meteolake.operators.ranks import with_group_median
from meteolake.operators.sequences import assign_overlapping_day_chunks, find_runs
from meteolake.schemas import SITE_KEY
from meteolake.sources import tables

# Longer spans shuffle fewer partial daily aggregates; shorter ones reduce skew from large cities.
_CITY_SPAN = 6 * HOUR
# About 1 MB of shuffled readings, the size below which Spark coalesces partitions automatically.
_LEAST_TASK_ROWS = 50_000


def temperature_series(readings: DataFrame) -> DataFrame:
    """Return the highest finite temperature for each site and timestamp."""
    valid_readings = readings.filter(is_finite(*SITE_KEY, "temperature")).filter(
        "timestamp IS NOT NULL"
    )
    return valid_readings.groupBy(*SITE_KEY, "timestamp").agg(
        expr("max(temperature) AS temperature")
    )


def find_outages(
    readings: DataFrame, now: datetime, gap_threshold: int = 4 * HOUR
) -> DataFrame:
    """Return each site's reporting gaps longer than ``gap_threshold``, up to ``now``.

    ``back_at`` is null for an ongoing outage. Readings with implausible timestamps are ignored.
    An outage cannot fit inside a period of length ``gap_threshold``, so readings are pre-aggregated
    to the first and last timestamp of each period: six rows per site and day by default.
    """
    period_bounds = (
        readings.filter(is_finite(*SITE_KEY) & (col("timestamp") <= now))
        .filter(elapsed_micros("timestamp", "ingested_at").between(0, 30 * DAY))
        .groupBy(*SITE_KEY, period_index("timestamp", gap_threshold).alias("period"))
        .agg(expr("min(timestamp) AS first_at"), expr("max(timestamp) AS last_seen_at"))
    )
    next_seen_at = (
        "lead(first_at) OVER (PARTITION BY longitude, latitude ORDER BY period)"
    )
    return (
        period_bounds.selectExpr(
            *SITE_KEY, "last_seen_at", f"{next_seen_at} AS back_at"
        )
        .withColumn("silent_until", coalesce("back_at", lit(now)))
        .filter(elapsed_micros("last_seen_at", "silent_until") > gap_threshold)
        .withColumn("silent_seconds", elapsed_seconds("last_seen_at", "silent_until"))
        .drop("silent_until")
    )


def compute_completeness(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compare distinct and expected reading counts per registered site, for each day ingestion ran.

    A reading counts towards every site registered at its exact coordinates. ``completeness`` is 1
    at the expected rate and may exceed 1; it is null for a site without a positive interval.
    """
    ingest_days = readings.select(utc_date("ingested_at").alias("date")).distinct()
    calendar = ingest_days.agg(collect_list("date")).scalar()
    site_days = (
        sites.selectExpr(
            "site_id", "interval_seconds", "lon AS longitude", "lat AS latitude"
        )
        .withColumn("calendar", calendar)
        .selectExpr("*", "explode(calendar) AS date")
    )
    daily_counts = (
        readings.select(*SITE_KEY, "timestamp")
        .dropna()
        .distinct()
        .groupBy(*SITE_KEY, utc_date("timestamp").alias("date"))
        .agg(count("*").alias("readings"), bit_or(hour_bit("timestamp")).alias("hours"))
    )
    return site_days.join(daily_counts, [*SITE_KEY, "date"], "left").selectExpr(
        "site_id",
        "date",
        "coalesce(readings, 0) AS reading_count",
        "coalesce(bit_count(hours), 0) AS hours_covered",
        "IF(interval_seconds > 0, reading_count * double(interval_seconds) / 86400, NULL)"
        " AS completeness",
    )


def find_stuck_runs(
    readings: DataFrame, min_points: int = 4, min_duration: int = 3 * HOUR
) -> DataFrame:
    """Return long runs in which a site reported a constant temperature.

    A run ends only when the temperature changes; gaps in reporting do not end it.
    """
    is_long = (col("point_count") >= min_points) & (
        elapsed_micros("started_at", "ended_at") >= min_duration
    )
    runs = find_runs(
        temperature_series(readings), SITE_KEY, "temperature", keep=is_long
    )
    return runs.select(
        *SITE_KEY, "started_at", "ended_at", "temperature", "point_count"
    )


def spikes(readings: DataFrame, jump: float = 6.0, within: int = 4 * HOUR) -> DataFrame:
    """Return points more than ``jump`` degrees above, or below, both adjacent points.

    The previous and next points must each be at most ``within`` microseconds away.
    """
    site_window = "OVER (PARTITION BY longitude, latitude, chunk ORDER BY timestamp)"
    with_neighbours = assign_overlapping_day_chunks(
        temperature_series(readings), within, within
    ).selectExpr(
        "*",
        f"lag(timestamp) {site_window} AS previous_at",
        f"lead(timestamp) {site_window} AS next_at",
        f"lag(temperature) {site_window} AS previous_temperature",
        f"lead(temperature) {site_window} AS next_temperature",
    )
    magnitude = (
        "greatest(temperature - greatest(previous_temperature, next_temperature), "
        "least(previous_temperature, next_temperature) - temperature)"
    )
    return (
        # Rounding is slow, so a cheap pre-filter limits it to the few candidate points.
        with_neighbours.filter(
            f"is_own AND {magnitude} > {jump - 1}D AND round({magnitude}, 6) > {jump}D"
        )
        .filter(elapsed_micros("previous_at", "timestamp") <= within)
        .filter(elapsed_micros("timestamp", "next_at") <= within)
        .select(
            *SITE_KEY,
            "timestamp",
            "temperature",
            "previous_temperature",
            "next_temperature",
        )
    )


def _filter_valid_city_readings(readings: DataFrame) -> DataFrame:
    valid_readings = readings.filter(
        is_finite(*SITE_KEY, "temperature") & in_known_city()
    )
    return valid_readings.filter("timestamp IS NOT NULL")


def site_hours(readings: DataFrame, *partition_cols: str) -> DataFrame:
    """Return each site's mean finite ``temperature`` per known city and UTC ``hour``.

    If the input is already partitioned by city and by columns that are constant within an hour,
    pass those columns as ``partition_cols`` to avoid the shuffle.
    """
    valid_readings = _filter_valid_city_readings(readings)
    hour = period_start("timestamp", HOUR).alias("hour")
    if partition_cols:
        # A window needs no hash table, and later windows over city and hour reuse its sort.
        site_hour_window = Window.partitionBy(
            "hour", "city", *partition_cols, *SITE_KEY
        ).orderBy("hour")
        window_cols = {
            "temperature": avg("temperature").over(site_hour_window),
            "nth": row_number().over(site_hour_window),
        }
        hourly = valid_readings.select(
            "city", hour, *SITE_KEY, "temperature", *partition_cols
        )
        return hourly.withColumns(window_cols).filter("nth = 1").drop("nth")
    return valid_readings.groupBy("city", hour, *SITE_KEY).agg(
        expr("avg(temperature) AS temperature")
    )


def find_skewed_cities(readings: DataFrame) -> Lookup | None:
    """Find cities with so many sites that even one hour of data may not fit in a single task."""
    city_sites = readings.filter(in_known_city()).select("city", *SITE_KEY).distinct()
    return find_skewed_keys(city_sites, ["city"])


def _with_city_medians(readings: DataFrame, min_sites: int) -> DataFrame:
    """Add the city ``median`` to :func:`site_hours`, keeping hours with at least ``min_sites``."""
    group_cols = ["city", "span"]
    skewed_cities = find_skewed_cities(readings)

    def compute_by_window(df: DataFrame, row_count: int) -> DataFrame:
        # This sorts up to two readings per mean, in coarser groups, so use more partitions to
        # keep the task size the same.
        max_partitions = 3 * session.get_shuffle_partitions(df.sparkSession)
        num_partitions = min(max_partitions, row_count // _LEAST_TASK_ROWS)
        repartitioned = (
            df.repartition(num_partitions, *group_cols)
            if num_partitions > 1
            else df.repartition(*group_cols)
        )
        hourly_means = site_hours(repartitioned, "span")
        return with_group_median(
            hourly_means, ["hour", *group_cols], "temperature", min_sites, skewed_cities
        ).drop("span")

    def compute_with_preaggregation(df: DataFrame) -> DataFrame:
        return with_group_median(
            site_hours(df), ["hour", "city"], "temperature", min_sites, skewed_cities
        )

    if skewed_cities is not None:
        return compute_with_preaggregation(readings)
    hourly = _filter_valid_city_readings(readings).select(
        period_index("timestamp", _CITY_SPAN).alias("span"),
        period_start("timestamp", HOUR).alias("timestamp"),
        "temperature",
        *SITE_KEY,
        "city",
    )
    return dispatch_by_duplication(
        hourly,
        group_cols,
        [*SITE_KEY, "timestamp"],
        compute_by_window,
        compute_with_preaggregation,
    )


def compare_with_neighbours(
    readings: DataFrame, min_sites: int = 3, max_deviation: float = 3.0
) -> DataFrame:
    """Compare each site's daily mean temperature with the mean of its city's hourly medians.

    Only hours in which at least ``min_sites`` sites in the city reported are included, with equal
    weight. A day is ``suspect`` if the two differ by more than ``max_deviation`` degrees.
    """
    with_medians = _with_city_medians(readings, min_sites)
    daily_means = with_medians.groupBy(
        "city", *SITE_KEY, utc_date("hour").alias("date")
    ).agg(
        expr("int(count(*)) AS hour_count"),
        expr("avg(temperature) AS site_temperature"),
        expr("avg(median) AS city_temperature"),
    )
    return daily_means.selectExpr(
        "*",
        f"round(abs(site_temperature - city_temperature), 6) > {max_deviation}D AS suspect",
    )


def site_outages(
    spark: SparkSession, data_dir: str, now: datetime = tables.SNAPSHOT_TIME
) -> DataFrame:
    """Return periods of more than four hours in which a site sent no readings."""
    return find_outages(tables.read(spark, data_dir, "lake_readings"), now)


def site_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per registered site and day, including days the site sent no readings."""
    sites = tables.read(spark, data_dir, "sensor_sites")
    return compute_completeness(tables.read(spark, data_dir, "lake_readings"), sites)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs in which a sensor reported the same temperature for hours."""
    return find_stuck_runs(tables.read(spark, data_dir, "lake_readings"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that deviate sharply from both the previous and the next reading."""
    return spikes(tables.read(spark, data_dir, "lake_readings"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per site and day whether temperatures deviate from other sites in the same city."""
    return compare_with_neighbours(tables.read(spark, data_dir, "lake_readings"))


_SERIES_SQL = f"""{tables.LAKE_SQL},
series AS (
    SELECT longitude, latitude, "timestamp", max(temperature) AS temperature FROM lake
    WHERE isfinite(longitude) AND isfinite(latitude) AND isfinite(temperature)
      AND "timestamp" IS NOT NULL
    GROUP BY ALL
)"""

SITE_OUTAGES_SQL = f"""
WITH {tables.LAKE_SQL},
seen AS (
    SELECT DISTINCT longitude, latitude, "timestamp" AS last_seen_at FROM lake
    WHERE isfinite(longitude) AND isfinite(latitude) AND "timestamp" <= TIMESTAMP '2025-06-09'
      AND "timestamp" BETWEEN ingested_at - INTERVAL 30 DAY AND ingested_at
),
silences AS (
    SELECT *, lead(last_seen_at) OVER (PARTITION BY longitude, latitude ORDER BY last_seen_at)
              AS back_at,
           epoch_us(coalesce(back_at, TIMESTAMP '2025-06-09')) - epoch_us(last_seen_at) AS micros
    FROM seen
)
SELECT * EXCLUDE (micros), micros // 1000000 AS silent_seconds
FROM silences WHERE micros > 4 * 3600e6"""

SITE_COMPLETENESS_SQL = f"""
WITH {tables.LAKE_SQL},
planned AS (
    SELECT *, unnest((SELECT list(DISTINCT ingested_at::DATE) FROM lake)) AS date FROM sensor_sites
)
SELECT site_id, date, count(DISTINCT "timestamp") AS reading_count,
       count(DISTINCT hour("timestamp"))::INT AS hours_covered,
       CASE WHEN interval_seconds > 0 THEN reading_count * interval_seconds / 86400 END
           AS completeness
FROM planned LEFT JOIN (FROM lake WHERE NOT isnan(longitude) AND NOT isnan(latitude))
  ON lon = longitude AND lat = latitude AND date = "timestamp"::DATE
GROUP BY site_id, date, interval_seconds"""

STUCK_SENSOR_RUNS_SQL = f"""
WITH {_SERIES_SQL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY longitude, latitude ORDER BY "timestamp")
            - row_number() OVER (PARTITION BY longitude, latitude, temperature ORDER BY "timestamp")
              AS run
    FROM series
)
SELECT longitude, latitude, min("timestamp") AS started_at, max("timestamp") AS ended_at,
       temperature, count(*) AS point_count
FROM numbered GROUP BY longitude, latitude, temperature, run
HAVING point_count >= 4 AND ended_at >= started_at + INTERVAL 3 HOUR"""

TEMPERATURE_SPIKES_SQL = f"""
WITH {_SERIES_SQL}
SELECT *, lag(temperature) OVER site AS previous_temperature,
       lead(temperature) OVER site AS next_temperature
FROM series
WINDOW site AS (PARTITION BY longitude, latitude ORDER BY "timestamp")
QUALIFY lag("timestamp") OVER site >= "timestamp" - INTERVAL 4 HOUR
    AND lead("timestamp") OVER site <= "timestamp" + INTERVAL 4 HOUR
    AND (round(temperature - previous_temperature, 6) > 6
             AND round(temperature - next_temperature, 6) > 6
         OR round(previous_temperature - temperature, 6) > 6
             AND round(next_temperature - temperature, 6) > 6)"""

NEIGHBOUR_CHECK_SQL = f"""
WITH {tables.LAKE_SQL},
means AS (
    SELECT city, longitude, latitude, date_trunc('hour', "timestamp") AS hour_start,
           avg(temperature) AS mean
    FROM lake
    WHERE isfinite(longitude) AND isfinite(latitude) AND isfinite(temperature)
      AND "timestamp" IS NOT NULL AND city != 'Unknown'
    GROUP BY ALL
),
compared AS (
    SELECT *, median(mean) OVER peers AS level FROM means
    WINDOW peers AS (PARTITION BY city, hour_start) QUALIFY count(*) OVER peers >= 3
)
SELECT city, longitude, latitude, hour_start::DATE AS date, count(*)::INT AS hour_count,
       avg(mean) AS site_temperature, avg(level) AS city_temperature,
       round(abs(avg(mean) - avg(level)), 6) > 3 AS suspect
FROM compared GROUP BY 1, 2, 3, 4"""
