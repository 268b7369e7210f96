"""Time series for plotting: latest values, resampling, smoothing, downsampling and tendencies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence, struct

from meteolake.functions.clock import HOUR, period_index, period_start, elapsed_seconds
from meteolake.functions.measures import is_finite, is_plausible
from meteolake.operators.joins import dispatch_by_duplication, repartition_by_task
from meteolake.operators.sequences import assign_overlapping_day_chunks
from meteolake.schemas import MEASURES, SITE_KEY
from meteolake.sources import tables

# Longer chunks replicate fewer readings; shorter ones reduce skew from busy cities.
_CHUNK_HOURS = 6
# Partial aggregates computed for each city and timestamp.
_POINT_AGGREGATES = {
    "n": "count(*)",
    "total": "sum(temperature)",
    "low": "min(temperature)",
    "high": "max(temperature)",
}


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter("timestamp IS NOT NULL").filter(is_plausible("temperature"))


def get_latest_conditions(readings: DataFrame, now: datetime) -> DataFrame:
    """Return each city's latest reading with a finite temperature as of ``now``, and its age.

    All measures come from the same row. Ties are broken by the latest ingestion time, then by the
    highest measures.
    """
    latest_reading = F.max(struct("timestamp", "ingested_at", *MEASURES)).alias(
        "newest"
    )
    return (
        readings.filter(is_finite("temperature") & (col("timestamp") <= now))
        .groupBy("city")
        .agg(latest_reading)
        .select("city", "newest.*", lit(now).alias("present"))
        .withColumn("age_seconds", elapsed_seconds("timestamp", "present"))
        .drop("ingested_at", "present")
    )


def build_hourly_series(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return each city's hourly mean temperature, filling short gaps by linear interpolation.

    Interpolated hours are marked ``filled``. Gaps longer than ``max_gap_hours`` are not filled.
    """
    hourly_means = (
        _filter_valid_readings(readings)
        .groupBy("city", period_index("timestamp", HOUR).alias("hour"))
        .agg(expr("avg(temperature) AS mean"), expr("count(*) AS readings"))
    )
    # Skew is not a concern here: each city has at most one row per hour.
    city_window = "OVER (PARTITION BY city ORDER BY hour)"
    hours_to_fill = f"IF(stride - 1 <= {max_gap_hours}, stride - 1, 0)"
    return (
        hourly_means.selectExpr(
            "*",
            f"lead(hour) {city_window} - hour AS stride",
            f"lead(mean) {city_window} - mean AS rise",
        )
        .selectExpr("*", f"explode(sequence(0, {hours_to_fill})) AS step")
        .selectExpr(
            "city",
            f"timestamp_micros((hour + step) * {HOUR}) AS hour_start",
            "IF(step = 0, mean, mean + rise * step / stride) AS temperature",
            "IF(step = 0, readings, 0) AS reading_count",
            "step > 0 AS filled",
        )
    )


def _replicate_to_next_hour(chunks: DataFrame) -> DataFrame:
    """Emit each row once for its own clock ``hour`` and once, with ``age`` 1, for the next."""
    rest_of_hour = f"{HOUR} - pmod(unix_micros(timestamp), {HOUR})"
    return (
        chunks.selectExpr("*", f"{rest_of_hour} AS rest", "explode(array(0, 1)) AS age")
        .withColumn("hour", period_index("timestamp", HOUR) + col("age"))
        .filter(f"floor(hour / {_CHUNK_HOURS}) = chunk")
    )


def _compute_rolling_hour_stats(points: DataFrame) -> DataFrame:
    """Compute trailing-hour statistics from the ``_POINT_AGGREGATES`` of each city and timestamp.

    The input must already be replicated by :func:`_replicate_to_next_hour`.
    """
    running_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    forward_window = (
        f"OVER (PARTITION BY hour, city, task ORDER BY rest DESC {running_frame})"
    )
    backward_window = (
        f"OVER (PARTITION BY hour, city, task ORDER BY rest, age {running_frame})"
    )
    merge_functions = {"n": "sum", "total": "sum", "low": "min", "high": "max"}
    previous_hour_exprs = (
        f"{fn}(IF(age = 1, {name}, NULL)) {backward_window} AS older_{name}"
        for name, fn in merge_functions.items()
    )
    current_hour_exprs = (
        f"{fn}({name}) {forward_window} AS newer_{name}"
        for name, fn in merge_functions.items()
    )
    return (
        points.selectExpr("*", *previous_hour_exprs)
        .filter("age = 0")
        .selectExpr("*", *current_hour_exprs)
        .selectExpr(
            "city",
            f"timestamp_micros(hour * {HOUR} + ({HOUR} - rest)) AS timestamp",
            "newer_n + coalesce(older_n, 0) AS reading_count",
            "(newer_total + coalesce(older_total, 0)) / reading_count AS avg_temperature",
            "least(newer_low, older_low) AS min_temperature",
            "greatest(newer_high, older_high) AS max_temperature",
        )
    )


def _rolling_stats_by_window(chunks: DataFrame, _count: int) -> DataFrame:
    """Compute rolling statistics, aggregating rows with equal timestamps in a window.

    The window shares its sort with the next one and needs no hash table.
    """
    timestamp_window = "OVER (PARTITION BY hour, city, task, rest, age ORDER BY age)"
    agg_exprs = (
        f"{aggregate} {timestamp_window} AS {name}"
        for name, aggregate in _POINT_AGGREGATES.items()
    )
    replicated = _replicate_to_next_hour(repartition_by_task(chunks, "chunk"))
    points = replicated.selectExpr(
        "*", *agg_exprs, f"row_number() {timestamp_window} AS tie"
    )
    return _compute_rolling_hour_stats(points.filter("tie = 1"))


def _rolling_stats_with_preaggregation(chunks: DataFrame) -> DataFrame:
    """Compute rolling statistics, pre-aggregating by timestamp at the cost of a second shuffle."""
    agg_exprs = (
        expr(f"{aggregate} AS {name}") for name, aggregate in _POINT_AGGREGATES.items()
    )
    points = chunks.groupBy("task", "chunk", "city", "timestamp").agg(*agg_exprs)
    return _compute_rolling_hour_stats(
        _replicate_to_next_hour(repartition_by_task(points, "chunk"))
    )


def rolling_hour(readings: DataFrame) -> DataFrame:
    """Return the trailing-hour count and mean, min and max temperature per city and timestamp.

    A sliding window frame would be recomputed for each row and put a whole city in one task.
    Instead, the trailing hour is split into the current clock hour up to the row's offset and the
    previous clock hour after that offset. Both are running aggregates that need only two hours of
    one city at a time. Each city is therefore shuffled in chunks of a few hours, and only the last
    hour of each chunk is replicated.
    """
    hour = period_index("timestamp", HOUR)
    chunk_ids = sequence(floor(hour / _CHUNK_HOURS), floor((hour + 1) / _CHUNK_HOURS))
    chunks = _filter_valid_readings(readings).select(
        explode(chunk_ids).alias("chunk"), "city", "timestamp", "temperature"
    )
    chunk_key = ["chunk", "city"]
    return dispatch_by_duplication(
        chunks,
        chunk_key,
        [*chunk_key, "timestamp"],
        _rolling_stats_by_window,
        _rolling_stats_with_preaggregation,
    )


def downsample(readings: DataFrame, bucket_size: int = 6 * HOUR) -> DataFrame:
    """Return the first, last, minimum and maximum points per city and bucket (M4 downsampling).

    These four points preserve the shape of a line chart. Timestamp ties are broken by the highest
    temperature, and temperature ties by the earliest timestamp.
    """
    # Structs compare field by field; negating a field reverses its sort order.
    return (
        readings.filter("timestamp IS NOT NULL")
        .filter(is_finite("temperature"))
        .groupBy("city", period_start("timestamp", bucket_size).alias("bucket_start"))
        .agg(
            expr("min(struct(timestamp, -temperature AS negated)) AS first"),
            expr("max(struct(timestamp, temperature)) AS last"),
            expr("min(struct(temperature, timestamp)) AS lowest"),
            expr("min(struct(-temperature AS negated, timestamp)) AS highest"),
        )
        .selectExpr(
            "city",
            "bucket_start",
            "first.timestamp AS first_at",
            "-first.negated AS first_temperature",
            "last.timestamp AS last_at",
            "last.temperature AS last_temperature",
            "lowest.timestamp AS min_at",
            "lowest.temperature AS min_temperature",
            "highest.timestamp AS max_at",
            "-highest.negated AS max_temperature",
        )
    )


def tendency(readings: DataFrame, fast_fall: int = -6) -> DataFrame:
    """Return each site's pressure and its change since the latest reading 3 to 4 hours earlier.

    If several readings share a timestamp, the highest pressure is used. The change and
    ``falling_fast`` are null when there is no earlier reading in that range.
    """
    points = (
        readings.filter("timestamp IS NOT NULL")
        .filter(is_finite(*SITE_KEY) & is_plausible("pressure"))
        .groupBy(*SITE_KEY, "timestamp")
        .agg(expr("max(pressure) AS pressure"))
    )
    # An expanding frame is computed in one pass, so the four-hour bound is checked afterwards.
    lookback_window = (
        "OVER (PARTITION BY longitude, latitude, chunk ORDER BY micros "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {3 * HOUR} PRECEDING)"
    )
    is_within_lookback = f"micros - unix_micros(then_at) <= {4 * HOUR}"
    return (
        assign_overlapping_day_chunks(points, look_back=4 * HOUR)
        .selectExpr("*", "unix_micros(timestamp) AS micros")
        .selectExpr(
            "*",
            f"last(timestamp) {lookback_window} AS then_at",
            f"last(pressure) {lookback_window} AS was",
        )
        .filter("is_own")
        .selectExpr(
            *SITE_KEY,
            "timestamp",
            "pressure",
            f"IF({is_within_lookback}, then_at, NULL) AS earlier_at",
            f"IF({is_within_lookback}, pressure - was, NULL) AS pressure_change",
            f"pressure_change <= {fast_fall} AS falling_fast",
        )
    )


def latest_city_conditions(
    spark: SparkSession, data_dir: str, now: datetime = tables.SNAPSHOT_TIME
) -> DataFrame:
    """Return each city's latest reading and its age for the current-conditions tiles."""
    return get_latest_conditions(tables.read(spark, data_dir, "lake_readings"), now)


def hourly_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperature to hourly values, interpolating gaps of up to six hours."""
    return build_hourly_series(tables.read(spark, data_dir, "lake_readings"))


def rolling_hour_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's temperature series, smoothed over the trailing hour."""
    return rolling_hour(tables.read(spark, data_dir, "lake_readings"))


def panel_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each city's history to the first, last, min and max points per six-hour bucket."""
    return downsample(tables.read(spark, data_dir, "lake_readings"))


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pressure reading with its change over about three hours, a storm indicator."""
    return tendency(tables.read(spark, data_dir, "lake_readings"))


_VALID_READINGS_SQL = f"""{tables.LAKE_SQL},
used AS (FROM lake WHERE "timestamp" IS NOT NULL AND temperature BETWEEN -60 AND 60)"""

LATEST_CITY_CONDITIONS_SQL = f"""
WITH {tables.LAKE_SQL}
SELECT city, "timestamp", temperature, feels_like, humidity, pressure,
       (epoch_us(TIMESTAMP '2025-06-09') - epoch_us("timestamp")) // 1000000 AS age_seconds
FROM lake WHERE isfinite(temperature) AND "timestamp" <= TIMESTAMP '2025-06-09'
QUALIFY row_number() OVER (
    PARTITION BY city
    ORDER BY "timestamp" DESC, ingested_at DESC, temperature DESC, feels_like DESC NULLS LAST,
             humidity DESC NULLS LAST, pressure DESC NULLS LAST) = 1"""

HOURLY_CITY_SERIES_SQL = f"""
WITH {_VALID_READINGS_SQL},
measured AS (
    SELECT city, date_trunc('hour', "timestamp") AS hour_start, avg(temperature) AS temperature,
           count(*) AS reading_count
    FROM used GROUP BY ALL
),
spans AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS apart,
           lead(temperature) OVER series AS next_temperature
    FROM measured WINDOW series AS (PARTITION BY city ORDER BY hour_start)
)
SELECT *, false AS filled FROM measured
UNION ALL
SELECT city, hour_start + to_hours(k), (temperature * (apart - k) + next_temperature * k) / apart,
       0, true
FROM (SELECT *, unnest(range(1, apart)) AS k FROM spans WHERE apart <= 7)"""

ROLLING_HOUR_TEMPERATURE_SQL = f"""
WITH {_VALID_READINGS_SQL}
SELECT DISTINCT ON (city, "timestamp") city, "timestamp", count(*) OVER span AS reading_count,
       avg(temperature) OVER span AS avg_temperature, min(temperature) OVER span AS min_temperature,
       max(temperature) OVER span AS max_temperature
FROM used
WINDOW span AS (PARTITION BY city ORDER BY epoch_us("timestamp")
                RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)"""

PANEL_DOWNSAMPLE_SQL = f"""
WITH {tables.LAKE_SQL}
SELECT city, time_bucket(INTERVAL 6 HOUR, "timestamp") AS bucket_start,
       min("timestamp") AS first_at,
       first(temperature ORDER BY "timestamp", temperature DESC) AS first_temperature,
       max("timestamp") AS last_at,
       first(temperature ORDER BY "timestamp" DESC, temperature DESC) AS last_temperature,
       first("timestamp" ORDER BY temperature, "timestamp") AS min_at,
       min(temperature) AS min_temperature,
       first("timestamp" ORDER BY temperature DESC, "timestamp") AS max_at,
       max(temperature) AS max_temperature
FROM lake WHERE "timestamp" IS NOT NULL AND isfinite(temperature) GROUP BY 1, 2"""

PRESSURE_TENDENCY_SQL = f"""
WITH {tables.LAKE_SQL},
points AS (
    SELECT longitude, latitude, "timestamp", max(pressure) AS pressure FROM lake
    WHERE isfinite(longitude) AND isfinite(latitude) AND "timestamp" IS NOT NULL
      AND pressure BETWEEN 850 AND 1100
    GROUP BY ALL
)
SELECT *, max("timestamp") OVER earlier AS earlier_at,
       pressure - arg_max(pressure, "timestamp") OVER earlier AS pressure_change,
       pressure_change <= -6 AS falling_fast
FROM points
WINDOW earlier AS (PARTITION BY longitude, latitude ORDER BY "timestamp"
                   RANGE BETWEEN INTERVAL 4 HOUR PRECEDING AND INTERVAL 3 HOUR PRECEDING)"""
