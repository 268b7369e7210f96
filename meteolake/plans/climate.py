"""Climate reports per city.

Most reports read only the daily view. It has one row per city and day, so the size of a city's
window partition is bounded by the number of days, regardless of its number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, bit_or, expr, when

from meteolake.functions.cities import in_known_city
from meteolake.functions.clock import hour_bit, utc_date
from meteolake.functions.measures import finite_or_null, is_plausible
from meteolake.sources import tables

HOT_THRESHOLD_CELSIUS = 35

_MEAN_COLUMNS = ("avg_temperature", "avg_humidity", "avg_pressure")


def rollup_months(daily: DataFrame) -> DataFrame:
    """Aggregate daily statistics by city and month, by city, by month and overall.

    ``level`` identifies the grouping set. Daily means are weighted by ``record_count`` to give
    per-reading means. Non-finite values are excluded along with their weights.
    """
    stat_cols = (*_MEAN_COLUMNS, "min_temperature", "max_temperature")
    # Pre-aggregate by month so that the cube expands about 30 times fewer rows.
    monthly = (
        daily.filter("date IS NOT NULL AND record_count > 0")
        .withColumns({name: finite_or_null(name) for name in stat_cols})
        .groupBy("city", expr("trunc(date, 'month') AS month"))
        .agg(
            expr("count(*) AS day_count"),
            expr("sum(record_count) AS record_count"),
            expr("min(min_temperature) AS min_temperature"),
            expr("max(max_temperature) AS max_temperature"),
            *(
                expr(f"sum({name} * record_count) AS {name}_sum")
                for name in _MEAN_COLUMNS
            ),
            *(
                expr(f"sum(nvl2({name}, record_count, NULL)) AS {name}_weight")
                for name in _MEAN_COLUMNS
            ),
        )
    )
    avg_temperature, avg_humidity, avg_pressure = (
        expr(f"sum({name}_sum) / sum({name}_weight) AS {name}")
        for name in _MEAN_COLUMNS
    )
    aggregated = monthly.cube("city", "month").agg(
        expr("sum(day_count) AS day_count"),
        expr("sum(record_count) AS record_count"),
        avg_temperature,
        expr("min(min_temperature) AS min_temperature"),
        expr("max(max_temperature) AS max_temperature"),
        avg_humidity,
        avg_pressure,
        expr(
            "array('city_month', 'city', 'month', 'all')[int(grouping_id())] AS level"
        ),
    )
    return aggregated.select("level", *aggregated.columns[:-1])


def detect_daily_anomalies(
    daily: DataFrame, days: int = 30, min_days: int = 10
) -> DataFrame:
    """Classify each day's temperature against its city's baseline over the preceding ``days``.

    A day is warm or cold if it is more than two standard deviations from the baseline mean. Missing
    and implausible days are not imputed. ``verdict`` is null if the baseline has fewer than
    ``min_days`` days.
    """
    baseline_window = (
        "OVER (PARTITION BY city ORDER BY unix_date(date) "
        f"RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"
    )
    has_baseline = f"baseline_days >= {min_days}"
    # The tolerance avoids false anomalies from rounding error when the baseline has zero variance.
    verdict_expr = f"""
        CASE WHEN NOT {has_baseline} THEN NULL
             WHEN avg_temperature - mean > 2 * deviation + 1e-6 THEN 'warm'
             WHEN mean - avg_temperature > 2 * deviation + 1e-6 THEN 'cold'
             ELSE 'normal' END"""
    return (
        daily.filter("date IS NOT NULL")
        .filter(is_plausible("temperature", "avg_temperature"))
        .selectExpr(
            "*",
            f"int(count(*) {baseline_window}) AS baseline_days",
            f"avg(avg_temperature) {baseline_window} AS mean",
            f"stddev_samp(avg_temperature) {baseline_window} AS deviation",
        )
        .selectExpr(
            "date",
            "city",
            "avg_temperature",
            "baseline_days",
            f"IF({has_baseline}, mean, NULL) AS baseline_mean",
            f"IF({has_baseline}, deviation, NULL) AS baseline_stddev",
            f"{verdict_expr} AS verdict",
        )
    )


def find_heat_spells(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Return each city's runs of at least ``min_days`` consecutive hot days.

    A missing day or an implausible maximum ends a run. ``peak_date`` is the first day of the peak.
    """
    # Gaps and islands: date minus row number is constant across consecutive days.
    spell_id = "unix_date(date) - row_number() OVER (PARTITION BY city ORDER BY date)"
    return (
        daily.filter(f"date IS NOT NULL AND max_temperature >= {HOT_THRESHOLD_CELSIUS}")
        .filter(is_plausible("temperature", "max_temperature"))
        .selectExpr("*", f"{spell_id} AS spell")
        .groupBy("city", "spell")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("int(count(*)) AS day_count"),
            expr("max(max_temperature) AS peak_temperature"),
            expr("min(struct(-max_temperature, date)).date AS peak_date"),
        )
        .filter(f"day_count >= {min_days}")
        .drop("spell")
    )


def rank_hottest_cities(daily: DataFrame, places: int = 10) -> DataFrame:
    """Rank the hottest cities per day. Each task keeps only its local top N before the shuffle."""
    rank_expr = (
        "row_number() OVER (PARTITION BY date ORDER BY max_temperature DESC, city)"
    )
    return (
        daily.filter("date IS NOT NULL")
        .filter(in_known_city() & is_plausible("temperature", "max_temperature"))
        .selectExpr(
            "date",
            f"{rank_expr} AS position",
            "city",
            "max_temperature",
            "record_count",
        )
        .filter(f"position <= {places}")
    )


def compute_daily_comfort(readings: DataFrame) -> DataFrame:
    """Compute feels-like temperature statistics and heat stress hours per day and city.

    Readings are included only if both temperatures are plausible. ``peak_at`` is the earliest
    timestamp of the maximum feels-like temperature.
    """
    stress_bit = when(
        expr(f"feels_like >= {HOT_THRESHOLD_CELSIUS}"), hour_bit("timestamp")
    ).otherwise(0)
    return (
        readings.filter("timestamp IS NOT NULL")
        .filter(is_plausible("temperature") & is_plausible("feels_like"))
        .groupBy(utc_date("timestamp").alias("date"), "city")
        .agg(
            expr("count(*) AS reading_count"),
            expr("avg(temperature) AS avg_temperature"),
            expr("avg(feels_like) AS avg_feels_like"),
            expr("max(feels_like) AS max_feels_like"),
            expr("min(struct(-feels_like, timestamp)).timestamp AS peak_at"),
            bit_count(bit_or(stress_bit)).alias("stress_hours"),
        )
    )


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily view by month and city, with subtotals."""
    return rollup_months(tables.read(spark, data_dir, "daily_view"))


def daily_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days that were unusually warm or cold for their city against the previous 30 days."""
    return detect_daily_anomalies(tables.read(spark, data_dir, "daily_view"))


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's heat waves: three or more consecutive days that reach 35 degrees."""
    return find_heat_spells(tables.read(spark, data_dir, "daily_view"))


def hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest cities for each day."""
    return rank_hottest_cities(tables.read(spark, data_dir, "daily_view"))


def daily_comfort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feels-like temperature and heat stress hours per day and city."""
    return compute_daily_comfort(tables.read(spark, data_dir, "lake_readings"))


def _weighted_mean_sql(name: str) -> str:
    finite_filter = f"FILTER (isfinite({name}))"
    return f"sum({name} * record_count) {finite_filter} / sum(record_count) {finite_filter} AS {name}"


MONTHLY_ROLLUP_SQL = f"""
SELECT CASE WHEN city IS NULL AND month IS NULL THEN 'all' WHEN city IS NULL THEN 'month'
            WHEN month IS NULL THEN 'city' ELSE 'city_month' END AS level,
       city, month, count(*) AS day_count, sum(record_count)::BIGINT AS record_count,
       {_weighted_mean_sql("avg_temperature")},
       min(min_temperature) FILTER (isfinite(min_temperature)) AS min_temperature,
       max(max_temperature) FILTER (isfinite(max_temperature)) AS max_temperature,
       {_weighted_mean_sql("avg_humidity")}, {_weighted_mean_sql("avg_pressure")}
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM daily_view)
WHERE date IS NOT NULL AND record_count > 0
GROUP BY CUBE (city, month) HAVING count(*) > 0"""

DAILY_ANOMALY_SQL = """
WITH used AS (FROM daily_view WHERE date IS NOT NULL AND abs(avg_temperature) <= 60)
SELECT d.date, d.city, d.avg_temperature, count(b.date)::INT AS baseline_days,
       if(baseline_days >= 10, avg(b.avg_temperature), NULL) AS baseline_mean,
       if(baseline_days >= 10, stddev_samp(b.avg_temperature), NULL) AS baseline_stddev,
       CASE WHEN abs(d.avg_temperature - baseline_mean) <= 2 * baseline_stddev + 1e-6 THEN 'normal'
            WHEN d.avg_temperature > baseline_mean THEN 'warm'
            WHEN d.avg_temperature < baseline_mean THEN 'cold' END AS verdict
FROM used d LEFT JOIN used b ON b.city = d.city AND b.date BETWEEN d.date - 30 AND d.date - 1
GROUP BY d.date, d.city, d.avg_temperature"""

HEAT_SPELLS_SQL = """
WITH hot AS (
    SELECT *, lag(date) OVER (PARTITION BY city ORDER BY date) IS DISTINCT FROM date - 1 AS opens
    FROM daily_view WHERE date IS NOT NULL AND max_temperature BETWEEN 35 AND 60
)
SELECT city, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS day_count,
       max(max_temperature) AS peak_temperature,
       first(date ORDER BY max_temperature DESC, date) AS peak_date
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY city ORDER BY date) AS spell FROM hot)
GROUP BY city, spell HAVING count(*) >= 3"""

HOTTEST_CITIES_SQL = """
SELECT date,
       row_number() OVER (PARTITION BY date ORDER BY max_temperature DESC, city)::INT AS position,
       city, max_temperature, record_count
FROM daily_view WHERE date IS NOT NULL AND city != 'Unknown' AND max_temperature BETWEEN -60 AND 60
QUALIFY position <= 10"""

DAILY_COMFORT_SQL = f"""
WITH {tables.LAKE_SQL}
SELECT "timestamp"::DATE AS date, city, count(*) AS reading_count,
       avg(temperature) AS avg_temperature, avg(feels_like) AS avg_feels_like,
       max(feels_like) AS max_feels_like,
       first("timestamp" ORDER BY feels_like DESC, "timestamp") AS peak_at,
       (count(DISTINCT hour("timestamp")) FILTER (feels_like >= 35))::INT AS stress_hours
FROM lake
WHERE "timestamp" IS NOT NULL AND temperature BETWEEN -60 AND 60 AND feels_like BETWEEN -80 AND 80
GROUP BY 1, 2"""
