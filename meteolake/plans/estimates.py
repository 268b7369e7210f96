"""Sketch-based aggregates over the whole lake, using one pass and a fixed-size shuffle per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meteolake.functions.clock import utc_date
from meteolake.functions.measures import is_finite
from meteolake.schemas import SITE_KEY
from meteolake.sources import tables

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of finite temperatures per city."""
    quantiles = (
        f"percentile_approx(temperature, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY})"
    )
    return (
        readings.filter(is_finite("temperature"))
        .groupBy("city")
        .agg(expr("count(*) AS value_count"), expr(f"{quantiles} AS q"))
        .selectExpr("city", "value_count", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )


def _sites_by_day(readings: DataFrame) -> DataFrame:
    valid_readings = readings.filter(is_finite(*SITE_KEY))
    return valid_readings.select(
        utc_date("ingested_at").alias("ingest_date"), *SITE_KEY
    )


def estimate_active_sites(readings: DataFrame) -> DataFrame:
    """Estimate distinct sites per ingest date and, by merging daily sketches, its trailing week."""
    sketch = f"hll_sketch_agg(xxhash64(longitude, latitude), {_HLL_LG_CONFIG_K})"
    return (
        _sites_by_day(readings)
        .groupBy("ingest_date")
        .agg(expr("count(*) AS readings"), expr(f"{sketch} AS sketch"))
        .selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(expr("date_add(ingest_date, age) AS ingest_date"))
        .agg(
            expr("max(IF(age = 0, readings, NULL)) AS reading_count"),
            expr("max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS day_sites"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_sites"),
        )
        .filter("reading_count IS NOT NULL")
    )


def find_heavy_hitter_sites(
    readings: DataFrame, min_share: float = 0.03, max_error: float = 0.005
) -> DataFrame:
    """Return sites with at least ``min_share`` of an ingest date's rows, with estimated counts.

    Counts are accurate to within ``max_error`` times the daily total. Sites with a share below
    ``min_share - max_error`` are never returned.
    """
    # A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the total.
    max_items_tracked = round(8 / max_error)
    top_k = round(1 / (min_share - max_error)) + 1
    # The sketch does not support structs, so use a string key. Adding zero normalizes -0.0 to 0.0.
    site_key = "concat(string(longitude + 0D), ' ', string(latitude + 0D))"
    return (
        _sites_by_day(readings)
        .groupBy("ingest_date")
        .agg(
            expr("count(*) AS day_total"),
            expr(f"approx_top_k({site_key}, {top_k}, {max_items_tracked}) AS leaders"),
        )
        .selectExpr("ingest_date", "day_total", "inline(leaders)")
        .filter(f"count >= {min_share - max_error / 2}D * day_total")
        .selectExpr(
            "ingest_date",
            "double(split_part(item, ' ', 1)) AS longitude",
            "double(split_part(item, ' ', 2)) AS latitude",
            "count AS estimated_count",
            "day_total",
        )
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's 5th, 50th and 95th temperature percentiles over the whole lake."""
    return temperature_quantiles(tables.read(spark, data_dir, "lake_readings"))


def approx_active_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of sites that reported on each day and in its trailing week."""
    return estimate_active_sites(tables.read(spark, data_dir, "lake_readings"))


def approx_heavy_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter sites for each ingest date, with their estimated row counts."""
    return find_heavy_hitter_sites(tables.read(spark, data_dir, "lake_readings"))
