"""Repair readings affected by known sensor errors, and track corrections to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, expr, greatest, when

from meteolake.functions.geo import has_valid_coordinates
from meteolake.functions.measures import (
    has_plausible_timestamp,
    is_finite,
    is_plausible,
)
from meteolake.operators.boxes import BoxIndex, boxed_sql
from meteolake.operators.joins import Lookup
from meteolake.schemas import MEASURES, READING_SCHEMA, SITE_KEY
from meteolake.sources import tables
from meteolake.sources.lake import Lake
from meteolake.workspace import new_scratch_path

# Values that sensors send to indicate a missing measurement.
SENTINEL_VALUES = {
    "temperature": -999,
    "feels_like": -999,
    "humidity": 255,
    "pressure": 0,
}

_KELVIN_OFFSET = 273.15
_TEMPERATURE_COLUMNS = ("temperature", "feels_like")


def _build_swapped_coordinate_lookup(sites: DataFrame, box_index: BoxIndex) -> Lookup:
    """Map each site's swapped coordinates to its city, unless they match a registered site."""
    site_coords = (
        sites.selectExpr("lon AS longitude", "lat AS latitude")
        .filter(has_valid_coordinates())
        .distinct()
    )
    swapped_coords = box_index.label(site_coords).selectExpr(
        "latitude AS longitude", "longitude AS latitude", "city AS true_city"
    )
    return Lookup.stored(
        swapped_coords.join(site_coords, list(SITE_KEY), "left_anti"), SITE_KEY
    )


def repair_readings(
    readings: DataFrame, sites: DataFrame, box_index: BoxIndex
) -> DataFrame:
    """Return all readings with unambiguous errors fixed and the fixes listed in ``repairs``.

    ``swapped`` coordinates are restored and their city is relabelled, ``kelvin`` temperatures are
    converted to Celsius, and ``placeholder`` (sentinel) values become null. The conversion is safe
    because no temperature is plausible in both units.
    """
    is_swapped = col("true_city").isNotNull()
    is_kelvin = {
        name: is_plausible(name, f"{name} - {_KELVIN_OFFSET}D")
        for name in _TEMPERATURE_COLUMNS
    }
    is_sentinel = {name: col(name) == value for name, value in SENTINEL_VALUES.items()}
    measures = {name: when(~is_sentinel[name], col(name)) for name in MEASURES}
    for name in _TEMPERATURE_COLUMNS:
        celsius = F.round(col(name) - _KELVIN_OFFSET, 6)
        measures[name] = when(is_kelvin[name], celsius).otherwise(measures[name])
    repaired_cols = {
        **measures,
        "longitude": when(is_swapped, col("latitude")).otherwise(col("longitude")),
        "latitude": when(is_swapped, col("longitude")).otherwise(col("latitude")),
        "city": coalesce("true_city", "city"),
        "repairs": concat_ws(
            ",",
            when(is_swapped, "swapped"),
            when(greatest(*is_kelvin.values()), "kelvin"),
            when(greatest(*is_sentinel.values()), "placeholder"),
        ),
    }
    joined = _build_swapped_coordinate_lookup(sites, box_index).join(readings, "left")
    return joined.withColumns(repaired_cols).select(*READING_SCHEMA.names, "repairs")


def repair_lake(
    lake: Lake, sites: DataFrame, box_index: BoxIndex, target_path: str
) -> DataFrame:
    """Write the repaired lake to the new directory ``target_path`` and return the changed rows."""
    lake.require_apart(sites.sparkSession, target_path)
    repaired = repair_readings(lake.read(sites.sparkSession), sites, box_index)
    repaired.drop("repairs").write.parquet(target_path)
    return repaired.filter("repairs != ''")


def find_corrections(readings: DataFrame) -> DataFrame:
    """Return the sites and timestamps whose temperature was corrected in a later micro-batch.

    Values are ordered by their first ingestion time, so a retry does not undo a correction. Ties
    are broken by the highest temperature.
    """
    versions = (
        readings.filter(is_finite(*SITE_KEY, "temperature") & has_plausible_timestamp())
        .groupBy(*SITE_KEY, "timestamp", "temperature")
        .agg(F.min("ingested_at").alias("since"))
    )
    first_and_latest = versions.groupBy(*SITE_KEY, "timestamp").agg(
        expr("min(since) AS reported_at"),
        expr(
            "min_by(temperature, struct(since, -temperature)) AS reported_temperature"
        ),
        expr("max(since) AS corrected_at"),
        expr(
            "max_by(temperature, struct(since, temperature)) AS corrected_temperature"
        ),
    )
    return first_and_latest.filter("corrected_at > reported_at")


def reading_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the lake's swapped coordinates, Kelvin values and sentinels; return changed rows."""
    sites = tables.read(spark, data_dir, "sensor_sites")
    box_index = BoxIndex(tables.read(spark, data_dir, "city_boxes"))
    return repair_lake(
        tables.lake(data_dir), sites, box_index, new_scratch_path(spark, "lake")
    )


def reading_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures that sensors later corrected. The daily view counts both versions."""
    return find_corrections(tables.read(spark, data_dir, "lake_readings"))


READING_REPAIRS_SQL = f"""
WITH {tables.LAKE_SQL},
listed AS (
    SELECT DISTINCT lon AS longitude, lat AS latitude FROM sensor_sites
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
),
judged AS (
    SELECT r.*, m.city AS true_city, m.city IS NOT NULL AND l.longitude IS NULL AS swapped,
           abs(temperature - 273.15::DOUBLE) <= 60 AS kelvin,
           abs(feels_like - 273.15::DOUBLE) <= 80 AS felt_kelvin
    FROM lake r
    LEFT JOIN listed l ON l.longitude = r.longitude AND l.latitude = r.latitude
    LEFT JOIN ({boxed_sql("listed")}) m ON m.longitude = r.latitude AND m.latitude = r.longitude
)
SELECT ingested_at, if(swapped, j.latitude, j.longitude) AS longitude,
       if(swapped, j.longitude, j.latitude) AS latitude,
       if(kelvin, round(j.temperature - 273.15, 6), nullif(j.temperature, -999)) AS temperature,
       if(felt_kelvin, round(j.feels_like - 273.15, 6), nullif(j.feels_like, -999)) AS feels_like,
       nullif(j.humidity, 255) AS humidity, nullif(j.pressure, 0) AS pressure,
       if(swapped, true_city, j.city) AS city, "timestamp",
       concat_ws(',', if(swapped, 'swapped', NULL), if(kelvin OR felt_kelvin, 'kelvin', NULL),
                 if(-999 IN (j.temperature, j.feels_like) OR j.humidity = 255 OR j.pressure = 0,
                    'placeholder', NULL)) AS repairs
FROM judged j WHERE repairs != ''"""

READING_CORRECTIONS_SQL = f"""
WITH {tables.LAKE_SQL},
versions AS (
    SELECT longitude, latitude, "timestamp", temperature, min(ingested_at) AS since FROM lake
    WHERE isfinite(longitude) AND isfinite(latitude) AND isfinite(temperature)
      AND "timestamp" BETWEEN ingested_at - INTERVAL 30 DAY AND ingested_at + INTERVAL 5 MINUTE
    GROUP BY ALL
)
SELECT longitude, latitude, "timestamp", min(since) AS reported_at,
       first(temperature ORDER BY since, temperature DESC) AS reported_temperature,
       max(since) AS corrected_at,
       last(temperature ORDER BY since, temperature) AS corrected_temperature
FROM versions GROUP BY ALL HAVING count(DISTINCT since) > 1"""
