"""Match reported sensor coordinates to registered sites and cluster them into physical stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meteolake.functions.geo import has_valid_coordinates
from meteolake.operators.joins import Lookup
from meteolake.operators.proximity import single_linkage_clusters, find_nearest_site
from meteolake.schemas import SITE_KEY
from meteolake.sources import tables


def count_readings_by_position(readings: DataFrame) -> DataFrame:
    """Return each distinct valid position with its ``reading_count``."""
    return (
        readings.filter(has_valid_coordinates())
        .groupBy(*SITE_KEY)
        .agg(expr("count(*) AS reading_count"))
    )


def match_sites(
    readings: DataFrame, sites: DataFrame, max_distance_m: int = 5000
) -> DataFrame:
    """Match each reported position to the nearest site within ``max_distance_m``, if any."""
    valid_sites = sites.selectExpr(
        "site_id", "lon AS longitude", "lat AS latitude"
    ).filter(has_valid_coordinates())
    return find_nearest_site(
        count_readings_by_position(readings), valid_sites, max_distance_m
    )


def cluster_positions(readings: DataFrame, link_distance_m: float = 20) -> DataFrame:
    """Assign each position to a station, located at its cluster's most frequent position."""
    points = single_linkage_clusters(
        count_readings_by_position(readings), link_distance_m
    )
    cluster_stats = points.groupBy("cluster").agg(
        expr("min(struct(-reading_count AS rank, longitude, latitude)) AS seat"),
        expr("count(*) AS point_count"),
        expr("sum(reading_count) AS station_readings"),
    )
    points_with_station = Lookup.stored(cluster_stats, ["cluster"]).join(points)
    return points_with_station.selectExpr(
        *SITE_KEY,
        "seat.longitude AS station_longitude",
        "seat.latitude AS station_latitude",
        "point_count",
        "station_readings",
    )


def nearest_site_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest registered site within 5 km of each position in the lake."""
    sites = tables.read(spark, data_dir, "sensor_sites")
    return match_sites(tables.read(spark, data_dir, "lake_readings"), sites)


def merge_wobbling_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the lake's positions into stations by single-linkage clustering at 20 metres."""
    return cluster_positions(tables.read(spark, data_dir, "lake_readings"))


_POSITIONS_SQL = """
positions AS (
    SELECT longitude, latitude, count(*) AS reading_count FROM lake_readings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
)"""

_DISTANCE_SQL = """2 * 6371000 * asin(sqrt(least(1,
    pow(sin(radians(lat - latitude) / 2), 2)
    + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(lon - longitude) / 2), 2))))"""

NEAREST_SITE_MATCH_SQL = f"""
WITH {_POSITIONS_SQL},
sites AS (FROM sensor_sites WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
closest AS (
    SELECT longitude, latitude, site_id, floor({_DISTANCE_SQL} + 0.5)::INT AS distance_m
    FROM positions JOIN sites ON lat BETWEEN latitude - 0.05 AND latitude + 0.05
    WHERE distance_m <= 5000
    QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY distance_m, site_id) = 1
)
FROM positions LEFT JOIN closest USING (longitude, latitude)"""

MERGE_WOBBLING_SITES_SQL = f"""
WITH RECURSIVE {_POSITIONS_SQL},
points AS (
    SELECT *, row_number() OVER (ORDER BY reading_count DESC, longitude, latitude) AS id
    FROM positions
),
links AS (
    SELECT id AS origin, neighbour
    FROM points JOIN (SELECT id AS neighbour, longitude AS lon, latitude AS lat FROM points)
      ON lat BETWEEN latitude - 0.001 AND latitude + 0.001
    WHERE {_DISTANCE_SQL} <= 20
),
reached(id, root) AS (
    SELECT id, id FROM points UNION SELECT neighbour, root FROM reached JOIN links ON origin = id
)
SELECT longitude, latitude, arg_min(longitude, id) OVER station AS station_longitude,
       arg_min(latitude, id) OVER station AS station_latitude, count(*) OVER station AS point_count,
       (sum(reading_count) OVER station)::BIGINT AS station_readings
FROM points JOIN (SELECT id, min(root) AS root FROM reached GROUP BY id) USING (id)
WINDOW station AS (PARTITION BY root)"""
