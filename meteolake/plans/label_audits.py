"""City label audits: inconsistent spellings and unused bounding boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, count, desc, first, trim

from meteolake.operators.boxes import BOUNDS, BoxIndex, boxed_sql, is_valid_box
from meteolake.operators.joins import Lookup
from meteolake.schemas import SITE_KEY
from meteolake.sources import tables


def find_spelling_variants(readings: DataFrame) -> DataFrame:
    """Find labels that differ from a more frequent one only in case, padding or Unicode form.

    Every job compares labels exactly, so each variant splits a city's statistics.
    """
    label_counts = readings.groupBy("city").agg(count("*").alias("reading_count"))
    city_window = Window.partitionBy(collate(trim("city"), "UNICODE_CI"))
    frequency_window = city_window.orderBy(desc("reading_count"), "city")
    return label_counts.select(
        "*",
        first("city").over(frequency_window).alias("usual_city"),
        first("reading_count").over(frequency_window).alias("usual_count"),
    ).filter("city != usual_city")


def audit_boxes(boxes: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each bounding box with its ``status`` and counts of assigned sites and readings.

    A box is ``invalid`` if it cannot contain a point, a ``copy`` if a box with a lower ID has the
    same bounds, ``idle`` if no reading is assigned to it, and otherwise ``in_use``.
    """
    box_counts = (
        BoxIndex(boxes)
        .label(readings.groupBy(*SITE_KEY).count(), costly=True)
        .groupBy("box_id")
        .agg(count("*").alias("sites"), F.sum("count").alias("readings"))
    )
    canonical_boxes = (
        boxes.filter(is_valid_box())
        .groupBy(*BOUNDS)
        .agg(F.min("box_id").alias("original"))
    )
    status_expr = """
        CASE WHEN original IS NULL THEN 'invalid'
             WHEN original != box_id THEN 'copy'
             WHEN sites IS NULL THEN 'idle'
             ELSE 'in_use' END AS status"""
    with_canonical_id = Lookup.of(canonical_boxes, BOUNDS).join(boxes, "left")
    return with_canonical_id.join(box_counts, "box_id", "left").selectExpr(
        "box_id",
        "city",
        status_expr,
        "coalesce(sites, 0) AS site_count",
        "coalesce(readings, 0) AS reading_count",
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report city name variants in the lake, each with its most frequent spelling."""
    return find_spelling_variants(tables.read(spark, data_dir, "lake_readings"))


def box_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each bounding box would label the lake. Useful as a check before relabelling."""
    boxes = tables.read(spark, data_dir, "city_boxes")
    return audit_boxes(boxes, tables.read(spark, data_dir, "lake_readings"))


CITY_SPELLING_VARIANTS_SQL = """
WITH labels AS (
    SELECT city, count(*) AS reading_count, lower(nfc_normalize(trim(city, ' '))) AS plain
    FROM lake_readings GROUP BY city
),
usual AS (
    SELECT plain, first(city ORDER BY reading_count DESC, city) AS usual_city,
           max(reading_count) AS usual_count
    FROM labels GROUP BY plain
)
SELECT * EXCLUDE (plain) FROM labels JOIN usual USING (plain) WHERE city != usual_city"""

BOX_LIST_AUDIT_SQL = f"""
WITH positions AS (SELECT longitude, latitude, count(*) AS n FROM lake_readings GROUP BY ALL),
won AS (SELECT box_id, count(*) AS sites, sum(n) AS n FROM ({boxed_sql("positions")}) GROUP BY 1)
SELECT box_id, city,
       CASE WHEN (lat_min <= lat_max AND lon_min <= lon_max) IS NOT TRUE
              OR isnan(lat_max) OR isnan(lon_max) THEN 'invalid'
            WHEN box_id > min(box_id) OVER (PARTITION BY lat_min, lat_max, lon_min, lon_max)
            THEN 'copy'
            ELSE if(sites > 0, 'in_use', 'idle') END AS status,
       coalesce(sites, 0) AS site_count, coalesce(n, 0)::BIGINT AS reading_count
FROM city_boxes LEFT JOIN won USING (box_id)"""
