"""Lake maintenance jobs. Each writes to new directories and leaves the source lake unchanged."""

from __future__ import annotations

import hashlib
import logging
import math
import operator
import uuid
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructField, StructType

from meteolake.functions.clock import HOUR, period_start, utc_date
from meteolake.functions.geo import has_valid_coordinates
from meteolake.functions.measures import (
    finite_or_null,
    has_plausible_timestamp,
    is_plausible,
)
from meteolake.operators.boxes import BoxIndex, boxed_sql
from meteolake.operators.copies import deduplicate_readings
from meteolake.schemas import (
    DATED_READING_SCHEMA,
    DOUBLE,
    LONG,
    READING_SCHEMA,
    SITE_KEY,
    STRING,
    TIMESTAMP,
    make_schema,
)
from meteolake.sources import files, tables
from meteolake.sources.lake import Lake
from meteolake.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20

_HOURLY_TOTALS_SCHEMA = make_schema(
    city=STRING,
    hour_start=TIMESTAMP,
    record_count=LONG,
    min_temperature=DOUBLE,
    max_temperature=DOUBLE,
    temperature_sum=DOUBLE,
    humidity_sum=LONG,
    pressure_sum=LONG,
    temperature_count=LONG,
    humidity_count=LONG,
    pressure_count=LONG,
)


def compact(
    spark: SparkSession,
    lake: Lake,
    target_path: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the lake into large files partitioned by UTC date and return it with ``date``.

    Output is staged and only published to ``target_path`` once its row count has been verified.
    """
    lake.require_apart(spark, target_path)
    files.require_absent(spark, target_path)
    readings = lake.read(spark).withColumn("date", utc_date("timestamp"))
    expected_count, date_count = readings.agg(
        count("*"), count_distinct("date")
    ).first()
    file_count = math.ceil(
        sum(files.size_bytes(spark, path) for path in lake.folders) / file_bytes
    )
    # Each date partition needs its own file anyway, so even a small lake can use one core per date.
    num_partitions = max(
        1, file_count, min(date_count, spark.sparkContext.defaultParallelism)
    )
    staging_path = f"{target_path.rstrip('/')}.unverified-{uuid.uuid4().hex}"
    # Range partitioning balances row counts despite skew. Including the input partition ID lets
    # even exact duplicates be spread across partitions.
    (
        readings.withColumn("split", spark_partition_id())
        .repartitionByRange(num_partitions, "date", "city", "timestamp", "split")
        .drop("split")
        .sortWithinPartitions("date", "city", "timestamp")
        .write.partitionBy("date")
        .parquet(staging_path)
    )
    actual_count = files.read_tree(spark, READING_SCHEMA, staging_path).count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{staging_path} holds {actual_count} rows instead of {expected_count}"
        )
    files.publish(spark, staging_path, target_path)
    return spark.read.schema(DATED_READING_SCHEMA).parquet(target_path)


def apply_retention(
    spark: SparkSession,
    lake: Lake,
    cutoff: datetime,
    summaries_path: str,
    target_path: str,
) -> None:
    """Roll up readings before ``cutoff`` into ``summaries_path``; write the rest to ``target_path``.

    Each source lake has its own subdirectory of ``summaries_path``. A rerun overwrites it, while a
    later run on the retained lake adds another. A compacted lake stays partitioned by date.
    """
    lake.require_apart(spark, summaries_path, target_path)
    files.require_apart(spark, summaries_path, target_path)
    files.require_absent(spark, target_path)
    # Avoid coalesce so that predicate pushdown can skip files using Parquet statistics.
    is_undated = col("timestamp").isNull()
    is_expired = (col("timestamp") < cutoff) | (
        is_undated & (col("ingested_at") < cutoff)
    )
    is_retained = (col("timestamp") >= cutoff) | (
        is_undated & (col("ingested_at") >= cutoff)
    )
    measure_columns = ("temperature", "humidity", "pressure")
    hourly_totals = (
        lake.read_around(spark, end=cutoff)
        .filter(is_expired)
        .withColumn("temperature", finite_or_null("temperature"))
        .groupBy("city", period_start("timestamp", HOUR).alias("hour_start"))
        .agg(
            expr("count(*) AS record_count"),
            expr("min(temperature) AS min_temperature"),
            expr("max(temperature) AS max_temperature"),
            *(expr(f"sum({name}) AS {name}_sum") for name in measure_columns),
            *(expr(f"count({name}) AS {name}_count") for name in measure_columns),
        )
    )
    source_hash = hashlib.sha256(
        files.qualify_path(spark, lake.path).encode()
    ).hexdigest()[:16]
    hourly_totals.write.mode("overwrite").parquet(
        f"{summaries_path}/lake-{source_hash}"
    )
    retained = lake.read_around(spark, start=cutoff).filter(is_retained)
    if lake.is_compacted(spark):
        retained.withColumn("date", utc_date("timestamp")).write.partitionBy(
            "date"
        ).parquet(target_path)
    else:
        retained.write.parquet(target_path)


def read_hourly_summaries(spark: SparkSession, summaries_path: str) -> DataFrame:
    """Merge all rollups written by :func:`apply_retention` into one row per city and hour."""
    by_city_hour = files.read_tree(
        spark, _HOURLY_TOTALS_SCHEMA, summaries_path
    ).groupBy("city", "hour_start")
    return by_city_hour.agg(
        expr("sum(record_count) AS record_count"),
        expr("sum(temperature_count) AS temperature_count"),
        expr(
            "try_divide(sum(temperature_sum), sum(temperature_count)) AS avg_temperature"
        ),
        expr("min(min_temperature) AS min_temperature"),
        expr("max(max_temperature) AS max_temperature"),
        expr("try_divide(sum(humidity_sum), sum(humidity_count)) AS avg_humidity"),
        expr("try_divide(sum(pressure_sum), sum(pressure_count)) AS avg_pressure"),
    )


def relabel(
    spark: SparkSession, lake: Lake, box_index: BoxIndex, target_path: str
) -> DataFrame:
    """Write the relabelled lake to ``target_path``; return reading counts per old and new label."""
    lake.require_apart(spark, target_path)
    readings = lake.read(spark)
    box_index.label(readings).select(*READING_SCHEMA.names).write.parquet(target_path)
    position_counts = readings.groupBy(col("city").alias("old_city"), *SITE_KEY).count()
    by_label_pair = box_index.label(position_counts, costly=True).groupBy(
        "old_city", col("city").alias("new_city")
    )
    return by_label_pair.agg(expr("sum(count) AS reading_count")).selectExpr(
        "old_city", "new_city", "old_city != new_city AS changed", "reading_count"
    )


def deduplicate(spark: SparkSession, lake: Lake, target_path: str) -> DataFrame:
    """Write the deduplicated lake to ``target_path``; return its rows with a ``copies`` count."""
    lake.require_apart(spark, target_path)
    deduplicated = materialize(deduplicate_readings(lake.read(spark)), "survivors")
    deduplicated.drop("copies").write.parquet(target_path)
    return deduplicated


def _validation_rules() -> dict[str, Column]:
    """Return validation predicates by name, in reporting order. A null result is a violation."""
    optional_measures = ("feels_like", "humidity", "pressure")
    return {
        "time": has_plausible_timestamp(),
        "place": has_valid_coordinates() & expr("latitude != 0 OR longitude != 0"),
        "temperature": is_plausible("temperature"),
        **{
            measure: isnull(measure) | is_plausible(measure)
            for measure in optional_measures
        },
    }


def validate(
    spark: SparkSession, lake: Lake, valid_path: str, quarantine_path: str
) -> dict[str, int]:
    """Write valid and invalid rows to separate new directories; return violation counts per rule.

    Timestamp, coordinates and temperature must be present and plausible; other measures may be null.
    Each quarantined row lists its violations in ``broken_rules``.
    """
    lake.require_apart(spark, valid_path, quarantine_path)
    files.require_apart(spark, valid_path, quarantine_path)
    readings = lake.read(spark)
    rules = _validation_rules()
    is_valid = reduce(operator.and_, rules.values()).eqNullSafe(True)
    readings.filter(is_valid).write.parquet(valid_path)

    violations = {
        name: ~predicate.eqNullSafe(True) for name, predicate in rules.items()
    }
    violated_rules = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in violations.items())
    )
    metrics = Observation()
    count_exprs = (
        count_if(is_violated).alias(name) for name, is_violated in violations.items()
    )
    invalid_readings = readings.filter(~is_valid).observe(metrics, *count_exprs)
    invalid_readings.withColumn("broken_rules", violated_rules).write.parquet(
        quarantine_path
    )
    log.info("rows breaking each rule: %s", metrics.get)
    return metrics.get


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake and return a manifest of the result, one row per date."""
    compacted = compact(spark, tables.lake(data_dir), new_scratch_path(spark, "lake"))
    file_stats = compacted.groupBy(
        "date", "city", col("_metadata.file_name").alias("file")
    ).agg(
        expr("count(*) AS row_count"),
        expr("min(ingested_at) AS first_ingested_at"),
        expr("max(ingested_at) AS last_ingested_at"),
    )
    return file_stats.groupBy("date").agg(
        expr("sum(row_count) AS row_count"),
        expr("count(DISTINCT city) AS city_count"),
        expr("min(first_ingested_at) AS first_ingested_at"),
        expr("max(last_ingested_at) AS last_ingested_at"),
        expr("count(DISTINCT file) AS file_count"),
    )


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = tables.SNAPSHOT_TIME - timedelta(weeks=1),
) -> DataFrame:
    """Retain readings at or after ``cutoff`` and return hourly summaries of the older ones."""
    summaries_path = new_scratch_path(spark, "hourly-summaries")
    apply_retention(
        spark,
        tables.lake(data_dir),
        cutoff,
        summaries_path,
        new_scratch_path(spark, "lake"),
    )
    return read_hourly_summaries(spark, summaries_path)


def lake_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the lake using the city bounding boxes and return counts per old and new label."""
    box_index = BoxIndex(tables.read(spark, data_dir, "city_boxes"))
    return relabel(
        spark, tables.lake(data_dir), box_index, new_scratch_path(spark, "lake")
    )


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate readings caused by replayed micro-batches and producer retries."""
    return deduplicate(spark, tables.lake(data_dir), new_scratch_path(spark, "lake"))


def reading_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lake and return the quarantined rows with the rules that each violates."""
    quarantine_path = new_scratch_path(spark, "quarantine")
    validate(
        spark, tables.lake(data_dir), new_scratch_path(spark, "lake"), quarantine_path
    )
    schema = StructType([*READING_SCHEMA, StructField("broken_rules", STRING)])
    return spark.read.schema(schema).parquet(quarantine_path)


# Omits the file count, which depends on the cluster.
DATE_MANIFEST_SQL = f"""
WITH {tables.LAKE_SQL}
SELECT "timestamp"::DATE AS date, count(*) AS row_count, count(DISTINCT city) AS city_count,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM lake GROUP BY ALL"""

LAKE_RETENTION_SQL = f"""
WITH {tables.LAKE_SQL}
SELECT city, date_trunc('hour', "timestamp") AS hour_start, count(*) AS record_count,
       count(t) AS temperature_count, avg(t) AS avg_temperature, min(t) AS min_temperature,
       max(t) AS max_temperature, avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure
FROM (SELECT *, CASE WHEN isfinite(temperature) THEN temperature END AS t FROM lake)
WHERE coalesce("timestamp", ingested_at) < TIMESTAMP '2025-06-02' GROUP BY ALL"""

LAKE_RELABEL_SQL = f"""
WITH labelled AS (SELECT longitude, latitude, city AS old_city FROM lake_readings)
SELECT old_city, city AS new_city, old_city != city AS changed, count(*) AS reading_count
FROM ({boxed_sql("labelled")}) GROUP BY ALL"""

LAKE_DEDUPLICATE_SQL = f"""
WITH {tables.LAKE_SQL}
SELECT *, count(*) OVER same AS copies FROM lake
WINDOW same AS (
    PARTITION BY "timestamp", longitude, latitude, temperature, feels_like, humidity, pressure)
QUALIFY row_number() OVER (same ORDER BY ingested_at, city) = 1"""

READING_VALIDATION_SQL = f"""
WITH {tables.LAKE_SQL}
SELECT *, concat_ws(',',
    if("timestamp" BETWEEN ingested_at - INTERVAL 30 DAY AND ingested_at + INTERVAL 5 MINUTE,
       NULL, 'time'),
    if(abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0),
       NULL, 'place'),
    if(abs(temperature) <= 60, NULL, 'temperature'),
    if(abs(feels_like) > 80, 'feels_like', NULL),
    if(humidity NOT BETWEEN 0 AND 100, 'humidity', NULL),
    if(pressure NOT BETWEEN 850 AND 1100, 'pressure', NULL)) AS broken_rules
FROM lake WHERE broken_rules != ''"""
