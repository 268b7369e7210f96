"""Jobs that backfill the lake from other sources, skipping readings that already exist."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from meteolake.functions.clock import FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND, event_time
from meteolake.operators import wire
from meteolake.operators.boxes import BOXED_READINGS_SQL, BoxIndex, boxed_sql
from meteolake.operators.copies import exclude_stored, filter_new_observations
from meteolake.schemas import OBSERVATION_SCHEMA, READING_SCHEMA, SITE_KEY
from meteolake.sources import tables
from meteolake.sources.lake import Lake
from meteolake.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MigrationReport:
    """Counts of archive rows read, skipped as already present, and added to the lake."""

    read: int
    skipped: int
    added: int


def migrate_archive(
    archive: DataFrame, lake: Lake, box_index: BoxIndex
) -> tuple[MigrationReport, DataFrame]:
    """Convert, label and append archive rows missing from the lake; return a report and the rows."""
    converted = archive.withColumnRenamed("processed_time", "ingested_at").withColumn(
        "timestamp", event_time("timestamp_unix")
    )
    new_readings = exclude_stored(converted, lake.read(archive.sparkSession))
    append_result = lake.append(box_index.label(new_readings, costly=True), "migration")
    read_count = archive.count()
    report = MigrationReport(
        read_count, read_count - append_result.count, append_result.count
    )
    log.info("migrated into %s: %s", lake.path, report)
    return report, append_result.rows


def append_missing_readings(
    messages: DataFrame, lake: Lake, box_index: BoxIndex
) -> DataFrame:
    """Append distinct readings missing from the lake; return them with ``first_received_at``."""
    by_observation = wire.decode(messages).groupBy(*OBSERVATION_SCHEMA.names)
    deduplicated = materialize(
        by_observation.agg(F.min("received_at").alias("first_received_at")), "carried"
    )
    labelled = box_index.label(
        filter_new_observations(deduplicated, lake.read(messages.sparkSession)),
        costly=True,
    )
    new_readings = materialize(
        labelled.select(*READING_SCHEMA.names[1:], "first_received_at"), "missing"
    )
    append_result = lake.append(
        new_readings.withColumn("ingested_at", current_timestamp()), "catch-up"
    )
    log.info("appended %d missing readings to %s", append_result.count, lake.path)
    return new_readings


def label_by_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each archived reading with the first city bounding box that contains it."""
    box_index = BoxIndex(tables.read(spark, data_dir, "city_boxes"))
    archive = tables.read(spark, data_dir, "archive_readings")
    return box_index.label(archive.select("timestamp_unix", *SITE_KEY, "temperature"))


def archive_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the archive into a working copy of the lake and return the added rows."""
    lake = tables.lake(data_dir).working_copy(spark, new_scratch_path(spark, "lake"))
    box_index = BoxIndex(tables.read(spark, data_dir, "city_boxes"))
    return migrate_archive(
        tables.read(spark, data_dir, "archive_readings"), lake, box_index
    )[1]


def topic_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a lost checkpoint by reprocessing the topic into a working copy of the lake."""
    lake = tables.lake(data_dir).working_copy(spark, new_scratch_path(spark, "lake"))
    box_index = BoxIndex(tables.read(spark, data_dir, "city_boxes"))
    return append_missing_readings(
        tables.open_topic(data_dir).read(spark), lake, box_index
    )


_SAME_READING_SQL = " AND ".join(
    f'r."{name}" IS NOT DISTINCT FROM lake."{name}"'
    for name in OBSERVATION_SCHEMA.names
)

LABEL_BY_BOXES_SQL = f"""
SELECT timestamp_unix, longitude, latitude, temperature, box_id, city
FROM ({boxed_sql("archive_readings")})"""

ARCHIVE_MIGRATION_SQL = f"""
WITH {tables.LAKE_SQL},
converted AS (
    SELECT make_timestamp(epoch_us(processed_time)) AS ingested_at, longitude, latitude,
           temperature, feels_like, humidity, pressure, city,
           CASE WHEN timestamp_unix BETWEEN {FIRST_EPOCH_SECOND} AND {LAST_EPOCH_SECOND}
                THEN make_timestamp(timestamp_unix * 1000000) END AS "timestamp"
    FROM ({boxed_sql("archive_readings")})
)
FROM converted r ANTI JOIN lake ON {_SAME_READING_SQL}"""

TOPIC_CATCH_UP_SQL = f"""
WITH {tables.LAKE_SQL}, {BOXED_READINGS_SQL}
SELECT longitude, latitude, temperature, feels_like, humidity, pressure, city, "timestamp",
       min(received_at) AS first_received_at
FROM readings r ANTI JOIN lake ON {_SAME_READING_SQL}
GROUP BY ALL"""
