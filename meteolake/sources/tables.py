"""Standard tables in a data directory, each a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meteolake import schemas
from meteolake.sources.lake import Lake
from meteolake.sources.topic import FolderTopic

SCHEMAS = {
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "lake_readings": schemas.READING_SCHEMA,
    "archive_readings": schemas.ARCHIVED_READING_SCHEMA,
    "daily_view": schemas.DAILY_SCHEMA,
    "city_boxes": schemas.CITY_BOX_SCHEMA,
    "sensor_sites": schemas.LISTED_SITE_SCHEMA,
    "site_inspections": schemas.INSPECTION_SCHEMA,
    "alert_rules": schemas.ALERT_RULE_SCHEMA,
}

# A data directory is a snapshot, so reports take an as-of time as a parameter. This is the default.
SNAPSHOT_TIME = datetime(2025, 6, 9, tzinfo=UTC)


def path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(path(data_dir, table))


def lake(data_dir: str) -> Lake:
    """Return the lake in ``data_dir``."""
    return Lake(path(data_dir, "lake_readings"))


def open_topic(data_dir: str) -> FolderTopic:
    """Return the file-backed topic in ``data_dir``, starting from the earliest offsets."""
    return FolderTopic(path(data_dir, "topic_messages"), start="earliest")


# DuckDB CTE that exposes the lake with timezone-naive UTC timestamps.
LAKE_SQL = """
lake AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at,
                      make_timestamp(epoch_us("timestamp")) AS "timestamp")
    FROM lake_readings
)"""
