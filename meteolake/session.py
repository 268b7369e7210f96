"""Spark session setup and library-specific configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.meteolake.broadcastBytes"
ROWS_PER_TASK_CONF = "spark.meteolake.rowsPerTask"
TIMESTAMP_FORMAT_CONF = "spark.sql.parquet.outputTimestampType"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has Parquet statistics, so time filters skip row groups.
    TIMESTAMP_FORMAT_CONF: "TIMESTAMP_MICROS",
    # Call-site capture costs several JVM round trips per expression, in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task; larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
