"""Streaming alerts based on user-defined thresholds and per-site historical baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from meteolake.functions.clock import utc_hour
from meteolake.functions.measures import is_finite, is_plausible
from meteolake.operators import wire
from meteolake.operators.boxes import BUILT_IN_READINGS_SQL
from meteolake.operators.joins import Lookup
from meteolake.operators.rules import RULE_CHECKS_SQL, RuleIndex, severity_columns
from meteolake.schemas import (
    DOUBLE,
    LONG,
    ORIGIN_COLUMNS,
    SITE_KEY,
    SITE_COLUMNS,
    STRING,
    TIMESTAMP,
    make_schema,
)
from meteolake.sources import tables
from meteolake.sources.topic import Topic
from meteolake.streaming.runs import BatchKey, BatchTable, Run
from meteolake.workspace import materialize_measured, new_scratch_path

ALERT_SCHEMA = make_schema(
    rule_id=LONG, **ORIGIN_COLUMNS, city=STRING, timestamp=TIMESTAMP, observed=DOUBLE
)
ANOMALY_SCHEMA = make_schema(
    **ORIGIN_COLUMNS,
    **SITE_COLUMNS,
    timestamp=TIMESTAMP,
    temperature=DOUBLE,
    baseline_mean=DOUBLE,
    baseline_stddev=DOUBLE,
)

_BASELINE_KEY = (*SITE_KEY, "hour")


def start_threshold_alerts(
    spark: SparkSession, topic: Topic, run: Run, path: str, rules: RuleIndex
) -> StreamingQuery:
    """Start a query that appends an ``ALERT_SCHEMA`` row for each rule a reading breaches."""

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        evaluated = rules.apply(
            batch_df.withColumn("severities", array(*severity_columns()))
        )
        breaches = evaluated.filter("severity > opens_over")
        BatchTable(path, ALERT_SCHEMA).append(
            breaches.selectExpr("*", "sign * severity AS observed"), batch_key
        )

    return run.for_each_batch(
        wire.decode(topic.stream(spark, run.checkpoint)), process_batch
    )


def compute_baselines(history: DataFrame, min_readings: int = 10) -> DataFrame:
    """Compute the temperature mean and standard deviation per site and UTC ``hour`` of the day."""
    valid_baseline_expr = (
        f"count(*) >= {min_readings} AND min(temperature) < max(temperature)"
    )
    return (
        history.filter(
            is_finite(*SITE_KEY) & is_plausible("temperature") & isnotnull("timestamp")
        )
        .groupBy(*SITE_KEY, utc_hour("timestamp").alias("hour"))
        .agg(
            expr("avg(temperature) AS baseline_mean"),
            expr("stddev_samp(temperature) AS baseline_stddev"),
            expr(f"{valid_baseline_expr} AS telling"),
        )
        .filter("telling")
        .drop("telling")
    )


class _HourlyBaselines:
    """Baselines too large to broadcast, partitioned by hour to avoid a full shuffle per batch."""

    def __init__(self, rows: DataFrame) -> None:
        path = new_scratch_path(rows.sparkSession, "baselines")
        rows.write.partitionBy("hour").parquet(path)
        self._rows = rows.sparkSession.read.schema(rows.schema).parquet(path)

    def join(self, readings: DataFrame) -> DataFrame:
        """Prune the baselines to the hours and sites in ``readings``, then join the two."""
        readings, hours = materialize_measured(readings, "decoded", collect_set("hour"))
        join_keys = Lookup.stored(
            readings.select(*_BASELINE_KEY).distinct(), _BASELINE_KEY
        )
        pruned_baselines = join_keys.join(
            self._rows.filter(col("hour").isin(hours)), "left_semi"
        )
        return Lookup.stored(pruned_baselines, _BASELINE_KEY).join(readings)


def start_history_anomalies(
    spark: SparkSession,
    topic: Topic,
    run: Run,
    path: str,
    history: DataFrame,
    deviations: float = 3,
) -> StreamingQuery:
    """Start a query that appends an ``ANOMALY_SCHEMA`` row for each temperature outlier.

    An outlier is more than ``deviations`` standard deviations from its baseline in ``history``.
    """
    baselines = Lookup.stored(compute_baselines(history), _BASELINE_KEY)
    join_baselines = (
        baselines.join if baselines.is_small else _HourlyBaselines(baselines.rows).join
    )
    anomaly_expr = f"abs(temperature - baseline_mean) > {deviations}D * baseline_stddev"

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> None:
        BatchTable(path, ANOMALY_SCHEMA).append(
            join_baselines(batch_df).filter(anomaly_expr), batch_key
        )

    decoded = wire.decode(topic.stream(spark, run.checkpoint))
    valid_readings = decoded.filter(is_finite(*SITE_KEY, "temperature"))
    return run.for_each_batch(
        valid_readings.withColumn("hour", utc_hour("timestamp")), process_batch
    )


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in ``data_dir``, apply the alert rules and return all breaches."""
    path = new_scratch_path(spark, "alerts")
    rules = RuleIndex(tables.read(spark, data_dir, "alert_rules"))
    query = start_threshold_alerts(
        spark, tables.open_topic(data_dir), Run.once(spark), path, rules
    )
    query.awaitTermination()
    return BatchTable(path, ALERT_SCHEMA).read(spark)


def stream_history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in ``data_dir`` and return temperature anomalies based on lake history."""
    path = new_scratch_path(spark, "anomalies")
    history = tables.read(spark, data_dir, "lake_readings")
    query = start_history_anomalies(
        spark, tables.open_topic(data_dir), Run.once(spark), path, history
    )
    query.awaitTermination()
    return BatchTable(path, ANOMALY_SCHEMA).read(spark)


STREAM_THRESHOLD_ALERTS_SQL = f"""
WITH {BUILT_IN_READINGS_SQL}, {RULE_CHECKS_SQL}
SELECT rule_id, partition_id, msg_offset, item_index, city, "timestamp", observed
FROM checks WHERE breach"""

STREAM_HISTORY_ANOMALIES_SQL = f"""
WITH {tables.LAKE_SQL}, {wire.MEASUREMENTS_SQL},
baselines AS (
    SELECT longitude, latitude, hour("timestamp") AS hour_of_day, avg(temperature) AS baseline_mean,
           stddev_samp(temperature) AS baseline_stddev
    FROM lake WHERE isfinite(longitude) AND isfinite(latitude) AND temperature BETWEEN -60 AND 60
    GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT temperature) > 1
)
SELECT partition_id, msg_offset, item_index, longitude, latitude, "timestamp", temperature,
       baseline_mean, baseline_stddev
FROM (SELECT *, hour("timestamp") AS hour_of_day FROM measurements)
JOIN baselines USING (longitude, latitude, hour_of_day)
WHERE isfinite(temperature) AND abs(temperature - baseline_mean) > 3 * baseline_stddev"""
