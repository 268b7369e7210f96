"""Alert episodes with hysteresis: they open at a rule's threshold and close at its clear level.

Values between the two levels are ignored. Among the remaining values, an episode is a sequence of
consecutive breaches, closed by the next clear value. Sequences are computed per hour in parallel,
because a stateful function would send all readings of a high-volume site through a single task.

A late reading can split or extend an episode of any age. Readings are therefore appended once to a
table partitioned by hour, and each micro-batch recomputes the affected sites from the hour of their
earliest new reading. Earlier state is restored from the episodes open at the start of that hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lag
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from meteolake.functions.clock import DAY, HOUR, period_index, period_start
from meteolake.functions.measures import is_finite
from meteolake.operators import wire
from meteolake.operators.boxes import BUILT_IN_READINGS_SQL
from meteolake.operators.joins import Lookup
from meteolake.operators.rules import RULE_CHECKS_SQL, RuleIndex, severity_columns
from meteolake.operators.sequences import sharded
from meteolake.schemas import (
    DOUBLE,
    INT,
    LONG,
    OBSERVATION_SCHEMA,
    SITE_KEY,
    SITE_COLUMNS,
    TIMESTAMP,
    make_schema,
)
from meteolake.sources import tables
from meteolake.sources.keyed_table import KeyedTable
from meteolake.sources.topic import Topic
from meteolake.streaming import lateness
from meteolake.streaming.runs import Run
from meteolake.workspace import new_scratch_path

EPISODE_SCHEMA = make_schema(
    rule_id=LONG,
    **SITE_COLUMNS,
    opened_at=TIMESTAMP,
    closed_at=TIMESTAMP,
    worst_value=DOUBLE,
)

_SERIES_KEY = ("rule_id", "sign", *SITE_KEY)
# ``records`` holds the first breach time and peak severity of each hour that set a new maximum
# severity for the episode.
_RECORDS_SCHEMA = ArrayType(make_schema(timestamp=TIMESTAMP, severity=DOUBLE))
_TRACKED_EPISODE_SCHEMA = StructType(
    [*EPISODE_SCHEMA, *make_schema(sign=INT, records=_RECORDS_SCHEMA)]
)


def _reading_table(path: str) -> KeyedTable:
    return KeyedTable(
        f"{path}/_readings", OBSERVATION_SCHEMA, SITE_KEY, "timestamp", period="hour"
    )


def _episode_table(path: str) -> KeyedTable:
    keys = ("rule_id", *SITE_KEY, "opened_at")
    return KeyedTable(
        f"{path}/episodes", _TRACKED_EPISODE_SCHEMA, keys, "closed_at", period="hour"
    )


def _process_batch(batch_df: DataFrame, path: str, rules: RuleIndex) -> None:
    """Process one micro-batch. A replay stores duplicate readings but leaves episodes unchanged."""
    spark = batch_df.sparkSession
    reading_table = _reading_table(path)
    episode_table = _episode_table(path)
    batch_df, hours = reading_table.stage(batch_df)
    if not hours:
        return
    existing_readings = reading_table.read_folders(
        spark, reading_table.folders_from(spark, min(hours))
    )
    reading_table.append(batch_df)
    first_hours = batch_df.groupBy(*SITE_KEY).agg(
        F.min(period_start("timestamp", HOUR)).alias("since")
    )
    affected_sites = Lookup.stored(first_hours, SITE_KEY)
    readings = (
        affected_sites.join(existing_readings)
        .filter("timestamp >= since")
        .drop("since")
        .unionByName(batch_df)
    )

    episode_table.recover(spark)
    partitions = episode_table.folders_from(spark, min(hours))
    existing_episodes = affected_sites.join(
        episode_table.read_folders(spark, partitions), "left"
    )
    needs_recompute = expr(
        "since IS NOT NULL AND (closed_at IS NULL OR closed_at >= since)"
    )
    prior_breaches = (
        existing_episodes.filter(needs_recompute)
        .selectExpr(*_SERIES_KEY, "since", "inline(records)", "true AS breach")
        .filter("timestamp < since")
        .drop("since")
    )
    recomputed = _group_into_episodes(
        _compute_signals(readings, rules).unionByName(prior_breaches)
    )
    episode_table.rewrite(
        existing_episodes.filter(~needs_recompute)
        .drop("since")
        .unionByName(recomputed),
        partitions,
    )


def _compute_signals(readings: DataFrame, rules: RuleIndex) -> DataFrame:
    """Return breach and clear signals, using the maximum severity per rule, site and timestamp.

    A clear value that follows another clear value cannot close an episode. Filtering these out
    removes most reading-rule pairs before the shuffle.
    """
    max_severities = array(*map(F.max, severity_columns())).alias("severities")
    site_day_window = Window.partitionBy(
        *SITE_KEY, period_index("timestamp", DAY)
    ).orderBy("timestamp")
    points = readings.groupBy(*SITE_KEY, "timestamp").agg(max_severities)
    clear_expr = "severity <= closes_at AND coalesce(previous[slot] > closes_at, true)"
    return (
        rules.apply(
            points.withColumn("previous", lag("severities").over(site_day_window))
        )
        .filter(f"severity > opens_over OR {clear_expr}")
        .selectExpr(
            *_SERIES_KEY, "timestamp", "severity", "severity > opens_over AS breach"
        )
    )


def _group_into_episodes(signals: DataFrame) -> DataFrame:
    """Group the breaches in ``signals`` into episodes by the time of the next clear signal."""
    partition_cols = ", ".join(["shard", *_SERIES_KEY])
    order_desc = "ORDER BY timestamp DESC"
    segments = (
        sharded(
            signals.withColumn("hour", period_index("timestamp", HOUR)),
            *_SERIES_KEY,
            "hour",
        )
        .selectExpr(
            "*",
            f"min(IF(breach, NULL, timestamp)) OVER (PARTITION BY {partition_cols}, hour {order_desc})"
            " AS clear",
            f"lead(timestamp) OVER (PARTITION BY {partition_cols}, hour {order_desc}) IS NULL AS opens_hour",
        )
        .groupBy("shard", *_SERIES_KEY, "hour", "clear")
        .agg(
            expr("min(timestamp) AS timestamp"),
            expr("max(IF(breach, severity, NULL)) AS severity"),
            # Each hour's first and last segments share a null ``lane`` so they can be merged
            # across hours. The other segments are already complete.
            expr("IF(any(opens_hour) OR clear IS NULL, NULL, hour) AS lane"),
        )
    )
    preceding_frame = (
        "ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    prior_max_severity = f"max(severity) OVER (PARTITION BY {partition_cols}, lane, closed_at {preceding_frame})"
    return (
        sharded(segments, *_SERIES_KEY, "lane")
        .selectExpr(
            "*",
            f"min(clear) OVER (PARTITION BY {partition_cols}, lane {order_desc}) AS closed_at",
        )
        .filter("severity IS NOT NULL")
        .selectExpr(
            "*", f"coalesce(severity > {prior_max_severity}, true) AS is_record"
        )
        .groupBy("shard", *_SERIES_KEY, "lane", "closed_at")
        .agg(
            expr("min(timestamp) AS opened_at"),
            expr("sign * max(severity) AS worst_value"),
            expr(
                "collect_list(IF(is_record, struct(timestamp, severity), NULL)) AS records"
            ),
        )
        .select(*_TRACKED_EPISODE_SCHEMA.names)
    )


def start_alert_episodes(
    spark: SparkSession, topic: Topic, run: Run, path: str, rules: RuleIndex
) -> StreamingQuery:
    """Start a query that maintains open and closed episodes per rule and site under ``path``."""
    decoded = wire.decode(topic.stream(spark, run.checkpoint))
    on_time_readings = (
        decoded.filter(is_finite(*SITE_KEY))
        .filter(lateness.ON_TIME)
        .select(*OBSERVATION_SCHEMA.names)
    )
    return run.for_each_batch(
        on_time_readings, lambda batch_df, _: _process_batch(batch_df, path, rules)
    )


def read_episodes(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored episodes. ``closed_at`` is null for episodes that are still open."""
    return _episode_table(path).read(spark).select(*EPISODE_SCHEMA.names)


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic in ``data_dir``, apply the alert rules and return the episodes."""
    path = new_scratch_path(spark, "episodes")
    rules = RuleIndex(tables.read(spark, data_dir, "alert_rules"))
    query = start_alert_episodes(
        spark, tables.open_topic(data_dir), Run.once(spark), path, rules
    )
    query.awaitTermination()
    return read_episodes(spark, path)


STREAM_ALERT_EPISODES_SQL = f"""
WITH {BUILT_IN_READINGS_SQL}, {RULE_CHECKS_SQL},
worst AS (
    SELECT rule_id, longitude, latitude, "timestamp", direction = 'above' AS above, threshold,
           if(isnan(clear_at), NULL, clear_at) AS clearing,
           if(direction = 'above', max(observed), min(observed)) AS observed
    FROM checks WHERE isfinite(longitude) AND isfinite(latitude) AND {lateness.ON_TIME_SQL}
    GROUP BY rule_id, longitude, latitude, "timestamp", direction, threshold, clear_at
),
followed AS (
    SELECT *, min("timestamp") FILTER (if(above, observed <= least(threshold, clearing),
                                                 observed >= greatest(threshold, clearing)))
        OVER (PARTITION BY rule_id, longitude, latitude ORDER BY "timestamp" DESC) AS closed_at
    FROM worst
)
SELECT rule_id, longitude, latitude, min("timestamp") AS opened_at, closed_at,
       if(above, max(observed), min(observed)) AS worst_value
FROM followed WHERE if(above, observed > threshold, observed < threshold)
GROUP BY rule_id, longitude, latitude, above, closed_at"""
