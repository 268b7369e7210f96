"""Batch jobs on raw messages: decoding, quarantine, recovery, replay and schema drift detection."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, inline, lit, regexp_replace, when
from pyspark.sql.types import ArrayType

from meteolake.functions import loose_json
from meteolake.functions.clock import FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND
from meteolake.operators import wire
from meteolake.operators.wire import MEASUREMENTS_SQL, MESSAGES_SQL, json_number_sql
from meteolake.schemas import MEASURES, ORIGIN_KEY, SITE_KEY, STRING, make_schema
from meteolake.sources import tables
from meteolake.sources.topic import FolderTopic, Topic
from meteolake.workspace import new_scratch_path

_FIELDS_SCHEMA = ArrayType(make_schema(path=STRING, json_type=STRING))
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Each match is anchored to the end of the previous one, so it never starts inside a string.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_JSON_STRING_PATTERN})*+){_JSON_NUMBER_PATTERN}'
)
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?=\s*+:))*+){_JSON_STRING_PATTERN}'
)
# Fast path: most messages fit this template, and one regex match is much cheaper than masking.
_STANDARD_MESSAGE_TEMPLATE = '{"coord":[0,0],"list":[{"dt":0,"main":{"temp":0,"feels_like":0,"humidity":0,"pressure":0}}]}'
_STANDARD_MESSAGE_PATTERN = re.sub(
    "[:,]", r"\g<0> ?", re.escape(_STANDARD_MESSAGE_TEMPLATE)
).replace("0", _JSON_NUMBER_PATTERN)


def quarantine_rejects(messages: DataFrame, path: str) -> DataFrame:
    """Write messages with no readings to a new directory, with payload and reason; return them."""
    rejects = wire.get_rejected_messages(messages)
    rejects.write.parquet(path)
    return messages.sparkSession.read.schema(rejects.schema).parquet(path)


def replay_readings(readings: DataFrame, topic: Topic) -> DataFrame:
    """Publish one message per reading and return the messages with their payload fields."""
    messages = wire.encode(readings)
    topic.publish(messages)
    return messages


def _extract_field_types(message: dict[str, Any]) -> list[tuple[bytes, str]]:
    """Return the distinct (path, JSON type) pairs in a message."""
    field_types, stack = set(), list(message.items())
    while stack:
        path, value = stack.pop()
        field_types.add(
            (path.encode(errors="replace"), _JSON_TYPES.get(type(value), "number"))
        )
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
    return list(field_types)


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last seen times for each field path and JSON type.

    Values are masked and messages grouped by the resulting template, so only the few distinct
    templates are traversed in Python. Masking never changes whether a message is well-formed.
    """
    text = coalesce(expr(wire.MESSAGE_TEXT), lit(""))
    numbers_masked = regexp_replace(text, _NEXT_NUMBER_PATTERN, "$1 0 ")
    values_masked = regexp_replace(numbers_masked, _NEXT_STRING_VALUE_PATTERN, '$1""')
    template = when(
        text.rlike(rf"\A{_STANDARD_MESSAGE_PATTERN}\z"), _STANDARD_MESSAGE_TEMPLATE
    ).otherwise(values_masked)
    template_stats = messages.groupBy(template.alias("skeleton")).agg(
        expr("count(*) AS message_count"),
        expr("min(received_at) AS first_seen"),
        expr("max(received_at) AS last_seen"),
    )
    fields = loose_json.parse_json_objects(
        messages.sparkSession, col("skeleton"), _FIELDS_SCHEMA, _extract_field_types
    )
    return (
        template_stats.select("*", inline(fields))
        .groupBy("path", "json_type")
        .agg(
            expr("sum(message_count) AS message_count"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
        )
    )


def decode_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic into one typed row per measurement, traceable to its source message."""
    measurements = wire.decode(tables.open_topic(data_dir).read(spark))
    return measurements.select(*ORIGIN_KEY, "timestamp_unix", *SITE_KEY, *MEASURES)


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the messages that ingestion would silently drop."""
    quarantined = quarantine_rejects(
        tables.open_topic(data_dir).read(spark), new_scratch_path(spark, "quarantine")
    )
    return quarantined.selectExpr(
        "partition_id",
        "msg_offset",
        "received_at",
        "reason",
        "bigint(length(value)) AS size_bytes",
    )


def flat_message_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings sent as flat messages, which the speed layer drops."""
    return wire.decode_flat_messages(tables.open_topic(data_dir).read(spark))


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake into a new file-backed topic and return the published messages."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    return replay_readings(tables.read(spark, data_dir, "lake_readings"), topic)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's payload fields and types to detect schema drift."""
    return profile_payload_fields(tables.open_topic(data_dir).read(spark))


DECODE_MEASUREMENTS_SQL = f"""
WITH {MEASUREMENTS_SQL}
SELECT partition_id, msg_offset, item_index, timestamp_unix, longitude, latitude,
       temperature, feels_like, humidity, pressure
FROM measurements"""

REJECT_MESSAGES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT partition_id, msg_offset, received_at,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'null'
            WHEN doc IS NULL OR json_type(doc, '$.list') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
            ELSE 'empty' END AS reason,
       octet_length(value) AS size_bytes
FROM messages WHERE coalesce(json_array_length(doc, '$.list'), 0) = 0"""

FLAT_MESSAGE_RECOVERY_SQL = f"""
WITH {MESSAGES_SQL}
SELECT partition_id, msg_offset,
       CASE WHEN sent BETWEEN {FIRST_EPOCH_SECOND} AND {LAST_EPOCH_SECOND}
            THEN make_timestamp(sent * 1000000) END AS "timestamp",
       {json_number_sql("doc", "$.longitude", "DOUBLE")} AS longitude,
       {json_number_sql("doc", "$.latitude", "DOUBLE")} AS latitude,
       {json_number_sql("doc", "$.temperature", "DOUBLE")} AS temperature,
       {json_number_sql("doc", "$.feels_like", "DOUBLE")} AS feels_like,
       {json_number_sql("doc", "$.humidity", "INT")} AS humidity,
       {json_number_sql("doc", "$.pressure", "INT")} AS pressure,
       CASE WHEN json_type(doc, '$.city') = 'VARCHAR' THEN doc ->> '$.city' END AS city
FROM (SELECT *, {json_number_sql("doc", "$.timestamp", "BIGINT")} AS sent FROM messages)
WHERE NOT list_contains(json_keys(doc), 'list')
  AND list_has_any(json_keys(doc), ['temperature', 'feels_like', 'humidity', 'pressure'])"""

PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH RECURSIVE {MESSAGES_SQL},
nodes AS (
    SELECT partition_id, msg_offset, received_at,
           unnest(json_keys(doc)) AS path, unnest(json_extract(doc, '$.*')) AS node
    FROM messages
    UNION ALL
    SELECT partition_id, msg_offset, received_at, path || coalesce('.' || field, '[]'), child
    FROM (
        SELECT *, unnest(json_keys(node)) AS field,
               unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
)
SELECT path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(node), 'null')) END AS json_type,
       count(DISTINCT (partition_id, msg_offset)) AS message_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM nodes GROUP BY ALL"""
