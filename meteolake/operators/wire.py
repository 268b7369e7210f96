"""Decoding, validation and encoding of the sensor wire format.

A message is one UTF-8 JSON object in which every field may be null or missing::

    {"coord": [<longitude>, <latitude>],
     "list": [{"dt": <epoch seconds>,
               "main": {"temp": 27.3, "feels_like": 28.1, "humidity": 75, "pressure": 1011}}]}

Well-formed messages are parsed once against the schema in the JVM. The few that fail fall back to
field-by-field parsing in Python. The result does not depend on the session configuration.
"""

from __future__ import annotations

import secrets
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, from_json, unix_seconds
from pyspark.sql.types import ArrayType

from meteolake.functions import loose_json
from meteolake.functions.clock import FIRST_EPOCH_SECOND, LAST_EPOCH_SECOND, event_time
from meteolake.functions.measures import finite_or_null
from meteolake.schemas import (
    DOUBLE,
    INT,
    LONG,
    MEASURE_COLUMNS,
    MEASURES,
    SITE_COLUMNS,
    STRING,
    make_schema,
)

# Wire format schemas.
_MAIN_SCHEMA = make_schema(temp=DOUBLE, feels_like=DOUBLE, humidity=INT, pressure=INT)
PAYLOAD_SCHEMA = make_schema(
    coord=ArrayType(DOUBLE), list=ArrayType(make_schema(dt=LONG, main=_MAIN_SCHEMA))
)
_FLAT_MESSAGE_SCHEMA = make_schema(
    timestamp=LONG, **SITE_COLUMNS, **MEASURE_COLUMNS, city=STRING
)

MESSAGE_TEXT = "try_validate_utf8(CAST(value AS STRING))"
# True for exactly one decoded row of each message, if rejected messages are kept.
IS_FIRST_ITEM = "coalesce(item_index, 0) = 0"

# Spark ignores trailing content after a JSON value. To detect it, wrap the payload in an array,
# followed by a sentinel. The sentinel is random and also the array's key, so it cannot be spoofed.
_SENTINEL = secrets.randbits(52)
_ENVELOPE_BODY = f"_typed.`{_SENTINEL}`"
_ENVELOPE_SCHEMA = make_schema(
    **{str(_SENTINEL): ArrayType(PAYLOAD_SCHEMA)}, complaint=STRING
)
_ENVELOPE_TEXT = (
    f"""concat('{{"{_SENTINEL}":[', {MESSAGE_TEXT}, ',{{"coord":[{_SENTINEL}]}}]}}')"""
)
_ENVELOPE_OPTIONS = {
    "columnNameOfCorruptRecord": "complaint",
    "allowSingleQuotes": "false",
    # If enabled, this would also parse the quoted string "NaN" as a number.
    "allowNonNumericNumbers": "false",
}
_IS_WELL_FORMED = f"_typed.complaint IS NULL AND size({_ENVELOPE_BODY}) = 2 AND get(get({_ENVELOPE_BODY}, 1).coord, 0) = {_SENTINEL}"

# Messages with the standard prefix have a list, so flat-message decoding can skip parsing them.
_PAYLOAD_PREFIX_PATTERN = r'^\s*\{\s*"coord"\s*:\s*\[[-+.,\w\s]*\]\s*,\s*"list"'


def _with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator to block predicate pushdown on it.

    A filter pushed below a projection re-evaluates the column's expression for every reference.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def _coerce_payload(message: dict[str, Any]) -> dict[str, Any] | None:
    has_valid_list = isinstance(message.get("list"), list | None)
    return (
        loose_json.conform_to_type(message, PAYLOAD_SCHEMA) if has_valid_list else None
    )


def _coerce_flat_message(message: dict[str, Any]) -> dict[str, Any] | None:
    is_flat = "list" not in message and not message.keys().isdisjoint(MEASURES)
    return (
        loose_json.conform_to_type(message, _FLAT_MESSAGE_SCHEMA) if is_flat else None
    )


def _with_parsed_envelope(messages: DataFrame) -> DataFrame:
    envelope = from_json(F.expr(_ENVELOPE_TEXT), _ENVELOPE_SCHEMA, _ENVELOPE_OPTIONS)
    return _with_pushdown_barrier(messages, "_typed", envelope)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``payload``, null unless ``value`` is a JSON object whose list is an array or absent."""
    first_pass = _with_parsed_envelope(messages).selectExpr(
        *messages.columns,
        f"IF({_IS_WELL_FORMED}, {_ENVELOPE_BODY}[0], NULL) AS _regular",
        f"IF({_IS_WELL_FORMED}, NULL, {MESSAGE_TEXT}) AS _refused",
    )
    fallback_payload = loose_json.parse_json_objects(
        messages.sparkSession, col("_refused"), PAYLOAD_SCHEMA, _coerce_payload
    )
    parsed = _with_pushdown_barrier(
        first_pass, "payload", coalesce("_regular", fallback_payload)
    )
    return parsed.drop("_regular", "_refused")


def decode(messages: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Decode messages into one row per list element, keeping all input columns except ``value``.

    Adds ``item_index``, ``timestamp_unix``, ``timestamp``, the coordinates and the measures. With
    ``keep_rejected``, a message without elements produces one row with a null ``item_index``.
    """
    passthrough_cols = [name for name in messages.columns if name != "value"]
    explode_fn = "posexplode_outer" if keep_rejected else "posexplode"
    items = parse_messages(messages).selectExpr(
        *passthrough_cols,
        "get(payload.coord, 0) AS longitude",
        "get(payload.coord, 1) AS latitude",
        f"{explode_fn}(payload.list) AS (item_index, item)",
    )
    return items.selectExpr(
        *passthrough_cols,
        "item_index",
        "item.dt AS timestamp_unix",
        "longitude",
        "latitude",
        "item.main.temp AS temperature",
        "item.main.feels_like",
        "item.main.humidity",
        "item.main.pressure",
    ).withColumn("timestamp", event_time("timestamp_unix"))


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that yield no readings, with a ``reason``: null, malformed or empty."""
    reason_expr = """
        CASE WHEN coalesce(length(value), 0) = 0 THEN 'null'
             WHEN payload IS NULL THEN 'malformed'
             WHEN coalesce(array_size(payload.list), 0) = 0 THEN 'empty'
        END AS reason"""
    return (
        parse_messages(messages)
        .selectExpr(*messages.columns, reason_expr)
        .filter("reason IS NOT NULL")
    )


def decode_flat_messages(messages: DataFrame) -> DataFrame:
    """Decode readings from messages that have a top-level measure and no list."""
    candidates = messages.filter(
        ~col("value").cast("string").rlike(_PAYLOAD_PREFIX_PATTERN)
    )
    has_list = (
        f"coalesce({_IS_WELL_FORMED} AND {_ENVELOPE_BODY}[0].list IS NOT NULL, false)"
    )
    candidates = _with_parsed_envelope(candidates).filter(f"NOT {has_list}")
    flat_payload = loose_json.parse_json_objects(
        messages.sparkSession,
        F.expr(MESSAGE_TEXT),
        _FLAT_MESSAGE_SCHEMA,
        _coerce_flat_message,
    )
    flat_messages = _with_pushdown_barrier(candidates, "flat", flat_payload).filter(
        "flat IS NOT NULL"
    )
    readings = flat_messages.select("partition_id", "msg_offset", "flat.*")
    return readings.withColumn("timestamp", event_time("timestamp"))


def encode(readings: DataFrame) -> DataFrame:
    """Serialize each reading as a JSON message in ``value``, alongside the encoded fields."""
    fields = readings.select(
        unix_seconds("timestamp").alias("timestamp_unix"),
        *(
            finite_or_null(name).alias(name) if data_type == DOUBLE else name
            for name, data_type in {**SITE_COLUMNS, **MEASURE_COLUMNS}.items()
        ),
    )
    main = "struct(temperature AS temp, feels_like, humidity, pressure)"
    item = f"struct(timestamp_unix AS dt, {main} AS main)"
    payload = f"struct(array(longitude, latitude) AS coord, array({item}) AS list)"
    return fields.selectExpr(f"to_json({payload}) AS value", "*")


def json_number_sql(document: str, path: str, sql_type: str) -> str:
    """Return DuckDB SQL for the number at ``path``, null unless its JSON type fits ``sql_type``."""
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "DOUBLE" else "")
    return (
        f"CASE WHEN json_type({document}, '{path}') IN ({json_types}) "
        f"THEN try_cast(json_extract_string({document}, '{path}') AS {sql_type}) END"
    )


MESSAGES_SQL = """
messages AS (
    SELECT partition_id, msg_offset, make_timestamp(epoch_us(received_at)) AS received_at, value,
           CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM topic_messages)
)"""

MEASUREMENTS_SQL = f"""{MESSAGES_SQL},
items AS (
    SELECT partition_id, msg_offset, received_at,
           {json_number_sql("doc", "$.coord[0]", "DOUBLE")} AS longitude,
           {json_number_sql("doc", "$.coord[1]", "DOUBLE")} AS latitude,
           unnest(json_extract(doc, '$.list[*]')) AS item,
           unnest(range(json_array_length(doc, '$.list')::BIGINT))::INT AS item_index
    FROM messages WHERE json_type(doc, '$.list') = 'ARRAY'
),
measurements AS (
    SELECT partition_id, msg_offset, received_at, item_index, longitude, latitude,
           {json_number_sql("item", "$.dt", "BIGINT")} AS timestamp_unix,
           {json_number_sql("item", "$.main.temp", "DOUBLE")} AS temperature,
           {json_number_sql("item", "$.main.feels_like", "DOUBLE")} AS feels_like,
           {json_number_sql("item", "$.main.humidity", "INT")} AS humidity,
           {json_number_sql("item", "$.main.pressure", "INT")} AS pressure,
           CASE WHEN timestamp_unix BETWEEN {FIRST_EPOCH_SECOND} AND {LAST_EPOCH_SECOND}
                THEN make_timestamp(timestamp_unix * 1000000) END AS "timestamp"
    FROM items
)"""
