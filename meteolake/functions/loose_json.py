"""Strict parsing of JSON objects that may not match the expected schema.

Spark's parser limits nesting depth and the length of keys and numbers, and it discards a whole
array when one element has the wrong type. This is the fallback for the few messages it rejects.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from meteolake.schemas import DOUBLE, INT, STRING
from meteolake.workspace import ship_package

# Parse long integers as floats: they overflow any integer column, and Python rejects very long ones.
_DECODER = json.JSONDecoder(
    parse_int=lambda text: int(text) if len(text) < 24 else float(text)
)
_DELIMITER = re.compile(r"[ \t\n\r]*([][{},:]?)[ \t\n\r]*")


def _parse_with_stack(text: str) -> Any:
    """Parse JSON like the standard decoder, but iteratively, to support any nesting depth."""
    root_container: list[Any] = []
    stack = [root_container]
    key = None
    position = 0
    expected = "value"
    while expected != "separator" or len(stack) > 1:
        match = _DELIMITER.match(text, position)
        parent = stack[-1]
        delimiter = match[1]
        position = match.end()
        in_object = isinstance(parent, dict)
        can_close = (
            expected == "separator"
            or not parent
            and expected == ("value", "name")[in_object]
        )
        if delimiter == "]}"[in_object] and can_close and parent is not root_container:
            expected = "separator"
            stack.pop()
        elif (expected, delimiter) == ("separator", ","):
            expected = "name" if in_object else "value"
        elif (expected, delimiter) == ("name", "") and text.startswith('"', position):
            (key, position), expected = _DECODER.raw_decode(text, position), "colon"
        elif (expected, delimiter) == ("colon", ":"):
            expected = "value"
        elif expected == "value" and delimiter in ("", "[", "{"):
            if delimiter:
                value, expected = ({}, "name") if delimiter == "{" else ([], "value")
                stack.append(value)
            else:
                (value, position), expected = (
                    _DECODER.raw_decode(text, position),
                    "separator",
                )
            if in_object:
                parent[key] = value
            else:
                parent.append(value)
        else:
            raise ValueError(f"expected a {expected} before position {position}")
    if text[position:].strip(" \t\n\r"):
        raise ValueError(f"trailing text at position {position}")
    return root_container[0]


def parse_object(text: str) -> dict[str, Any] | None:
    """Parse ``text``, returning None unless it is exactly one well-formed JSON object.

    Unquoted NaN is parsed as a number, and duplicate keys keep their last value.
    """
    try:
        try:
            root = _DECODER.decode(text)
        except RecursionError:
            root = _parse_with_stack(text)
    except ValueError:
        return None
    return root if isinstance(root, dict) else None


def conform_to_type(value: Any, data_type: DataType) -> Any:
    """Null out parts of ``value`` that do not match ``data_type``; "75" and 75.0 are not integers."""
    if isinstance(data_type, StructType):
        record = value if isinstance(value, dict) else {}
        return {
            field.name: conform_to_type(record.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return (
            [conform_to_type(item, data_type.elementType) for item in value]
            if type(value) is list
            else None
        )
    if data_type == STRING:
        return value.encode(errors="replace") if isinstance(value, str) else None
    if data_type == DOUBLE:
        return float(value) if type(value) in (int, float) else None
    limit = 2**31 if data_type == INT else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def parse_json_objects(
    spark: SparkSession,
    text: Column,
    return_type: DataType,
    extract: Callable[[dict[str, Any]], Any],
) -> Column:
    """Parse ``text`` and apply ``extract`` in an Arrow UDF; null if it is not a JSON object."""
    ship_package(spark)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def parse_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        objects = map(parse_object, encoded.dictionary.to_pylist())
        values = [None if obj is None else extract(obj) for obj in objects]
        return pa.array(values, arrow_type).take(encoded.indices)

    return parse_batch(text)
