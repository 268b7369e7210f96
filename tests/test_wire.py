"""Test message decoding and encoding against Python's JSON parser. All messages are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from meteolake.functions import loose_json
from meteolake.operators import wire
from meteolake.plans import messages
from meteolake.schemas import MEASURES, MESSAGE_SCHEMA, SITE_KEY
from meteolake.sources import tables
from meteolake.sources.topic import FolderTopic
from tests.odd_tables import MALFORMED_MESSAGES
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    make_df,
    make_message,
    get_physical_plan,
    to_records,
)

PAYLOAD_COLUMNS = ("timestamp_unix", *SITE_KEY, *MEASURES)
VALID_MESSAGE = (
    b'{"coord": [105.808, 20.968], "list": [{"dt": 1749427231, '
    b'"main": {"temp": 27.34, "feels_like": 27.45, "humidity": 75, "pressure": 1011}}]}'
)
NUMERIC_EDGE_CASES = (
    *(
        b"75",
        b"-0",
        b"75.0",
        b"7e1",
        b"1e400",
        b"2147483648",
        b"99999999999999999999",
        b"075",
    ),
    *(
        b"NaN",
        b"Infinity",
        b"-Infinity",
        b'"NaN"',
        b'"75"',
        b'""',
        b"true",
        b"null",
        b"[1]",
        b"{}",
    ),
)


def generate_corrupted_messages():
    """Yield deliberately corrupted variants of a valid message."""
    rng = random.Random(3)
    yield from (
        VALID_MESSAGE,
        b" \n" + VALID_MESSAGE + b"\t",
        VALID_MESSAGE + b"," + VALID_MESSAGE,
        VALID_MESSAGE.replace(b'"', b"'"),
    )
    yield VALID_MESSAGE.replace(b"list", rb"list")
    yield VALID_MESSAGE.replace(b'"humidity": 75', b'"humidity": 1, "humidity": 2')
    for field_value in (b"105.808", b"1749427231", b"27.34", b"75"):
        yield from (
            VALID_MESSAGE.replace(field_value, edge_case)
            for edge_case in NUMERIC_EDGE_CASES
        )
    for position in range(len(VALID_MESSAGE)):
        yield VALID_MESSAGE[:position]
        yield VALID_MESSAGE[:position] + VALID_MESSAGE[position + 1 :]
        yield VALID_MESSAGE[:position] + bytes(
            [rng.choice(b'{}[],:"0.e- \\\xe9')]
        ) + VALID_MESSAGE[position:]


def generate_pathological_messages():
    """Yield well-formed messages that stress the parser with deep nesting, long values or unpaired surrogates."""
    nested_object = b'{"a":' * 980 + b"1" + b"}" * 980
    long_string = b'"' + b"a\\n" * 50_000 + b'"'
    for value in (
        nested_object,
        long_string,
        rb'{"a": 1, "\ud800": 2}',
        b"[" + b'"a", 1,' * 20_000 + b"0]",
    ):
        yield VALID_MESSAGE.replace(b"27.34", value)
        yield b'{"temperature": ' + value + b', "city": ' + value + b"}"


MALFORMED_PAYLOADS = [*MALFORMED_MESSAGES, *generate_corrupted_messages()]


def parsed(value):
    try:
        document = json.loads(value.decode()) if value else None
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def get_field(node, key):
    if isinstance(key, int):
        return node[key] if isinstance(node, list) and key < len(node) else None
    return node.get(key) if isinstance(node, dict) else None


def as_float(value):
    return float(value) if type(value) in (int, float) else None


def as_integer(value, bits):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def items(value):
    readings = get_field(parsed(value), "list")
    return readings if isinstance(readings, list) else []


@pytest.fixture(scope="module")
def topic(spark):
    return make_df(
        spark,
        [
            make_message(offset, value)
            for offset, value in enumerate(MALFORMED_PAYLOADS)
        ],
        MESSAGE_SCHEMA,
    )


def test_decode_keeps_only_correctly_typed_fields(topic):
    expected = [
        {
            "msg_offset": offset,
            "item_index": index,
            "timestamp_unix": as_integer(get_field(item, "dt"), 64),
            "longitude": as_float(get_field(get_field(parsed(value), "coord"), 0)),
            "latitude": as_float(get_field(get_field(parsed(value), "coord"), 1)),
            "temperature": as_float(get_field(get_field(item, "main"), "temp")),
            "feels_like": as_float(get_field(get_field(item, "main"), "feels_like")),
            "humidity": as_integer(get_field(get_field(item, "main"), "humidity"), 32),
            "pressure": as_integer(get_field(get_field(item, "main"), "pressure"), 32),
        }
        for offset, value in enumerate(MALFORMED_PAYLOADS)
        for index, item in enumerate(items(value))
    ]
    decoded_df = wire.decode(topic).select("msg_offset", "item_index", *PAYLOAD_COLUMNS)
    assert_results_equal(decoded_df, make_arrow_table(expected, decoded_df.schema))


def test_messages_without_readings_are_rejected_with_reason(topic):
    def get_expected_reason(value):
        if not value:
            return "null"
        is_empty = parsed(value) is not None and parsed(value).get("list") in (None, [])
        return "empty" if is_empty else "malformed"

    expected = {
        offset: get_expected_reason(value)
        for offset, value in enumerate(MALFORMED_PAYLOADS)
        if not items(value)
    }
    assert (
        dict(wire.get_rejected_messages(topic).select("msg_offset", "reason").collect())
        == expected
    )


def test_pathological_messages_do_not_fail_job(spark):
    messages_df = make_df(
        spark,
        [make_message(0, value) for value in generate_pathological_messages()],
        MESSAGE_SCHEMA,
    )
    assert (
        wire.decode(messages_df).select("temperature", "humidity").collect()
        == [(None, 75)] * 4
    )
    assert (
        wire.decode_flat_messages(messages_df)
        .select("temperature", "humidity")
        .collect()
        == [(None, None)] * 4
    )
    assert not messages.profile_payload_fields(messages_df).isEmpty()


@pytest.mark.parametrize(
    "unknown",
    [
        b'"x": 1, "x": 2',
        b'"x": ' + b"[" * 1100 + b"]" * 1100,
        b'"x": ' + b'{"a": [' * 30_000 + b"]}" * 30_000,
        b'"x": ' + b"7" * 5000,
        b'"' + b"n" * 60_000 + b'": 1',
    ],
    ids=["repeated", "deep", "very deep", "long number", "long name"],
)
def test_unknown_fields_do_not_drop_readings(spark, unknown):
    prefixes = [
        VALID_MESSAGE.replace(b"27.34", b"NaN")[:-1],
        VALID_MESSAGE[:-1],
        b'{"temperature": 3',
    ]
    messages_df = make_df(
        spark,
        [make_message(0, prefix + b", " + unknown + b"}") for prefix in prefixes],
        MESSAGE_SCHEMA,
    )
    assert wire.decode(messages_df).select("humidity").collect() == [(75,), (75,)]
    assert wire.decode_flat_messages(messages_df).select("temperature").collect() == [
        (3.0,)
    ]
    assert wire.get_rejected_messages(messages_df).select("reason").collect() == [
        ("empty",)
    ]


def test_messages_with_trailing_data_are_rejected(spark):
    suffixes = (
        b",0] junk",
        b'],"closed":true} junk',
        b',{"coord":[0]}]}',
        b"]} junk",
        b'],"x":[',
    )
    values = [
        payload + suffix
        for payload in (VALID_MESSAGE, b'{"temperature":3}')
        for suffix in suffixes
    ]
    messages_df = make_df(
        spark, [make_message(0, value) for value in values], MESSAGE_SCHEMA
    )
    assert (
        wire.decode(messages_df).isEmpty()
        and wire.decode_flat_messages(messages_df).isEmpty()
    )
    assert wire.get_rejected_messages(messages_df).select("reason").collect() == [
        ("malformed",)
    ] * len(values)


def test_parsing_is_independent_of_nesting_depth():
    depth = 20_000
    for value in (
        b"{}",
        b"[]",
        b'{"a":}',
        b"[1,]",
        b'{"a":1,}',
        b"[}",
        *MALFORMED_PAYLOADS[::9],
    ):
        text = (value or b"").decode(errors="replace")
        node = loose_json.parse_object('{"a":' * depth + text + "}" * depth)
        for _ in range(depth - 1):
            node = node and node["a"]
        assert repr(node) == repr(loose_json.parse_object('{"a":' + text + "}"))


def test_field_profile_handles_deep_nesting(spark):
    messages_df = make_df(
        spark,
        [make_message(0, b'{"":' * 11_000 + b"1" + b"}" * 11_000)],
        MESSAGE_SCHEMA,
    )
    assert (
        messages.profile_payload_fields(messages_df)
        .filter("json_type = 'number'")
        .count()
        == 1
    )


def test_quarantine_preserves_original_bytes(topic, tmp_path):
    quarantined_rows = to_records(
        messages.quarantine_rejects(topic, f"{tmp_path}/quarantine")
    )
    assert quarantined_rows
    assert all(
        row["value"] == MALFORMED_PAYLOADS[row["msg_offset"]]
        for row in quarantined_rows
    )


def test_field_profile_counts_each_path_once_per_message(topic):
    json_type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def walk_fields(path, node):
        yield path, json_type_names.get(type(node), "number")
        if isinstance(node, dict):
            for key, value in node.items():
                yield from walk_fields(f"{path}.{key}", value)
        if isinstance(node, list):
            for value in node:
                yield from walk_fields(f"{path}[]", value)

    expected = Counter()
    for document in filter(None, map(parsed, MALFORMED_PAYLOADS)):
        expected.update(
            {field for pair in document.items() for field in walk_fields(*pair)}
        )
    profile_rows = messages.profile_payload_fields(topic).collect()
    assert {
        (row.path, row.json_type): row.message_count for row in profile_rows
    } == expected


def test_filter_after_decode_does_not_reparse_json(topic):
    decoded_df = wire.decode(topic.repartition(2))
    filtered_df = decoded_df.filter(
        "longitude > 0 AND latitude > 0 AND temperature > 0"
    )
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        decoded_df
    ).count("from_json")


def test_published_messages_round_trip(spark, odd_dir, tmp_path):
    readings_df = tables.read(spark, odd_dir, "lake_readings")
    topic = FolderTopic(str(tmp_path))
    published_df = messages.replay_readings(readings_df, topic)
    assert published_df.count() == readings_df.count()
    assert_results_equal(
        wire.decode(topic.read(spark)).select(*PAYLOAD_COLUMNS),
        published_df.select(*PAYLOAD_COLUMNS),
    )


def test_published_messages_are_strict_json(spark, odd_dir):
    for row in to_records(messages.publish_messages(spark, odd_dir)):
        document = json.loads(row["value"], parse_constant=pytest.fail)
        assert list(document) == ["coord", "list"]
        assert document["coord"] == [row["longitude"], row["latitude"]]


def test_republishing_continues_from_last_offset(spark, odd_dir, tmp_path):
    readings_df = tables.read(spark, odd_dir, "lake_readings")
    topic = FolderTopic(str(tmp_path))
    messages.replay_readings(readings_df, topic)
    messages.replay_readings(readings_df, topic)
    offsets = sorted(row.msg_offset for row in topic.read(spark).collect())
    assert offsets == list(range(2 * readings_df.count()))
