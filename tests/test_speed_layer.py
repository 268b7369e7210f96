"""Test how the speed layer handles interruptions, restarts and lost offsets."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from meteolake.schemas import MESSAGE_SCHEMA, READING_SCHEMA
from meteolake.sources.topic import KafkaTopic, from_kafka_records
from tests.support import timestamp_at, make_message, to_records


def stop(batch):
    raise OSError(f"stopped in batch {batch.key.batch_id}")


def test_kafka_defaults_to_latest_offsets_and_tolerates_data_loss():
    topic = KafkaTopic("broker.invalid:9092", "weather")
    assert topic.stream_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "weather",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    strict_options = replace(
        topic, tolerate_loss=False, max_per_batch=10
    ).stream_options()
    assert (
        strict_options["failOnDataLoss"],
        strict_options["maxOffsetsPerTrigger"],
    ) == ("true", "10")
    with pytest.raises(ValueError, match="start must be"):
        replace(topic, start="middle")


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    result_df = from_kafka_records(
        spark.createDataFrame([(b"key", b"{}", 2, 2**40, timestamp_at())], kafka_schema)
    )
    assert result_df.schema == MESSAGE_SCHEMA
    assert to_records(result_df) == [make_message(2**40, b"{}", partition_id=2)]
