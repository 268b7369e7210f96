"""Shared CLI options and helpers that build objects from the parsed arguments."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators.boxes import BoxIndex
from meteolake.operators.rules import RuleIndex
from meteolake.schemas import ALERT_RULE_SCHEMA, CITY_BOX_SCHEMA
from meteolake.sources import files
from meteolake.sources.database import POSTGRESQL_DRIVER, Database
from meteolake.sources.lake import Lake
from meteolake.sources.serving import DAILY_TABLE_NAME, LIVE_TABLE_NAME
from meteolake.sources.topic import (
    START_POLICIES,
    TOPIC_NAME,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from meteolake.streaming.runs import Run

# Read from the environment because CLI arguments are visible in process lists and scheduler logs.
PASSWORD_VARIABLE = "METEOLAKE_JDBC_PASSWORD"

Option = Callable[[ArgumentParser], object]


def optional_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define an optional argument, appending its default, if any, to the help text."""
    default_suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return lambda parser: parser.add_argument(
        flag, help=help_text + default_suffix, **kwargs
    )


def required_option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a required argument."""
    return optional_option(flag, help_text, required=True, **kwargs)


def combine_options(*options: Option) -> Option:
    """Combine several options into one."""
    return lambda parser: [add_option(parser) for add_option in options]


def mutually_exclusive(*options: Option) -> Option:
    """Group options so that exactly one of them is required."""
    return lambda parser: combine_options(*options)(
        parser.add_mutually_exclusive_group(required=True)
    )


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def key_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a key-value pair."""
    key, value = text.split("=", 1)
    return key, value


LAKE = required_option("--lake", "folder of the Parquet lake", type=Lake)
VIEW = required_option("--view", "folder of the daily view")
OUTPUT = required_option("--output", "folder to write")
BOXES = required_option("--boxes", "Parquet list of city boxes")
RULES = required_option("--rules", "Parquet list of alert rules")
SITES = required_option("--sites", "Parquet list of sensor sites")
QUARANTINE = optional_option(
    "--set-aside", "folder for the rows that the table cannot hold"
)
LIVE_TABLE = optional_option(
    "--live-table", "table of live readings", default=LIVE_TABLE_NAME
)
DAILY_TABLE = optional_option(
    "--daily-table", "table of daily statistics", default=DAILY_TABLE_NAME
)
PREVIEW = optional_option(
    "--preview", "log the input, and print this many rows of the result", type=int
)
QUERY = optional_option("query", "one SELECT over the two serving table names")
RESULT = combine_options(
    optional_option(
        "--output",
        "new folder for the whole result; without it, the first rows are printed",
    ),
    optional_option("--show", "number of rows to print", type=int, default=20),
)

TOPIC = combine_options(
    mutually_exclusive(
        optional_option("--kafka-servers", "bootstrap servers of the broker"),
        optional_option("--topic-folder", "a topic recorded as Parquet"),
    ),
    optional_option("--kafka-topic", "name of the topic", default=TOPIC_NAME),
    optional_option(
        "--kafka-option", "KEY=VALUE for the connector", type=key_value, action="append"
    ),
)
SUBSCRIPTION = combine_options(
    TOPIC,
    required_option("--checkpoint", "folder that the stream resumes from"),
    optional_option(
        "--start", "where a new stream begins", choices=START_POLICIES, default="latest"
    ),
    optional_option(
        "--fail-on-lost-offsets", "stop if the topic lacks offsets", action="store_true"
    ),
    optional_option(
        "--max-per-batch", "most offsets, or recorded files, in a micro-batch", type=int
    ),
)
STREAM = combine_options(
    SUBSCRIPTION,
    optional_option("--interval", 'time between micro-batches, such as "30 seconds"'),
    optional_option("--drain", "end once the input is consumed", action="store_true"),
)

JDBC_LOGIN = combine_options(
    optional_option(
        "--jdbc-user", f"database user; the password is read from ${PASSWORD_VARIABLE}"
    ),
    optional_option("--jdbc-driver", "JDBC driver class", default=POSTGRESQL_DRIVER),
    optional_option(
        "--jdbc-connections",
        "connections at a time",
        type=int,
        default=Database.connections,
    ),
)
DATABASE = combine_options(
    required_option("--jdbc-url", "URL of the serving database"), JDBC_LOGIN
)


def build_topic(args: Namespace, **subscription_options: Any) -> Topic:
    """Build a Kafka or file-backed topic from the ``TOPIC`` options."""
    if args.topic_folder:
        return FolderTopic(args.topic_folder, **subscription_options)
    kafka_options = dict(args.kafka_option or [])
    return KafkaTopic(
        args.kafka_servers, args.kafka_topic, kafka_options, **subscription_options
    )


def build_subscription(args: Namespace) -> Topic:
    """Build a topic configured with the ``SUBSCRIPTION`` options."""
    return build_topic(
        args,
        start=args.start,
        tolerate_loss=not args.fail_on_lost_offsets,
        max_per_batch=args.max_per_batch,
    )


def stream(args: Namespace) -> tuple[Topic, Run]:
    """Build the source topic and run configuration from the ``STREAM`` options."""
    return build_subscription(args), Run(args.checkpoint, args.interval, args.drain)


def build_database(args: Namespace) -> Database:
    """Build a ``Database`` from the ``DATABASE`` options and the password in the environment."""
    password = os.environ.get(PASSWORD_VARIABLE)
    return Database(
        args.jdbc_url, args.jdbc_user, password, args.jdbc_driver, args.jdbc_connections
    )


def boxes(spark: SparkSession, args: Namespace) -> BoxIndex:
    """Load and index the city bounding boxes from the ``BOXES`` path."""
    return BoxIndex(files.read_tree(spark, CITY_BOX_SCHEMA, args.boxes))


def rules(spark: SparkSession, args: Namespace) -> RuleIndex:
    """Load and index the alert rules from the ``RULES`` path."""
    return RuleIndex(files.read_tree(spark, ALERT_RULE_SCHEMA, args.rules))


def output_result(result_df: DataFrame, args: Namespace) -> None:
    """Write the result as Parquet or print its first rows, according to the ``RESULT`` options."""
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
