"""End-to-end tests for CLI subcommands, from option parsing to written output."""

from __future__ import annotations

import uuid

import pytest

from meteolake import cli
from meteolake.cli import options
from meteolake.sources import tables
from meteolake.sources.database import Database
from meteolake.sources.topic import KafkaTopic

DIRECTORY_OUTPUT_COMMANDS = [
    "ingest {stream} --lake {out} --boxes {city_boxes} --run-log {tmp}/log",
    "archive {stream} --output {out}",
    "backfill --lake {lake_readings} --view {out} --first 2025-06-01 --last 2025-06-02",
    "copy-view --source {daily_view} --view {out}",
    "correct --lake {lake_readings} --view {out}",
    "withdraw --lake {lake_readings} --view {tmp}/view --sites {sensor_sites} "
    "--inspections {site_inspections} --output {out} --quarantine {tmp}/bad",
    "upsert --lake {lake_readings} --view {out}",
    "refresh {topic} --lake {lake_readings} --view {out} --boxes {city_boxes}",
    "compact --lake {lake_readings} --output {out}",
    "expire --lake {lake_readings} --output {out} --summaries {tmp}/hours --cutoff 2025-06-02",
    "relabel --lake {lake_readings} --boxes {city_boxes} --output {out}",
    "deduplicate --lake {lake_readings} --output {out}",
    "validate --lake {lake_readings} --output {out} --quarantine {tmp}/bad",
    "repair --lake {lake_readings} --sites {sensor_sites} --boxes {city_boxes} --output {out}",
    "migrate --archive {archive_readings} --lake {tmp} --boxes {city_boxes}",
    "catch-up {topic} --lake {tmp} --boxes {city_boxes}",
    "replay --lake {lake_readings} --topic-folder {out}",
    "quarantine {topic} --output {out}",
    "live-daily {stream} --boxes {city_boxes} --output {out}",
    "live-panel {stream} --output {out}",
    "live-distinct {stream} --output {out}",
    "live-sites {stream} --output {out}",
    "live-health {stream} --output {out}",
    "live-alerts {stream} --rules {alert_rules} --output {out}",
    "live-episodes {stream} --rules {alert_rules} --output {out}",
    "live-anomalies {stream} --lake {lake_readings} --output {out}",
]


@pytest.fixture
def table_name():
    return f"table_{uuid.uuid4().hex}"


@pytest.fixture
def run(spark, odd_dir, tmp_path, table_name, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    database = Database.embedded(spark)
    placeholders = {table: tables.path(odd_dir, table) for table in tables.SCHEMAS}
    topic_option = f"--topic-folder {placeholders['topic_messages']}"
    placeholders |= {
        "tmp": tmp_path,
        "out": tmp_path / "out",
        "table": table_name,
        "topic": topic_option,
        "stream": f"{topic_option} --start earliest --checkpoint {tmp_path}/checkpoint --drain",
        "jdbc": f"--jdbc-url {database.url} --jdbc-driver {database.driver}",
    }
    return lambda line, *extra_args: cli.main(
        [*line.format(**placeholders).split(), *extra_args]
    )


@pytest.mark.parametrize(
    "line", DIRECTORY_OUTPUT_COMMANDS, ids=lambda line: line.split()[0]
)
def test_command_writes_rows_to_output_directory(spark, run, tmp_path, line):
    assert run(line) == 0
    output_dir = tmp_path / "out" if "{out}" in line else tmp_path
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(output_dir)).count()
        > 0
    )


@pytest.mark.parametrize(
    "line",
    [
        "batch --lake {tmp}/missing --view {out}",
        "serve --view {tmp}/missing {jdbc} --daily-table {table}",
        "serve --view {daily_view} {jdbc} --jdbc-url jdbc:derby:memory:missing",
        "ingest {stream}",
    ],
)
def test_failure_is_logged_and_returns_nonzero_exit_code(run, line, caplog):
    assert run(line) == 1
    assert f"{line.split()[0]} failed" in caplog.text


def test_sql_prints_query_result(run, capsys):
    query = "SELECT DISTINCT city FROM weather_final WHERE city LIKE 'Da%'"
    assert run("sql --lake {lake_readings} --view {daily_view}", query) == 0
    assert "DaNang" in capsys.readouterr().out


def test_reads_connection_settings_from_options_and_environment(monkeypatch):
    # These hosts and credentials are dummy test values.
    monkeypatch.setenv(options.PASSWORD_VARIABLE, "made-up")
    line = (
        "ingest --kafka-servers broker.invalid:9092 --kafka-option kafka.client.id=a=b "
        "--checkpoint c --jdbc-url jdbc:postgresql://db.invalid/w --jdbc-user loader"
    )
    args = cli.build_parser().parse_args(line.split())
    assert options.build_database(args) == Database(
        "jdbc:postgresql://db.invalid/w", "loader", "made-up"
    )
    expected_topic = KafkaTopic(
        "broker.invalid:9092", "weather_data", {"kafka.client.id": "a=b"}
    )
    assert options.build_subscription(args) == expected_topic
