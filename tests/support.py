"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meteolake import session
from meteolake.sources import tables

NAN = math.nan
INF = math.inf
HANOI = (105.85, 21.03)
START = datetime(2025, 6, 1, tzinfo=UTC)

# Config overrides that force small inputs through the code paths meant for very large inputs.
LARGE_SCALE_CONF = {
    session.BROADCAST_BYTES_CONF: 0,
    session.ROWS_PER_TASK_CONF: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-06-01 00:00 UTC."""
    return START + timedelta(**offset)


def make_reading(**overrides: Any) -> dict[str, Any]:
    """Build a reading; defaults to a valid Hanoi reading with a five-second ingestion lag."""
    row = {
        "longitude": HANOI[0],
        "latitude": HANOI[1],
        "temperature": 25.0,
        "feels_like": 26.0,
        "humidity": 70,
        "pressure": 1010,
        "city": "Hanoi",
        "timestamp": START,
        **overrides,
    }
    return {"ingested_at": (row["timestamp"] or START) + timedelta(seconds=5), **row}


def make_payload(*readings: tuple[datetime, float], coord: Any = HANOI) -> bytes:
    """Build a JSON payload with one list element per (timestamp, temperature) pair."""
    elements = [
        {"dt": int(time.timestamp()), "main": {"temp": temp}} for time, temp in readings
    ]
    return json.dumps({"coord": coord, "list": elements}).encode()


def make_message(offset: int, value: bytes | None, **overrides: Any) -> dict[str, Any]:
    """Build a topic record with optional field overrides."""
    return {
        "partition_id": 0,
        "msg_offset": offset,
        "received_at": START,
        "value": value,
        **overrides,
    }


def make_arrow_table(rows: Iterable[Mapping[str, Any]], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Build a DataFrame from rows, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **rows: Iterable[Mapping[str, Any]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in tables.SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema),
            tables.path(str(data_dir), name),
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str) -> list[dict[str, Any]]:
    """Read a table from ``data_dir`` as a list of dictionaries."""
    return to_records(pq.read_table(tables.path(data_dir, table)))


def is_finite(value: float | None) -> bool:
    """Return whether ``value`` is neither null, NaN nor infinite."""
    return value is not None and math.isfinite(value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables.SCHEMAS:
            # Materialize the table, or DuckDB would push range filters down to Parquet
            # statistics, which omit NaN.
            path = tables.path(data_dir, name)
            connection.execute(f"CREATE TABLE {name} AS FROM read_parquet(?)", [path])
        return connection.sql(sql).to_arrow_table()


def _to_normalized_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def to_records(result: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Convert a result to a list of dictionaries with timestamps in UTC."""
    return _to_normalized_table(result).to_pylist()


def _sort_key(row: Mapping[str, Any], float_columns: list[str]) -> tuple[str, ...]:
    exact = [repr(value) for name, value in row.items() if name not in float_columns]
    rounded = [
        "" if row[name] is None else f"{row[name] + 0.0:.8g}" for name in float_columns
    ]
    return (*exact, *rounded)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same schema and rows, ignoring row order.

    Floats are compared with a tolerance because summation order can differ.
    """
    actual, expected = _to_normalized_table(actual), _to_normalized_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=lambda row: _sort_key(row, float_columns))
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, left.values(), right.values())
        ), f"{left}\nis not\n{right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def _collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> Iterator[Any]:
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    # Spark evicts skipped stages from the status store first; they processed no rows.
    retained_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    )
    return map(context.statusStore().lastStageAttempt, retained_ids)


def count_io_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the sum of its input, shuffle write and output row counts."""
    stages = _collect_stage_metrics(spark, action)
    return sum(
        s.inputRecords() + s.shuffleWriteRecords() + s.outputRecords() for s in stages
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return its total shuffle write row count."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )
