"""Test scratch storage, keyed Parquet tables and serving tables, including write failures."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meteolake import workspace
from meteolake.schemas import DATE, LONG, READING_SCHEMA, make_schema
from meteolake.sources import files, tables
from meteolake.sources.database import Database
from meteolake.sources.folded_log import CompactedLog
from meteolake.sources.lake import Lake
from tests.support import timestamp_at, make_df, write_tables

COUNTS_SCHEMA = make_schema(date=DATE, n=LONG)
FIRST, SECOND = date(2025, 6, 1), date(2025, 6, 2)


def create_counts_df(spark, counts_by_date):
    return make_df(
        spark,
        [{"date": day, "n": n} for day, n in counts_by_date.items()],
        COUNTS_SCHEMA,
    )


def add(existing_df, updates_df):
    return existing_df.union(updates_df).groupBy("date").agg(F.sum("n").alias("n"))


def write_daily_view(data_dir, *keys):
    rows = [{"date": day, "city": city, "record_count": 1} for day, city in keys]
    return tables.path(write_tables(data_dir, daily_view=rows), "daily_view")


def simulate_duplicate_inserts(monkeypatch, num_inserts):
    """Duplicate the first ``num_inserts`` inserts to simulate a task retried after committing."""
    original_insert = Database.insert
    remaining = iter(range(num_inserts))

    def insert_with_duplicates(database, rows, table):
        original_insert(
            database, rows if next(remaining, None) is None else rows.union(rows), table
        )

    monkeypatch.setattr(Database, "insert", insert_with_duplicates)


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_paths(spark):
    materialized_df = workspace.materialize(spark.range(3), "kept")
    with workspace.scratch_scope(spark):
        scratch_dir = Path(workspace.new_scratch_path(spark, "passing"))
        spark.range(3).write.parquet(str(scratch_dir))
    assert str(scratch_dir.parent) == spark.conf.get("spark.checkpoint.dir")
    assert not scratch_dir.exists()
    assert materialized_df.count() == 3


def test_cluster_session_requires_checkpoint_dir_and_jdbc_url():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(cluster_session, "scratch")
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.of_session(cluster_session)


def test_reading_missing_lake_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Lake(f"{tmp_path}/misspelt").read(spark)


def test_compacted_log_is_idempotent_and_recovers_from_truncated_state_file(
    spark, tmp_path
):
    table = CompactedLog(str(tmp_path), COUNTS_SCHEMA, lambda df: add(df, df.limit(0)))
    for batch_id in (*range(9), 8):
        table.add(create_counts_df(spark, {FIRST: 1, None: batch_id}), batch_id)
    # Simulate a crash while writing the last batch's state file, then replay that batch.
    files.write_bytes(spark, f"{tmp_path}/_state-1.json", b'{"vers')
    table.add(create_counts_df(spark, {FIRST: 1, None: 8}), 8)
    assert dict(table.read(spark).collect()) == {FIRST: 9, None: 36}
