"""Test the output of the lake and view maintenance jobs, including reruns."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from meteolake.plans import lake_upkeep, previews
from meteolake.schemas import DAILY_SCHEMA, OBSERVATION_SCHEMA, READING_SCHEMA
from meteolake.sources import files, tables
from meteolake.sources.lake import Lake
from tests.support import (
    assert_results_equal,
    timestamp_at,
    make_reading,
    run_sql,
    write_tables,
)


@pytest.fixture
def lake(spark, odd_dir, tmp_path):
    return tables.lake(odd_dir).working_copy(spark, f"{tmp_path}/lake")


def test_compaction_preserves_rows_and_respects_target_file_size(spark, lake, tmp_path):
    large_files_df = lake_upkeep.compact(spark, lake, f"{tmp_path}/large")
    small_files_df = lake_upkeep.compact(
        spark, lake, f"{tmp_path}/small", file_bytes=500
    )
    assert len(small_files_df.inputFiles()) > len(large_files_df.inputFiles())
    assert_results_equal(Lake(f"{tmp_path}/large").read(spark), lake.read(spark))
    partition_df = Lake(f"{tmp_path}/small/date=2025-06-02").read(spark)
    assert_results_equal(
        partition_df, large_files_df.filter("date = '2025-06-02'").drop("date")
    )


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, lake, tmp_path, monkeypatch
):
    original_read_tree = files.read_tree

    def read_tree_with_row_loss(session, schema, *paths):
        df = original_read_tree(session, schema, *paths)
        return df.limit(1) if "unverified" in paths[0] else df

    monkeypatch.setattr(files, "read_tree", read_tree_with_row_loss)
    with pytest.raises(RuntimeError, match="holds 1 rows"):
        lake_upkeep.compact(spark, lake, f"{tmp_path}/compacted")
    assert not (tmp_path / "compacted").exists()


def test_incremental_retention_matches_single_run(spark, odd_dir, lake, tmp_path):
    summaries_path = f"{tmp_path}/summaries"
    lake_upkeep.apply_retention(
        spark, lake, timestamp_at(minutes=630), summaries_path, f"{tmp_path}/abandoned"
    )
    lake_upkeep.apply_retention(
        spark, lake, timestamp_at(minutes=630), summaries_path, f"{tmp_path}/first"
    )
    lake_upkeep.apply_retention(
        spark,
        Lake(f"{tmp_path}/first"),
        timestamp_at(days=1),
        summaries_path,
        f"{tmp_path}/kept",
    )
    summaries_df = lake_upkeep.read_hourly_summaries(spark, summaries_path)
    assert_results_equal(summaries_df, run_sql(odd_dir, lake_upkeep.LAKE_RETENTION_SQL))
    recent_df = lake.read(spark).filter(
        f"coalesce(timestamp, ingested_at) >= '{timestamp_at(days=1)}'"
    )
    assert_results_equal(Lake(f"{tmp_path}/kept").read(spark), recent_df)


def test_preview_returns_schema_row_count_and_untruncated_rows(spark, tmp_path):
    rows = [
        make_reading(city=f'"{n}"' * 100, humidity=n, pressure=None) for n in range(8)
    ]
    actual = previews.job_input_preview(
        spark, write_tables(tmp_path, lake_readings=rows)
    ).collect()
    batch_preview = {row.column_name: row for row in actual if row.job == "batch"}
    assert batch_preview["humidity"][1:5] == (6, "humidity", "int", 8)
    samples = (
        json.loads(batch_preview[column].preview_values)
        for column in ("humidity", "city", "pressure")
    )
    samples = set(zip(*samples, strict=True))
    assert len(samples) == 5 and samples < {
        (str(n), f'"{n}"' * 100, None) for n in range(8)
    }
    serving_preview = [row[2:] for row in actual if row.job == "serving"]
    assert serving_preview == [
        (field.name, field.dataType.simpleString(), 0, "[]") for field in DAILY_SCHEMA
    ]


def test_deduplication_is_idempotent(spark, lake, tmp_path):
    lake_upkeep.deduplicate(spark, lake, f"{tmp_path}/once")
    deduplicated_df = spark.read.parquet(f"{tmp_path}/once")
    assert deduplicated_df.schema == READING_SCHEMA
    assert (
        deduplicated_df.count()
        == lake.read(spark).dropDuplicates(OBSERVATION_SCHEMA.names).count()
    )
    rerun_df = lake_upkeep.deduplicate(
        spark, Lake(f"{tmp_path}/once"), f"{tmp_path}/twice"
    )
    assert_results_equal(rerun_df, deduplicated_df.selectExpr("*", "1L AS copies"))


def test_validation_splits_all_rows_into_valid_and_quarantined(spark, lake, tmp_path):
    violation_counts = lake_upkeep.validate(
        spark, lake, f"{tmp_path}/clean", f"{tmp_path}/bad"
    )
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "bad")
    )
    assert_results_equal(
        valid_df.unionByName(quarantined_df.drop("broken_rules")), lake.read(spark)
    )
    assert violation_counts == Counter(
        rule for row in quarantined_df.collect() for rule in row.broken_rules.split(",")
    )
