"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from meteolake.cli.reports import REPORTS
from meteolake.plans import (
    climate,
    ingest_health,
    lake_imports,
    messages,
    series,
)
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


def parse_scanned_columns(plan):
    return re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, sample_dir, name
):
    plan = get_physical_plan(REPORTS[name](spark, sample_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not ("Window" in plan and "SinglePartition" in plan)


def test_offset_gaps_prunes_payload_column(spark, sample_dir):
    assert "value" not in parse_scanned_columns(
        get_physical_plan(ingest_health.offset_gaps(spark, sample_dir))
    )


def test_decoding_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        messages.decode_measurements(spark, sample_dir)
    )


def test_small_bounding_box_table_is_broadcast(spark, sample_dir):
    plan = get_physical_plan(lake_imports.label_by_boxes(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(climate.hottest_cities(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_rolling_hour_uses_one_shuffle_and_two_sorts(spark, sample_dir):
    plan = get_physical_plan(series.rolling_hour_temperature(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert plan.count("Sort [") == 2
