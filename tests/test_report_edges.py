"""Test report thresholds and edge cases against hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from meteolake import session
from meteolake.plans import climate, heat_maps, ingest_health, sensor_health, series
from meteolake.schemas import (
    CITY_BOX_SCHEMA,
    DAILY_SCHEMA,
    LISTED_SITE_SCHEMA,
    READING_SCHEMA,
)
from tests.support import (
    INF,
    NAN,
    assert_results_equal,
    timestamp_at,
    make_df,
    make_reading,
    to_records,
    count_shuffled_rows,
    run_sql,
    settings,
    write_tables,
)


@pytest.fixture
def lake(spark):
    return lambda rows: make_df(spark, rows, READING_SCHEMA)


def values(df, *columns):
    return sorted(tuple(row.values()) for row in to_records(df.select(*columns)))


def make_hourly_readings(measure, points, **fields):
    return [
        make_reading(timestamp=timestamp_at(hours=h), **{measure: value}, **fields)
        for h, value in points
    ]


def test_ingest_stall_requires_gap_over_fifteen_minutes(lake):
    timestamps = [
        timestamp_at(minutes=-20),
        timestamp_at(minutes=-5),
        *[timestamp_at(minutes=10, milliseconds=500)] * 2,
    ]
    result_df = ingest_health.find_ingest_stalls(
        lake([make_reading(ingested_at=ts) for ts in timestamps])
    )
    assert values(result_df, "stalled_at", "stall_seconds", "backlog_rows") == [
        (timestamps[1], 900.5, 2)
    ]


def test_outage_requires_gap_over_four_hours_and_can_be_ongoing(lake):
    rows = make_hourly_readings(
        "temperature", [(0, 20.0), (4, None), (8.5, 20.0), (30, 20.0)]
    )
    result_df = sensor_health.find_outages(lake(rows), now=timestamp_at(hours=13))
    assert values(result_df, "last_seen_at", "back_at", "silent_seconds") == [
        (timestamp_at(hours=4), timestamp_at(hours=8.5), 16_200),
        (timestamp_at(hours=8.5), None, 16_200),
    ]


def test_spike_requires_jump_over_six_degrees_within_max_time_gap(lake):
    at_threshold = [(0, 20.1), (1, 26.1), (2, 20.1)]
    across_midnight = [(20, 20.0), (24, 13.9), (28, 20.0)]
    exceeds_max_gap = [(32.5, 30.0), (33, 20.0)]
    result_df = sensor_health.spikes(
        lake(
            make_hourly_readings(
                "temperature", at_threshold + across_midnight + exceeds_max_gap
            )
        )
    )
    assert values(result_df, "timestamp", "temperature") == [
        (timestamp_at(hours=24), 13.9)
    ]


def test_stuck_run_requires_four_points_and_three_hours(lake):
    too_few_points = [(hour, 1.0) for hour in (0, 5, 5, 9)]
    too_short = [(hour, 2.0) for hour in (10, 11, 12, 12.5)]
    at_threshold = [(hour, 3.0) for hour in (22, 23, 24, 25)]
    rows = make_hourly_readings(
        "temperature", too_few_points + too_short + at_threshold
    )
    result_df = sensor_health.find_stuck_runs(lake(rows))
    assert values(result_df, "started_at", "temperature", "point_count") == [
        (timestamp_at(hours=22), 3.0, 4)
    ]


def test_hourly_series_interpolates_at_most_six_missing_hours(lake):
    result_df = series.build_hourly_series(
        lake(make_hourly_readings("temperature", [(0, 0.0), (7, 7.0), (15, 15.0)]))
    )
    assert values(result_df, "hour_start", "temperature", "filled") == [
        (timestamp_at(hours=hour), hour, 0 < hour < 7) for hour in [*range(8), 15]
    ]


@pytest.mark.parametrize("tasks", [1, 8])
@pytest.mark.parametrize("stuck", [0, 2000])
def test_rolling_hour_handles_chunk_boundaries_nulls_and_duplicates(
    spark, lake, stuck, tasks
):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    hour = timedelta(hours=1)
    valid_rows = [
        make_reading(
            city=city,
            timestamp=epoch + step * hour / 3,
            temperature=float(step * 7 % 11),
        )
        for city in ("Hanoi", "", None)
        for step in range(-40, 40)
    ]
    valid_rows += valid_rows[::5] + [
        make_reading(timestamp=epoch - timedelta.resolution)
    ] * (1 + stuck)
    invalid_rows = [
        make_reading(timestamp=epoch, temperature=value) for value in (None, NAN, 60.5)
    ]
    expected = []
    for city, ts in {(row["city"], row["timestamp"]) for row in valid_rows}:
        city_rows = (row for row in valid_rows if row["city"] == city)
        window = [
            row["temperature"]
            for row in city_rows
            if ts - hour < row["timestamp"] <= ts
        ]
        expected.append(
            (city, ts, len(window), sum(window) / len(window), min(window), max(window))
        )
    with settings(spark, {"spark.sql.shuffle.partitions": tasks}):
        actual = to_records(
            series.rolling_hour(
                lake([*valid_rows, *invalid_rows, make_reading(timestamp=None)])
            )
        )
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


def test_pressure_tendency_uses_three_to_four_hour_lookback(lake):
    rows = make_hourly_readings(
        "pressure", [(21, 1010), (23.5, 1008), (24, 1005), (25, 1004), (25.5, 1000)]
    )
    result_df = series.tendency(lake(rows)).filter("earlier_at IS NOT NULL")
    assert values(
        result_df, "timestamp", "earlier_at", "pressure_change", "falling_fast"
    ) == [
        (timestamp_at(hours=24), timestamp_at(hours=21), -5, False),
        (timestamp_at(hours=25), timestamp_at(hours=21), -6, True),
    ]


@pytest.mark.parametrize(("per_hour", "most"), [(1, 1.3), (30, 0.2)])
def test_neighbour_comparison_shuffles_once_or_preaggregates(
    spark, lake, per_hour, most
):
    points = [(step / per_hour, 20.0) for step in range(480)]
    rows = [
        row
        for x in range(8)
        for row in make_hourly_readings("temperature", points, longitude=float(x))
    ]
    shuffled_row_count = count_shuffled_rows(
        spark, lambda: sensor_health.compare_with_neighbours(lake(rows)).collect()
    )
    assert shuffled_row_count < most * len(rows)


@pytest.mark.parametrize(("stuck", "rows_per_task"), [(0, 100), (3000, 100), (0, 10)])
def test_neighbour_check_strategies_match_sql_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, stuck, rows_per_task
):
    # Force this small dataset to be partitioned across many tasks.
    monkeypatch.setattr(sensor_health, "_LEAST_TASK_ROWS", 1)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    rows = [
        make_reading(
            city=city,
            longitude=float(site),
            timestamp=epoch + timedelta(minutes=40 * step),
            temperature=float((site * 5 + step) % 13),
        )
        for city, site_count in {"A": 2, "B": 3, "C": 12, "Unknown": 3, None: 3}.items()
        for site in range(site_count)
        for step in range(-40, 40)
        if (site + step) % 7
    ]
    boundary_row = make_reading(
        city="B", longitude=-0.0, timestamp=epoch - timedelta.resolution
    )
    rows += rows[::9] + [boundary_row] * (1 + stuck)
    rows += [
        make_reading(city="B", timestamp=epoch, **{column: value})
        for column in ("temperature", "latitude")
        for value in (None, NAN, INF)
    ]
    data_dir = write_tables(
        tmp_path, lake_readings=[*rows, make_reading(city="B", timestamp=None)]
    )
    with settings(spark, {session.ROWS_PER_TASK_CONF: rows_per_task}):
        actual = sensor_health.neighbour_check(spark, data_dir).toArrow()
    assert set(actual["city"].to_pylist()) == {"B", "C"}
    assert_results_equal(actual, run_sql(data_dir, sensor_health.NEIGHBOUR_CHECK_SQL))


def test_heat_map_wraps_at_date_line_and_stops_at_pole(lake):
    result_df = heat_maps.build_heat_map(
        lake([make_reading(longitude=179.9, latitude=89.9)])
    )
    expected = [(row, column) for row in (358, 359) for column in (-720, 718, 719)]
    assert values(result_df, "cell_row", "cell_col") == expected


def test_heat_events_merge_adjacent_cells_and_days_but_not_diagonals(lake):
    cell_days = [(179.9, 0.1, 0), (-179.9, 0.1, 0), (-179.9, 0.1, 1), (-179.6, 0.4, 1)]
    rows = [
        make_reading(
            longitude=longitude,
            latitude=latitude,
            timestamp=timestamp_at(days=day),
            temperature=35.0,
        )
        for longitude, latitude, day in cell_days
    ]
    result_df = heat_maps.find_heat_events(lake(rows))
    assert values(result_df, "first_col", "cell_days", "cell_count") == [
        (-720, 3, 2),
        (-719, 1, 1),
    ]


def test_heat_spell_ends_on_missing_or_out_of_range_day(spark):
    daily_maxima = {1: 36.0, 2: 36.0, 4: 35.0, 5: 38.0, 6: 38.0, 7: 310.0, 8: 40.0}
    rows = [
        {"date": date(2025, 6, day), "max_temperature": max_temp}
        for day, max_temp in daily_maxima.items()
    ]
    result_df = climate.find_heat_spells(make_df(spark, rows, DAILY_SCHEMA))
    assert values(result_df, "day_count", "peak_date") == [(3, date(2025, 6, 5))]


@pytest.mark.parametrize(
    "report", [series.tendency, series.rolling_hour, sensor_health.spikes]
)
def test_high_volume_site_is_distributed_across_partitions(spark, lake, report):
    rows = make_hourly_readings(
        "temperature", [(hour, 20.0 + 10 * (hour % 2)) for hour in range(24 * 60)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = report(lake(rows)).withColumn("task", spark_partition_id()).toArrow()
    partition_counts = actual["task"].value_counts().field("counts").to_pylist()
    assert max(partition_counts) < actual.num_rows / 3
