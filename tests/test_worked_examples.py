"""Test full report outputs on small inputs against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from meteolake.plans import (
    climate,
    ingest_health,
    label_audits,
    repairs,
    rule_backtest,
    sensor_health,
    series,
    view_upkeep,
)
from meteolake.schemas import (
    ALERT_RULE_SCHEMA,
    CITY_BOX_SCHEMA,
    DAILY_SCHEMA,
    LISTED_SITE_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
)
from tests.support import (
    HANOI,
    NAN,
    timestamp_at,
    make_df,
    make_message,
    make_reading,
    to_records,
)

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


@pytest.fixture
def table(spark):
    """Return a factory that builds DataFrames from tuples. Omitted columns get valid defaults for readings, else null."""

    def build_df(schema, columns, *rows):
        partial_records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        records = (
            [make_reading(**row) for row in partial_records]
            if schema == READING_SCHEMA
            else partial_records
        )
        return make_df(spark, records, schema)

    return build_df


def to_row_set(df, columns=None):
    selected_df = df.select(*columns.split()) if columns else df
    rows = [tuple(row.values()) for row in to_records(selected_df)]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_monthly_rollup_weights_by_record_count_and_skips_non_finite_values(table):
    rows = (MAY, "A", 10.0, 1), (date(2025, 5, 31), "A", 20.0, 3), (JUNE, "A", NAN, 5)
    daily_df = table(
        DAILY_SCHEMA,
        "date city avg_temperature record_count",
        *rows,
        (MAY, "B", 30.0, 4),
    )
    result_df = climate.rollup_months(daily_df)
    assert to_row_set(result_df, "level city month record_count avg_temperature") == {
        ("city_month", "A", MAY, 4, 17.5),
        ("city_month", "A", JUNE, 5, None),
        ("city_month", "B", MAY, 4, 30.0),
        ("city", "A", None, 9, 17.5),
        ("city", "B", None, 4, 30.0),
        ("month", None, MAY, 8, 23.75),
        ("month", None, JUNE, 5, None),
        ("all", None, None, 13, 23.75),
    }


def test_day_is_anomalous_beyond_two_stddevs_from_rolling_baseline(table):
    last_temperature_by_city = {"warm": 24.1, "normal": 24.0, "cold": 15.9}
    rows = [
        (date(2025, 6, day), city, value)
        for city, last_temperature in last_temperature_by_city.items()
        for day, value in enumerate([50.0, 18.0, 20.0, 22.0, last_temperature], 1)
    ]
    result_df = climate.detect_daily_anomalies(
        table(DAILY_SCHEMA, "date city avg_temperature", *rows), days=3, min_days=3
    )
    last_day_rows = to_row_set(
        result_df.filter("day(date) = 5"), "city baseline_mean baseline_stddev verdict"
    )
    assert last_day_rows == {
        (city, 20.0, 2.0, city) for city in last_temperature_by_city
    }
    assert result_df.filter("verdict IS NULL").count() == 9


def test_hottest_cities_ranking_breaks_ties_by_name(table):
    max_temperature_by_city = {
        "b": 35.0,
        "B": 35.0,
        "C": 36.0,
        "Unknown": 40.0,
        "Kelvin": 300.0,
    }
    daily_df = table(
        DAILY_SCHEMA,
        "date city max_temperature",
        *((JUNE, *pair) for pair in max_temperature_by_city.items()),
    )
    assert to_row_set(
        climate.rank_hottest_cities(daily_df, places=2), "position city"
    ) == {(1, "C"), (2, "B")}


def test_daily_comfort_reports_distinct_stress_hours_and_earliest_peak(table):
    feels_like_points = [(0, 34.0), (1, 38.0), (1.5, 35.0), (3, 38.0), (4, -999.0)]
    readings_df = table(
        READING_SCHEMA,
        "timestamp feels_like",
        *((timestamp_at(hours=h), value) for h, value in feels_like_points),
    )
    columns = "reading_count avg_feels_like max_feels_like peak_at stress_hours"
    assert to_row_set(climate.compute_daily_comfort(readings_df), columns) == {
        (4, 36.25, 38.0, timestamp_at(hours=1), 2)
    }


def test_latest_conditions_use_last_ingested_finite_non_future_reading(table):
    versions = (1, 1, 30.0), (1, 2, 20.0), (2, 2, NAN), (4, 2, 40.0)
    rows = (
        (timestamp_at(hours=event_hour), timestamp_at(hours=ingest_hour), value)
        for event_hour, ingest_hour, value in versions
    )
    readings_df = table(READING_SCHEMA, "timestamp ingested_at temperature", *rows)
    result_df = series.get_latest_conditions(readings_df, timestamp_at(hours=3))
    assert to_row_set(result_df, "temperature age_seconds") == {(20.0, 7200)}


def test_downsample_keeps_endpoints_and_earliest_min_and_max(table):
    points = (
        (0, 20.0),
        (0, 21.0),
        (1, 30.0),
        (2, 10.0),
        (3, 30.0),
        (4, 10.0),
        (5, 22.0),
        (6, 99.0),
    )
    readings_df = table(
        READING_SCHEMA,
        "timestamp temperature",
        *((timestamp_at(hours=h), value) for h, value in points),
    )
    assert {row[2:] for row in to_row_set(series.downsample(readings_df))} == {
        (
            timestamp_at(),
            21.0,
            timestamp_at(hours=5),
            22.0,
            timestamp_at(hours=2),
            10.0,
            timestamp_at(hours=1),
            30.0,
        ),
        (timestamp_at(hours=6), 99.0) * 4,
    }


def test_lag_percentiles_exclude_future_readings(table):
    rows = (
        (timestamp_at(seconds=18), timestamp_at(seconds=18 - lag))
        for lag in (-5, *range(1, 21))
    )
    result_df = ingest_health.build_lag_report(
        table(READING_SCHEMA, "ingested_at timestamp", *rows)
    )
    columns = "future_count earlier_day_count p50_lag p95_lag max_lag"
    assert to_row_set(result_df, columns) == {(1, 2, 10, 19, 20)}


def test_batch_with_unduplicated_row_is_not_flagged_as_replayed(table):
    batches = {
        timestamp_at(): [1.0, 1.0, 2.0, 2.0, 2.0],
        timestamp_at(hours=1): [1.0, 1.0, 2.0],
    }
    rows = (
        (ingested_at, value)
        for ingested_at, values in batches.items()
        for value in values
    )
    result_df = ingest_health.find_replayed_batches(
        table(READING_SCHEMA, "ingested_at temperature", *rows)
    )
    assert to_row_set(result_df) == {(timestamp_at(), 5, 2, 2)}


def test_offset_gaps_are_detected_only_within_a_partition(spark):
    offsets = enumerate([3, 4, 2**33])
    rows = [
        make_message(offset, None, received_at=timestamp_at(hours=n))
        for n, offset in offsets
    ]
    messages_df = make_df(
        spark, [*rows, make_message(7, None, partition_id=1)], MESSAGE_SCHEMA
    )
    expected_gap = (
        0,
        5,
        2**33 - 1,
        2**33 - 5,
        timestamp_at(hours=1),
        timestamp_at(hours=2),
    )
    assert to_row_set(ingest_health.find_offset_gaps(messages_df)) == {expected_gap}


def test_completeness_counts_distinct_timestamps_and_includes_sites_without_readings(
    table,
):
    readings_df = table(
        READING_SCHEMA,
        "timestamp",
        *((timestamp_at(hours=hour),) for hour in (1, 1, 1.5, 9)),
    )
    site_rows = (1, *HANOI, 21_600), (2, *HANOI, 0), (3, 0.0, 0.0, 60)
    sites_df = table(LISTED_SITE_SCHEMA, "site_id lon lat interval_seconds", *site_rows)
    result_df = sensor_health.compute_completeness(readings_df, sites_df)
    assert to_row_set(result_df) == {
        (1, JUNE, 3, 2, 0.75),
        (2, JUNE, 3, 2, None),
        (3, JUNE, 0, 0, 0.0),
    }


def test_site_is_suspect_beyond_three_degrees_from_median(table):
    rows = (
        (1.0, timestamp_at(), 17.0),
        (2.0, timestamp_at(), 20.0),
        (3.0, timestamp_at(), 23.5),
        (1.0, timestamp_at(hours=1), 50.0),
    )
    readings_df = table(READING_SCHEMA, "longitude timestamp temperature", *rows)
    result_df = sensor_health.compare_with_neighbours(readings_df)
    expected = {(1.0, 1, 20.0, False), (2.0, 1, 20.0, False), (3.0, 1, 20.0, True)}
    assert (
        to_row_set(result_df, "longitude hour_count city_temperature suspect")
        == expected
    )


def test_reconciliation_classifies_each_mismatch_type(table):
    view_df = table(
        DAILY_SCHEMA,
        "date city record_count",
        (JUNE, "A", 2),
        (None, "B", 1),
        (JUNE, "C", 1),
    )
    readings_df = table(
        READING_SCHEMA,
        "timestamp city",
        (timestamp_at(), "A"),
        (None, "B"),
        (timestamp_at(), "D"),
    )
    assert to_row_set(
        view_upkeep.reconcile(view_df, readings_df), "city view_count lake_count status"
    ) == {
        ("A", 2, 1, "different_count"),
        ("B", 1, 1, "same_count"),
        ("C", 1, None, "view_only"),
        ("D", None, 1, "lake_only"),
    }


def test_speed_layer_overrides_last_batch_date_per_city(table):
    view_df = table(
        DAILY_SCHEMA, "date city record_count", (MAY, "A", 7), (JUNE, "A", 8)
    )
    readings_df = table(
        READING_SCHEMA,
        "timestamp city",
        (timestamp_at(days=-31), "A"),
        (timestamp_at(), "A"),
        (timestamp_at(days=-31), "B"),
    )
    actual = to_row_set(
        view_upkeep.merge_batch_and_speed_layers(view_df, readings_df),
        "date city record_count layer",
    )
    assert actual == {
        (MAY, "A", 7, "batch"),
        (JUNE, "A", 1, "speed"),
        (MAY, "B", 1, "speed"),
    }


def test_spelling_variants_differ_in_case_whitespace_or_unicode_form_but_not_accents(
    table,
):
    canonical_name = "Huế"
    variants = ["HUẾ", " Huế", "Huế"]
    readings_df = table(
        READING_SCHEMA,
        "city",
        *((city,) for city in (canonical_name, canonical_name, "Hue", *variants)),
    )
    result_df = label_audits.find_spelling_variants(readings_df)
    assert to_row_set(result_df) == {(city, 1, canonical_name, 2) for city in variants}


def test_audit_assigns_status_to_each_bounding_box(table):
    lat_ranges = (21.0, 22.0), (21.0, 22.0), (20.0, 23.0), (22.0, 21.0)
    rows = (
        (box_id, "A", *lat_range, 105.0, 106.0)
        for box_id, lat_range in enumerate(lat_ranges)
    )
    boxes_df = table(CITY_BOX_SCHEMA, " ".join(CITY_BOX_SCHEMA.names), *rows)
    result_df = label_audits.audit_boxes(
        boxes_df, table(READING_SCHEMA, "latitude", (21.0,), (21.0,), (22.0,))
    )
    expected = {
        (0, "in_use", 2, 3),
        (1, "copy", 0, 0),
        (2, "idle", 0, 0),
        (3, "invalid", 0, 0),
    }
    assert to_row_set(result_df, "box_id status site_count reading_count") == expected


def test_retries_do_not_create_or_revert_corrections(table):
    versions = (0, 1, 20.0), (0, 2, 25.0), (0, 3, 20.0), (1, 2, 30.0), (1, 3, 30.0)
    rows = (
        (timestamp_at(hours=event_hour), timestamp_at(hours=ingest_hour), value)
        for event_hour, ingest_hour, value in versions
    )
    result_df = repairs.find_corrections(
        table(READING_SCHEMA, "timestamp ingested_at temperature", *rows)
    )
    assert to_row_set(result_df) == {
        (
            *HANOI,
            timestamp_at(),
            timestamp_at(hours=1),
            20.0,
            timestamp_at(hours=2),
            25.0,
        )
    }


def test_backtest_counts_strict_threshold_breaches_and_reports_invalid_rules(table):
    rules_df = table(
        ALERT_RULE_SCHEMA,
        "rule_id city metric direction threshold",
        (1, None, "temperature", "below", 10.0),
        (2, "HCM", "temperature", "below", 10.0),
        (3, None, "wind", "above", 1.0),
    )
    rows = (21.0, 10.0), (21.0, 9.0), (21.0, 9.0), (0.0, 4.0)
    readings_df = table(READING_SCHEMA, "latitude temperature", *rows)
    expected = {
        (1, None, 3, 2, 4.0),
        (2, None, 0, 0, None),
        (3, "unknown metric", 0, 0, None),
    }
    assert to_row_set(rule_backtest.backtest(readings_df, rules_df)) == expected
