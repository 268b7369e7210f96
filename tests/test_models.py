"""Test fitted models against reference solutions and trained models on held-out data."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, nvl, unix_seconds, when, xxhash64

from meteolake import session
from meteolake.models import (
    calibration,
    change_points,
    climate_types,
    clipping,
    daily_cycle,
    faults,
    feels_like,
    forecast,
    stand_ins,
)
from meteolake.schemas import DAILY_SCHEMA, READING_SCHEMA, SITE_KEY
from meteolake.sources import tables
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    timestamp_at,
    make_df,
    is_finite,
    make_reading,
    to_records,
    settings,
    read_table_rows,
)

MODELS = [
    calibration.sensor_bias_calibration,
    change_points.sensor_change_points,
    climate_types.city_climate_clusters,
    clipping.clipped_daily_means,
    daily_cycle.daily_cycle_fit,
    faults.sensor_fault_classifier,
    feels_like.feels_like_model,
    forecast.next_day_forecast,
    stand_ins.silent_site_estimates,
]


def is_in_range(value, low, high):
    return value is not None and low <= value <= high


def load_valid_readings(data_dir):
    rows = read_table_rows(data_dir, "lake_readings")
    return [
        row
        for row in rows
        if row["timestamp"] and is_in_range(row["temperature"], -60, 60)
    ]


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_empty_result_with_same_schema(
    spark, empty_dir, odd_dir, model
):
    empty_df = model(spark, empty_dir)
    populated_df = model(spark, odd_dir)
    assert_results_equal(empty_df, populated_df.toArrow().slice(0, 0))


@pytest.mark.parametrize("rows_per_task", [100_000, 20])
def test_sigma_clipping_iterates_until_convergence(spark, odd_dir, rows_per_task):
    rows = read_table_rows(odd_dir, "lake_readings")
    rows += [
        make_reading(city="Onion", temperature=20 + 10.0**power) for power in range(8)
    ]
    rows += [
        make_reading(city=city, temperature=20.1) for city in ("Onion", "Equal")
    ] * 30
    rows += [
        make_reading(city="Huge", temperature=value) for value in (1e200, *range(30))
    ]
    groups = defaultdict(list)
    for row in rows:
        if row["timestamp"] and is_finite(row["temperature"]):
            groups[row["timestamp"].date(), row["city"]].append(row["temperature"])

    def sigma_clip(values):
        mean = statistics.mean(values)
        stddev = statistics.stdev(values) if values[1:] else 0
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev]
        return values if inliers == values else sigma_clip(inliers)

    with settings(spark, {session.ROWS_PER_TASK_CONF: rows_per_task}):
        result_df = clipping.clipped_means(make_df(spark, rows, READING_SCHEMA))
    expected = []
    for key, values in groups.items():
        inliers = sigma_clip(values)
        row = (
            *key,
            len(inliers),
            len(values) - len(inliers),
            np.mean(inliers),
            min(inliers),
            max(inliers),
        )
        expected.append(dict(zip(result_df.columns, row, strict=True)))
    assert_results_equal(result_df, make_arrow_table(expected, result_df.schema))


@pytest.mark.parametrize("rows_per_task", [100_000, 20])
def test_biases_match_penalised_least_squares_solution(spark, odd_dir, rows_per_task):
    observations_by_city = defaultdict(lambda: defaultdict(list))
    for row in load_valid_readings(odd_dir):
        site = row["longitude"], row["latitude"]
        if all(map(is_finite, site)) and row["city"] != "Unknown":
            hour = row["timestamp"].timestamp() // 3600
            observations_by_city[row["city"]][hour, site].append(row["temperature"])
    expected = {}
    for city, observations in observations_by_city.items():
        sites_per_hour = Counter(hour for hour, _ in observations)
        comparable_keys = [key for key in observations if sites_per_hour[key[0]] > 1]
        hours_per_site = Counter(site for _, site in comparable_keys)
        unknowns = [*hours_per_site, *sites_per_hour]
        design_matrix = [
            [unknown in key for unknown in unknowns] for key in comparable_keys
        ]
        design_matrix += [
            [unknown == site for unknown in unknowns] for site in hours_per_site
        ]
        targets = [np.mean(observations[key]) for key in comparable_keys] + [0] * len(
            hours_per_site
        )
        solution = np.linalg.lstsq(design_matrix, targets)[0] if comparable_keys else []
        for site, bias in zip(hours_per_site, solution, strict=False):
            expected[city, *site] = (
                hours_per_site[site],
                pytest.approx(bias, abs=0.005),
            )

    with settings(spark, {session.ROWS_PER_TASK_CONF: rows_per_task}):
        actual = calibration.sensor_bias_calibration(spark, odd_dir).collect()
    assert len(actual) == len(expected) > 0
    assert {row[:3]: row[3:] for row in actual} == expected


def test_daily_cycle_matches_least_squares_sinusoid(spark, odd_dir):
    points_by_city = defaultdict(list)
    for row in load_valid_readings(odd_dir):
        points_by_city[row["city"]].append(
            (row["timestamp"].timestamp() / 3600 % 24, row["temperature"])
        )
    actual = daily_cycle.daily_cycle_fit(spark, odd_dir).collect()
    eligible_cities = {
        city
        for city, points in points_by_city.items()
        if len({h // 1 for h, _ in points}) >= 6
    }
    assert {row.city for row in actual} == eligible_cities
    for row in actual:
        hours, temperatures = np.array(points_by_city[row.city]).T
        angle = hours * math.tau / 24
        design_matrix = np.column_stack(
            [np.ones_like(angle), np.cos(angle), np.sin(angle)]
        )
        expected = design_matrix @ np.linalg.lstsq(design_matrix, temperatures)[0]
        fitted = row.level + row.amplitude * np.cos(
            angle - row.peak_hour * math.tau / 24
        )
        assert fitted == pytest.approx(expected)
        assert row.rmse == pytest.approx(np.std(temperatures - expected))
        assert (
            row.reading_count == len(hours)
            and row.amplitude > 0
            and 0 <= row.peak_hour < 24
        )


def test_daily_cycle_has_null_peak_for_constant_series_and_skips_sparse_cities(spark):
    rows = [make_reading(timestamp=timestamp_at(hours=hour)) for hour in range(6)]
    rows += [
        make_reading(city="Sparse", timestamp=timestamp_at(hours=hour))
        for hour in range(5)
    ]
    (fit,) = daily_cycle.fit_cycles(make_df(spark, rows, READING_SCHEMA)).collect()
    assert fit == ("Hanoi", 6, 25.0, 0.0, None, 0.0)


def test_feels_like_model_beats_temperature_baseline_on_holdout(spark, larger_dir):
    rows = to_records(feels_like.feels_like_model(spark, larger_dir))
    assert all(is_finite(row["predicted_feels_like"]) for row in rows)
    holdout = [
        r
        for r in rows
        if r["ingested_at"] >= timestamp_at(days=1)
        and is_in_range(r["feels_like"], -80, 80)
    ]
    model_mae, baseline_mae = (
        np.mean([abs(row[column] - row["feels_like"]) for row in holdout])
        for column in ("predicted_feels_like", "temperature")
    )
    assert model_mae <= baseline_mae / 2


def test_feels_like_model_trains_only_on_rows_before_cutoff(spark, odd_dir):
    valid_rows = [
        row
        for row in read_table_rows(odd_dir, "lake_readings")
        if is_in_range(row["temperature"], -60, 60)
        and is_in_range(row["humidity"], 0, 100)
    ]
    trained = to_records(feels_like.feels_like_model(spark, odd_dir))
    untrained = to_records(
        feels_like.feels_like_model(spark, odd_dir, learn_before=timestamp_at(days=-99))
    )
    assert [is_finite(row["predicted_feels_like"]) for row in trained] == [True] * len(
        valid_rows
    )
    assert [row["predicted_feels_like"] for row in untrained] == [None] * len(
        valid_rows
    )


def test_forecast_beats_persistence_baseline_with_calibrated_intervals(
    spark, larger_dir
):
    rows = forecast.next_day_forecast(spark, larger_dir).collect()
    assert all(row.low <= row.predicted <= row.high for row in rows)
    labelled_rows = [row for row in rows if row.actual is not None]
    assert len(labelled_rows) >= 500
    assert (
        sum(
            abs(r.actual - r.predicted) - abs(r.actual - r.previous)
            for r in labelled_rows
        )
        < 0
    )
    assert (
        0.7
        <= np.mean([row.low <= row.actual <= row.high for row in labelled_rows])
        <= 0.9
    )


def test_forecast_does_not_leak_future_data(spark, odd_dir):
    daily_df = tables.read(spark, odd_dir, "daily_view")
    start_date = date(2025, 5, 1)
    full_history_df = forecast.forecast(daily_df, start_date).filter(
        "forecast_date <= '2025-05-10'"
    )
    point_in_time_df = forecast.forecast(
        daily_df.filter("date < '2025-05-10'"), start_date
    )
    assert_results_equal(
        full_history_df.drop("actual"), point_in_time_df.drop("actual")
    )
    assert all(
        is_finite(row.low) and is_finite(row.high) for row in point_in_time_df.collect()
    )


def test_forecasts_are_paired_with_next_day_actuals(spark, odd_dir):
    daily_means = {
        (row["city"], row["date"]): row["avg_temperature"]
        for row in read_table_rows(odd_dir, "daily_view")
        if row["date"] and is_in_range(row["avg_temperature"], -60, 60)
    }
    expected = {
        (city, day + timedelta(1), mean, daily_means.get((city, day + timedelta(1))))
        for (city, day), mean in daily_means.items()
        if day >= date(2025, 4, 30)
    }
    assert {
        row[:4] for row in forecast.next_day_forecast(spark, odd_dir).collect()
    } == expected


def test_climate_clusters_are_compact_and_ordered_by_temperature(spark, larger_dir):
    rows = climate_types.city_climate_clusters(spark, larger_dir).collect()
    features, labels = np.array([row[1:4] for row in rows]), np.array(
        [r.cluster for r in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize(
    "warmths", [[20.0], [20.0, 20.0, 5.0], [9.0, 1.0, 9.1, 9.2, 9.2]]
)
def test_small_input_gets_one_cluster_per_distinct_climate(spark, warmths):
    base_row = {"min_temperature": 0.0, "max_temperature": 30.1, "avg_humidity": 70.1}
    rows = [
        {
            **base_row,
            "date": date(2025, 1, day),
            "city": f"city {n}",
            "avg_temperature": temperature,
        }
        for n, temperature in enumerate(warmths)
        for day in range(1, 11)
    ]
    excluded_rows = [{**row, "city": "Unknown"} for row in rows[:10]]
    excluded_rows += [{**row, "city": "Young"} for row in rows[:9]]
    result_df = climate_types.cluster_cities(
        make_df(spark, rows + excluded_rows, DAILY_SCHEMA)
    ).orderBy("city")
    expected = [sorted(set(warmths)).index(temperature) for temperature in warmths]
    assert [row.cluster for row in result_df.collect()] == expected


def test_fault_classifier_meets_minimum_auc(spark, larger_dir):
    rows = faults.sensor_fault_classifier(spark, larger_dir).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    faulty_scores, healthy_scores = (
        [row.score for row in rows if row.faulty is label] for label in (True, False)
    )
    assert min(len(faulty_scores), len(healthy_scores)) >= 20
    assert (
        np.mean(np.sign(np.subtract.outer(faulty_scores, healthy_scores)) + 1) / 2
        >= 0.75
    )


def test_fault_scores_ignore_labels_after_training_cutoff(spark, odd_dir):
    readings_df, sites_df, inspections_df = (
        tables.read(spark, odd_dir, name)
        for name in ("lake_readings", "sensor_sites", "site_inspections")
    )
    cutoff_date = date(2025, 6, 2)
    train_inspections_df = inspections_df.filter(col("inspected_on") < cutoff_date)
    assert_results_equal(
        faults.score_site_days(readings_df, sites_df, inspections_df, cutoff_date).drop(
            "faulty"
        ),
        faults.score_site_days(
            readings_df, sites_df, train_inspections_df, cutoff_date
        ).drop("faulty"),
    )


def test_every_holdout_site_day_is_scored_and_labelled(spark, odd_dir):
    counts = Counter(
        (site["site_id"], row["timestamp"].date())
        for site in read_table_rows(odd_dir, "sensor_sites")
        for row in read_table_rows(odd_dir, "lake_readings")
        if row["longitude"] == site["lon"] and row["latitude"] == site["lat"]
        if is_finite(site["lat"])
        and row["timestamp"]
        and row["timestamp"] >= timestamp_at(days=1)
    )
    labels = defaultdict(list)
    for inspection in read_table_rows(odd_dir, "site_inspections"):
        if inspection["faulty"] is not None:
            labels[inspection["site_id"], inspection["inspected_on"]].append(
                inspection["faulty"]
            )
    expected = {
        (*key, count, max(labels[key], default=None)) for key, count in counts.items()
    }
    assert {
        row[:4] for row in faults.sensor_fault_classifier(spark, odd_dir).collect()
    } == expected


def test_detects_injected_change_points_and_ignores_weather(spark):
    error_fns = [
        lambda day: 3.0 * (day >= 12),
        lambda day: -0.2 * max(day - 19, 0),
        lambda day: -2.0 * (day >= 10) - 3.0 * (day >= 28),
        lambda day: 8.0 * (day in (0, 17, 39)),
        lambda day: 4.0 * (15 <= day < 22),
        lambda day: -3.0,
        *[lambda day: 0.0] * 4,
    ]
    rng = random.Random(1)
    rows = []
    for day in range(40):
        true_temperature = 25 - 10 * (day >= 20) + day / 5 + rng.gauss(0, 2)
        rows += [
            make_reading(
                longitude=float(sensor),
                timestamp=timestamp_at(days=day, hours=hour),
                temperature=true_temperature + error_fn(day) + rng.gauss(0, 0.3),
            )
            for sensor, error_fn in enumerate(error_fns)
            for hour in range(0, 24, 3)
        ]
    rows += [
        {**row, "temperature": invalid}
        for row in rows[::50]
        for invalid in (None, math.nan, 298.0)
    ]
    result_df = change_points.detect_change_points(make_df(spark, rows, READING_SCHEMA))
    shift, drift, *repeated_shifts = result_df.orderBy(
        "longitude", "changed_on"
    ).collect()
    assert [
        (row.longitude, row.kind, row.changed_on) for row in (shift, *repeated_shifts)
    ] == [
        (0, "shift", timestamp_at(days=12).date()),
        (2, "shift", timestamp_at(days=10).date()),
        (2, "shift", timestamp_at(days=28).date()),
    ]
    assert [row.degrees for row in (shift, *repeated_shifts)] == pytest.approx(
        [3, -2, -3], abs=0.3
    )
    assert (drift.longitude, drift.kind) == (1, "drift")
    assert abs((drift.changed_on - timestamp_at(days=20).date()).days) <= 2
    assert drift.degrees_per_day == pytest.approx(-0.2, abs=0.03)


def test_detects_injected_change_points_inside_and_outside_large_cities(
    spark, largest_dir
):
    readings_df = tables.read(spark, largest_dir, "lake_readings")
    site_hash = xxhash64(*SITE_KEY)
    elapsed_seconds = unix_seconds("timestamp") - timestamp_at(days=-2).timestamp()
    error = when(site_hash % 20 == 0, 5.0).when(
        site_hash % 20 == 1, elapsed_seconds / 86_400 * 0.7
    )
    injected_df = readings_df.withColumn(
        "temperature",
        nvl(when(elapsed_seconds >= 0, error), lit(0)) + readings_df.temperature,
    )
    active_sites_df = (
        readings_df.groupBy(*SITE_KEY)
        .count()
        .filter("count >= 100")
        .dropna()
        .select(site_hash % 20, site_hash)
    )
    actual = (
        change_points.detect_change_points(injected_df)
        .select(site_hash.alias("site"), "*")
        .collect()
    )
    unflagged_sites = {key for _, key in active_sites_df.collect()} - {
        row.site for row in actual
    }
    detected_sites = {
        row.site
        for row in actual
        if row.changed_on
        and abs((row.changed_on - timestamp_at(days=-2).date()).days) <= 3
    }
    for injected_bucket, min_recall in ((0, 0.9), (1, 0.6)):
        sites = [
            key
            for bucket, key in active_sites_df.collect()
            if bucket == injected_bucket
        ]
        assert len(detected_sites.intersection(sites)) >= min_recall * len(sites) > 10
    assert len(unflagged_sites) >= 0.75 * active_sites_df.count()
    assert {"city", "region"} <= {
        row.compared_with for row in actual if row.site in detected_sites
    }
    assert "Unknown" in {row.city for row in actual if row.site in detected_sites}


def test_isolated_sensors_fall_back_to_region_or_are_marked_not_judged(spark):
    city_coordinates = {
        "Hanoi": (106, 21),
        "HCM": (107, 11),
        "DaNang": (108, 16),
        "Far": (-70, -50),
    }
    rows = [
        make_reading(
            city=city,
            longitude=longitude,
            latitude=latitude,
            timestamp=timestamp_at(days=day, hours=hour),
            temperature=latitude / 2
            - 8 * (day >= 6)
            + 5 * (city == "HCM" and day >= 12),
        )
        for city, (longitude, latitude) in city_coordinates.items()
        for day in range(20)
        for hour in (0, 12)
    ]
    result_df = change_points.detect_change_points(make_df(spark, rows, READING_SCHEMA))
    assert sorted(
        result_df.select("city", "kind", "changed_on", "compared_with").collect()
    ) == [
        ("Far", "not judged", None, None),
        ("HCM", "shift", timestamp_at(days=12).date(), "region"),
    ]


def test_site_estimates_beat_historical_mean_without_target_leakage(spark, larger_dir):
    readings_df = tables.read(spark, larger_dir, "lake_readings")
    cutoff = timestamp_at(days=1)
    actual = to_records(stand_ins.silent_site_estimates(spark, larger_dir))
    assert set(
        Counter((row["longitude"], row["latitude"]) for row in actual).values()
    ) == {7 * 24}
    assert all(is_finite(row["estimated"]) for row in actual)
    observed_rows = [row for row in actual if row["observed"] is not None]
    baseline_mae, model_mae = (
        np.mean([abs(row[column] - row["observed"]) for row in observed_rows])
        for column in ("usual", "estimated")
    )
    assert model_mae <= 0.8 * baseline_mae

    example = observed_rows[0]
    temps_by_hour = defaultdict(list)
    for row in load_valid_readings(larger_dir):
        if all(row[column] == example[column] for column in SITE_KEY):
            temps_by_hour[row["timestamp"].replace(minute=0, second=0)].append(
                row["temperature"]
            )
    hour = example["hour_start"].hour
    historical_means = [
        np.mean(temps_by_hour[start])
        for start in temps_by_hour
        if start < cutoff and start.hour == hour
    ]
    assert example["usual"] == pytest.approx(np.mean(historical_means))
    assert example["observed"] == pytest.approx(
        np.mean(temps_by_hour[example["hour_start"]])
    )

    is_target_site = array(*SITE_KEY) == lit([example[column] for column in SITE_KEY])
    outage_df = readings_df.filter(~(is_target_site & (col("timestamp") >= cutoff)))
    rerun_df = stand_ins.estimate_site_temperatures(
        outage_df, cutoff.date(), timestamp_at(days=7).date()
    ).filter(is_target_site)
    site_rows = [
        row
        for row in actual
        if all(row[column] == example[column] for column in SITE_KEY)
    ]
    assert_results_equal(
        rerun_df,
        make_arrow_table(
            [{**row, "observed": None} for row in site_rows], rerun_df.schema
        ),
    )
