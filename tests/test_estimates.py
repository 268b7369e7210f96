"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

import bisect
import math
import random
from collections import Counter, defaultdict

import pytest

from meteolake.plans import estimates
from tests.support import INF, NAN, timestamp_at, is_finite, make_reading, write_tables


@pytest.fixture(scope="module")
def rows():
    """Generate readings with more distinct sites and values than any sketch can track exactly."""
    rng = random.Random(1)
    longitudes = [1.5, 2.5, 3.5, 0.0, -0.0, None, NAN, "any"]
    return [
        make_reading(
            longitude=rng.randrange(30_000) / 200 if longitude == "any" else longitude,
            temperature=rng.choice([None, INF, 20.0, *[rng.gauss(25, 5)] * 17]),
            city=rng.choices(["Hanoi", "hanoi", "Rare"], [9000, 1000, 1])[0],
            ingested_at=timestamp_at(days=day),
        )
        for day in (0, 1, 6, 7, 20)
        for longitude in rng.choices(
            longitudes, [33, 3.2, 2.2, 2, 2, 1, 1, 56], k=12_000
        )
    ]


@pytest.fixture(scope="module")
def data_dir(rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("many-sites"), lake_readings=rows)


@pytest.fixture(scope="module")
def sites_by_day(rows):
    counts = defaultdict(Counter)
    for row in rows:
        if is_finite(row["longitude"]):
            counts[row["ingested_at"].date()][row["longitude"], row["latitude"]] += 1
    return counts


def test_quantiles_are_observed_values_within_rank_error(spark, rows, data_dir):
    actual_rows = estimates.approx_temperature_quantiles(spark, data_dir).collect()
    assert len(actual_rows) == 3
    for city_row in actual_rows:
        temperatures = (
            row["temperature"] for row in rows if row["city"] == city_row.city
        )
        values = sorted(filter(is_finite, temperatures))
        assert city_row.value_count == len(values)
        for quantile, value in [
            (0.05, city_row.p05),
            (0.5, city_row.p50),
            (0.95, city_row.p95),
        ]:
            ranks = range(
                bisect.bisect_left(values, value) + 1, bisect.bisect(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= len(values) / 100 + 1
            )


def test_active_sites_per_day_and_trailing_week(spark, sites_by_day, data_dir):
    actual_rows = estimates.approx_active_sites(spark, data_dir).collect()
    assert sorted(row.ingest_date for row in actual_rows) == sorted(sites_by_day)
    for day, reading_count, daily_estimate, weekly_estimate in actual_rows:
        trailing_week = [
            sites
            for other_day, sites in sites_by_day.items()
            if 0 <= (day - other_day).days < 7
        ]
        assert reading_count == sites_by_day[day].total()
        assert math.isclose(daily_estimate, len(sites_by_day[day]), rel_tol=0.03)
        assert math.isclose(
            weekly_estimate, len(set().union(*trailing_week)), rel_tol=0.03
        )


def test_finds_all_heavy_hitters_and_excludes_infrequent_sites(
    spark, sites_by_day, data_dir
):
    actual_rows = estimates.approx_heavy_sites(spark, data_dir).collect()
    for day, longitude, latitude, estimate, total in actual_rows:
        true_count = sites_by_day[day][longitude, latitude]
        assert total == sites_by_day[day].total()
        assert true_count >= 0.025 * total
        assert abs(estimate - true_count) <= 0.005 * total
    for day, sites in sites_by_day.items():
        threshold = 0.03 * sites.total()
        heavy_hitters = {
            (day, *site) for site, count in sites.items() if count >= threshold
        }
        assert heavy_hitters and heavy_hitters <= {
            tuple(row[:3]) for row in actual_rows
        }


def test_empty_lake_returns_no_estimates(spark, empty_dir):
    assert estimates.approx_temperature_quantiles(spark, empty_dir).isEmpty()
    assert estimates.approx_active_sites(spark, empty_dir).isEmpty()
    assert estimates.approx_heavy_sites(spark, empty_dir).isEmpty()
