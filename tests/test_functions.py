"""Boundary-value tests for row-level column expressions."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest

from meteolake.functions import clock
from meteolake.functions.cities import built_in_city_label
from meteolake.functions.geo import great_circle_m
from meteolake.functions.measures import display_round
from meteolake.schemas import DOUBLE, LONG, TIMESTAMP, make_schema
from tests.support import INF, NAN, make_df, to_records


def evaluate_expression(spark, expression, data_type, **columns):
    rows = [
        dict(zip(columns, row, strict=True))
        for row in zip(*columns.values(), strict=True)
    ]
    input_df = make_df(spark, rows, make_schema(**dict.fromkeys(columns, data_type)))
    return [
        row["result"] for row in to_records(input_df.select(expression.alias("result")))
    ]


def test_built_in_bounding_boxes_are_inclusive(spark):
    cases = {
        (20.9, 105.7): "Hanoi",
        (21.2, 106.1): "Hanoi",
        (21.21, 106.0): "Unknown",
        (10.7, 106.4): "HCM",
        (11.0, 106.8): "HCM",
        (16.2, 108.4): "DaNang",
        (15.9, 107.99): "Unknown",
        (None, 105.8): "Unknown",
        (NAN, 106.0): "Unknown",
    }
    latitudes, longitudes = zip(*cases, strict=True)
    labels = evaluate_expression(
        spark, built_in_city_label(), DOUBLE, latitude=latitudes, longitude=longitudes
    )
    assert labels == list(cases.values())


def test_event_time_is_null_outside_supported_range(spark):
    cases = {
        -5: datetime(1969, 12, 31, 23, 59, 55, tzinfo=UTC),
        clock.FIRST_EPOCH_SECOND: datetime(1, 1, 1, tzinfo=UTC),
        clock.LAST_EPOCH_SECOND: datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
        clock.FIRST_EPOCH_SECOND - 1: None,
        1_749_427_231_000: None,
        2**63 - 1: None,
        None: None,
    }
    assert evaluate_expression(spark, clock.event_time("dt"), LONG, dt=cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "zone", ["UTC", "Asia/Ho_Chi_Minh", "America/New_York", "Asia/Kathmandu"]
)
def test_local_date_uses_utc_offset_at_timestamp(spark, zone):
    dst_end_epoch = 1_730_613_600
    epoch_seconds = [*range(dst_end_epoch - 10**5, dst_end_epoch + 10**5, 900), -1, 0]
    timestamps = [datetime.fromtimestamp(second, UTC) for second in epoch_seconds]
    dates = evaluate_expression(
        spark, clock.local_date("t", zone), TIMESTAMP, t=timestamps
    )
    assert dates == [
        timestamp.astimezone(ZoneInfo(zone)).date() for timestamp in timestamps
    ]


def test_periods_round_down_before_the_epoch(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)]
    assert evaluate_expression(spark, clock.utc_date("t"), TIMESTAMP, t=timestamps) == [
        date(1969, 12, 31)
    ]
    assert evaluate_expression(spark, clock.utc_hour("t"), TIMESTAMP, t=timestamps) == [
        23
    ]
    assert evaluate_expression(
        spark, clock.period_index("t", clock.HOUR), TIMESTAMP, t=timestamps
    ) == [-1]


def test_display_round_uses_fifteen_significant_digits(spark):
    rng = random.Random(1)
    values = [
        2.675,
        -0.125,
        1.005,
        0.0049999999999999,
        1e-300,
        123456789.125,
        1.23456789e17,
    ]
    values += [thousandths / 1000 for thousandths in range(-40_005, 40_005, 70)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 9) for _ in range(1000)]
    two_places = Decimal("0.01")
    expected = [
        float(Decimal(f"{x:.15g}").quantize(two_places, ROUND_HALF_UP)) for x in values
    ]
    assert expected[:2] == [2.68, -0.13]
    assert evaluate_expression(spark, display_round("x"), DOUBLE, x=values) == expected
    assert (
        evaluate_expression(spark, display_round("x"), DOUBLE, x=[None, NAN, INF, -INF])
        == [None] * 4
    )


def test_great_circle_distance_handles_antimeridian_and_antipode(spark):
    distance = great_circle_m("a", "0", "b", "0")
    metres = evaluate_expression(
        spark, distance, DOUBLE, a=[179.5, 0.0], b=[-179.5, 180.0]
    )
    assert metres == pytest.approx([111_194.9, 20_015_086.8], abs=0.1)
