"""Small synthetic test tables covering edge cases, invalid values and malformed messages."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from typing import Any

from meteolake import schemas
from tests.support import (
    HANOI,
    INF,
    NAN,
    START,
    timestamp_at,
    make_message,
    make_reading,
)

Rows = list[dict[str, Any]]

SITES = [
    ("Hanoi", *HANOI),
    ("Hanoi", 105.8501, 21.0301),
    ("Hanoi", 106.1, 21.2),
    ("Hanoi", 105.7, 20.9),
    ("HCM", 106.63, 10.82),
    ("Hanoi ", 105.9, 21.1),
    ("hanoi", 105.91, 21.1),
    ("Huế", 107.58, 16.46),
    ("Huế", 107.59, 16.46),
    ('O\'Date, "Line"', 179.99995, -16.5),
    ('O\'Date, "Line"', -179.99995, -16.5),
    ('O\'Date, "Line"', 180.0, -16.5),
    ("\U0001f327" * 50, 10.0, 89.99995),
    ("￮" * 51, -170.0, 89.99995),
    ("", 0.0, -90.0),
    ("Unknown", 0.0, 0.0),
    ("Unknown", 21.03, 105.85),
]

INVALID_VALUES = {
    "longitude": [None, NAN, INF, 200.0],
    "latitude": [None, NAN, -INF, 90.0],
    "temperature": [None, NAN, INF, -INF, -999.0, 298.15, 60.0, -60.0, 35.0, 0.0, -0.0],
    "feels_like": [None, NAN, INF, 80.0, -80.0, 80.01, 35.0],
    "humidity": [None, 0, 100, 255, -1],
    "pressure": [None, 0, 850, 1100, 1101],
    "timestamp": [
        None,
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
        datetime(1500, 3, 1, 12, tzinfo=UTC),
        datetime(9999, 12, 30, tzinfo=UTC),
        timestamp_at(days=1),
        timestamp_at(days=8),
        timestamp_at(days=8, hours=-1),
    ],
}

_ITEM = '{"dt": 1749470400, "main": {"temp": 36.5, "feels_like": 41, "humidity": 75}}'
MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"\xff\xfe{}",
    b"null",
    b"17",
    b"{}",
    b'{"list": null}',
    b'{"list": []}',
    b'{"list": {}}',
    b'{"list": "[1]"}',
    b'{"list": [null, 7, "x", [], {}]}',
    b'{"status": {"code": 200, "tags": [[1, null], [{"a": true}]]}, "pm25": "1:2"}',
    b'{"timestamp": 1749470400, "temperature": NaN, "humidity": 75.0, "city": "Hanoi"}',
    b'{"timestamp": 1749470400000, "pressure": null, "longitude": "1", "city": 5}',
    b'{"temperature": 20, "list": null}',
    b'{"list": [{"dt": 1749470400000, "main": {"temp": "20", "pressure": 3000000000}}]}',
    b'{"list": [{"dt": -62135596800}, {"dt": 253402300799}, {"dt": 253402300800}, {"dt": 1.0}]}',
    *(
        text.encode()
        for text in (
            f'[{{"list": [{_ITEM}]}}]',
            f'{{"List": [{_ITEM}]}}',
            f'{{"list": [{_ITEM}]',
            f'{{"list": [{_ITEM}]}} trailing',
            f'{{"list": [{_ITEM}, {_ITEM}], "coord": [105.85]}}',
            f'{{"coord": {{"lon": 105.85, "lat": 21.03}}, "list": [{_ITEM}]}}',
            f'{{"coord": ["105.85", 21.03, 4], "list": [{_ITEM}]}}',
        )
    ),
]


def _random_weather(rng: random.Random, event_time: datetime) -> dict[str, Any]:
    temperature = round(31 + 6 * math.sin(event_time.hour / 3.8) + rng.gauss(0, 1), 1)
    return {
        "temperature": temperature,
        "feels_like": temperature + 2,
        "humidity": rng.randint(40, 99),
        "pressure": rng.randint(1000, 1010),
    }


def _inject_faults(rng: random.Random, row: dict[str, Any]) -> dict[str, Any]:
    faults = {
        name: rng.choice(values)
        for name, values in INVALID_VALUES.items()
        if rng.random() < 0.04
    }
    return {**row, **faults}


def _generate_readings(rng: random.Random, hours: list[float]) -> Rows:
    rows = []
    for hour in hours:
        for city, longitude, latitude in SITES:
            if rng.random() < 0.3:
                continue
            event_time = timestamp_at(
                hours=hour, seconds=rng.choice([0, 0, 0, 1, 1800, 3599.5])
            )
            row = make_reading(
                city=city, longitude=longitude, latitude=latitude, timestamp=event_time
            )
            row |= {
                **_random_weather(rng, event_time),
                "ingested_at": timestamp_at(hours=hour + 1),
            }
            rows.append(_inject_faults(rng, row))
    return rows


def _generate_lake_rows(rng: random.Random) -> Rows:
    rows = _generate_readings(rng, [*range(60), 64, 71, 79, *range(186, 193)])
    stuck_site = {"longitude": 108.2, "latitude": 16.05, "city": "DaNang"}
    rows += [
        make_reading(**stuck_site, timestamp=timestamp_at(hours=hour))
        for hour in (20, 23, 30, 50, 51)
    ]
    rows += [
        make_reading(**stuck_site, timestamp=timestamp_at(hours=52), temperature=26.0)
    ]
    rows += [
        make_reading(
            timestamp=timestamp_at(days=-day, hours=hour), temperature=15 + day / 100
        )
        for day in range(1, 50)
        for hour in range(4, 8)
    ]
    retries = [
        {**row, "ingested_at": timestamp_at(days=3), "city": "HCM"}
        for row in rng.sample(rows, 30)
    ]
    corrections = [
        {**row, "temperature": 20.5} for row in rng.sample(rows + retries, 40)
    ]
    rows += retries + corrections
    return rows + [
        row
        for row in rows
        if row["ingested_at"] in (timestamp_at(hours=5), timestamp_at(hours=24))
    ]


def _encode_payload(rows: Rows) -> bytes:
    elements = [
        {
            "dt": row["timestamp"] and math.floor(row["timestamp"].timestamp()),
            "main": {
                "temp": row["temperature"],
                **{m: row[m] for m in schemas.MEASURES[1:]},
            },
        }
        for row in rows
    ]
    coord = [rows[0]["longitude"], rows[0]["latitude"]]
    return json.dumps({"coord": coord, "list": elements}).encode()


def _generate_topic_rows(rng: random.Random, lake_rows: Rows) -> Rows:
    arrivals = [
        (
            row["ingested_at"] + timedelta(minutes=rng.choice([-65, 0, 0, 0, 60, 61])),
            [row],
        )
        for row in _generate_readings(rng, list(range(200, 240)))
    ]
    arrivals += [
        (timestamp_at(days=9, hours=rng.randrange(20)), [row])
        for row in lake_rows[::40]
    ]
    arrivals += [
        (received_at + timedelta(minutes=1), rows * 2)
        for received_at, rows in arrivals[::25]
    ]
    messages = [(received_at, _encode_payload(rows)) for received_at, rows in arrivals]
    messages += [
        (timestamp_at(days=8, hours=12 + n), value)
        for n, value in enumerate(MALFORMED_MESSAGES)
    ]
    offsets = [2**31 - 50, 2**14 - 20, 0]
    rows = []
    for received_at, value in sorted(messages, key=lambda pair: pair[0]):
        partition = rng.randrange(3 if received_at >= timestamp_at(days=9) else 2)
        offsets[partition] += rng.choice([1] * 30 + [2, 40_000])
        rows.append(
            make_message(
                offsets[partition],
                value,
                partition_id=partition,
                received_at=received_at,
            )
        )
    return rows


def _generate_archive_rows(rng: random.Random, lake_rows: Rows) -> Rows:
    rows = [
        {
            **row,
            "processed_time": row["ingested_at"],
            "timestamp_unix": row["timestamp"]
            and int(row["timestamp"].timestamp()) * rng.choice([1] * 20 + [1000]),
        }
        for row in _generate_readings(rng, [-3, -2, -1]) + lake_rows[::6]
    ]
    return rows + rows[:10]


def _generate_daily_view_rows(rng: random.Random) -> Rows:
    days = [START.date() - timedelta(days=days_ago) for days_ago in range(60)]
    rows = []
    for city_index, city in enumerate(dict.fromkeys(city for city, _, _ in SITES)):
        for day in [None, date(1970, 1, 1), *days[city_index:]]:
            mean = round(24 + city_index + rng.gauss(0, 2), 3)
            values = [mean, mean - 3.005, round(mean) + 5.0, 70.5, 50, 90, 1010.25]
            for field_index, field in enumerate(schemas.DAILY_SCHEMA[2:-1]):
                edge_values = (
                    [None, NAN, INF, 2.675, -0.125]
                    if field.dataType == schemas.DOUBLE
                    else [None]
                )
                if rng.random() < 0.04:
                    values[field_index] = rng.choice(edge_values)
            if rng.random() < 0.9:
                rows.append((day, city, *values, rng.choice([0, 1, 17, 96])))
    return _to_dicts(schemas.DAILY_SCHEMA.names, rows)


def _to_dicts(columns: list[str], rows: list[tuple]) -> Rows:
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _to_dicts_with_ids(columns: list[str], rows: list[tuple]) -> Rows:
    return _to_dicts(
        columns, [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    )


def build_tables() -> dict[str, Rows]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    lake_rows = _generate_lake_rows(rng)
    boxes = [
        ("Upside down", 22.0, 20.0, 105.0, 107.0),
        ("Open", None, 30.0, 100.0, 110.0),
        ("Not a number", 0.0, NAN, 100.0, NAN),
        ("Point", HANOI[1], HANOI[1], HANOI[0], HANOI[0]),
        ("Hanoi", 20.9, 21.2, 105.7, 106.1),
        ("Copy", 20.9, 21.2, 105.7, 106.1),
        ("Country ", 8.0, 24.0, 102.0, 110.0),
        ("North", 80.0, INF, -INF, INF),
        ("Sea", -40.0, -39.9, 0.0, 0.1),
    ]
    sites = [
        (city, latitude, longitude, 3600) for city, longitude, latitude in SITES[:-1:2]
    ] + [
        ("Listed twice", HANOI[1], HANOI[0], 0),
        ("Nearby", 10.85, 106.63, None),
        ("Nowhere", NAN, NAN, -5),
        (None, None, 105.85, 900),
    ]
    inspection_dates = [None, *(timestamp_at(days=n).date() for n in range(4))]
    inspections = [
        (rng.choice([None, 99, *range(1, 9)]), rng.choice(inspection_dates), outcome)
        for outcome in [True, False, False, None] * 15
    ]
    rules = [
        (None, "temperature", "above", 35.0, 32.0),
        (None, "temperature", "above", 35.0, 32.0),
        ("Hanoi", "temperature", "below", 26.0, 24.0),
        ("Hanoi", "humidity", "above", 90.0, None),
        ("HCM", "pressure", "below", 1003.0, 1008.0),
        ("Unknown", "feels_like", "above", 38.0, NAN),
        (None, "feels_like", "below", 26.0, INF),
        ("hanoi", "temperature", "above", 0.0, 0.0),
        (None, "wind", "above", 0.0, 0.0),
        (None, "temperature", "Above ", 0.0, 0.0),
        (None, None, None, 0.0, 0.0),
        (None, "temperature", "below", NAN, 0.0),
        (None, "temperature", "above", None, 0.0),
    ]
    return {
        "lake_readings": lake_rows,
        "topic_messages": _generate_topic_rows(rng, lake_rows),
        "archive_readings": _generate_archive_rows(rng, lake_rows),
        "daily_view": _generate_daily_view_rows(rng),
        "city_boxes": _to_dicts_with_ids(schemas.CITY_BOX_SCHEMA.names, boxes),
        "sensor_sites": _to_dicts_with_ids(schemas.LISTED_SITE_SCHEMA.names, sites),
        "site_inspections": _to_dicts_with_ids(
            schemas.INSPECTION_SCHEMA.names, inspections
        ),
        "alert_rules": _to_dicts_with_ids(schemas.ALERT_RULE_SCHEMA.names, rules),
    }
