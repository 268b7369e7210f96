"""Schemas shared by the jobs. Units: degrees Celsius, percent, hPa and decimal degrees."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SITE_COLUMNS = {"longitude": DOUBLE, "latitude": DOUBLE}
MEASURE_COLUMNS = {
    "temperature": DOUBLE,
    "feels_like": DOUBLE,
    "humidity": INT,
    "pressure": INT,
}
ORIGIN_COLUMNS = {"partition_id": LONG, "msg_offset": LONG, "item_index": INT}
DAILY_COLUMNS = {
    "date": DATE,
    "city": STRING,
    "avg_temperature": DOUBLE,
    "min_temperature": DOUBLE,
    "max_temperature": DOUBLE,
    "avg_humidity": DOUBLE,
    "min_humidity": INT,
    "max_humidity": INT,
    "avg_pressure": DOUBLE,
    "record_count": LONG,
}

# Readings have no sensor ID, so a site is identified by its exact coordinates.
SITE_KEY = tuple(SITE_COLUMNS)
MEASURES = tuple(MEASURE_COLUMNS)
# Identifies a reading's source message and its index within that message.
ORIGIN_KEY = tuple(ORIGIN_COLUMNS)
DAILY_KEY = ("date", "city")

MESSAGE_SCHEMA = make_schema(
    partition_id=LONG, msg_offset=LONG, received_at=TIMESTAMP, value=BINARY
)

# The fields reported by a sensor. Rows that match on all of them are duplicates.
OBSERVATION_SCHEMA = make_schema(timestamp=TIMESTAMP, **SITE_COLUMNS, **MEASURE_COLUMNS)

READING_SCHEMA = make_schema(
    ingested_at=TIMESTAMP,
    **SITE_COLUMNS,
    **MEASURE_COLUMNS,
    city=STRING,
    timestamp=TIMESTAMP,
)

# A reading in a compacted lake, with its UTC date as the partition column.
DATED_READING_SCHEMA = StructType([*READING_SCHEMA, *make_schema(date=DATE)])

ARCHIVED_READING_SCHEMA = make_schema(
    timestamp_unix=LONG, processed_time=TIMESTAMP, **SITE_COLUMNS, **MEASURE_COLUMNS
)

DAILY_SCHEMA = make_schema(**DAILY_COLUMNS)

CITY_BOX_SCHEMA = make_schema(
    box_id=LONG,
    city=STRING,
    lat_min=DOUBLE,
    lat_max=DOUBLE,
    lon_min=DOUBLE,
    lon_max=DOUBLE,
)

LISTED_SITE_SCHEMA = make_schema(
    site_id=LONG, site_name=STRING, lat=DOUBLE, lon=DOUBLE, interval_seconds=INT
)

INSPECTION_SCHEMA = make_schema(
    inspection_id=LONG, site_id=LONG, inspected_on=DATE, faulty=BOOLEAN
)

ALERT_RULE_SCHEMA = make_schema(
    rule_id=LONG,
    city=STRING,
    metric=STRING,
    direction=STRING,
    threshold=DOUBLE,
    clear_at=DOUBLE,
)
