"""Time arithmetic on epoch microseconds, keeping results independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the timestamp range SQL databases support.
FIRST_EPOCH_SECOND = -62_135_596_800
LAST_EPOCH_SECOND = 253_402_300_799


def _floor_micros_sql(timestamp: str, period_micros: int) -> str:
    return (
        f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros}))"
    )


def period_index(timestamp: str, period_micros: int) -> Column:
    """Return the number of whole periods from the epoch to ``timestamp``."""
    return expr(f"{_floor_micros_sql(timestamp, period_micros)} div {period_micros}")


def period_start(timestamp: str, period_micros: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``period_micros``."""
    return expr(f"timestamp_micros({_floor_micros_sql(timestamp, period_micros)})")


def utc_date(timestamp: str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return expr(
        f"date_from_unix_date(int({_floor_micros_sql(timestamp, DAY)} div {DAY}))"
    )


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return expr(f"int(pmod(unix_micros({timestamp}), {DAY}) div {HOUR})")


def hour_bit(timestamp: str) -> Column:
    """Return a bitmask for the UTC hour, so ``bit_count(bit_or(...))`` counts distinct hours."""
    return call_function("shiftleft", lit(1), utc_hour(timestamp))


def local_date(timestamp: str, zone: str) -> Column:
    """Return the calendar date in ``zone``, using the UTC offset in effect at ``timestamp``."""
    if zone == "UTC":
        return utc_date(timestamp)
    local_micros = unix_micros(from_utc_timestamp(expr(timestamp), zone))
    return date_from_unix_date(
        ((local_micros - pmod(local_micros, DAY)) / DAY).cast("int")
    )


def event_time(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a timestamp; null outside years 1 to 9999 (e.g. epoch millis)."""
    return expr(
        f"CASE WHEN {epoch_seconds} BETWEEN {FIRST_EPOCH_SECOND} AND {LAST_EPOCH_SECOND} "
        f"THEN timestamp_seconds({epoch_seconds}) END"
    )


def elapsed_micros(start: str, end: str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return expr(f"unix_micros({end}) - unix_micros({start})")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, assuming ``end`` is later."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) div {SECOND}")
