"""Validation and conversion of measurements, which may be null, NaN or physically impossible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from meteolake.functions.clock import DAY, MINUTE, elapsed_micros

# Inclusive range of physically plausible values for each measure.
PLAUSIBLE_RANGES = {
    "temperature": (-60, 60),
    "feels_like": (-80, 80),
    "humidity": (0, 100),
    "pressure": (850, 1100),
}


def _is_finite_sql(value: str) -> str:
    # Spark orders NaN above infinity, so the upper bound excludes it too.
    return f"{value} > double('-inf') AND {value} < double('inf')"


def is_finite(*values: str) -> Column:
    """Check that none of ``values`` is null, NaN or infinite."""
    return expr(" AND ".join(_is_finite_sql(value) for value in values))


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN {_is_finite_sql(value)} THEN {value} END")


def is_plausible(measure: str, value: str | None = None) -> Column:
    """Check that ``value`` (default: the ``measure`` column) is in the measure's plausible range."""
    low, high = PLAUSIBLE_RANGES[measure]
    return expr(f"{value or measure} >= {low} AND {value or measure} <= {high}")


def has_plausible_timestamp() -> Column:
    """Check that ``timestamp`` is between 30 days before and five minutes after ``ingested_at``."""
    return elapsed_micros("ingested_at", "timestamp").between(-30 * DAY, 5 * MINUTE)


def display_round(value: str) -> Column:
    """Round to two decimal places, matching how a database rounds a double cast to ``numeric``.

    The double is first converted to a decimal with 15 significant digits, so 2.675 rounds to 2.68
    although its binary value is slightly lower. Ties round away from zero; non-finite values
    become null.
    """
    # String conversion is slow and only affects values close to a rounding tie.
    fast_path_condition = (
        f"abs({value}) < 1e6 AND abs({value} * 100 - rint({value} * 100)) < 0.499"
    )
    decimal_string = f"format_string('%.14e', {value})"
    return expr(
        f"CASE WHEN {fast_path_condition} THEN rint({value} * 100) / 100 + 0D "
        f"WHEN abs({value}) < 1e15 THEN double(round(CAST({decimal_string} AS DECIMAL(38, 20)), 2)) "
        f"WHEN {_is_finite_sql(value)} THEN double({decimal_string}) END"
    )
