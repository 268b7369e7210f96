"""Default city labels, used by the speed layer when no bounding boxes are provided."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNKNOWN_CITY = "Unknown"

# (city, latitude range, longitude range). Bounds are inclusive; the first match takes precedence.
BUILT_IN_BOXES = (
    ("Hanoi", (20.9, 21.2), (105.7, 106.1)),
    ("HCM", (10.7, 11.0), (106.4, 106.8)),
    ("DaNang", (15.9, 16.2), (108.0, 108.4)),
)

BUILT_IN_LABELS = (*(city for city, _, _ in BUILT_IN_BOXES), UNKNOWN_CITY)


def built_in_city_label() -> Column:
    """Return the city label for ``latitude`` and ``longitude``; null and NaN match no box."""
    when_clauses = " ".join(
        f"WHEN latitude >= {south}D AND latitude <= {north}D "
        f"AND longitude >= {west}D AND longitude <= {east}D THEN '{city}'"
        for city, (south, north), (west, east) in BUILT_IN_BOXES
    )
    return expr(f"CASE {when_clauses} ELSE '{UNKNOWN_CITY}' END")


def in_known_city() -> Column:
    """Check that a row matched a city; unmatched rows share one label across unrelated climates."""
    return expr(f"city != '{UNKNOWN_CITY}'")
