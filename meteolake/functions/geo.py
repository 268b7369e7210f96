"""Geospatial expressions for a spherical Earth model.

Distance searches use Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in metres. Points
are bucketed into cubic grid cells, which avoids special cases at the poles and the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are within their valid ranges."""
    return expr(
        "latitude >= -90 AND latitude <= 90 AND longitude >= -180 AND longitude <= 180"
    )


def cartesian_columns() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Cartesian ``x``, ``y`` and ``z`` columns."""
    return {
        "x": expr(
            f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude))"
        ),
        "y": expr(
            f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude))"
        ),
        "z": expr(f"{EARTH_RADIUS_M} * sin(radians(latitude))"),
    }


def great_circle_m(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) "
        f"* cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(
        f"2 * {EARTH_RADIUS_M} * asin(sqrt(IF({haversine} > 1, 1D, {haversine})))"
    )


def grid_cell(cell_size: str) -> Column:
    """Return the indices of the grid cell containing the row's point; ``cell_size`` is in metres."""
    return expr(
        f"named_struct('i', floor(x / {cell_size}), 'j', floor(y / {cell_size}), 'k', floor(z / {cell_size}))"
    )


def grid_cells_within(radius: str, cell_size: str) -> Column:
    """Return candidate cells within ``radius`` metres: at most 27 if ``radius <= cell_size``."""
    xs, ys, zs = (
        f"sequence(floor(({axis} - {radius}) / {cell_size}), floor(({axis} + {radius}) / {cell_size}))"
        for axis in AXES
    )
    return expr(
        f"flatten(transform({xs}, i -> flatten(transform({ys}, j -> "
        f"transform({zs}, k -> named_struct('i', i, 'j', j, 'k', k))))))"
    )
