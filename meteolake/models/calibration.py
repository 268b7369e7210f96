"""Estimate each sensor's constant temperature bias from hours shared with others in its city.

A site's hourly mean is modelled as the city's level in that hour plus the site's bias. Minimising
the squared errors plus the squared biases, and eliminating the levels, gives for every site::

    (hours + 1) * bias - sum over its hours of the hour's mean bias
        = sum over its hours of (its mean - the hour's mean)

The system is solved with the conjugate gradient method, which avoids a pairwise join of sites. All
eigenvalues are at least 1, so the residual norm is an upper bound on the error of each bias.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meteolake.functions.measures import is_plausible
from meteolake.operators.joins import Lookup, dispatch_by_group_size, find_skewed_keys
from meteolake.plans.sensor_health import site_hours
from meteolake.schemas import DOUBLE, LONG, SITE_KEY, SITE_COLUMNS, STRING, make_schema
from meteolake.sources import tables
from meteolake.workspace import materialize, materialize_measured

BIAS_SCHEMA = make_schema(city=STRING, **SITE_COLUMNS, hour_count=LONG, bias=DOUBLE)

# Convergence tolerance in degrees, for both the in-memory and the distributed solver.
_TOLERANCE = 1e-4

_SENSOR_KEYS = ["city", *SITE_KEY]
_HOUR_KEYS = ["city", "hour"]


def _solve_in_memory(observations: DataFrame) -> DataFrame:
    """Solve cities that fit in a single task: shuffle once, then iterate in memory."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve_city(city: pa.Table) -> pa.Table:
        coordinates = city["longitude"].to_numpy() + 1j * city["latitude"].to_numpy()
        _, first_row, site_idx = np.unique(
            coordinates, return_index=True, return_inverse=True
        )
        _, hour_idx, peer_counts = np.unique(
            city["hour"].to_numpy(), return_inverse=True, return_counts=True
        )

        def sum_hourly_deviations(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                site_idx,
                values - (np.bincount(hour_idx, values) / peer_counts)[hour_idx],
            )

        diagonal = 1 + np.bincount(site_idx, 1 - 1 / peer_counts[hour_idx])
        residual = sum_hourly_deviations(city["temperature"].to_numpy())
        bias = np.zeros_like(residual)
        direction = residual / diagonal
        while np.linalg.norm(residual) > _TOLERANCE:
            matvec = direction + sum_hourly_deviations(direction[site_idx])
            residual_dot = residual @ (residual / diagonal)
            step = residual_dot / (direction @ matvec)
            bias = bias + step * direction
            residual = residual - step * matvec
            direction = (
                residual / diagonal
                + residual @ (residual / diagonal) / residual_dot * direction
            )

        shared_hours = np.bincount(site_idx, peer_counts[hour_idx] > 1).astype(np.int64)
        sensors = city.select(_SENSOR_KEYS).take(first_row)
        biases = sensors.append_column("hour_count", [shared_hours]).append_column(
            "bias", [bias]
        )
        return biases.filter(shared_hours > 0)

    return observations.groupBy("city").applyInArrow(solve_city, BIAS_SCHEMA)


def _solve_distributed(observations: DataFrame) -> DataFrame:
    """Solve skewed cities, running each iteration as joins and aggregations by site and by hour."""
    hourly_df = observations.groupBy(*_HOUR_KEYS).agg(
        expr("count(*) AS peers"), expr("avg(temperature) AS mean")
    )
    shared_hours_lookup = Lookup.stored(hourly_df.filter("peers > 1"), _HOUR_KEYS)
    overlapping_df = materialize(shared_hours_lookup.join(observations), "shared")
    edges_df = overlapping_df.select(*_SENSOR_KEYS, "hour")
    state_df = (
        overlapping_df.groupBy(*_SENSOR_KEYS)
        .agg(
            expr("count(*) AS hour_count"),
            expr("1 + sum(1 - 1 / peers) AS diagonal"),
            expr("sum(temperature - mean) AS residual"),
        )
        .selectExpr("*", "0D AS bias", "residual / diagonal AS direction")
    )
    norm_expr = expr("sqrt(coalesce(sum(residual * residual), 0))")
    while True:
        state_df, residual_norm = materialize_measured(state_df, "biases", norm_expr)
        if residual_norm <= _TOLERANCE:
            return state_df.select(*BIAS_SCHEMA.names)
        means_df = (
            edges_df.join(state_df, _SENSOR_KEYS)
            .groupBy(*_HOUR_KEYS)
            .agg(expr("avg(direction) AS mean"))
        )
        by_sensor = (
            Lookup.stored(means_df, _HOUR_KEYS).join(edges_df).groupBy(*_SENSOR_KEYS)
        )
        matvec_df = state_df.join(
            by_sensor.agg(expr("sum(mean) AS pull")), _SENSOR_KEYS
        )
        matvec_df = matvec_df.selectExpr(
            "*", "(hour_count + 1) * direction - pull AS response"
        )
        state_df = _conjugate_gradient_step(materialize(matvec_df, "responses"))


def _conjugate_gradient_step(matvec_df: DataFrame) -> DataFrame:
    """Apply one conjugate gradient update per city.

    The new residual's preconditioned squared norm is expanded algebraically to save a pass.
    """
    dot_products_df = matvec_df.groupBy("city").agg(
        expr("sum(residual * residual / diagonal) AS energy"),
        expr("sum(residual * response / diagonal) AS mixed"),
        expr("sum(response * response / diagonal) AS squared"),
        expr("sum(direction * response) AS curvature"),
    )
    steps_df = dot_products_df.selectExpr(
        "city",
        "coalesce(try_divide(energy, curvature), 0) AS step",
        "coalesce(1 + try_divide(step * (step * squared - 2 * mixed), energy), 0) AS momentum",
    )
    joined_df = Lookup.stored(steps_df, ["city"]).join(matvec_df)
    return joined_df.selectExpr(
        *_SENSOR_KEYS,
        "hour_count",
        "diagonal",
        "residual - step * response AS residual",
        "bias + step * direction AS bias",
        "(residual - step * response) / diagonal + momentum * direction AS direction",
    )


def estimate_biases(readings: DataFrame) -> DataFrame:
    """Return a ``BIAS_SCHEMA`` row for each site that shares an hour with another in its city."""
    valid_df = readings.filter(is_plausible("temperature"))
    observations = materialize(site_hours(valid_df), "site-hours")
    skewed_cities = find_skewed_keys(observations, ["city"])
    return dispatch_by_group_size(
        observations, skewed_cities, _solve_in_memory, _solve_distributed
    )


def sensor_bias_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the temperature bias of every sensor in the lake to within 0.01 degrees."""
    return estimate_biases(tables.read(spark, data_dir, "lake_readings"))
