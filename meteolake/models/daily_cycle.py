"""Fit a single cosine wave to each city's daily temperature cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr

from meteolake.functions.clock import DAY, hour_bit
from meteolake.functions.measures import is_plausible
from meteolake.sources import tables

_MIN_AMPLITUDE = 1e-6


def fit_cycles(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return the fitted level, amplitude, UTC peak hour and RMSE for each city.

    Only cities with readings in at least ``min_hours`` distinct hours of the day are included.

    A phase-shifted cosine is a linear combination of a cosine and a sine, so the fit has a
    closed-form solution. The means and covariances it needs come from a single aggregation.
    """
    angle_sql = f"2 * pi() * pmod(unix_micros(timestamp), {DAY}) / {DAY}"
    moments = (
        readings.filter("timestamp IS NOT NULL")
        .filter(is_plausible("temperature"))
        .selectExpr(
            "*", "temperature AS t", f"cos({angle_sql}) AS c", f"sin({angle_sql}) AS s"
        )
        .groupBy("city")
        .agg(
            expr("count(*) AS reading_count"),
            bit_or(hour_bit("timestamp")).alias("hours"),
            *(expr(f"avg({x}) AS mean_{x}") for x in "tcs"),
            *(
                expr(f"covar_pop({x}, {y}) AS {x}{y}")
                for x, y in "tt tc ts cc cs ss".split()
            ),
        )
        .filter(f"bit_count(hours) >= {min_hours}")
    )
    coefficients = moments.selectExpr(
        "*",
        "(tc * ss - ts * cs) / (cc * ss - cs * cs) AS a",
        "(ts * cc - tc * cs) / (cc * ss - cs * cs) AS b",
    )
    return coefficients.selectExpr(
        "city",
        "reading_count",
        "mean_t - a * mean_c - b * mean_s AS level",
        f"IF(hypot(a, b) < {_MIN_AMPLITUDE}, 0D, hypot(a, b)) AS amplitude",
        "IF(amplitude > 0, pmod(atan2(b, a) * 12 / pi(), 24), NULL) AS peak_hour",
        "sqrt(greatest(tt - a * tc - b * ts, 0)) AS rmse",
    )


def daily_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the daily cycle for each city in the lake whose readings cover at least six hours."""
    return fit_cycles(tables.read(spark, data_dir, "lake_readings"))
