"""Predict feels-like temperature from temperature and humidity for sensors that omit it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, greatest, least, lit

from meteolake.functions.measures import PLAUSIBLE_RANGES, is_plausible
from meteolake.models.regression import least_squares
from meteolake.schemas import SITE_KEY
from meteolake.sources import tables

# Cold, mild and hot air feel different, so the slope may change at these temperatures.
_KNOTS = (10, 20, 27, 35)


def _features() -> list[str]:
    """Build linear spline terms and their humidity interactions, which extrapolate stably."""
    basis = [
        "temperature / 20",
        *(f"greatest(temperature - {knot}, 0) / 20" for knot in _KNOTS),
    ]
    humidity_term = "(humidity - 50) / 50"
    return [*basis, humidity_term, *(f"{term} * {humidity_term}" for term in basis)]


def filter_valid_inputs(readings: DataFrame) -> DataFrame:
    """Return the readings with a plausible temperature and humidity."""
    return readings.filter(is_plausible("temperature") & is_plausible("humidity"))


def fit_feels_like(readings: DataFrame) -> Column:
    """Fit the model and return a prediction column for valid inputs; null without training data."""
    bins = (
        filter_valid_inputs(readings)
        .filter(is_plausible("feels_like"))
        .groupBy(floor("temperature").alias("degree"), "humidity")
        .agg(
            expr("avg(temperature) AS temperature"),
            expr("avg(feels_like - temperature) AS excess"),
            expr("count(*) AS readings"),
        )
    )
    predicted_offset = least_squares(
        bins, _features(), target="excess", weight="readings"
    )
    if predicted_offset is None:
        return lit(None).cast("double")
    low, high = map(lit, PLAUSIBLE_RANGES["feels_like"])
    return greatest(low, least(high, col("temperature") + predicted_offset))


def feels_like_model(
    spark: SparkSession,
    data_dir: str,
    learn_before: datetime = tables.SNAPSHOT_TIME - timedelta(weeks=1),
) -> DataFrame:
    """Add predictions to all valid readings, training on those ingested before ``learn_before``."""
    readings = tables.read(spark, data_dir, "lake_readings")
    predicted = fit_feels_like(readings.filter(col("ingested_at") < learn_before))
    columns = (
        "ingested_at",
        "timestamp",
        *SITE_KEY,
        "temperature",
        "humidity",
        "feels_like",
    )
    return filter_valid_inputs(readings).select(
        *columns, predicted.alias("predicted_feels_like")
    )
