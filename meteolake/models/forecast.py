"""Forecast each city's next-day mean temperature with an 80% prediction interval.

A single regression pooled across cities models how quickly temperatures revert to recent levels.
The interval is derived from the residuals over the training period.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from meteolake.functions.measures import is_plausible
from meteolake.models.regression import least_squares
from meteolake.sources import tables
from meteolake.workspace import materialize

# A daily mean further than this from its trailing 14-day median is treated as a sensor fault.
_OUTLIER_DEGREES = 8
_FEATURES = tuple(
    f"{baseline} - today" for baseline in ("yesterday", "week", "fortnight", "month")
)


def _trailing_window_sql(days: int) -> str:
    return f"OVER (PARTITION BY city ORDER BY day RANGE BETWEEN {days} PRECEDING AND CURRENT ROW)"


def _build_features(daily: DataFrame) -> DataFrame:
    """Build point-in-time features per city and day, with the next day's value as ``actual``."""
    city_window = "OVER (PARTITION BY city ORDER BY day)"
    return (
        daily.filter("date IS NOT NULL")
        .filter(is_plausible("temperature", "avg_temperature"))
        .selectExpr(
            "city", "date", "unix_date(date) AS day", "avg_temperature AS previous"
        )
        .selectExpr(
            "*", f"percentile(previous, 0.5) {_trailing_window_sql(13)} AS fortnight"
        )
        .selectExpr(
            "*",
            f"IF(abs(previous - fortnight) > {_OUTLIER_DEGREES}, fortnight, previous) AS today",
        )
        .selectExpr(
            "*",
            "date_add(date, 1) AS forecast_date",
            f"IF(lead(day) {city_window} = day + 1, lead(previous) {city_window}, NULL) AS actual",
            f"first(today) {_trailing_window_sql(1)} AS yesterday",
            f"avg(today) {_trailing_window_sql(6)} AS week",
            f"avg(today) {_trailing_window_sql(29)} AS month",
        )
    )


def forecast(daily: DataFrame, first_day: date) -> DataFrame:
    """Return one-day-ahead forecasts from ``first_day`` onward, training only on earlier days."""
    daily_features = materialize(_build_features(daily), "situations")
    is_historical = col("forecast_date") < first_day
    history = daily_features.filter(is_historical).filter("actual IS NOT NULL")
    train_set = history.filter(f"abs(actual - fortnight) <= {_OUTLIER_DEGREES}")
    predicted_change = least_squares(train_set, _FEATURES, target="actual - today")
    predicted = (
        col("today") if predicted_change is None else col("today") + predicted_change
    )
    quantiles = history.agg(
        percentile_approx(col("actual") - predicted, [0.1, 0.9])
    ).first()[0]
    residual_p10, residual_p90 = quantiles or (0.0, 0.0)
    return daily_features.filter(~is_historical).select(
        "city",
        "forecast_date",
        "previous",
        "actual",
        predicted.alias("predicted"),
        (predicted + min(residual_p10, 0.0)).alias("low"),
        (predicted + max(residual_p90, 0.0)).alias("high"),
    )


def next_day_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 5, 1)
) -> DataFrame:
    """Return forecasts and actual values for the daily view from ``first_day`` onward."""
    return forecast(tables.read(spark, data_dir, "daily_view"), first_day)
