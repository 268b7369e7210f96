"""Detect change points: the days on which a sensor began to drift or shifted permanently.

Weather affects all sensors in a city alike, so each is tracked by its offset from the city median.
This requires three sensors: if two diverge, the change cannot be attributed to either. A sensor
without enough city peers falls back to the smallest surrounding region that has enough. Its offsets
then still include local weather, so only larger changes are reported. Step and ramp terms are fitted
to a sensor's daily offsets by forward selection, until no further term exceeds the noise threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    date_sub,
    explode,
    expr,
    inline,
    lag,
    lit,
    median,
    min_by,
    when,
)

from meteolake.functions.cities import in_known_city
from meteolake.functions.clock import HOUR, period_start, utc_date, utc_hour
from meteolake.functions.measures import (
    has_plausible_timestamp,
    is_finite,
    is_plausible,
)
from meteolake.operators.joins import Lookup, find_skewed_keys
from meteolake.operators.ranks import with_group_median
from meteolake.plans.sensor_health import find_skewed_cities
from meteolake.schemas import SITE_KEY
from meteolake.sources import tables
from meteolake.workspace import materialize

_MIN_SENSORS = 3
# Minimum number of days with data on each side of a change point.
_MIN_DAYS = 3
# Significance threshold for a change, in standard deviations of the noise.
_SIGMA_THRESHOLD = 5
# The noise floor in degrees, and the minimum change as a multiple of the city threshold.
_CITY_LIMITS = (0.15, 1.0)
_REGION_LIMITS = (1.0, 3.0)
_REGION_DEGREES = (1, 4, 16, 64)
# A sensor uses the closest peer group that covers this fraction of the days of its longest series.
_COVERAGE = 0.9

_SENSOR_KEYS = ("city", *SITE_KEY)


def _city_offsets(hourly_df: DataFrame) -> DataFrame:
    """Compute each sensor's daily ``offset`` from its city median, relative to its own baseline."""
    hourly_df = hourly_df.filter(in_known_city())
    skewed_cities = find_skewed_cities(hourly_df)
    medians_df = with_group_median(
        hourly_df, ["hour", "city"], "temperature", _MIN_SENSORS, skewed_cities
    )
    daily_df = medians_df.groupBy(*_SENSOR_KEYS, utc_date("hour").alias("date")).agg(
        expr("median(temperature - median) AS excess")
    )
    # A sensor that drifts past its peers shifts the city median. A second median corrects for this.
    baseline_sql = f"median(excess) OVER (PARTITION BY {', '.join(_SENSOR_KEYS)})"
    deviations_df = daily_df.selectExpr(
        *_SENSOR_KEYS, "date", f"excess - {baseline_sql} AS move"
    )
    deviations_df = with_group_median(
        deviations_df, ["city", "date"], "move", _MIN_SENSORS, skewed_cities
    )
    return deviations_df.selectExpr(
        *_SENSOR_KEYS, "0 AS width", "date", "move - median AS offset"
    )


def _region_offsets(hourly_df: DataFrame) -> DataFrame:
    """Compute each sensor's daily ``offset`` from its grid cell's trend, for each cell ``width``.

    Distant sensors differ in level and diurnal cycle, so their day-over-day changes are compared
    instead. The cumulative sum of the median changes gives the regional trend.
    """
    by_hour_of_day = Window.partitionBy(*_SENSOR_KEYS, utc_hour("hour"))
    by_date = Window.partitionBy(*_SENSOR_KEYS).orderBy("date")
    is_consecutive = lag("date").over(by_date) == date_sub("date", 1)
    daily_df = materialize(
        hourly_df.withColumn(
            "departure", hourly_df.temperature - avg("temperature").over(by_hour_of_day)
        )
        .groupBy(*_SENSOR_KEYS, utc_date("hour").alias("date"))
        .agg(median("departure").alias("level"))
        .withColumn(
            "step", when(is_consecutive, col("level") - lag("level").over(by_date))
        ),
        "sensor-days",
    )
    gridded_df = daily_df.withColumn(
        "width", explode(lit(list(_REGION_DEGREES)))
    ).selectExpr(
        "*", "xxhash64(floor(longitude / width), floor(latitude / width)) AS cell"
    )
    keys = ["width", "cell", "date"]
    deltas_df = gridded_df.filter("step IS NOT NULL")
    medians_df = with_group_median(
        deltas_df, keys, "step", _MIN_SENSORS, find_skewed_keys(deltas_df, keys)
    )
    # Also emit the day before each delta, so that the trend includes a region's first day.
    trend_df = (
        medians_df.select(
            "width", "cell", expr("stack(2, date, median, date - 1, NULL)")
        )
        .toDF(*keys, "step")
        .groupBy(*keys)
        .agg(expr("coalesce(max(step), 0) AS step"))
        .selectExpr(
            *keys, "sum(step) OVER (PARTITION BY width, cell ORDER BY date) AS course"
        )
    )
    joined_df = Lookup.stored(trend_df, keys).join(gridded_df)
    return joined_df.selectExpr(
        *_SENSOR_KEYS, "width", "date", "level - course AS offset"
    )


def offset_series(readings: DataFrame) -> DataFrame:
    """Return the daily offset ``series`` and peer region ``width`` for each sensor with peers."""
    valid_df = readings.filter(
        is_finite(*SITE_KEY) & is_plausible("temperature") & has_plausible_timestamp()
    )
    by_hour = valid_df.groupBy(
        *_SENSOR_KEYS, period_start("timestamp", HOUR).alias("hour")
    )
    hourly_df = materialize(
        by_hour.agg(avg("temperature").alias("temperature")), "sensor-hours"
    )
    # Each collected series has one point per day, however skewed the readings are across sensors.
    series_sql = (
        "sort_array(collect_list(struct(unix_date(date) AS day, offset))) AS series"
    )
    max_length_sql = f"max(size(series)) OVER (PARTITION BY {', '.join(_SENSOR_KEYS)})"
    return (
        _city_offsets(hourly_df)
        .union(_region_offsets(hourly_df))
        .groupBy(*_SENSOR_KEYS, "width")
        .agg(expr(series_sql))
        .selectExpr("*", f"size(series) >= {_COVERAGE} * {max_length_sql} AS covers")
        .filter("covers")
        .groupBy(*_SENSOR_KEYS)
        .agg(F.min("width").alias("width"), min_by("series", "width").alias("series"))
    )


def _detect_series_changes(
    days_col: str, offsets_col: str, in_city: Column, city_threshold: float
) -> Column:
    """Detect persistent changes in a sensor's series, given as two time-ordered array columns."""

    # Nested so that they are pickled by value and executors do not need this package installed.
    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return values[::-1].cumsum(axis=0)[::-1]

    def find_best_term(
        day: np.ndarray, design: np.ndarray, residual: np.ndarray
    ) -> tuple[float, int, int]:
        """Return the gain, kind (1 for a ramp) and start of the term that best fits ``residual``."""
        vectors = np.column_stack([residual, np.linalg.qr(design)[0]])
        origin = day - 1
        count = reverse_cumsum(np.ones_like(day))
        step_dots = reverse_cumsum(vectors)
        ramp_dots = reverse_cumsum(vectors * day[:, None]) - origin[:, None] * step_dots
        ramp_sq_norms = (
            reverse_cumsum(day**2)
            - 2 * origin * reverse_cumsum(day)
            + origin**2 * count
        )
        sq_dots = np.stack([step_dots, ramp_dots]) ** 2
        orthogonal_sq_norms = np.stack([count, ramp_sq_norms]) - sq_dots[..., 1:].sum(
            axis=2
        )
        gains = (sq_dots[..., 0] / np.maximum(orthogonal_sq_norms, 1e-3))[
            :, _MIN_DAYS : 1 - _MIN_DAYS
        ]
        is_ramp, start = np.unravel_index(gains.argmax(), gains.shape)
        return gains.max(), is_ramp, start + _MIN_DAYS

    def fit_piecewise(
        day: np.ndarray, offset: np.ndarray, noise_floor: float
    ) -> tuple[np.ndarray, list]:
        """Return the fitted offsets and each term's start, kind and coefficient, in time order."""
        noise = max(np.median(np.abs(np.diff(offset))), noise_floor)
        # A three-point median filter removes single-day outliers and preserves steps and ramps.
        smoothed = np.pad(
            np.median([offset[:-2], offset[1:-1], offset[2:]], axis=0), 1, mode="edge"
        )
        design, terms = np.ones((len(day), 1)), []
        while True:
            coefs = np.linalg.lstsq(design, smoothed)[0]
            gain, is_ramp, start = find_best_term(
                day, design, smoothed - design @ coefs
            )
            if gain <= (_SIGMA_THRESHOLD * noise) ** 2:
                return design @ coefs, sorted(
                    (*term, coef) for term, coef in zip(terms, coefs[1:])
                )
            days_since = np.maximum(day - day[start] + 1, 0)
            design = np.column_stack(
                [design, days_since if is_ramp else days_since > 0]
            )
            terms.append((start, is_ramp))

    def find_persistent_changes(
        day: np.ndarray, offset: np.ndarray, is_in_city: bool
    ) -> list[tuple]:
        noise_floor, multiplier = _CITY_LIMITS if is_in_city else _REGION_LIMITS
        min_degrees = multiplier * city_threshold
        fitted, terms = fit_piecewise(day - day[0], offset, noise_floor)
        changes, slope = [], 0.0
        for start, is_ramp, coef in terms:
            before, after = fitted[:start], fitted[start:]
            if is_ramp:
                slope += coef
                peak_drift = max(after - before[-1], key=abs)
                contribution = abs(coef) * (day[-1] - day[start] + 1)
                if (
                    abs(slope) > abs(coef) / 2
                    and min(abs(peak_drift), contribution) >= min_degrees
                ):
                    changes.append((start, "drift", peak_drift, slope))
            else:
                min_gap = min(
                    np.abs(after - before[-1]).min(), np.abs(before - after[0]).min()
                )
                is_transient = min_gap < min_degrees / 2
                if abs(coef) >= min_degrees and not is_transient:
                    changes.append((start, "shift", coef, None))
        return changes

    @arrow_udf(
        "array<struct<start: int, kind: string, degrees: double, daily: double>>"
    )
    def detect_changes(
        days: pa.Array, offsets: pa.Array, in_city_flags: pa.Array
    ) -> pa.Array:
        series = zip(
            days.to_pylist(),
            offsets.to_pylist(),
            in_city_flags.to_pylist(),
            strict=True,
        )
        changes_per_sensor = [
            (
                find_persistent_changes(*np.array([day, offset]), is_in_city)
                if len(day or []) >= 2 * _MIN_DAYS
                else [(None, "not judged", None, None)]
            )
            for day, offset, is_in_city in series
        ]
        change_type = pa.struct(
            {"start": "int32", "kind": "utf8", "degrees": "f8", "daily": "f8"}
        )
        return pa.array(changes_per_sensor, pa.list_(change_type))

    return detect_changes(days_col, offsets_col, in_city)


def detect_change_points(readings: DataFrame, min_degrees: float = 1.0) -> DataFrame:
    """Detect persistent changes of at least ``min_degrees``, dated by the first affected day.

    ``degrees`` is the size of a shift or the peak deviation of a drift. Transient shifts and their
    reversals are excluded. The threshold is tripled for a sensor that is ``compared_with`` its
    region rather than its city. A sensor with fewer than six days of overlap with any peer group
    gets a row of kind "not judged", so that it is not mistaken for a healthy sensor.
    """
    sensors_df = readings.filter(is_finite(*SITE_KEY)).select(*_SENSOR_KEYS).distinct()
    changes = _detect_series_changes(
        "series.day", "series.offset", col("width") == 0, min_degrees
    )
    return (
        sensors_df.join(offset_series(readings), list(_SENSOR_KEYS), "left")
        .select("*", inline(changes))
        .selectExpr(
            *_SENSOR_KEYS,
            "date_from_unix_date(series[start].day) AS changed_on",
            "kind",
            "degrees",
            "daily AS degrees_per_day",
            "start AS days_before",
            "size(series) - start AS days_since",
            "nvl2(start, IF(width = 0, 'city', 'region'), NULL) AS compared_with",
        )
    )


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift onsets and permanent shifts for the lake's sensors, controlling for weather."""
    return detect_change_points(tables.read(spark, data_dir, "lake_readings"))
