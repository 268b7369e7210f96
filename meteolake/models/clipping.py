"""Outlier-resistant daily means using iterative sigma clipping.

Values more than three standard deviations from their group's mean are dropped repeatedly until no
outliers remain. There is no iteration limit.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, collect_list, count_if, expr

from meteolake.functions.clock import utc_date
from meteolake.functions.measures import is_finite
from meteolake.operators.joins import Lookup, dispatch_by_group_size, find_skewed_keys
from meteolake.schemas import DAILY_KEY
from meteolake.sources import tables
from meteolake.workspace import materialize, materialize_measured

_SIGMA_THRESHOLD = 3


def _sigma_clip(temperatures: Column) -> Column:
    """Sigma-clip each array until convergence and return the remaining values."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    @arrow_udf("array<double>")
    def clip(groups: pa.Array) -> pa.Array:
        values = groups.flatten().to_numpy()
        group_ids = np.repeat(np.arange(len(groups)), groups.value_lengths())
        while True:
            sizes = np.bincount(group_ids)
            # Scale by a power of two near the group's largest magnitude so squares cannot overflow.
            max_abs = np.maximum.reduceat(np.abs(values), sizes.cumsum() - sizes)
            scaled = np.ldexp(values, -np.frexp(max_abs)[1][group_ids])
            squared_deviations = (
                scaled - (np.bincount(group_ids, scaled) / sizes)[group_ids]
            ) ** 2
            thresholds = _SIGMA_THRESHOLD**2 * np.bincount(
                group_ids, squared_deviations
            )
            is_outlier = (
                squared_deviations * (sizes - 1)[group_ids] > thresholds[group_ids]
            )
            if not is_outlier.any():
                return pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), values)
            values = values[~is_outlier]
            group_ids = group_ids[~is_outlier]

    return clip(temperatures)


def _clip_in_memory(rows: DataFrame) -> DataFrame:
    """Clip groups that fit in one task: shuffle once, then run all iterations in memory."""
    groups = rows.groupBy(*DAILY_KEY).agg(
        expr("count(*) AS size"), _sigma_clip(collect_list("temperature")).alias("kept")
    )
    inliers = groups.selectExpr(*DAILY_KEY, "size", "explode(kept) AS temperature")
    return inliers.groupBy(*DAILY_KEY).agg(
        expr("count(*) AS kept_count"),
        expr("max(size) - count(*) AS dropped_count"),
        expr("avg(temperature) AS avg_temperature"),
        expr("min(temperature) AS min_temperature"),
        expr("max(temperature) AS max_temperature"),
    )


def _clip_distributed(rows: DataFrame) -> DataFrame:
    """Clip skewed groups, aggregating the value counts of unconverged groups in each iteration."""
    value_counts = materialize(
        rows.groupBy(*DAILY_KEY, "temperature").count(), "temperatures"
    )
    # Centre values on the previous mean to keep the variance numerically stable, and scale them by
    # a ``unit`` near the largest magnitude so squares cannot overflow.
    active_groups = value_counts.groupBy(*DAILY_KEY).agg(
        expr("max_by(temperature, struct(count, temperature)) AS centre"),
        expr("min(temperature) AS low"),
        expr("max(temperature) AS high"),
        expr("sum(count) AS size"),
    )
    unit_sql = "pow(2, floor(log2(greatest(abs(low), abs(high), 2))) - 1) AS unit"
    deviation_sql = "(temperature / unit - centre / unit)"
    converged = []
    while True:
        moments = (
            Lookup.stored(active_groups.selectExpr("*", unit_sql), DAILY_KEY)
            .join(value_counts)
            .filter("temperature >= low AND temperature <= high")
            .groupBy(*DAILY_KEY, "centre", "unit", "size")
            .agg(
                expr("sum(count) AS n"),
                expr(f"sum(count * {deviation_sql}) / sum(count) AS shift"),
                expr(f"sum(count * pow({deviation_sql}, 2)) AS squares"),
                expr("min(temperature) AS min_temperature"),
                expr("max(temperature) AS max_temperature"),
            )
        )
        variance_sql = "greatest(squares - n * shift * shift, 0) / greatest(n - 1, 1)"
        # If the mean shifted by far more than the standard deviation, the variance is unreliable.
        # Recompute it around the new mean before clipping.
        unstable_sql = f"min_temperature < max_temperature AND shift * shift > 1e6 * {variance_sql}"
        std_sql = f"IF(blurred OR min_temperature = max_temperature, NULL, sqrt({variance_sql}))"
        stats = moments.selectExpr(
            "*",
            "least(greatest(centre + shift * unit, min_temperature), max_temperature)"
            " AS avg_temperature",
            f"{unstable_sql} AND avg_temperature != centre AS blurred",
            f"{_SIGMA_THRESHOLD} * nanvl({std_sql}, NULL) * unit AS reach",
            "greatest(min_temperature, avg_temperature - reach) AS low",
            "least(max_temperature, avg_temperature + reach) AS high",
            "blurred OR low > min_temperature OR high < max_temperature AS goes_on",
        )
        stats, num_active = materialize_measured(stats, "clipping", count_if("goes_on"))
        converged.append(stats.filter("NOT goes_on"))
        if not num_active:
            break
        active_groups = stats.filter("goes_on").selectExpr(
            *DAILY_KEY, "avg_temperature AS centre", "low", "high", "size"
        )
    return reduce(DataFrame.unionByName, converged).selectExpr(
        *DAILY_KEY,
        "n AS kept_count",
        "size - n AS dropped_count",
        "avg_temperature",
        "min_temperature",
        "max_temperature",
    )


def clipped_means(readings: DataFrame) -> DataFrame:
    """Return the mean and range of sigma-clipped temperatures per UTC date and city."""
    valid_readings = readings.filter("timestamp IS NOT NULL").filter(
        is_finite("temperature")
    )
    rows = valid_readings.select(
        utc_date("timestamp").alias("date"), "city", "temperature"
    )
    return dispatch_by_group_size(
        rows, find_skewed_keys(rows, DAILY_KEY), _clip_in_memory, _clip_distributed
    )


def clipped_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean temperatures from the lake, excluding outliers."""
    return clipped_means(tables.read(spark, data_dir, "lake_readings"))
