"""Impute a site's hourly temperature from other sites to cover outages.

The estimate is the site's baseline for that hour of the day plus the other sites' anomaly (their
deviation from their own baselines). Anomalies are averaged over nested grid cells, from global to
local, and each cell's mean is shrunk towards its parent's estimate according to its sample size.
Each cell needs only a sum and a count, which avoids a pairwise join of sites.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sequence,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
    xxhash64,
)

from meteolake.functions.clock import HOUR, period_start, utc_hour
from meteolake.functions.measures import is_finite, is_plausible
from meteolake.operators.joins import Lookup
from meteolake.schemas import SITE_KEY
from meteolake.sources import tables
from meteolake.workspace import materialize

MIN_HISTORY_HOURS = 48

# Grid cell widths in degrees; the first level is a single cell containing every site.
_CELL_DEGREES = (float("inf"), 8.0, 2.0, 0.5, 0.125)
# Weight of the parent cell's estimate, as an equivalent number of sites.
_OUTER_WEIGHT = 1.0
# Clamp anomalies to this many degrees to limit the impact of a single faulty sensor.
_MAX_DEPARTURE = 6
# Sum anomalies as fixed-point integers so a site's own contribution can be subtracted exactly.
_UNITS_PER_DEGREE = 2**30


def _site_hours(observations: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the ``usual`` baseline for every hour of the period, per site with enough history."""
    hourly_totals = (
        observations.filter(col("hour_start") < start)
        .groupBy(*SITE_KEY, utc_hour("hour_start").alias("hour"))
        .agg(F.sum("observed").alias("total"), count("*").alias("n"))
    )
    profiles = hourly_totals.groupBy(*SITE_KEY).agg(
        expr("map_from_entries(collect_list(struct(hour, total / n))) AS by_hour"),
        expr("sum(total) / sum(n) AS overall"),
        expr("sum(n) AS n"),
    )
    hours = sequence(unix_micros(lit(start)), unix_micros(lit(end)) - 1, lit(HOUR))
    baseline = coalesce(try_element_at("by_hour", utc_hour("hour_start")), "overall")
    return (
        profiles.filter(col("n") >= MIN_HISTORY_HOURS)
        .withColumn(
            "hour_start", explode(transform(hours, lambda us: timestamp_micros(us)))
        )
        .select(*SITE_KEY, "hour_start", baseline.alias("usual"))
    )


def estimate_site_temperatures(
    readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the observed, baseline (``usual``) and estimated temperature per site and hour.

    Covers the UTC dates ``first_day`` to ``last_day`` inclusive. A site's own readings from
    ``first_day`` onward are excluded from its estimates.
    """
    start, end = (
        datetime.combine(day, time(), UTC)
        for day in (first_day, last_day + timedelta(days=1))
    )
    valid_readings = readings.filter(is_finite(*SITE_KEY) & is_plausible("temperature"))
    observations = materialize(
        valid_readings.filter(col("timestamp") < end)
        .groupBy(*SITE_KEY, period_start("timestamp", HOUR).alias("hour_start"))
        .agg(avg("temperature").alias("observed")),
        "observations",
    )
    anomaly = f"least(greatest(observed - usual, -{_MAX_DEPARTURE}), {_MAX_DEPARTURE})"
    site_hours = materialize(
        _site_hours(observations, start, end)
        .join(observations, [*SITE_KEY, "hour_start"], "left")
        .withColumn(
            "own", expr(f"nvl2(observed, floor({anomaly} * {_UNITS_PER_DEGREE}), NULL)")
        ),
        "site-hours",
    )
    cell_ids = array(
        *(
            xxhash64(*(floor(col(axis) / width) for axis in SITE_KEY))
            for width in _CELL_DEGREES
        )
    )
    site_cells = site_hours.select("*", posexplode(cell_ids).alias("level", "cell"))
    keys = ["hour_start", "level", "cell"]
    totals = site_cells.groupBy(*keys).agg(
        F.sum("own").alias("total"), count("own").alias("n")
    )
    leave_one_out = "struct(level, nvl(total, 0) - nvl(own, 0) AS total, n - int(own IS NOT NULL) AS n)"
    prior_weight = f"{_OUTER_WEIGHT}D"
    shrink = f"(around, cell) -> (cell.total + {prior_weight} * around) / (cell.n + {prior_weight})"
    return (
        Lookup.stored(totals, keys)
        .join(site_cells)
        .groupBy(*SITE_KEY, "hour_start", "observed", "usual")
        .agg(
            expr(
                f"aggregate(sort_array(collect_list({leave_one_out})), 0D, {shrink}) AS departure"
            )
        )
        .selectExpr(
            "* EXCEPT (departure)",
            f"usual + departure / {_UNITS_PER_DEGREE} AS estimated",
        )
    )


def silent_site_estimates(
    spark: SparkSession,
    data_dir: str,
    now: datetime = tables.SNAPSHOT_TIME,
    days: int = 7,
) -> DataFrame:
    """Estimate each site's hourly temperature from other sites for the last ``days`` full days."""
    today = now.astimezone(UTC).date()
    readings = tables.read(spark, data_dir, "lake_readings")
    return estimate_site_temperatures(
        readings, today - timedelta(days=days), today - timedelta(days=1)
    )
