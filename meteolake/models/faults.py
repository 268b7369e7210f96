"""Train a sensor fault classifier on inspection results to prioritise site visits.

Readings are first aggregated to one row per site and hour, so window sizes are bounded by the date
range regardless of how often a site reports.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, when

from meteolake import session
from meteolake.functions.clock import utc_date, utc_hour
from meteolake.functions.measures import is_finite, is_plausible
from meteolake.operators.sequences import sharded
from meteolake.schemas import SITE_KEY
from meteolake.sources import tables
from meteolake.workspace import materialize_measured

# Fault features, defined as aggregates over the hourly rows of one site and day.
_FAULT_FEATURES = {
    "missing_share": "sum(missing) / sum(readings)",
    "impossible_share": "sum(impossible) / sum(readings)",
    "frozen_share": "avg(int(low = high AND high = earlier_high))",
    "largest_jump": "greatest(max(abs(mean - earlier_mean) / sqrt(hours_passed)), max(high - low))",
    "day_range": "max(high) - min(low)",
    "offset_from_usual": "abs(avg(mean - usual))",
    "scatter_around_usual": "stddev_pop(mean - usual)",
}


def compute_fault_features(readings: DataFrame) -> DataFrame:
    """Return ``reading_count`` and the ``symptoms`` feature array per site and UTC date."""
    valid_temperature = when(is_plausible("temperature"), col("temperature"))
    is_valid = (
        is_plausible("temperature")
        & is_plausible("humidity")
        & is_plausible("pressure")
    )
    hourly = (
        readings.filter(is_finite(*SITE_KEY) & isnotnull("timestamp"))
        .groupBy(
            *SITE_KEY,
            utc_date("timestamp").alias("date"),
            utc_hour("timestamp").alias("hour"),
        )
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count_if(temperature IS NULL) AS missing"),
            count_if(~is_valid).alias("impossible"),
            avg(valid_temperature).alias("mean"),
            F.min(valid_temperature).alias("low"),
            F.max(valid_temperature).alias("high"),
        )
    )
    day_window = "OVER (PARTITION BY shard, longitude, latitude, date ORDER BY hour)"
    hourly_features = sharded(hourly, *SITE_KEY).selectExpr(
        "*",
        "median(mean) OVER (PARTITION BY shard, longitude, latitude, hour) AS usual",
        f"hour - lag(hour) {day_window} AS hours_passed",
        f"lag(mean) {day_window} AS earlier_mean",
        f"lag(high) {day_window} AS earlier_high",
    )
    # Round to single precision to mask summation-order differences and keep training reproducible.
    exprs = ", ".join(
        f"double(float(coalesce({expr}, 0)))" for expr in _FAULT_FEATURES.values()
    )
    daily_features = hourly_features.groupBy("shard", *SITE_KEY, "date").agg(
        F.expr("sum(readings) AS reading_count"), F.expr(f"array({exprs}) AS symptoms")
    )
    return daily_features.drop("shard")


def score_site_days(
    readings: DataFrame, sites: DataFrame, inspections: DataFrame, first_day: date
) -> DataFrame:
    """Score each listed site's days from ``first_day`` onward, training on earlier inspections.

    The score is the fraction of faulty days among similar inspected days, averaged over a random
    forest. If there are no training labels, every score is 0.5.
    """
    daily_inspections = inspections.groupBy(
        "site_id", col("inspected_on").alias("date")
    )
    site_locations = sites.selectExpr("site_id", "lon AS longitude", "lat AS latitude")
    site_days = (
        compute_fault_features(readings)
        .join(site_locations, list(SITE_KEY))
        .join(
            daily_inspections.agg(F.max("faulty").alias("faulty")),
            ["site_id", "date"],
            "left",
        )
        .withColumn(
            "label", when(col("date") < first_day, col("faulty").cast("double"))
        )
    )
    site_days, num_labelled = materialize_measured(
        site_days, "site-days", count("label")
    )
    site_days = site_days.withColumn("features", array_to_vector("symptoms"))
    scoring_set = site_days.filter(col("date") >= first_day)
    output_columns = ("site_id", "date", "reading_count", "faulty")
    if not num_labelled:
        return scoring_set.select(*output_columns, lit(0.5).alias("score"))

    num_partitions = math.ceil(
        num_labelled / session.rows_per_task(readings.sparkSession)
    )
    train_set = site_days.filter("label IS NOT NULL").repartition(
        num_partitions, "site_id", "date"
    )
    forest = RandomForestRegressor(
        predictionCol="score", numTrees=60, maxDepth=5, minInstancesPerNode=2, seed=1
    )
    model = forest.fit(train_set.sortWithinPartitions("site_id", "date"))
    return model.transform(scoring_set).select(*output_columns, "score")


def sensor_fault_classifier(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 6, 2)
) -> DataFrame:
    """Estimate each listed site's daily fault probability from ``first_day`` onward."""
    return score_site_days(
        tables.read(spark, data_dir, "lake_readings"),
        tables.read(spark, data_dir, "sensor_sites"),
        tables.read(spark, data_dir, "site_inspections"),
        first_day,
    )
