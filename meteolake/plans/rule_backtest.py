"""Backtest alert rules on historical readings to see how noisy they are before they go live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count

from meteolake.operators.boxes import BUILT_IN_CITY_SQL
from meteolake.operators.rules import (
    RULE_CHECKS_SQL,
    RuleIndex,
    rule_validation_error,
    severity_columns,
)
from meteolake.schemas import SITE_KEY
from meteolake.sources import tables


def backtest(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarise the alerts the stream would have raised for each rule.

    Invalid rules are returned with their validation error in ``problem``.
    """
    evaluated = RuleIndex(rules).apply(
        readings.withColumn("severities", array(*severity_columns()))
    )
    alert_stats = (
        evaluated.filter("severity > opens_over")
        .groupBy("rule_id", "sign", *SITE_KEY)
        .agg(count("*").alias("alerts"), F.max("severity").alias("worst"))
        .groupBy("rule_id", "sign")
        .agg(
            F.sum("alerts").alias("alerts"),
            count("*").alias("positions"),
            F.max("worst").alias("worst"),
        )
    )
    validation_results = rules.select(
        "rule_id", rule_validation_error().alias("problem")
    )
    return validation_results.join(alert_stats, "rule_id", "left").selectExpr(
        "rule_id",
        "problem",
        "coalesce(alerts, 0) AS alert_count",
        "coalesce(positions, 0) AS position_count",
        "sign * worst AS worst_value",
    )


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, and at how many positions, each alert rule would have fired on the lake."""
    rules = tables.read(spark, data_dir, "alert_rules")
    return backtest(tables.read(spark, data_dir, "lake_readings"), rules)


ALERT_RULE_BACKTEST_SQL = f"""
WITH readings AS (SELECT * REPLACE ({BUILT_IN_CITY_SQL} AS city) FROM lake_readings),
{RULE_CHECKS_SQL},
fired AS (
    SELECT rule_id, count(*) AS alerts, count(DISTINCT (longitude, latitude)) AS positions,
           if(direction = 'above', max(observed), min(observed)) AS worst_value
    FROM checks WHERE breach GROUP BY rule_id, direction
)
SELECT rule_id,
       CASE WHEN city NOT IN ('Hanoi', 'HCM', 'DaNang', 'Unknown') THEN 'unknown city'
            WHEN coalesce(metric, '') NOT IN ('temperature', 'feels_like', 'humidity', 'pressure')
            THEN 'unknown metric'
            WHEN coalesce(direction, '') NOT IN ('above', 'below') THEN 'unknown direction'
            WHEN isfinite(threshold) IS NOT TRUE THEN 'no finite threshold' END AS problem,
       coalesce(alerts, 0) AS alert_count, coalesce(positions, 0) AS position_count, worst_value
FROM alert_rules LEFT JOIN fired USING (rule_id)"""
