"""Join readings to user-defined alert rules.

Thresholds and values are multiplied by a rule's ``sign`` (-1 for "below") to give a severity.
A higher severity is always worse, so the same comparison works for both directions.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from meteolake.functions.cities import BUILT_IN_LABELS, built_in_city_label
from meteolake.functions.measures import finite_or_null, is_finite
from meteolake.operators.joins import Lookup
from meteolake.schemas import MEASURES

log = logging.getLogger(__name__)

# All (measure, sign) combinations that a rule can monitor.
_MEASURE_SIGN_PAIRS = [(measure, sign) for measure in MEASURES for sign in (1, -1)]


def rule_validation_error() -> Column:
    """Return a rule's first validation error, or null if the rule is valid."""
    checks = {
        "unknown city": isnull("city") | col("city").isin(*BUILT_IN_LABELS),
        "unknown metric": col("metric").isin(*MEASURES),
        "unknown direction": col("direction").isin("above", "below"),
        "no finite threshold": is_finite("threshold"),
    }
    return coalesce(
        *(when(is_valid, None).otherwise(error) for error, is_valid in checks.items())
    )


def severity_columns() -> list[Column]:
    """Return one severity column per measure and direction, null for non-finite values."""
    return [
        finite_or_null(f"{sign}D * {measure}") for measure, sign in _MEASURE_SIGN_PAIRS
    ]


class RuleIndex:
    """Valid alert rules, indexed by city. Invalid rules are logged and skipped."""

    def __init__(self, rules: DataFrame) -> None:
        checked_rules = rules.withColumn("problem", rule_validation_error())
        invalid_by_error = checked_rules.filter("problem IS NOT NULL").groupBy(
            "problem"
        )
        for error, count, first_rule_id in invalid_by_error.agg(
            F.count("*"), F.min("rule_id")
        ).collect():
            log.warning(
                "%s: %d alert rule(s) can never apply, first %d",
                error,
                count,
                first_rule_id,
            )

        cities = when(isnull("city"), lit(list(BUILT_IN_LABELS))).otherwise(
            array("city")
        )
        slot_cases = " ".join(
            f"WHEN metric = '{measure}' AND sign = {sign} THEN {slot}"
            for slot, (measure, sign) in enumerate(_MEASURE_SIGN_PAIRS)
        )
        valid_rules = checked_rules.filter("problem IS NULL").withColumn(
            "city", explode(cities)
        )
        signed_rules = valid_rules.selectExpr(
            "city",
            "rule_id",
            "IF(direction = 'above', 1, -1) AS sign",
            f"CASE {slot_cases} END AS slot",
            "sign * threshold AS opens_over",
            "least(sign * threshold, sign * nanvl(clear_at, NULL)) AS closes_at",
        )
        self._by_city = Lookup.stored(signed_rules, ["city"])

    def apply(self, df: DataFrame) -> DataFrame:
        """Join rows to their city's rules and select each ``severity`` from ``severities``."""
        joined = self._by_city.join(df.withColumn("city", built_in_city_label()))
        return joined.selectExpr("*", "severities[slot] AS severity")


# DuckDB CTE that joins each row of ``readings`` to every applicable rule.
RULE_CHECKS_SQL = """
checks AS (
    SELECT r.*, rule_id, direction, threshold, clear_at,
           CASE metric WHEN 'temperature' THEN temperature WHEN 'feels_like' THEN feels_like
                       WHEN 'humidity' THEN humidity WHEN 'pressure' THEN pressure END AS observed,
           if(direction = 'above', observed > threshold, observed < threshold) AS breach
    FROM readings r JOIN alert_rules a ON a.city IS NULL OR a.city = r.city
    WHERE direction IN ('above', 'below') AND isfinite(threshold) AND isfinite(observed)
)"""
