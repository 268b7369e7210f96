"""Lateness predicates that compare a reading's event time with its message's arrival time.

The result does not depend on other messages, so it is the same regardless of micro-batch
boundaries.
"""

from meteolake.functions.clock import HOUR, MINUTE

MAX_DELAY = 2 * HOUR
MAX_LEAD = 5 * MINUTE

_DELAY_EXPR = "unix_micros(received_at) - unix_micros(timestamp)"
TOO_LATE = f"({_DELAY_EXPR} > {MAX_DELAY})"
TOO_EARLY = f"({_DELAY_EXPR} < -{MAX_LEAD})"
ON_TIME = f"(NOT {TOO_LATE} AND NOT {TOO_EARLY})"

ON_TIME_SQL = """
    "timestamp" BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 5 MINUTE"""
