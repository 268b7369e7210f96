"""Exact order statistics, including for groups too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, median

from meteolake.operators.joins import Lookup, dispatch_by_group_size
from meteolake.workspace import materialize


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bucket: Column,
    ranks: Mapping[str, str],
) -> DataFrame:
    """Return each group's non-null count ``n`` and its values at the given ascending ranks.

    ``ranks`` maps each output column to a 1-based rank, written as a SQL expression over ``n``.
    ``bucket`` must be a non-decreasing function of ``value_col``. A histogram identifies the
    buckets containing the requested ranks, and only their distinct values are sorted.
    """
    partition_keys = ", ".join(keys)
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL").groupBy(*keys, value_col).count()
    )
    value_counts = materialize(
        value_counts.withColumn("_bucket", bucket), "ranked-values"
    )
    contains_rank = " OR ".join(
        f"({rank}) - _below BETWEEN 1 AND _size" for rank in ranks.values()
    )
    target_buckets = (
        value_counts.groupBy(*keys, "_bucket")
        .agg(expr("sum(count) AS _size"))
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {partition_keys} ORDER BY _bucket) - _size AS _below",
            f"sum(_size) OVER (PARTITION BY {partition_keys}) AS n",
        )
        .filter(contains_rank)
    )
    cumulative_count = f"_below + sum(count) OVER (PARTITION BY {partition_keys}, _bucket ORDER BY {value_col})"
    agg_exprs = (
        f"min(IF(_last >= {rank}, {value_col}, NULL)) AS {name}"
        for name, rank in ranks.items()
    )
    return (
        value_counts.join(target_buckets, [*keys, "_bucket"])
        .selectExpr("*", f"{cumulative_count} AS _last")
        .groupBy(*keys, "n")
        .agg(*map(expr, agg_exprs))
    )


def with_group_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_rows: int,
    crowded: Lookup | None,
) -> DataFrame:
    """Add the group ``median`` of ``value_col``, dropping groups smaller than ``min_rows``.

    Values must be finite. ``crowded`` identifies skewed groups that may be too large for a single
    task, by some or all of their keys.
    """

    def add_window_median(group_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        eligible_rows = group_df.withColumn("n", count("*").over(window)).filter(
            f"n >= {min_rows}"
        )
        return eligible_rows.drop("n").withColumn(
            "median", median(value_col).over(window)
        )

    def add_distributed_median(group_df: DataFrame) -> DataFrame:
        median_ranks = {"lower": "(n + 1) div 2", "upper": "n div 2 + 1"}
        middle_values = values_at_ranks(
            group_df, keys, value_col, expr(f"rint({value_col} * 1024)"), median_ranks
        )
        eligible_groups = middle_values.filter(f"n >= {min_rows}")
        medians = eligible_groups.selectExpr(*keys, "lower / 2 + upper / 2 AS median")
        return Lookup.stored(medians, keys).join(group_df)

    if crowded is not None:
        df = materialize(df, "median-input")
    return dispatch_by_group_size(
        df, crowded, add_window_median, add_distributed_median
    )
