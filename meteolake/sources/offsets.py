"""Persistent tracking of the topic offsets that a job has consumed, in any order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Ranges never span blocks of 1024 offsets, which limits range checks per message and avoids skew.
_OFFSET_BLOCK_EXPR = "shiftright(msg_offset, 10)"
_OFFSET_RANGES_SCHEMA = "of_partition BIGINT, block BIGINT, first_offset BIGINT, last_offset BIGINT, step BIGINT"


@dataclass(frozen=True)
class OffsetLedger:
    """Consumed offset ranges, partitioned by step number.

    The caller tracks the last committed step. Any later step was interrupted and is overwritten.
    """

    path: str

    def unseen(self, messages: DataFrame, committed_step: int) -> DataFrame:
        """Return the messages not recorded in any step up to and including ``committed_step``."""
        if not committed_step:
            return messages
        ranges_df = messages.sparkSession.read.schema(_OFFSET_RANGES_SCHEMA).parquet(
            self.path
        )
        in_range = (
            f"partition_id = of_partition AND {_OFFSET_BLOCK_EXPR} = block "
            "AND msg_offset >= first_offset AND msg_offset <= last_offset"
        )
        return messages.join(
            ranges_df.filter(col("step") <= committed_step), expr(in_range), "left_anti"
        )

    def record(self, messages: DataFrame, step: int) -> None:
        """Write the offset ranges of ``messages`` for ``step``. Duplicate offsets are allowed."""
        window_spec = "PARTITION BY of_partition, block ORDER BY msg_offset"
        range_id_expr = f"msg_offset - dense_rank() OVER ({window_spec})"
        ranges_df = (
            messages.selectExpr(
                "partition_id AS of_partition",
                f"{_OFFSET_BLOCK_EXPR} AS block",
                "msg_offset",
            )
            .withColumn("run", expr(range_id_expr))
            .groupBy("of_partition", "block", "run")
            .agg(
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )
        ranges_df.drop("run").write.mode("overwrite").parquet(
            f"{self.path}/step={step}"
        )
