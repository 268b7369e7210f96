"""A log-structured Parquet table of running aggregates; write cost scales with the update size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from meteolake.sources import files

_MIN_PARTS_TO_COMPACT = 8


@dataclass(frozen=True)
class _LogState:
    """Tracks the table's active parts. Part 0 holds the compacted previous generation."""

    version: int = 0
    step: Any = None
    generation: int = 0
    parts: int = 0
    folded_rows: int = 0
    later_rows: int = 0


@dataclass(frozen=True)
class CompactedLog:
    """A single-writer log of appended parts, which ``fold`` aggregates to one row per key.

    Parts are compacted once the appended row count reaches that of the last compaction. A row is
    therefore rewritten only a few times on average, and reads scan at most about two rows per key.
    """

    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per key, or an empty DataFrame if nothing has been written yet."""
        return self.fold(self._parts(spark, self._state(spark)))

    def add(self, df: DataFrame, step: Any) -> None:
        """Append an update, unless the JSON value ``step`` matches the last committed step."""
        spark = df.sparkSession
        state = self._state(spark)
        if step == state.step:
            return
        appended_count = self._write_part(df, state)
        state = replace(
            state, parts=state.parts + 1, later_rows=state.later_rows + appended_count
        )
        if (
            state.parts >= _MIN_PARTS_TO_COMPACT
            and state.later_rows >= state.folded_rows
        ):
            next_state = _LogState(state.version, generation=state.generation + 1)
            compacted_count = self._write_part(self._parts(spark, state), next_state)
            state = replace(next_state, parts=1, folded_rows=compacted_count)
        state = replace(state, version=state.version + 1, step=step)
        files.write_json(spark, self._note(state.version), asdict(state))

    # Alternate between two state files and two generations, so a crash never corrupts valid data.
    def _note(self, version: int) -> str:
        return f"{self.path}/_state-{version % 2}.json"

    def _part(self, state: _LogState, part_index: int) -> str:
        return f"{self.path}/generation-{state.generation % 2}/{part_index}"

    def _state(self, spark: SparkSession) -> _LogState:
        raw_states = (
            files.read_json(spark, self._note(version)) or {} for version in (0, 1)
        )
        return max(
            (_LogState(**raw) for raw in raw_states), key=lambda state: state.version
        )

    def _parts(self, spark: SparkSession, state: _LogState) -> DataFrame:
        if not state.parts:
            return files.empty_df(spark, self.schema)
        part_paths = (
            self._part(state, part_index) for part_index in range(state.parts)
        )
        return files.read_tree(spark, self.schema, *part_paths)

    def _write_part(self, df: DataFrame, state: _LogState) -> int:
        metrics = Observation()
        aggregated_df = self.fold(df).select(*self.schema.names)
        observed_df = aggregated_df.observe(metrics, count("*").alias("n"))
        observed_df.write.mode("overwrite").parquet(self._part(state, state.parts))
        return metrics.get["n"]
