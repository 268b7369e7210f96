"""The Parquet data lake of sensor readings."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from meteolake.schemas import DATED_READING_SCHEMA, READING_SCHEMA
from meteolake.sources import files

_DATE_FOLDER = re.compile(r"/date=[^/]*$")


@dataclass(frozen=True)
class AppendResult:
    """The rows written by one append, read back from the lake, and their count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class Lake:
    """All readings under ``path``, plus those under the read-only directories in ``history``.

    Each micro-batch and append writes to its own subdirectory. Top-level files are also read, so
    a lake written by an earlier job can be extended in place.
    """

    path: str
    history: tuple[str, ...] = ()

    @property
    def folders(self) -> tuple[str, ...]:
        """All root directories of this lake."""
        return (*self.history, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all readings. A missing directory is an error rather than an empty lake."""
        return files.read_tree(spark, READING_SCHEMA, *self.folders)

    def read_around(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return a superset of the readings in ``[start, end)``, plus those with null timestamps.

        Partition pruning applies to the date partitions of a compacted lake. All other files are
        scanned in full, so the caller must still filter by time.
        """
        date_filter = lit(True)
        if start:
            date_filter &= col("date") >= start.astimezone(UTC).date()
        if end:
            date_filter &= (
                col("date") <= (end - timedelta.resolution).astimezone(UTC).date()
            )
        dfs = []
        for root in self.folders:
            if not files.has_match(spark, f"{root}/date=*"):
                dfs.append(files.read_tree(spark, READING_SCHEMA, root))
                continue
            reader = spark.read.schema(DATED_READING_SCHEMA).option("basePath", root)
            pruned_df = reader.parquet(f"{root}/date=*").filter(
                date_filter | isnull("date")
            )
            dfs.append(pruned_df.drop("date"))
            visible_paths = files.glob_paths(spark, f"{root}/[^_.]*")
            if uncompacted := [
                path for path in visible_paths if not _DATE_FOLDER.search(path)
            ]:
                dfs.append(files.read_tree(spark, READING_SCHEMA, *uncompacted))
        return reduce(DataFrame.union, dfs)

    def is_compacted(self, spark: SparkSession) -> bool:
        """Return whether the lake has any date partitions."""
        return any(files.has_match(spark, f"{root}/date=*") for root in self.folders)

    def last_batches(self, spark: SparkSession) -> dict[str, int]:
        """Map each streaming query ID to the ID of its latest micro-batch with data files."""
        latest_batch_ids = {}
        for query_dir in files.glob_paths(spark, f"{self.path}/query_id=*"):
            batches = files.glob_paths(spark, f"{query_dir}/batch_id=*")
            for batch_id in sorted(
                (int(path.rpartition("=")[2]) for path in batches), reverse=True
            ):
                if files.has_match(spark, f"{query_dir}/batch_id={batch_id}/*.parquet"):
                    latest_batch_ids[query_dir.rpartition("=")[2]] = batch_id
                    break
        return latest_batch_ids

    def working_copy(self, spark: SparkSession, path: str) -> Lake:
        """Return a shallow clone of this lake that appends to ``path``; no files are copied."""
        self.require_apart(spark, path)
        files.make_folder(spark, path)
        return Lake(path, self.folders)

    def require_apart(self, spark: SparkSession, *targets: str) -> None:
        """Reject output paths that would overwrite the lake or be read back as part of it."""
        for root in self.folders:
            for target in targets:
                files.require_apart(spark, root, target)

    def append(self, readings: DataFrame, prefix: str) -> AppendResult:
        """Append readings atomically: they stay hidden from readers until every file is written."""
        spark = readings.sparkSession
        append_id = f"{prefix}-{uuid.uuid4().hex}"
        # Use the layout of a single-batch stream, so that other tools see consistent partitioning.
        staging_dir = f"{self.path}/_{append_id}"
        target_dir = f"{self.path}/query_id={append_id}"
        metrics = Observation()
        observed_df = readings.select(*READING_SCHEMA.names).observe(
            metrics, F.count("*").alias("rows")
        )
        observed_df.write.parquet(f"{staging_dir}/batch_id=0")
        files.publish(spark, staging_dir, target_dir)
        return AppendResult(
            files.read_tree(spark, READING_SCHEMA, target_dir), metrics.get["rows"]
        )
