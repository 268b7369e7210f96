"""Kafka and file-backed topics of sensor messages. Both return ``MESSAGE_SCHEMA`` rows."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from meteolake import session
from meteolake.operators.joins import Lookup
from meteolake.schemas import MESSAGE_SCHEMA
from meteolake.sources import files

# The default topic that sensors publish to.
TOPIC_NAME = "weather_data"
START_POLICIES = ("latest", "earliest")

# Decoding is costly per stored byte, so input too small to be split is repartitioned across cores.
_BYTES_PER_DECODER = 512 * 2**10
_BYTES_PER_SPLIT = 16 * 2**20


@dataclass(frozen=True, kw_only=True)
class _Subscription:
    """Settings for a streaming subscription to a topic.

    ``start`` only applies when there is no checkpoint. With ``tolerate_loss``, offsets that are no
    longer available are skipped. ``max_per_batch`` limits offsets for Kafka and files for a
    file-backed topic; the remainder is deferred to the next micro-batch.
    """

    start: str = "latest"
    tolerate_loss: bool = True
    max_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.start not in START_POLICIES:
            raise ValueError(
                f"start must be one of {START_POLICIES}, not {self.start!r}"
            )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``MESSAGE_SCHEMA``."""
    return records.selectExpr(
        "bigint(`partition`) AS partition_id",
        "`offset` AS msg_offset",
        "timestamp AS received_at",
        "value",
    )


def _load_kafka(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader
) -> DataFrame:
    """Read from Kafka, splitting large partitions across tasks to limit the rows per task."""
    reader = reader.format("kafka").option(
        "maxRecordsPerPartition", session.rows_per_task(spark)
    )
    return from_kafka_records(reader.load())


@dataclass(frozen=True)
class KafkaTopic(_Subscription):
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed to it unchanged."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream_options(self) -> dict[str, str]:
        """Return the options for the Kafka streaming source."""
        options = {
            "startingOffsets": self.start,
            "failOnDataLoss": str(not self.tolerate_loss).lower(),
        }
        if self.max_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_per_batch)
        return {"subscribe": self.name, **options, **self._connection()}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a streaming DataFrame of messages. The connector applies the start policy."""
        return _load_kafka(spark, spark.readStream.options(**self.stream_options()))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        return _load_kafka(
            spark, spark.read.options(subscribe=self.name, **self._connection())
        )

    def publish(self, df: DataFrame) -> None:
        """Publish the ``value`` column as UTF-8."""
        writer = df.selectExpr("CAST(value AS BINARY) AS value").write.format("kafka")
        writer.option("topic", self.name).options(**self._connection()).save()


@dataclass(frozen=True)
class FolderTopic(_Subscription):
    """A topic backed by a single Parquet file or an append-only directory of Parquet files."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages as a batch."""
        return self._spread(files.read_tree(spark, MESSAGE_SCHEMA, self.path))

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream messages, resuming from the checkpoint or else applying the start policy."""
        if self.start == "latest" and not files.exists(spark, f"{checkpoint}/metadata"):
            self._end_offsets(spark).write.mode("overwrite").parquet(
                f"{checkpoint}/skipped"
            )
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True, ignoreMissingFiles=self.tolerate_loss
        )
        if self.max_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_per_batch)
        # The file source requires a directory or a glob, so turn the last path segment into a glob.
        messages = reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", self.path))
        skipped_offsets_df = self.skipped_offsets(spark, checkpoint)
        if skipped_offsets_df is not None:
            messages = (
                messages.join(skipped_offsets_df, "partition_id", "left")
                .filter("end_offset IS NULL OR msg_offset > end_offset")
                .drop("end_offset")
            )
        return self._spread(messages)

    def skipped_offsets(self, spark: SparkSession, checkpoint: str) -> DataFrame | None:
        """Return each partition's initial ``end_offset`` if started from ``latest``, else None."""
        if not files.exists(spark, f"{checkpoint}/skipped"):
            return None
        schema = "partition_id BIGINT, end_offset BIGINT"
        return spark.read.schema(schema).parquet(f"{checkpoint}/skipped")

    def record(self, messages: DataFrame) -> None:
        """Append messages that already have a partition, offset and arrival timestamp."""
        messages.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(self.path)

    def publish(self, df: DataFrame) -> None:
        """Append the ``value`` column as UTF-8. Each task assigns one partition's next offsets."""
        spark = df.sparkSession
        files.make_folder(spark, self.path)
        # The lower 33 bits of this ID are the zero-based row index within the Spark partition.
        indexed_df = df.selectExpr(
            "bigint(spark_partition_id()) AS partition_id",
            f"monotonically_increasing_id() & {2**33 - 1} AS position",
            "CAST(value AS BINARY) AS value",
        )
        end_offset_lookup = Lookup.stored(self._end_offsets(spark), ["partition_id"])
        self.record(
            end_offset_lookup.join(indexed_df, "left").selectExpr(
                "*",
                "coalesce(end_offset + 1, 0) + position AS msg_offset",
                "current_timestamp() AS received_at",
            )
        )

    def _end_offsets(self, spark: SparkSession) -> DataFrame:
        messages = files.read_tree(spark, MESSAGE_SCHEMA, self.path)
        return messages.groupBy("partition_id").agg(
            F.max("msg_offset").alias("end_offset")
        )

    def _spread(self, messages: DataFrame) -> DataFrame:
        spark = messages.sparkSession
        size = files.size_bytes(spark, self.path)
        cores = spark.sparkContext.defaultParallelism
        num_partitions = min(cores, math.ceil(size / _BYTES_PER_DECODER))
        if num_partitions <= 1 or size >= cores * _BYTES_PER_SPLIT:
            return messages
        return messages.repartition(num_partitions, "partition_id", "msg_offset")


Topic = KafkaTopic | FolderTopic
