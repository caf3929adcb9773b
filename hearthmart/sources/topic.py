"""The message topic between the publisher and the drain job, backed by Kafka or a directory of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    monotonically_increasing_id,
    shiftleft,
)
from pyspark.sql.streaming import DataStreamReader

from hearthmart.session import run_concurrently, repartition_for_parsing
from hearthmart.sources import files
from hearthmart.sources.tables import TOPIC_MESSAGES

# Default micro-batch size limits.
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
BATCH_MESSAGES_PER_CORE = 2_000_000
# By default Spark silently ignores a file that is a week older than the newest, such as a restored one.
_MAX_FILE_AGE = "36500d"
# Kafka offsets are per partition, so the partition number is packed above this many offset bits.
_KAFKA_OFFSET_BITS = 48
_END_OFFSET = "end_offset"
_END_OFFSET_SQL = f"coalesce(max(msg_offset) + 1, 0) AS {_END_OFFSET}"


class Topic(Protocol):
    """The interface that jobs use to publish and consume messages."""

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish the binary `value` column as one delivery, identified by `delivery_id`."""

    def stream(self) -> DataFrame:
        """Return a stream of msg_offset, sent_at and value, starting from the earliest message."""


def _load(reader: DataFrameReader | DataStreamReader, *paths: str) -> DataFrame:
    return reader.schema(TOPIC_MESSAGES.schema).parquet(
        *paths, recursiveFileLookup=True
    )


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic with one subdirectory per delivery. `bytes_per_batch` limits the micro-batch size.

    Spark streams every visible file, so deliveries are committed by rename, which isn't atomic on plain object storage.
    """

    spark: SparkSession
    path: str
    bytes_per_batch: int | None = None

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, bytes_per_batch: int | None = None
    ) -> "FolderTopic":
        """Return the topic at `path`, creating an empty one if it does not exist."""
        if not files.exists(spark, path):
            files.make_folder(spark, path)
        return cls(spark, path, bytes_per_batch)

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Append messages to the end of the topic, unless this delivery already exists.

        Offsets are increasing but not consecutive, so tasks don't need to coordinate.
        """
        if files.exists(self.spark, f"{self.path}/{delivery_id}"):
            return
        offset = monotonically_increasing_id() + self._next_offset()
        records = messages.select(
            offset.alias("msg_offset"), current_timestamp().alias("sent_at"), "value"
        )
        write_metrics = Observation()
        with files.renamed_into_place(
            self.spark, f"{self.path}/{delivery_id}"
        ) as staging_dir:
            records.observe(write_metrics, expr(_END_OFFSET_SQL)).write.parquet(
                staging_dir
            )
            files.write_marker(
                self.spark, staging_dir, _END_OFFSET, write_metrics.get[_END_OFFSET]
            )

    def last_delivery(self) -> str:
        """Return the delivery id that sorts last, or an empty string if there are no deliveries."""
        return max(files.children(self.spark, self.path), default="")

    def read(self) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""
        return repartition_for_parsing(_load(self.spark.read, self.path), "msg_offset")

    def stream(self) -> DataFrame:
        """Stream messages in bounded micro-batches, so each fits the cluster and an interruption loses little work."""
        batch_bytes = (
            self.bytes_per_batch
            or BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
        )
        return repartition_for_parsing(_load(reader, self.path), "msg_offset")

    def _next_offset(self) -> int:
        """Return the next offset from the end-offset markers, scanning only unmarked data from other publishers."""
        paths = [
            f"{self.path}/{name}" for name in files.children(self.spark, self.path)
        ]
        path_markers = run_concurrently(
            self.spark,
            lambda path: files.read_markers(self.spark, path, _END_OFFSET),
            paths,
        )
        end_offsets = [int(offset) for markers in path_markers for offset in markers]
        if unmarked_paths := [
            path for path, markers in zip(paths, path_markers) if not markers
        ]:
            end_offsets += (
                _load(self.spark.read, *unmarked_paths)
                .selectExpr(_END_OFFSET_SQL)
                .first()
            )
        return max(end_offsets, default=0)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka package; `options` are passed through to the connector."""

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish messages without keys. Writes are at-least-once: a retried task may produce duplicates."""
        writer = messages.select("value").write.format("kafka").mode("append")
        writer.options(**self._connection(), topic=self.name).save()

    def stream(self) -> DataFrame:
        """Stream messages in bounded micro-batches. Set `maxOffsetsPerTrigger` in `options` to override the limit."""
        cores = self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=cores,
            maxOffsetsPerTrigger=BATCH_MESSAGES_PER_CORE * cores,
        )
        return kafka_rows_as_messages(reader.options(**self._connection()).load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def kafka_rows_as_messages(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the topic schema, with offsets that are unique across partitions."""
    offset = shiftleft(col("partition").cast("bigint"), _KAFKA_OFFSET_BITS) + col(
        "offset"
    )
    return df.select(
        offset.alias("msg_offset"), col("timestamp").alias("sent_at"), "value"
    )
