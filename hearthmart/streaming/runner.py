"""Helpers for running a streaming query over all available data, and sinks for its results.

On restart Spark replays the last uncommitted micro-batch, so every sink is idempotent. No job here
sets a watermark, so late messages are never dropped.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthmart.operators.frames import aggregate, empty_frame
from hearthmart.session import run_concurrently
from hearthmart.sources import files
from hearthmart.sources.snapshots import SnapshotStore

# Enough for grouping keys such as US states or minutes. Each partition is a state store that commits in every batch.
SMALL_STATE_PARTITIONS = 4
# Every Nth batch writes a full snapshot instead of a delta, so a reader opens at most N directories.
BATCHES_PER_FULL_COPY = 64


def _with_state_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Move the stream to a new session with the same config, since its state partition count is a session setting."""
    shared_session = stream_df.sparkSession
    isolated_session = stream_df.sparkSession.newSession()
    view_name = f"stream_{uuid.uuid4().hex}"
    for key, value in (
        shared_session.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        if shared_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)


def process_available(
    stream_df: DataFrame,
    state_dir: str,
    handle_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass all unprocessed data to `handle_batch`, then stop. Progress is checkpointed after each batch."""
    if state_partitions:
        stream_df = _with_state_partitions(stream_df, state_partitions)
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{state_dir}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def update_aggregate(
    aggregated_df: DataFrame,
    state_dir: str,
    post_process: Callable[[DataFrame], DataFrame] | None = None,
    state_partitions: int | None = SMALL_STATE_PARTITIONS,
) -> DataFrame:
    """Update a streaming aggregate, write a full snapshot after each batch, and return the result.

    `post_process` derives the stored result from the aggregate using operations that streaming doesn't support. If the
    number of groups grows with the data, pass `state_partitions=None` to use the session's shuffle partition count.
    """
    spark = aggregated_df.sparkSession
    store = SnapshotStore(spark, f"{state_dir}/tables")

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        with store.draft() as snapshot_dir:
            result_df = (
                post_process(files.write_and_reopen(batch_df, f"{snapshot_dir}/groups"))
                if post_process
                else batch_df
            )
            result_df.write.parquet(f"{snapshot_dir}/result")

    process_available(
        aggregated_df, state_dir, write_snapshot, "complete", state_partitions
    )
    if store.is_empty():
        write_snapshot(empty_frame(spark, aggregated_df.schema), 0)
    return store.read("result")


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by micro-batch ID and then by `partition_columns`."""

    spark: SparkSession
    root: str
    schema: StructType
    partition_columns: tuple[str, ...] = ()

    def append(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Write the batch unless an earlier attempt committed it, and return whether anything was written."""
        return files.write_once(
            batch_df, f"{self.root}/batch={batch_id}", *self.partition_columns
        )

    def append_stateful(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch of a stateful stream. An already written batch is still executed so that its state commits."""
        if not self.append(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all committed batches if `batch_id` is None."""
        return self.read_batches(self._begun() if batch_id is None else [batch_id])

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, skipping any that are uncommitted."""
        batch_paths = run_concurrently(self.spark, self._content, batch_ids)
        if not any(batch_paths):
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*filter(None, batch_paths)).select(self.schema.names)

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return next(filter(self._content, reversed(self._begun())), None)

    def _begun(self) -> list[int]:
        suffixes = (
            name.removeprefix("batch=")
            for name in files.children(self.spark, self.root)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())

    def _content(self, batch_id: int) -> str | None:
        return files.committed_output_path(self.spark, f"{self.root}/batch={batch_id}")


def upsert_changed_groups(
    aggregated_df: DataFrame, key: str, state_dir: str
) -> DataFrame:
    """Update a streaming aggregate by upserting each batch's changed groups on `key`, and return the result.

    This suits keys that accumulate over time, such as minute windows, where each batch updates only a few.
    """
    changelog_dir = f"{state_dir}/changed_groups"

    def to_versioned_rows(df: DataFrame, batch_id: int) -> DataFrame:
        return df.selectExpr(key, f"{batch_id}L AS as_of", "struct(*) AS figures")

    changelog = BatchLog(
        aggregated_df.sparkSession,
        f"{changelog_dir}/log",
        to_versioned_rows(aggregated_df, 0).schema,
    )

    def read_versions_up_to(batch_id: int) -> DataFrame:
        return changelog.read_batches(
            range(batch_id - batch_id % BATCHES_PER_FULL_COPY, batch_id + 1)
        )

    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        return aggregate(
            versions_df,
            [key],
            "max(as_of) AS as_of",
            "max_by(figures, as_of) AS figures",
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        versions_df = to_versioned_rows(batch_df, batch_id)
        if batch_id and batch_id % BATCHES_PER_FULL_COPY == 0:
            versions_df = get_latest_versions(
                versions_df.unionByName(read_versions_up_to(batch_id - 1))
            )
        changelog.append_stateful(versions_df, batch_id)

    process_available(
        aggregated_df, changelog_dir, write_batch, "update", SMALL_STATE_PARTITIONS
    )
    return get_latest_versions(read_versions_up_to(changelog.last_batch() or 0)).select(
        "figures.*"
    )
