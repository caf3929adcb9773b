"""Directory utilities for any file system that Spark can read.

Nothing in this library overwrites a directory. Each write attempt goes to its own subdirectory,
and an empty commit marker, created last, identifies the successful attempt:

    target/attempt=<id>/...
    target/_finished-<id>

Readers resolve the path through the marker, so they never see partial output, and an interrupted job can be
rerun safely. The protocol only requires atomic creation of a single file, which plain object storage provides.
"""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_HIDDEN_PREFIXES = ("_", ".")
_ATTEMPT_PREFIX = "attempt="
_FINISHED_MARKER = "finished"


class DataFile(NamedTuple):
    """A file's path, size in bytes and modification time in milliseconds."""

    path: str
    size: int
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def _list_statuses(spark: SparkSession, directory: str) -> dict:
    """Map each entry's name to its FileStatus, sorted by name. Empty if the directory does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else []
    return dict(sorted((status.getPath().getName(), status) for status in statuses))


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
    return [
        name
        for name in _list_statuses(spark, directory)
        if not name.startswith(_HIDDEN_PREFIXES)
    ]


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """List the file at `path`, or recursively list all non-hidden files under it."""

    def walk(path: str, status) -> list[DataFile]:
        if status.isFile():
            return [DataFile(path, status.getLen(), status.getModificationTime())]
        visible = (
            entry
            for entry in _list_statuses(spark, path).items()
            if not entry[0].startswith(_HIDDEN_PREFIXES)
        )
        return [
            file
            for name, child_status in visible
            for file in walk(f"{path}/{name}", child_status)
        ]

    fs, hadoop_path = _get_fs_and_path(spark, path)
    return walk(path, fs.getFileStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    directory = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return directory


def write_marker(spark: SparkSession, directory: str, kind: str, value: object) -> None:
    """Create an empty marker file with `value` encoded in its name. Data readers ignore the file."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{directory}/_{kind}-{value}")
    fs.create(hadoop_path).close()


def read_markers(spark: SparkSession, directory: str, kind: str) -> list[str]:
    """Return the sorted values of the directory's markers of the given kind."""
    return [
        name.removeprefix(f"_{kind}-")
        for name in _list_statuses(spark, directory)
        if name.startswith(f"_{kind}-")
    ]


def committed_output_path(spark: SparkSession, target: str) -> str | None:
    """Return the path of the committed attempt under `target`, or None if there is none yet."""
    committed_ids = read_markers(spark, target, _FINISHED_MARKER)
    return f"{target}/{_ATTEMPT_PREFIX}{committed_ids[0]}" if committed_ids else None


def has_unmanaged_files(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory has data outside its attempt subdirectories, as written by other tools."""
    return any(
        not name.startswith(_ATTEMPT_PREFIX) for name in children(spark, directory)
    )


@contextmanager
def all_or_nothing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a new attempt path and atomically commit it as the output of `target` if the block succeeds.

    Raises FileExistsError if `target` is already committed by then, so at most one concurrent writer succeeds.
    """
    attempt_id = f"{time.time_ns():x}-{uuid.uuid4().hex[:12]}"
    path = f"{target}/{_ATTEMPT_PREFIX}{attempt_id}"
    fs, attempt_path = _get_fs_and_path(spark, path)
    try:
        yield path
        if committed_output_path(spark, target):
            raise FileExistsError(target)
    except Exception:
        fs.delete(attempt_path, True)
        raise
    write_marker(spark, target, _FINISHED_MARKER, attempt_id)
    if read_markers(spark, target, _FINISHED_MARKER) != [attempt_id]:
        _, marker_path = _get_fs_and_path(
            spark, f"{target}/_{_FINISHED_MARKER}-{attempt_id}"
        )
        fs.delete(marker_path, False)
        raise FileExistsError(target)


def write_once(df: DataFrame, target: str, *partition_columns: str) -> bool:
    """Write `df` to `target` as Parquet unless it is already committed. Return whether a write happened."""
    if committed_output_path(df.sparkSession, target):
        return False
    with all_or_nothing(df.sparkSession, target) as path:
        df.write.parquet(path, partitionBy=list(partition_columns))
    return True


@contextmanager
def renamed_into_place(spark: SparkSession, target: str) -> Iterator[str]:
    """Like `all_or_nothing`, but for readers that ignore commit markers. Requires atomic directory renames."""
    path = f"{target.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    (fs, staging_path), (_, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, target)
    try:
        yield path
        if fs.exists(target_path) or not fs.rename(staging_path, target_path):
            raise FileExistsError(target)
    except Exception:
        fs.delete(staging_path, True)
        raise


def write_and_reopen(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back, truncating its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
