"""Discover and read the files of a table that each run appends to.

The drain job writes string columns to `run_id=<run>/lot=<number>` partitions. A table may also contain legacy
run files whose schemas were inferred from their records. Spark can't read a column that is a string in one
file and numeric in another, so files are grouped by schema and each group is scanned separately.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from hearthmart.operators.frames import empty_frame, union_all
from hearthmart.session import run_concurrently
from hearthmart.sources import files

RUN_FOLDER_PREFIX = "run_id="
LOT_FOLDER_PREFIX = "lot="
# Lot number for a run written as a single batch. Drain jobs number their lots from 0, so they can't collide with it.
WHOLE_RUN_LOT = -1
# `lot` is a row's current partition. `landed_lot` is the one it was ingested into, which compaction preserves.
LOT_COLUMNS = {"lot": "bigint", "landed_lot": "bigint"}

_RETRACTED_MARKER = "retracted"
_FALLBACK_EXPRS = {
    "run_id": "regexp_substr(_metadata.file_name, '[0-9]{8}_[0-9]{6}')",
    "lot": str(WHOLE_RUN_LOT),
}
# Files from one Spark write share a schema, and their names differ only in the numbers around the write's UUID.
_TASK_NUMBERS = re.compile(r"part-\d+-([0-9a-f-]{36}).c\d+")

FileSchema = tuple[tuple[str, str], ...]


class Part(NamedTuple):
    """A committed lot or a standalone `file`. `run_id` is set if the part is inside a run partition."""

    path: str
    run_id: str | None
    lot: int = WHOLE_RUN_LOT
    file: files.DataFile | None = None


def lot_folder(table_path: str, run_id: str, lot: int) -> str:
    return f"{table_path}/{RUN_FOLDER_PREFIX}{quote(run_id, safe=' ')}/{LOT_FOLDER_PREFIX}{lot}"


def retract(spark: SparkSession, table_path: str, run_id: str) -> None:
    """Soft-delete a run for all readers of the table. Its files are kept, so deleting the marker restores it."""
    files.write_marker(spark, table_path, _RETRACTED_MARKER, quote(run_id, safe=""))


def retracted_runs(spark: SparkSession, table_path: str) -> list[str]:
    return [
        unquote(run_id)
        for run_id in files.read_markers(spark, table_path, _RETRACTED_MARKER)
    ]


def _list_run_parts(spark: SparkSession, run_dir: str, run_id: str) -> list[Part]:
    parts = []
    for name in files.children(spark, run_dir):
        path = f"{run_dir}/{name}"
        if not name.startswith(LOT_FOLDER_PREFIX):
            parts += [
                Part(file.path, run_id, file=file)
                for file in files.list_data_files(spark, path)
            ]
        elif (
            committed_path := files.committed_output_path(spark, path)
        ) or files.has_unmanaged_files(spark, path):
            parts.append(
                Part(
                    committed_path or path,
                    run_id,
                    int(name.removeprefix(LOT_FOLDER_PREFIX)),
                )
            )
    return parts


def list_parts(spark: SparkSession, table_path: str) -> list[Part]:
    """List a table's parts without reading data, skipping uncommitted lots and the partitions of retracted runs."""
    names = files.children(spark, table_path)
    retracted = retracted_runs(spark, table_path)
    if not any(name.startswith(RUN_FOLDER_PREFIX) for name in names):
        return [
            Part(file.path, None, file=file)
            for file in files.list_data_files(spark, table_path)
        ]

    def list_entry_parts(name: str) -> list[Part]:
        if not name.startswith(RUN_FOLDER_PREFIX):
            return list_parts(spark, f"{table_path}/{name}")
        run_id = unquote(name.removeprefix(RUN_FOLDER_PREFIX))
        return (
            []
            if run_id in retracted
            else _list_run_parts(spark, f"{table_path}/{name}", run_id)
        )

    return list(chain.from_iterable(run_concurrently(spark, list_entry_parts, names)))


@lru_cache(10_000)
def _read_file_schema(spark: SparkSession, file: files.DataFile) -> FileSchema:
    return tuple(spark.read.parquet(file.path).dtypes)


def _resolve_schemas(
    spark: SparkSession, parts: Sequence[Part], declared_schema: FileSchema
) -> list[FileSchema]:
    """Return each part's schema: the declared schema for lots, and the file's own for standalone files."""

    def read_schema_or_default(file: files.DataFile) -> FileSchema:
        try:
            return _read_file_schema(spark, file)
        except (Py4JJavaError, PySparkException):
            # Defer the error so that a corrupt file only fails the scans that read it.
            return declared_schema

    write_keys = [_TASK_NUMBERS.sub(r"\1", part.path) for part in parts]
    sample_files = {
        write_key: part.file for write_key, part in zip(write_keys, parts) if part.file
    }
    schemas = dict(
        zip(
            sample_files,
            run_concurrently(spark, read_schema_or_default, sample_files.values()),
        )
    )
    return [schemas.get(write_key, declared_schema) for write_key in write_keys]


def merge_schemas(spark: SparkSession, file_parts: Sequence[Part]) -> dict[str, str]:
    """Return the union of the files' columns. Each column takes its type from the last file that has it."""
    return dict(chain.from_iterable(_resolve_schemas(spark, file_parts, ())))


def _conform_column_sql(source_types: Mapping[str, str], name: str) -> str:
    """Build SQL that conforms a column to the current bronze schema. Doubles round-trip through strings exactly."""
    if name == "landed_lot":
        return f"coalesce({name if name in source_types else 'NULL'}, {_conform_column_sql(source_types, 'lot')})"
    if name not in source_types:
        return _FALLBACK_EXPRS.get(name, "NULL")
    # Bedroom counts stored as numbers round half to even, unlike those stored as strings.
    return (
        f"rint({name})"
        if name == "bed" and source_types[name] in ("double", "float")
        else name
    )


def read_parts(
    spark: SparkSession, parts: Sequence[Part], column_types: Mapping[str, str]
) -> DataFrame:
    """Read the parts as one DataFrame. Missing columns are null; a missing run id is the file name's timestamp."""
    scans = defaultdict(list)
    declared_schema = tuple(
        column for column in column_types.items() if column[0] != "lot"
    )
    for part, source_types in zip(
        parts, _resolve_schemas(spark, parts, declared_schema)
    ):
        base_path = (
            None
            if part.run_id is None
            else part.path.rpartition(f"/{RUN_FOLDER_PREFIX}")[0]
        )
        partition_columns = (("run_id", "string"),) * bool(base_path) + (
            ("lot", "bigint"),
        ) * (not part.file)
        scans[source_types + partition_columns, base_path, part.path.count("/")].append(
            part.path
        )
    dfs = []
    for (columns, base_path, _), paths in scans.items():
        source_types = {
            name: data_type
            for name, data_type in columns
            if name in column_types or name == "lot"
        }
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in (dict(column_types) | source_types).items()
        )
        df = (
            spark.read.schema(schema)
            .options(**{"basePath": base_path} if base_path else {})
            .parquet(*paths)
        )
        casts = (
            f"CAST({_conform_column_sql(source_types, name)} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        dfs.append(df.selectExpr(*casts))
    schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    return union_all(dfs) if dfs else empty_frame(spark, f"struct<{schema}>")


def drop_retracted(df: DataFrame, table_path: str) -> DataFrame:
    """Filter out rows from retracted runs. This is needed because a standalone file may contain several runs."""
    retracted = retracted_runs(df.sparkSession, table_path)
    return (
        df.filter(isnull("run_id") | ~col("run_id").isin(retracted))
        if retracted
        else df
    )
