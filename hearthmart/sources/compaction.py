"""Small-file compaction for bronze tables."""

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthmart.operators.frames import union_all
from hearthmart.session import run_concurrently
from hearthmart.sources import files, run_files
from hearthmart.sources.run_files import Part
from hearthmart.sources.tables import LISTING_FIELDS, OBSERVATION_FIELDS

TARGET_FILE_BYTES = 256 * 1024 * 1024

_COMPACTED_LOT_MARKER = "holds_lot"


def _landed_lots(spark: SparkSession, part: Part) -> set[int]:
    """Return a part's own lot number and those of any lots compacted into it."""
    return {
        part.lot,
        *map(int, files.read_markers(spark, part.path, _COMPACTED_LOT_MARKER)),
    }


def _read_lot(spark: SparkSession, parts: list[Part]) -> DataFrame:
    """Read one lot with its `landed_lot`. Typed record fields in standalone files become strings, as lots require."""
    if parts[0].file:
        merged_schema = run_files.merge_schemas(spark, parts)
        string_fields = dict.fromkeys(
            merged_schema.keys() & {*LISTING_FIELDS, *OBSERVATION_FIELDS}, "string"
        )
        return run_files.read_parts(
            spark, parts, merged_schema | string_fields | {"landed_lot": "bigint"}
        )
    df = spark.read.parquet(parts[0].path, mergeSchema=True)
    return (
        df
        if "landed_lot" in df.columns
        else df.withColumn("landed_lot", lit(parts[0].lot).cast("bigint"))
    )


def _merge_parts(
    spark: SparkSession, parts: list[Part], target: str, file_bytes: int
) -> None:
    """Merge parts of one run into a single lot with the highest lot number. Rows keep their original `landed_lot`."""
    parts_by_lot = defaultdict(list)
    for part in parts:
        parts_by_lot[part.lot].append(part)
    df = union_all(_read_lot(spark, lot_parts) for lot_parts in parts_by_lot.values())
    total_bytes = sum(files.size_in_bytes(spark, part.path) for part in parts)
    with files.all_or_nothing(
        spark, run_files.lot_folder(target, parts[0].run_id, max(parts_by_lot))
    ) as path:
        df.coalesce(math.ceil(total_bytes / file_bytes)).write.parquet(path)
        for lot in set().union(*(_landed_lots(spark, part) for part in parts)):
            files.write_marker(spark, path, _COMPACTED_LOT_MARKER, lot)


def compact_by_run(
    spark: SparkSession, source: str, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the lots of bronze table `source` missing from `target`, per run, into files of about `file_bytes`.

    Small files are coalesced on read, so there is no shuffle and large runs keep their parallelism.
    `source` is not modified. After an interruption, or after new lots land in any run, the next call adds
    the missing lots. Incremental tables can resume from either directory without double-counting rows.
    """
    parts = run_files.list_parts(spark, source)
    if not files.exists(spark, source) or any(part.run_id is None for part in parts):
        raise ValueError(f"{source} is not a table with one folder per run")
    files.make_folder(spark, target)
    for run_id in run_files.retracted_runs(spark, source):
        run_files.retract(spark, target, run_id)
    copied = {
        (part.run_id, lot)
        for part in run_files.list_parts(spark, target)
        for lot in _landed_lots(spark, part)
    }
    pending = defaultdict(list)
    for part in parts:
        if (part.run_id, part.lot) not in copied:
            pending[part.run_id].append(part)
    run_concurrently(
        spark,
        lambda run_parts: _merge_parts(spark, run_parts, target, file_bytes),
        pending.values(),
    )
