"""Import run files from an existing lake into bronze."""

from pyspark.sql.functions import isnull

from hearthmart.history.runs import filter_by_runs, run_ids
from hearthmart.session import run_concurrently
from hearthmart.sources import files
from hearthmart.sources.lake import Lake
from hearthmart.sources.run_files import WHOLE_RUN_LOT
from hearthmart.sources.tables import RunTable


def import_run_files(lake: Lake, table: RunTable, source_dir: str) -> None:
    """Append each run in the Parquet files of `source_dir` to a bronze table, regardless of their schemas.

    The source is not modified. Previously imported runs are skipped, so an interrupted import is safe to retry.
    """
    if not files.exists(lake.spark, source_dir):
        raise FileNotFoundError(source_dir)
    df = table.read_path(lake.spark, source_dir)
    if not df.filter(isnull("run_id")).isEmpty():
        raise ValueError(
            f"files in {source_dir} need a run_id column or a yyyyMMdd_HHmmss stamp in their name"
        )

    def append_run(run_id: str) -> None:
        lake.append(
            table, filter_by_runs(df, [run_id]).drop("run_id"), run_id, WHOLE_RUN_LOT
        )

    run_concurrently(lake.spark, append_run, run_ids(df))
