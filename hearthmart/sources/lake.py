"""The data lake: append-only bronze tables partitioned by run, and the gold tables built from them."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from hearthmart.sources import files
from hearthmart.sources.run_files import RUN_FOLDER_PREFIX, lot_folder
from hearthmart.sources.snapshots import SnapshotStore
from hearthmart.sources.tables import BRONZE_INDICATORS, BRONZE_LISTINGS, Table

RUN_ID_FORMAT = "%Y%m%d_%H%M%S"


def next_run_id(latest_run_id: str) -> str:
    """Return the current UTC time as a run id, advanced if necessary to sort after `latest_run_id`."""
    timestamp = datetime.now(timezone.utc).strftime(RUN_ID_FORMAT)
    if timestamp > latest_run_id:
        return timestamp
    try:
        return (
            datetime.strptime(latest_run_id, RUN_ID_FORMAT) + timedelta(seconds=1)
        ).strftime(RUN_ID_FORMAT)
    except (ValueError, OverflowError):
        return f"{latest_run_id}_{timestamp}"


@dataclass(frozen=True)
class Lake:
    """A data directory that jobs write to. Any report can use its root as input."""

    spark: SparkSession
    root: str

    @property
    def gold(self) -> SnapshotStore:
        """The five marts, which are always published together."""
        return SnapshotStore(self.spark, f"{self.root}/gold")

    @property
    def totals(self) -> SnapshotStore:
        """State accumulated from previous runs for incremental mart updates."""
        return SnapshotStore(self.spark, f"{self.root}/totals")

    @property
    def audits(self) -> SnapshotStore:
        """One version per audit, with its quarantined rows and check results."""
        return SnapshotStore(self.spark, f"{self.root}/audits")

    @property
    def retractions(self) -> SnapshotStore:
        """The report of runs retracted from bronze."""
        return SnapshotStore(self.spark, f"{self.root}/retractions")

    def read(self, table: Table) -> DataFrame:
        return table.read(self.spark, self.root)

    def append(self, table: Table, df: DataFrame, run_id: str, lot: int) -> None:
        """Append one lot of a run. Idempotent: a lot that was already written is left unchanged."""
        lot_dir = lot_folder(table.path(self.root), run_id, lot)
        if not files.has_unmanaged_files(self.spark, lot_dir):
            files.write_once(df, lot_dir)

    def newest_run_id(self) -> str:
        """Return the highest run id among the bronze partition names, or an empty string if there are none."""
        run_dirs = (
            name
            for table in (BRONZE_LISTINGS, BRONZE_INDICATORS)
            for name in files.children(self.spark, table.path(self.root))
            if name.startswith(RUN_FOLDER_PREFIX)
        )
        return max(run_dirs, default="").removeprefix(RUN_FOLDER_PREFIX)
