"""Run ordering and incremental processing for bronze. With about one run a day, run lists stay small at any volume."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, expr, lit

from hearthmart.operators.frames import union_all
from hearthmart.sources.run_files import LOT_COLUMNS, WHOLE_RUN_LOT
from hearthmart.sources.snapshots import SnapshotStore
from hearthmart.sources.tables import BRONZE_LISTINGS, RunTable

# Records each run and batch (`lot`) that a store has processed. A run may receive more batches at any time.
LEDGER_TABLE = "runs"
# Covers centuries of daily runs in a calendar of a few megabytes. Larger calendars are left to adaptive execution.
MAX_BROADCAST_RUNS = 100_000


def run_ids(*tables: DataFrame) -> list[str]:
    """Return the distinct run ids across all tables, oldest first."""
    runs = union_all(table.select("run_id") for table in tables).distinct()
    return sorted(row.run_id for row in runs.collect())


def split_into_batches(runs: Sequence[str], num_batches: int) -> list[list[str]]:
    """Split runs into `num_batches` consecutive batches of near-equal size. With too few runs, some are empty."""
    return [
        list(runs[len(runs) * i // num_batches : len(runs) * (i + 1) // num_batches])
        for i in range(num_batches)
    ]


def _get_batch_column(df: DataFrame, name: str) -> Column:
    return col(name) if name in df.columns else lit(WHOLE_RUN_LOT).cast("bigint")


def get_unprocessed_rows(
    store: SnapshotStore, bronze: DataFrame, ledger: str = LEDGER_TABLE
) -> DataFrame:
    """Return rows from batches not recorded in the stored `ledger`. Partitions of processed batches are pruned."""
    if store.is_empty():
        return bronze
    processed = store.read(ledger).collect()
    whole_runs = [run_id for run_id, batch in processed if batch == WHOLE_RUN_LOT]
    batch_keys = [
        f"{run_id}/{batch}" for run_id, batch in processed if batch != WHOLE_RUN_LOT
    ]
    # `lot` prunes partitions; `landed_lot` filters rows within a partition compacted from old and new batches.
    for batch in (_get_batch_column(bronze, name) for name in LOT_COLUMNS):
        in_whole_run = (batch == WHOLE_RUN_LOT) & col("run_id").isin(whole_runs)
        bronze = bronze.filter(
            ~in_whole_run & ~concat_ws("/", "run_id", batch).isin(batch_keys)
        )
    return bronze


def plan_pending_steps(
    store: SnapshotStore, bronze: Mapping[str, DataFrame], max_steps: int
) -> list[list[DataFrame]]:
    """Split each table's unprocessed rows into at most `max_steps` steps. `bronze` is keyed by ledger name.

    Each step covers consecutive runs. An empty store gets one step even if there are no rows.
    """
    unprocessed = [
        get_unprocessed_rows(store, df, ledger) for ledger, df in bronze.items()
    ]
    pending = [
        runs for runs in split_into_batches(run_ids(*unprocessed), max_steps) if runs
    ]
    if not pending and store.is_empty():
        return [unprocessed]
    return [[filter_by_runs(df, runs) for df in unprocessed] for runs in pending]


def extend_ledger(
    store: SnapshotStore, df: DataFrame, ledger: str = LEDGER_TABLE
) -> DataFrame:
    """Return the stored ledger of processed batches with the batches in `df` added."""
    return store.union_with(
        ledger, df.select("run_id", _get_batch_column(df, "landed_lot").alias("lot"))
    ).distinct()


def filter_by_runs(df: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Filter by literal run ids so that Spark can prune the other runs' partitions."""
    return df.filter(col("run_id").isin(*runs))


def build_run_calendar(*tables: DataFrame) -> DataFrame:
    """Return one row per run with its 1-based `run_no`, `previous_run_id` and `next_run_id`."""
    return _create_calendar(tables[0].sparkSession, run_ids(*tables))


def read_calendar(
    spark: SparkSession, data_dir: str, tables: Sequence[RunTable] = (BRONZE_LISTINGS,)
) -> DataFrame:
    """Build the run calendar for the tables in `data_dir`, taking run ids from directory names where available."""
    return _create_calendar(
        spark,
        sorted(
            {run_id for table in tables for run_id in table.run_ids(spark, data_dir)}
        ),
    )


def _create_calendar(spark: SparkSession, runs: Sequence[str]) -> DataFrame:
    columns = {
        "run_id": pa.array(runs, pa.string()),
        "run_no": pa.array(range(1, len(runs) + 1), pa.int32()),
        "previous_run_id": pa.array([None, *runs][:-1], pa.string()),
        "next_run_id": pa.array([*runs, None][1:], pa.string()),
    }
    calendar = spark.createDataFrame(pa.table(columns))
    return broadcast(calendar) if len(runs) <= MAX_BROADCAST_RUNS else calendar


def alias_calendar(calendar: DataFrame, prefix: str) -> DataFrame:
    """Select `<prefix>_run_id` and `<prefix>_no` from the calendar, for joins that map between run id and number."""
    return calendar.selectExpr(f"run_id AS {prefix}_run_id", f"run_no AS {prefix}_no")


def align_consecutive_runs(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Emit each row under its own run and, with `is_previous` set, under the next run.

    Grouping by run then compares it with the previous run without a self-join. The first run has
    no predecessor and is excluded.
    """
    return (
        df.join(calendar, "run_id")
        .selectExpr("*", "explode(array(false, true)) AS is_previous")
        .filter("if(is_previous, next_run_id, previous_run_id) IS NOT NULL")
        .withColumn("run_id", expr("if(is_previous, next_run_id, run_id)"))
        .selectExpr(*df.columns, "is_previous")
    )
