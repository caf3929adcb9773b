"""Named queries for the history tables and reports over a data directory.

Stateful queries load unprocessed runs into a stored table in `num_batches` batches, each committed as a new
version. The table is stored under `state_dir`, or in a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.history import movements, survival
from hearthmart.history.backfill import overview_by_run
from hearthmart.history.current_listings import (
    merge_listings,
    read_current_listings,
    read_stored_listings,
)
from hearthmart.history.indicator_history import (
    merge_observations,
    read_indicator_history,
    compute_revision_stats,
    read_stored_observations,
)
from hearthmart.history.runs import LEDGER_TABLE, plan_pending_steps, read_calendar
from hearthmart.marts import gold
from hearthmart.marts.inputs import Bronze, read_listings
from hearthmart.marts.silver import stage_indicators
from hearthmart.sources.lake import Lake
from hearthmart.sources.run_files import LOT_COLUMNS
from hearthmart.sources.scratch import make_scratch_folder
from hearthmart.sources.snapshots import SnapshotStore
from hearthmart.sources.tables import BRONZE_INDICATORS, BRONZE_LISTINGS

DEFAULT_BATCHES = 2


def upsert_current_listings(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert new runs into a stored table with the current version of each address."""
    store = SnapshotStore(spark, state_dir or make_scratch_folder(spark))
    for (batch,) in plan_pending_steps(
        store,
        {LEDGER_TABLE: BRONZE_LISTINGS.with_lots.read(spark, data_dir)},
        num_batches,
    ):
        merge_listings(store, batch)
    return read_stored_listings(store)


def upsert_indicator_history(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert new runs into a stored table with one row per series and date, tracking revisions."""
    store = SnapshotStore(spark, state_dir or make_scratch_folder(spark))
    for (batch,) in plan_pending_steps(
        store,
        {LEDGER_TABLE: BRONZE_INDICATORS.with_lots.read(spark, data_dir)},
        num_batches,
    ):
        merge_observations(store, stage_indicators(batch, "run_id", *LOT_COLUMNS))
    return read_stored_observations(store)


def _read_listings_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_listings(spark, data_dir), read_calendar(spark, data_dir)


def dedupe_resent_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct listing, with its first and last run and its run and row counts."""
    return movements.distinct_listings(*_read_listings_and_calendar(spark, data_dir))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 price history of each address."""
    return movements.build_price_periods(*_read_listings_and_calendar(spark, data_dir))


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and removed listings, price cuts and price rises per state between consecutive runs."""
    return movements.compute_market_movement(
        *_read_listings_and_calendar(spark, data_dir)
    )


def backfill_overview_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national overview as of each run."""
    calendar = read_calendar(spark, data_dir, (BRONZE_LISTINGS, BRONZE_INDICATORS))
    return overview_by_run(*Bronze.read(spark, data_dir), calendar)


def repeat_listing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an asking price index per state and run from matched homes, controlling for changes in listing mix."""
    return movements.compute_repeat_price_index(
        *_read_listings_and_calendar(spark, data_dir)
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves per state: the share of new listings still on the market after each number of runs."""
    return survival.compute_survival_curves(
        read_current_listings(spark, data_dir), read_calendar(spark, data_dir)
    )


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and magnitude of revisions to each series' originally published values."""
    return compute_revision_stats(read_indicator_history(spark, data_dir))
