"""The current version of each address, computed in full or upserted incrementally into a stored table.

The latest version is the maximum of (run, attributes). Max is associative, commutative and idempotent,
so batches can be merged in any order and any number of times, and skewed addresses are aggregated map-side.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from hearthmart.history.runs import LEDGER_TABLE, extend_ledger
from hearthmart.marts.silver import ADDRESS, HAS_ADDRESS, HOME_FACTS, stage_listings
from hearthmart.operators.frames import aggregate, with_scalar_columns
from hearthmart.sources.snapshots import SnapshotStore
from hearthmart.sources.tables import BRONZE_LISTINGS


def _to_versions(bronze: DataFrame) -> DataFrame:
    listings = stage_listings(bronze, "run_id", "street").filter(HAS_ADDRESS)
    return listings.selectExpr(
        *ADDRESS, *HOME_FACTS, "run_id AS first_run_id", "run_id AS last_run_id"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    packed = versions.withColumn("version", struct("last_run_id", *HOME_FACTS))
    addresses = aggregate(
        packed, ADDRESS, "max(version) AS newest", "min(first_run_id) AS first_run_id"
    )
    return addresses.select(
        *ADDRESS,
        *(f"newest.{name}" for name in HOME_FACTS),
        "first_run_id",
        "newest.last_run_id",
    )


def _with_active_flag(addresses: DataFrame, runs: DataFrame) -> DataFrame:
    with_latest_run = with_scalar_columns(
        addresses, runs.selectExpr("max(run_id) AS newest_run_id")
    )
    return with_latest_run.selectExpr(
        *addresses.columns, "last_run_id = newest_run_id AS active"
    )


def build_current_listings(bronze: DataFrame) -> DataFrame:
    """Return the latest record for every address ever seen, flagged `active` if it appears in the latest run."""
    return _with_active_flag(_get_latest_versions(_to_versions(bronze)), bronze)


def read_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `build_current_listings` to all runs in a data directory."""
    return build_current_listings(BRONZE_LISTINGS.read(spark, data_dir))


def merge_listings(store: SnapshotStore, bronze_batch: DataFrame) -> None:
    """Upsert a batch of listings by address. Readers see the previous snapshot until the merge completes.

    The table is fully rewritten: each run resends every listed home, so every file would change anyway.
    """
    addresses = _get_latest_versions(
        store.union_with("addresses", _to_versions(bronze_batch))
    )
    store.publish(
        {"addresses": addresses, LEDGER_TABLE: extend_ledger(store, bronze_batch)}
    )


def read_stored_listings(store: SnapshotStore) -> DataFrame:
    """Read the listings in `store`, equivalent to `build_current_listings` over all merged batches."""
    tables = store.read_all()
    return _with_active_flag(tables["addresses"], tables[LEDGER_TABLE])
