"""Indicator history: one row per series and date, with its original and latest value.

As with the current listings, rows are merged using only min and max, so batches can be merged in
any order and any number of times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from hearthmart.functions.numeric import is_finite
from hearthmart.history.runs import LEDGER_TABLE, extend_ledger
from hearthmart.marts.inputs import read_observations
from hearthmart.operators.frames import aggregate, filter_barrier
from hearthmart.sources.snapshots import SnapshotStore

_KEY = ("series_id", "observation_date")
_TABLE = "observations"


def _to_versions(observations: DataFrame) -> DataFrame:
    is_valid = "series_id IS NOT NULL AND observation_date IS NOT NULL AND indicator_value IS NOT NULL"
    typed = filter_barrier(observations, "observation_date", "indicator_value")
    return typed.filter(is_valid).selectExpr(
        *_KEY,
        "indicator_value",
        "indicator_value AS original_value",
        "run_id AS first_run_id",
        "run_id AS last_run_id",
        "false AS revised",
    )


def _merge_versions(versions: DataFrame) -> DataFrame:
    # Select the first run's maximum value: negation reverses the sort order of all values except NaN.
    earliest_expr = "min(struct(first_run_id, NOT isnan(original_value), -original_value, original_value))"
    return aggregate(
        versions,
        _KEY,
        "max(struct(last_run_id, indicator_value)) AS latest",
        f"{earliest_expr} AS earliest",
        "bool_or(revised) OR min(indicator_value) <> max(indicator_value) AS revised",
    ).selectExpr(
        *_KEY,
        "latest.indicator_value",
        "earliest.original_value",
        "earliest.first_run_id",
        "latest.last_run_id",
        "revised",
    )


def build_indicator_history(observations: DataFrame) -> DataFrame:
    """Aggregate silver observations (with run_id) into one row per series and date, dropping null keys and values."""
    return _merge_versions(_to_versions(observations))


def read_indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `build_indicator_history` to all runs in a data directory."""
    return build_indicator_history(read_observations(spark, data_dir))


def merge_observations(store: SnapshotStore, observations: DataFrame) -> None:
    """Upsert a batch of observations by series and date. Each run covers every series in full."""
    merged = _merge_versions(store.union_with(_TABLE, _to_versions(observations)))
    store.publish({_TABLE: merged, LEDGER_TABLE: extend_ledger(store, observations)})


def read_stored_observations(store: SnapshotStore) -> DataFrame:
    """Read the history in `store`, equivalent to `build_indicator_history` over all merged batches."""
    return store.read(_TABLE)


def compute_revision_stats(history: DataFrame) -> DataFrame:
    """Compute the count and magnitude of revisions per series from the output of `build_indicator_history`.

    A `mean_revision` far from 0 indicates bias in the originally published values. Revisions to or from a
    non-finite value are counted but excluded from the mean and maximum.
    """
    revision = expr("indicator_value - original_value")
    return aggregate(
        history.withColumn(
            "revision", when(col("revised") & is_finite(revision), revision)
        ),
        ["series_id"],
        "count(*) AS observations",
        "count_if(revised) AS revised_observations",
        "avg(revision) AS mean_revision",
        "max(abs(revision)) AS largest_revision",
        "min(observation_date) FILTER (WHERE revised) AS oldest_revised_date",
    )
