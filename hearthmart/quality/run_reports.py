"""Reports that compare consecutive runs to detect replayed, corrupt or swapped input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lag, sha2, struct, to_json, unhex

from hearthmart.functions.numeric import is_finite
from hearthmart.history.runs import align_consecutive_runs
from hearthmart.operators.frames import aggregate
from hearthmart.operators.ordered import value_band, with_running_totals
from hearthmart.sources.tables import LISTING_FIELDS


def replayed_runs(bronze: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the rows each run shares with the previous run, and identify the original run of each full replay.

    Records are hashed with SHA-256, so long remarks are read in full but never shuffled. Two runs are
    equal if their row counts and the 128-bit fingerprints of their (record, copies) pairs match, which
    detects a replay of any earlier run without pairwise comparisons.
    """
    digest = unhex(sha2(to_json(array(*LISTING_FIELDS)), 256)).alias("record")
    record_counts = aggregate(bronze, ["run_id", digest], "count(*) AS copies").join(
        calendar, "run_id"
    )
    last_seen = lag(struct("run_id", "copies")).over(
        Window.partitionBy("record").orderBy("run_no")
    )
    run_stats = aggregate(
        record_counts.withColumn("last_seen", last_seen),
        ["run_id", "previous_run_id"],
        "sum(copies) AS total_rows",
        "sum(if(last_seen.run_id = previous_run_id, least(copies, last_seen.copies), 0)) AS shared_rows",
        "array(bit_xor(xxhash64(1, record, copies)), bit_xor(xxhash64(2, record, copies))) AS fingerprint",
    )
    original_run_id = F.min("run_id").over(
        Window.partitionBy("fingerprint", "total_rows")
    )
    return run_stats.withColumn("original", original_run_id).selectExpr(
        "run_id",
        "total_rows",
        "previous_run_id",
        "shared_rows",
        "nullif(original, run_id) AS replay_of",
    )


def price_drift(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each run's prices and the previous run's, per state."""
    valid_listings = listings.filter("state IS NOT NULL").filter(is_finite("price"))
    counts = aggregate(
        align_consecutive_runs(valid_listings, calendar),
        ["run_id", "state", "price"],
        "count_if(NOT is_previous) AS now",
        "count_if(is_previous) AS before",
    )
    cumulative = with_running_totals(
        counts, ["run_id", "state"], value_band("price"), ["price"], ["now", "before"]
    )
    return aggregate(
        cumulative,
        ["run_id", "state"],
        "max(now_total) AS listings",
        "max(before_total) AS previous_listings",
        "max(abs(try_divide(now_so_far, now_total) - try_divide(before_so_far, before_total))) AS max_cdf_gap",
    )
