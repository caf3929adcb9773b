"""Listing-level tables updated incrementally from the topic.

Each job resumes a message stream from its checkpoint in `state_dir`, processes the available messages, and
returns the stored table. Writes are append-only, and each micro-batch writes only its changes. State grows
with the number of listings and never expires, so run these jobs with Spark's RocksDB state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, pmod, try_divide
from pyspark.sql.types import StructType

from hearthmart.functions.clock import MINUTE, time_bucket
from hearthmart.functions.mortgage import affordability_tier, quoted_payment
from hearthmart.functions.numeric import is_finite
from hearthmart.marts.indicators import TOPIC_ORDER, mortgage_rate_literal
from hearthmart.marts.silver import ADDRESS, CITY, HAS_ADDRESS, HOME_FACTS
from hearthmart.operators.frames import aggregate
from hearthmart.operators.lookup import LookupTable
from hearthmart.operators.ordered import with_previous
from hearthmart.sources.scratch import materialize
from hearthmart.streaming.inputs import streamed_listings
from hearthmart.streaming.runner import BatchLog, process_available

# Messages with the same sent_at are split into blocks of this many offsets.
OFFSETS_PER_BLOCK = 100_000
# The changelog is partitioned into this many address hash buckets, so a small batch reads only a few partitions.
ADDRESS_BUCKETS = 16

_PRICE_CHANGE_COLUMNS = (
    "bucket",
    *ADDRESS,
    *TOPIC_ORDER,
    "minute",
    "price",
    "old_price",
)
_PAYMENT_COLUMNS = (
    "msg_offset bigint, state string, city string, price double, est_monthly_payment double,"
    " affordability_tier string, city_median_price double, price_to_median double"
)


def distinct_listings(messages: DataFrame, state_dir: str) -> DataFrame:
    """Deduplicate listings across the whole stream, regardless of how far apart duplicates arrive.

    The state store holds each listing's first and last batch timestamps, which are equal only when it is new.
    Unlike `dropDuplicates`, this aggregation combines duplicates map-side, before the shuffle.
    """
    listings = streamed_listings(messages).select(*ADDRESS, *HOME_FACTS)
    listing_log = BatchLog(
        messages.sparkSession, f"{state_dir}/listings", listings.schema
    )
    timestamped_listings = listings.withColumn("batch_time", current_timestamp())
    flagged_listings = aggregate(
        timestamped_listings,
        listings.columns,
        "min(batch_time) = max(batch_time) AS is_new",
    )

    def append_new_listings(batch: DataFrame, batch_id: int) -> None:
        listing_log.append_stateful(batch.filter("is_new").drop("is_new"), batch_id)

    process_available(flagged_listings, state_dir, append_new_listings, "update")
    return listing_log.read()


def listing_payments(
    messages: DataFrame, city_stats: DataFrame, rates: DataFrame, state_dir: str
) -> DataFrame:
    """Enrich each listing with its monthly payment at the lake's mortgage rate and its price-to-city-median ratio."""
    medians = LookupTable(
        city_stats.selectExpr(*CITY, "median_price AS city_median_price"), CITY
    )
    payment = quoted_payment(col("price"), mortgage_rate_literal(rates)).alias(
        "est_monthly_payment"
    )
    listings = streamed_listings(messages).select("msg_offset", *CITY, "price", payment)

    def enrich(batch: DataFrame) -> DataFrame:
        return medians.attach_to(batch, "left").select(
            *batch.columns,
            affordability_tier(col("est_monthly_payment")).alias("affordability_tier"),
            "city_median_price",
            try_divide("price", "city_median_price").alias("price_to_median"),
        )

    payment_log = BatchLog(
        messages.sparkSession,
        f"{state_dir}/payments",
        StructType.fromDDL(_PAYMENT_COLUMNS),
    )
    process_available(
        listings,
        state_dir,
        lambda batch, batch_id: payment_log.append(enrich(batch), batch_id),
    )
    return payment_log.read()


def _detect_price_changes(prices: DataFrame) -> DataFrame:
    """Return each address's first price and every later price that differs from the previous one (`old_price`)."""
    # Limit skew: even a placeholder address that fills a delivery with one timestamp is spread across many tasks.
    blocks = [
        expr(f"struct(sent_at, msg_offset DIV {OFFSETS_PER_BLOCK})"),
        col("minute"),
    ]
    lagged_prices = with_previous(
        prices, ADDRESS, blocks, TOPIC_ORDER, "price", "old_price"
    )
    return lagged_prices.filter("price IS DISTINCT FROM old_price")


def _net_changelog_entries(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the insertions (1) and retractions (-1) of each price change, dropping those that cancel out."""
    return aggregate(
        entries, [*_PRICE_CHANGE_COLUMNS, *extra_keys], "int(sum(sign)) AS sign"
    ).filter("sign <> 0")


def _compute_corrections(
    new_prices: DataFrame, price_log: BatchLog, changelog: BatchLog
) -> DataFrame:
    """Return changelog entries that correct each address's price changes, from its earliest new message onward."""
    earliest_minute, buckets = new_prices.selectExpr(
        "min(minute)", "collect_set(bucket)"
    ).first()
    affected_addresses = LookupTable(
        aggregate(new_prices, ADDRESS, "min(minute) AS since"), ADDRESS
    )
    stored_changes = materialize(
        _net_changelog_entries(
            affected_addresses.attach_to(
                changelog.read().filter(col("bucket").isin(buckets))
            ),
            "since",
        )
    )
    is_recent = col("minute") >= col("since")
    last_change_sql = (
        "max(struct(sent_at, msg_offset, minute, price, bucket, since)) AS last"
    )
    baseline_prices = aggregate(
        stored_changes.filter(~is_recent), ADDRESS, last_change_sql
    ).select(*ADDRESS, "last.*")
    recent_prices = affected_addresses.attach_to(
        price_log.read().filter(col("minute") >= earliest_minute)
    ).filter(is_recent)
    recomputed_changes = (
        _detect_price_changes(baseline_prices.unionByName(recent_prices))
        .filter(is_recent)
        .withColumn("sign", lit(1))
    )
    return _net_changelog_entries(
        recomputed_changes.unionByName(
            stored_changes.filter(is_recent).withColumn("sign", lit(-1))
        )
    )


def price_changes(messages: DataFrame, state_dir: str) -> DataFrame:
    """Return each message whose price differs from the previous price sent for the same address.

    A late-arriving message can create or invalidate a change, so all prices are logged. Each batch rereads
    that log from its earliest message onward, using Parquet statistics to skip older files. Differences
    are appended to a changelog as insertions and retractions of price changes.
    """
    spark = messages.sparkSession
    listings = (
        streamed_listings(messages).filter(HAS_ADDRESS).filter(is_finite("price"))
    )
    bucket = pmod(F.hash(*ADDRESS), lit(ADDRESS_BUCKETS)).alias("bucket")
    prices = listings.select(
        bucket,
        *ADDRESS,
        *TOPIC_ORDER,
        time_bucket("sent_at", MINUTE).alias("minute"),
        "price",
    )
    price_log = BatchLog(spark, f"{state_dir}/prices", prices.schema)
    changelog_schema = prices.selectExpr("*", "price AS old_price", "1 AS sign").schema
    changelog = BatchLog(
        spark, f"{state_dir}/turning_points", changelog_schema, ("bucket",)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        price_log.append(batch, batch_id)
        new_prices = price_log.read(batch_id)
        initial_entries = _detect_price_changes(new_prices).withColumn("sign", lit(1))
        new_entries = (
            _compute_corrections(new_prices, price_log, changelog)
            if batch_id
            else initial_entries
        )
        changelog.append(new_entries.hint("rebalance", "bucket"), batch_id)

    process_available(prices, state_dir, process_batch)
    return _net_changelog_entries(
        changelog.read().filter("old_price IS NOT NULL")
    ).selectExpr(
        "msg_offset",
        "sent_at",
        *ADDRESS,
        "old_price",
        "price AS new_price",
        "try_divide(100 * (price - old_price), old_price) AS change_pct",
    )
