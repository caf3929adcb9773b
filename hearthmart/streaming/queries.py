"""Streaming jobs exposed as named queries over the topic in a data directory.

Each query processes all available messages and returns its persisted result. Reusing a `state_dir`
resumes from its checkpoint; omitting it starts from the beginning in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.functions.casts import to_number
from hearthmart.marts.inputs import read_rates, read_totals
from hearthmart.marts.silver import ADDRESS, CITY, HAS_CITY
from hearthmart.marts.totals import median_prices
from hearthmart.operators.frames import union_all
from hearthmart.sources.envelopes import INDICATORS, LISTINGS
from hearthmart.sources.lake import Lake
from hearthmart.sources.scratch import make_scratch_folder
from hearthmart.sources.tables import LANDED_INDICATORS, LANDED_LISTINGS, TOPIC_MESSAGES
from hearthmart.sources.topic import FolderTopic
from hearthmart.streaming import listing_feeds, live_marts, monitors


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(spark, TOPIC_MESSAGES.path(data_dir)).stream()


def stream_price_stats(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return live price statistics per state."""
    return live_marts.live_price_stats(
        _read_message_stream(spark, data_dir), state_dir or make_scratch_folder(spark)
    )


def stream_latest_indicators(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the latest observation for each series in the stream."""
    return live_marts.live_latest_indicators(
        _read_message_stream(spark, data_dir), state_dir or make_scratch_folder(spark)
    )


def stream_affordability(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return live monthly payments and affordability tiers per state."""
    return live_marts.live_affordability(
        _read_message_stream(spark, data_dir), state_dir or make_scratch_folder(spark)
    )


def stream_window_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return topic traffic counts per one-minute window."""
    return monitors.minute_counts(
        _read_message_stream(spark, data_dir), state_dir or make_scratch_folder(spark)
    )


def stream_publish_bursts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Sessionize topic traffic into bursts, split wherever the publisher was idle for over ten seconds."""
    return monitors.publish_bursts(
        _read_message_stream(spark, data_dir), state_dir or make_scratch_folder(spark)
    )


def approx_top_cities(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the cities that account for a large share of the listing stream, with approximate counts."""
    return monitors.large_cities(
        _read_message_stream(spark, data_dir), state_dir or make_scratch_folder(spark)
    )


def stream_dedupe_listings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Deduplicate the topic's listings, appending each distinct listing once."""
    return listing_feeds.distinct_listings(
        _read_message_stream(spark, data_dir), state_dir or make_scratch_folder(spark)
    )


def stream_listing_payments(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Enrich each streamed listing with its payment, tier and price relative to the lake's city median."""
    city_medians_df = median_prices(read_totals(spark, data_dir).filter(HAS_CITY), CITY)
    return listing_feeds.listing_payments(
        _read_message_stream(spark, data_dir),
        city_medians_df,
        read_rates(spark, data_dir),
        state_dir or make_scratch_folder(spark),
    )


def stream_price_changes(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Detect price decreases and increases per address, in the order the messages were sent."""
    return listing_feeds.price_changes(
        _read_message_stream(spark, data_dir), state_dir or make_scratch_folder(spark)
    )
