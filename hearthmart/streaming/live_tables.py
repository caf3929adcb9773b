"""Lake tables that are updated from the topic, each stored under `live/<name>` with its own checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthmart.marts import gold
from hearthmart.marts.inputs import read_rates
from hearthmart.sources.lake import Lake
from hearthmart.sources.topic import Topic
from hearthmart.streaming import listing_feeds, live_marts, monitors

_TOPIC_ONLY_BUILDERS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "price_stats": live_marts.live_price_stats,
    "latest_indicators": live_marts.live_latest_indicators,
    "affordability": live_marts.live_affordability,
    "minute_counts": monitors.minute_counts,
    "publish_bursts": monitors.publish_bursts,
    "large_cities": monitors.large_cities,
    "distinct_listings": listing_feeds.distinct_listings,
    "price_changes": listing_feeds.price_changes,
}
_LISTING_PAYMENTS = "listing_payments"

LIVE_TABLES = (*_TOPIC_ONLY_BUILDERS, _LISTING_PAYMENTS)


def update_live_table(table_name: str, topic: Topic, lake: Lake) -> DataFrame:
    """Update one of `LIVE_TABLES` with the topic's unprocessed messages and return it."""
    state_dir = f"{lake.root}/live/{table_name}"
    if table_name == _LISTING_PAYMENTS:
        city_stats_df = lake.gold.read(gold.CITY_STATS)
        rates_df = read_rates(lake.spark, lake.root)
        return listing_feeds.listing_payments(
            topic.stream(), city_stats_df, rates_df, state_dir
        )
    return _TOPIC_ONLY_BUILDERS[table_name](topic.stream(), state_dir)
