"""Marts that are updated incrementally from the topic.

Each function takes a message stream, processes all available messages from the checkpoint in
`state_dir`, and returns the current result. The state store holds one row per US state or series.
"""

from pyspark.sql import DataFrame

from hearthmart.marts import gold, silver
from hearthmart.marts.indicators import (
    MORTGAGE_SERIES,
    TOPIC_ORDER,
    latest_observations,
    recency_struct_sql,
)
from hearthmart.marts.totals import with_listing_totals, roll_up
from hearthmart.sources.envelopes import INDICATORS, LISTINGS, route_messages
from hearthmart.streaming.inputs import streamed_listings, streamed_observations
from hearthmart.streaming.runner import update_aggregate


def live_price_stats(messages: DataFrame, state_dir: str) -> DataFrame:
    """Return price statistics and the latest message timestamp for each state."""
    state_totals_df = gold.state_totals(
        with_listing_totals(streamed_listings(messages)), "max(sent_at) AS last_sent_at"
    )
    return update_aggregate(
        gold.state_metrics(state_totals_df, "last_sent_at"), state_dir
    )


def live_latest_indicators(messages: DataFrame, state_dir: str) -> DataFrame:
    """Return the latest observation per series. A late duplicate of an old value never overwrites its revision."""
    latest_df = latest_observations(streamed_observations(messages), TOPIC_ORDER)
    output_df = latest_df.select(
        "series_id", "observation_date", "indicator_value", "msg_offset"
    )
    return update_aggregate(output_df, state_dir, state_partitions=None)


def _recompute_affordability(groups: DataFrame) -> DataFrame:
    rates_df = groups.selectExpr(
        "max(newest_rate).indicator_value AS current_mortgage_rate",
        "count(newest_rate) > 0 AS has_mortgage_series",
    )
    return gold.affordability(groups.filter("NOT is_rate"), rates_df)


def live_affordability(messages: DataFrame, state_dir: str) -> DataFrame:
    """Compute affordability per state from a single stream of listings and mortgage rates.

    The latest rate is aggregated as an extra group alongside the state totals, so a new rate updates every state.
    """
    is_rate = f"dataset = '{INDICATORS}' AND series_id = '{MORTGAGE_SERIES}' AND {silver.IS_STAGED_OBSERVATION}"
    staged_df = (
        route_messages(messages, *silver.LISTING_INPUTS, *silver.OBSERVATION_INPUTS)
        .selectExpr("*", f"{is_rate} AS is_rate")
        .filter(f"is_rate OR dataset = '{LISTINGS}' AND {silver.IS_STAGED_LISTING}")
        .select(
            "is_rate",
            *TOPIC_ORDER,
            *silver.listing_columns(),
            *silver.observation_columns(),
        )
    )
    latest_rate_sql = (
        f"max(if(is_rate, {recency_struct_sql(TOPIC_ORDER)}, NULL)) AS newest_rate"
    )
    aggregated_df = roll_up(
        with_listing_totals(staged_df), ["is_rate", "state"], latest_rate_sql
    )
    return gold.sort_for_display(
        gold.AFFORDABILITY,
        update_aggregate(aggregated_df, state_dir, _recompute_affordability),
    )
