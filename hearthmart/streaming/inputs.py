"""Parse a message stream directly into silver rows, retaining sent_at and msg_offset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthmart.marts.indicators import TOPIC_ORDER
from hearthmart.marts.silver import (
    LISTING_INPUTS,
    OBSERVATION_INPUTS,
    stage_indicators,
    stage_listings,
)
from hearthmart.sources.envelopes import INDICATORS, LISTINGS, route_messages


def streamed_listings(messages: DataFrame) -> DataFrame:
    """Extract silver listings from the messages, including the street column."""
    records = route_messages(messages, *LISTING_INPUTS, "street").filter(
        col("dataset") == LISTINGS
    )
    return stage_listings(records, *TOPIC_ORDER, "street")


def streamed_observations(messages: DataFrame) -> DataFrame:
    """Extract silver indicator observations from the messages."""
    records = route_messages(messages, *OBSERVATION_INPUTS).filter(
        col("dataset") == INDICATORS
    )
    return stage_indicators(records, *TOPIC_ORDER)
