"""Streaming monitors for topic traffic.

Each function takes a message stream, processes all available messages from the checkpoint in
`state_dir`, and returns the current result. State grows at most with elapsed time, never with message volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, from_json, lag, when

from hearthmart.functions.clock import DAY, time_bucket, utc_minute
from hearthmart.marts.silver import CITY, HAS_CITY, IS_STAGED_LISTING
from hearthmart.operators.frames import aggregate
from hearthmart.sources.envelopes import LISTINGS, route_messages, routing_counts
from hearthmart.streaming.runner import update_aggregate, upsert_changed_groups

IDLE_SECONDS = 10

# The sketch's count error is at most 3.5 / TRACKED_CITIES of all listings, which is under 0.0005.
# This threshold therefore keeps every city with a share of at least 0.005 and none below 0.004.
TRACKED_CITIES = 10_000
LARGE_CITY_SHARE = 0.0045


def minute_counts(messages: DataFrame, state_dir: str) -> DataFrame:
    """Count listings, indicators, dropped messages and bytes per one-minute window of `sent_at`."""
    total_bytes = expr("sum(coalesce(octet_length(value), 0)) AS total_bytes")
    by_minute = route_messages(messages).groupBy(
        utc_minute("sent_at").alias("window_start")
    )
    return upsert_changed_groups(
        by_minute.agg(*routing_counts(), total_bytes), "window_start", state_dir
    )


def _merge_spans(spans_df: DataFrame, partition_key: Column) -> DataFrame:
    """Merge non-overlapping time spans that share a `partition_key` and are at most `IDLE_SECONDS` apart."""
    window_spec = Window.partitionBy("part").orderBy("first_sent_at")
    idle_deadline = lag(expr(f"last_sent_at + INTERVAL {IDLE_SECONDS} SECONDS")).over(
        window_spec
    )
    sessionized_df = (
        spans_df.withColumn("part", partition_key)
        .withColumn("follows_gap", col("first_sent_at") > idle_deadline)
        .withColumn("burst", count_if("follows_gap").over(window_spec))
    )
    return aggregate(
        sessionized_df,
        ["part", "burst"],
        "min(first_sent_at) AS first_sent_at",
        "max(last_sent_at) AS last_sent_at",
        *(
            f"sum({column}) AS {column}"
            for column in ("messages", "listing_records", "indicator_records")
        ),
    ).drop("part", "burst")


def _bursts_from_slots(slots_df: DataFrame) -> DataFrame:
    """Merge time slots into bursts per day first, so only bursts near midnight are shuffled to a single task."""
    daily_bursts_df = _merge_spans(slots_df, time_bucket("first_sent_at", DAY))
    margin = expr(f"INTERVAL {IDLE_SECONDS} SECONDS")
    within_one_day = time_bucket(col("first_sent_at") - margin, DAY) == time_bucket(
        col("last_sent_at") + margin, DAY
    )
    return _merge_spans(daily_bursts_df, when(within_one_day, col("first_sent_at")))


def publish_bursts(messages: DataFrame, state_dir: str) -> DataFrame:
    """Sessionize messages into bursts separated by gaps longer than `IDLE_SECONDS`.

    A session window would shuffle an entire burst to one task. Instead, the stream is pre-aggregated
    into time slots of `IDLE_SECONDS`, which are too short to contain a gap, and only the slots are merged.
    """
    slots_df = (
        route_messages(messages)
        .groupBy(time_bucket("sent_at", IDLE_SECONDS).alias("slot"))
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            count("*").alias("messages"),
            *routing_counts(),
        )
    )
    return _bursts_from_slots(upsert_changed_groups(slots_df, "slot", state_dir))


def large_cities(messages: DataFrame, state_dir: str) -> DataFrame:
    """Find cities with roughly 0.5% or more of all listings, using a fixed-size frequent-items sketch."""
    top_k = int(1 / LARGE_CITY_SHARE * 1.2)
    sketch_df = (
        route_messages(messages, *CITY, "price")
        .filter(f"dataset = '{LISTINGS}' AND {IS_STAGED_LISTING} AND {HAS_CITY}")
        .selectExpr(
            f"approx_top_k(to_json(array(state, city)), {top_k}, {TRACKED_CITIES}) AS frequent",
            "count(*) AS all_listings",
        )
    )
    cities_df = (
        sketch_df.selectExpr(
            "inline(frequent) AS (place, approx_listings)", "all_listings"
        )
        .filter(col("approx_listings") >= col("all_listings") * LARGE_CITY_SHARE)
        .withColumn("place", from_json("place", "array<string>"))
        .selectExpr(
            "place[0] AS state", "place[1] AS city", "approx_listings", "all_listings"
        )
    )
    return update_aggregate(cities_df, state_dir)
