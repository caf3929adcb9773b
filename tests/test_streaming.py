"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts.

All messages, including the malformed ones, are synthetic test data.
"""

import os
import random
from collections import Counter

import pytest

from hearthmart.catalog import get_named_queries
from hearthmart.crosscheck import has_sql, build_sql
from hearthmart.sources.tables import BRONZE_INDICATORS, BRONZE_LISTINGS
from hearthmart.streaming import queries, runner
from hearthmart.streaming.runner import SMALL_STATE_PARTITIONS
from tests.odd_tables import generate_edge_case_messages
from tests.support import (
    assert_matches_sql,
    publish_messages,
    make_listing_message,
    message,
    collect_rows,
)

STREAMING_QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if query.__module__ == queries.__name__ and has_sql(name)
}


@pytest.fixture
def topic_dir(tmp_path):
    return tmp_path / "topic_messages.parquet"


def simulate_uncommitted_first_batch(state_dir):
    """Delete the first batch's checkpoint commit files to simulate a crash between its writes and its commit."""
    for path in state_dir.rglob("commits/*0*"):
        path.unlink()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_out_of_order_stream_with_replay_matches_batch_result(
    spark, odd_data_dir, tmp_path, topic_dir, name
):
    for table in (BRONZE_LISTINGS, BRONZE_INDICATORS):
        (tmp_path / f"{table.name}.parquet").symlink_to(table.path(odd_data_dir))
    messages = generate_edge_case_messages()
    random.Random(4).shuffle(messages)
    query = STREAMING_QUERIES[name]
    state_dir = tmp_path / "state"

    publish_messages(topic_dir, messages[:500])
    query(spark, str(tmp_path), str(state_dir))
    simulate_uncommitted_first_batch(state_dir)
    publish_messages(topic_dir, messages[500:])

    assert_matches_sql(
        query(spark, str(tmp_path), str(state_dir)), build_sql(name), odd_data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_affordability",
        "stream_dedupe_listings",
        "stream_price_changes",
        "stream_publish_bursts",
    ],
)
def test_empty_topic_returns_no_rows(spark, tmp_path, topic_dir, name):
    topic_dir.mkdir()
    assert STREAMING_QUERIES[name](spark, str(tmp_path)).isEmpty()


def test_late_message_merges_two_bursts_across_midnight(spark, tmp_path, topic_dir):
    midnight = 22 * 3600

    def publish_and_get_burst_sizes(first_offset, *times):
        publish_messages(
            topic_dir,
            [
                message(first_offset + n, None, midnight + time)
                for n, time in enumerate(times)
            ],
        )
        bursts_df = queries.stream_publish_bursts(
            spark, str(tmp_path), f"{tmp_path}/state"
        )
        return [row[2] for row in sorted(collect_rows(bursts_df))]

    assert publish_and_get_burst_sizes(0, -20, -10, 10, 20.000001) == [2, 1, 1]
    assert publish_and_get_burst_sizes(9, 0) == [4, 1]


def test_batches_write_only_changed_windows_between_full_snapshots(
    spark, tmp_path, topic_dir, monkeypatch
):
    monkeypatch.setattr(runner, "BATCHES_PER_FULL_COPY", 2)
    state_dir = tmp_path / "state" / "changed_groups"

    def publish_and_get_counts(batch_id, *minutes):
        publish_messages(
            topic_dir,
            [
                message(10 * batch_id + n, None, 60 * minute)
                for n, minute in enumerate(minutes)
            ],
        )
        counts_df = queries.stream_window_counts(
            spark, str(tmp_path), f"{tmp_path}/state"
        )
        stored_row_count = spark.read.parquet(
            f"{state_dir}/log/batch={batch_id}"
        ).count()
        return [
            dropped
            for _, dropped in sorted(collect_rows(counts_df, "window_start", "dropped"))
        ], stored_row_count

    assert publish_and_get_counts(0, 0, 1, 2) == ([1, 1, 1], 3)
    assert publish_and_get_counts(1, 0) == ([2, 1, 1], 1)
    assert publish_and_get_counts(2, 1, 3) == ([2, 2, 1, 1], 4)
    # Replay the full snapshot batch by simulating a crash between its write and its checkpoint commit.
    for path in state_dir.glob("progress/commits/*2*"):
        path.unlink()
    assert publish_and_get_counts(3, 1) == ([2, 3, 1, 1], 1)
    for path in state_dir.glob("log/batch=[01]/**/*.parquet"):
        path.write_text("made unreadable for the test")
    assert publish_and_get_counts(4, 2) == ([2, 3, 2, 1], 4)


def test_approx_top_cities_finds_heavy_hitters_when_cardinality_exceeds_capacity(
    spark, tmp_path, topic_dir
):
    city_counts = {"huge": 20_000, "just in": 300, "just out": 239} | {
        f"village {n}": 1 for n in range(39_461)
    }
    cities = list(Counter(city_counts).elements())
    random.Random(6).shuffle(cities)
    messages = [
        message(n, make_listing_message(price=1, state='S"', city=city))
        for n, city in enumerate(cities)
    ]
    for batch in (messages[:25_000], messages[25_000:]):
        publish_messages(topic_dir, batch)
        actual = collect_rows(
            queries.approx_top_cities(spark, str(tmp_path), f"{tmp_path}/state")
        )
    assert sorted(actual) == [
        ('S"', city, pytest.approx(city_counts[city], abs=60), 60_000)
        for city in ("huge", "just in")
    ]


def test_late_price_corrects_only_subsequent_changes(spark, tmp_path, topic_dir):
    def publish_and_get_changes(*prices_by_hour):
        address = {"state": "S", "city": "C", "street": "1 Elm"}
        publish_messages(
            topic_dir,
            [
                message(hour, make_listing_message(**address, price=price), 3600 * hour)
                for hour, price in prices_by_hour
            ],
        )
        changes_df = queries.stream_price_changes(
            spark, str(tmp_path), f"{tmp_path}/state"
        )
        return sorted(collect_rows(changes_df, "msg_offset", "old_price", "new_price"))

    assert publish_and_get_changes((1, 100), (2, 90), (3, 90), (6, 80)) == [
        (2, 100, 90),
        (6, 90, 80),
    ]
    assert publish_and_get_changes((5, 80), (7, 80)) == [(2, 100, 90), (5, 90, 80)]
    assert publish_and_get_changes((8, "TBD")) == [(2, 100, 90), (5, 90, 80)]
    assert publish_and_get_changes((9, 85)) == [(2, 100, 90), (5, 90, 80), (9, 80, 85)]


def test_late_message_writes_corrections_only_for_its_address(
    spark, tmp_path, topic_dir
):
    def make_price_message(offset, street, price, hour):
        return message(
            offset,
            make_listing_message(state="S", city="C", street=street, price=price),
            3600 * hour,
        )

    publish_messages(
        topic_dir,
        [
            make_price_message(10 * n + hour, f"{n} Elm", 100 - hour, hour)
            for n in range(200)
            for hour in (1, 3)
        ],
    )
    queries.stream_price_changes(spark, str(tmp_path), f"{tmp_path}/state")
    publish_messages(topic_dir, [make_price_message(5000, "7 Elm", 98, 2)])
    assert (
        queries.stream_price_changes(spark, str(tmp_path), f"{tmp_path}/state").count()
        == 201
    )
    corrections_df = spark.read.parquet(f"{tmp_path}/state/turning_points/batch=1")
    assert sorted(collect_rows(corrections_df, "sign", "old_price", "price")) == [
        (-1, 99, 97),
        (1, 98, 97),
        (1, 99, 98),
    ]


def test_deduplicates_listings_without_reading_previous_output(
    spark, tmp_path, topic_dir
):
    publish_messages(
        topic_dir, [message(0, make_listing_message(price="nan", bath="-0.0"))]
    )
    queries.stream_dedupe_listings(spark, str(tmp_path), f"{tmp_path}/state")
    for path in tmp_path.glob("state/listings/**/*.parquet"):
        path.write_text("made unreadable for the test")
    publish_messages(
        topic_dir,
        [
            message(n, make_listing_message(price=price, bath=0))
            for n, price in enumerate(["NaN", 2, "2.0"], 1)
        ],
    )
    queries.stream_dedupe_listings(spark, str(tmp_path), f"{tmp_path}/state")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/state/listings/batch=1"), "price"
    ) == [(2,)]


def test_price_stats_reads_file_with_old_mtime_and_limits_state_partitions(
    spark, tmp_path, topic_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    monkeypatch.setattr(
        session.conf,
        "set",
        lambda *setting: pytest.fail(f"the shared session was given {setting}"),
    )
    publish_messages(topic_dir, [message(0, make_listing_message(price=1, state="S"))])
    queries.stream_price_stats(session, str(tmp_path), f"{tmp_path}/state")
    publish_messages(topic_dir, [message(1, make_listing_message(price=3, state="S"))])
    os.utime(topic_dir / "lot1.parquet", (1, 1))

    stats_df = queries.stream_price_stats(session, str(tmp_path), f"{tmp_path}/state")

    assert collect_rows(stats_df, "total_listings", "avg_price") == [(2, 2.0)]
    assert (
        len(list(tmp_path.glob("state/progress/state/0/[0-9]*")))
        == SMALL_STATE_PARTITIONS
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"
