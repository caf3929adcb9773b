"""Test that merges into the stored tables are idempotent and independent of batch order."""

import re

import pytest
from pyspark.sql.functions import col, raise_error

from hearthmart.crosscheck import build_sql
from hearthmart.history import queries
from hearthmart.history.current_listings import merge_listings, read_stored_listings
from hearthmart.history.indicator_history import (
    merge_observations,
    read_stored_observations,
)
from hearthmart.history.runs import filter_by_runs, read_calendar, split_into_batches
from hearthmart.marts.inputs import read_observations
from hearthmart.sources.lake import Lake
from hearthmart.sources.snapshots import SnapshotStore
from hearthmart.sources.tables import BRONZE_INDICATORS, BRONZE_LISTINGS
from tests.odd_tables import RUNS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bronze_indicators,
    bronze_listings,
    make_listing,
    observation,
    get_physical_plan,
    collect_rows,
    write_table,
)

OUT_OF_ORDER_RUN_BATCHES = [RUNS[1::2], RUNS[0::2], RUNS[1:3]]


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, f"{tmp_path}/store")


def corrupt_run_files(lake_root, run_id):
    for path in lake_root.glob(f"*/run_id={run_id}/**/*.parquet"):
        path.write_text("made unreadable for the test")


def test_batches_cover_all_runs_in_order():
    assert split_into_batches("abcde", 2) == [["a", "b"], ["c", "d", "e"]]
    assert split_into_batches("a", 2) == [[], ["a"]]


def test_merge_listings_handles_out_of_order_and_replayed_runs(
    spark, odd_data_dir, store
):
    for batch in OUT_OF_ORDER_RUN_BATCHES:
        merge_listings(
            store, filter_by_runs(BRONZE_LISTINGS.read(spark, odd_data_dir), batch)
        )
    assert_matches_sql(
        read_stored_listings(store), build_sql("upsert_current_listings"), odd_data_dir
    )


def test_failed_merge_preserves_previous_snapshot(spark, store):
    merge_listings(store, bronze_listings(spark, [make_listing(price=1)]))
    next_batch_df = bronze_listings(
        spark, [make_listing(run_id="r2", price=2)]
    ).repartition(1)
    with pytest.raises(Exception, match="lost"):
        merge_listings(
            store, next_batch_df.withColumn("bed", raise_error("lost").cast("string"))
        )
    assert collect_rows(read_stored_listings(store), "price", "active") == [(1.0, True)]


def test_merge_observations_handles_out_of_order_and_replayed_runs(
    spark, odd_data_dir, store
):
    for batch in OUT_OF_ORDER_RUN_BATCHES:
        merge_observations(
            store, filter_by_runs(read_observations(spark, odd_data_dir), batch)
        )
    assert_matches_sql(
        read_stored_observations(store),
        build_sql("upsert_indicator_history"),
        odd_data_dir,
    )


def test_upsert_merges_only_new_runs(spark, tmp_path, store):
    lake = Lake(spark, str(tmp_path))
    for run_id, price in (("r1", 100), ("r2", 300)):
        lake.append(
            BRONZE_LISTINGS,
            bronze_listings(spark, [make_listing(price=price)]).drop("run_id"),
            run_id,
            0,
        )
        queries.upsert_current_listings(spark, lake.root, store.root)
        corrupt_run_files(tmp_path, run_id)
    current_df = queries.upsert_current_listings(spark, lake.root, store.root)
    assert collect_rows(current_df, "price", "first_run_id", "last_run_id") == [
        (300.0, "r1", "r2")
    ]
    assert store.versions() == [1, 2]


def test_backfill_discovers_runs_from_partition_paths_of_both_tables(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    rates_df = bronze_indicators(
        spark, [observation("MORTGAGE30US", "2025-03-06", 6.5)]
    )
    lake.append(
        BRONZE_LISTINGS,
        bronze_listings(spark, [make_listing()]).drop("run_id"),
        "r1",
        0,
    )
    lake.append(BRONZE_INDICATORS, rates_df.drop("run_id"), "r2", 0)
    overviews_df = queries.backfill_overview_by_run(spark, lake.root)
    expected = [("r1", 1, None), ("r2", 1, 6.5)]
    assert_same_rows(
        overviews_df.select("run_id", "total_listings", "current_mortgage_rate"),
        expected,
    )

    for run_id in ("r1", "r2"):
        corrupt_run_files(tmp_path, run_id)
    calendar_df = read_calendar(spark, lake.root, (BRONZE_LISTINGS, BRONZE_INDICATORS))
    assert collect_rows(calendar_df, "run_id", "run_no") == [("r1", 1), ("r2", 2)]


def test_repeat_index_excludes_new_listings_and_includes_large_price_changes(
    spark, tmp_path
):
    prices_by_street = {
        "kept": [100, 90, 90],
        "slashed": [200, 80, 10],
        "mansion": [None, 9000, 9000],
    }
    listings = [
        make_listing(run_id=f"r{run}", street=street, price=price)
        for street, prices_by_run in prices_by_street.items()
        for run, price in enumerate(prices_by_run)
    ]
    write_table(tmp_path, BRONZE_LISTINGS, listings)
    expected = [("r0", "S", 0, None, 100.0, 100.0), ("r1", "S", 2, -40.0, 60.0, 60.0)]
    expected += [("r2", "S", 3, -50.0, 30.0, 60.0)]
    assert_same_rows(queries.repeat_listing_index(spark, str(tmp_path)), expected)


def test_time_on_market_right_censors_active_listings(spark, tmp_path):
    runs_by_street = {
        "there from the start": "1234",
        "quick": "2",
        "slower": "23",
        "unsold": "234",
        "just listed": "4",
    }
    listings = [
        make_listing(run_id=run_id, street=street)
        for street, run_ids in runs_by_street.items()
        for run_id in run_ids
    ]
    write_table(tmp_path, BRONZE_LISTINGS, listings)
    expected = [
        ("S", 1, 1, 1, 4, 0.75),
        ("S", 2, 1, 0, 2, 0.375),
        ("S", 3, 0, 1, 1, 0.375),
    ]
    assert_same_rows(queries.time_on_market(spark, str(tmp_path)), expected)


def test_dedupe_counts_duplicates_when_runs_exceed_one_bitmask(spark, tmp_path):
    run_ids = [f"r{number:03d}" for number in range(150)]
    resent_listings = [
        make_listing(run_id=run_id, price=price)
        for run_id in run_ids
        for price in ("0", "-0.0")
    ]
    write_table(
        tmp_path,
        BRONZE_LISTINGS,
        resent_listings
        + [make_listing(run_id=run_id, street=None) for run_id in run_ids[62::64]],
    )
    deduped_df = queries.dedupe_resent_listings(spark, str(tmp_path)).select(
        "first_run_id", "last_run_id", "runs", "copies"
    )
    assert_same_rows(deduped_df, [("r000", "r149", 150, 300), ("r062", "r126", 2, 2)])


def test_price_history_partially_aggregates_before_single_shuffle_by_address(
    spark, odd_data_dir
):
    plan = get_physical_plan(queries.listing_price_history(spark, odd_data_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    after_shuffle, up_to_shuffle = re.sub(r"#\d+", "", plan).split(
        "Exchange hashpartitioning"
    )
    assert (
        re.match(r"\(city, street, state, \d+\)", up_to_shuffle)
        and "partial_max" in up_to_shuffle
    )
    assert after_shuffle.count("Sort [") == 1 and "HashAggregate" not in after_shuffle


def test_price_history_handles_duplicates_nulls_and_edge_case_prices(spark, tmp_path):
    prices_by_street = {
        "": [[7], [7, 7, "TBD", None], [7], [7]],
        "crowded": [range(500), range(500), range(400), [399]],
        "gaps": [[5], ["TBD"], [None], [5]],
        "not finite": [["nan", "inf"], ["NaN"], ["inf", 1], ["-inf"]],
        "zero": [["0"], ["-0.0"], [], ["-0"]],
        None: [[1], [1], [1], [1]],
    }
    listings = [
        make_listing(run_id=f"r{run}", street=street, price=price)
        for street, prices_by_run in prices_by_street.items()
        for run, prices in enumerate(prices_by_run)
        for price in prices
    ]
    write_table(
        tmp_path,
        BRONZE_LISTINGS,
        [
            *listings,
            make_listing(state=None),
            make_listing(city=None),
            make_listing(run_id=None),
        ],
    )
    periods_df = queries.listing_price_history(spark, str(tmp_path)).withColumn(
        "price", col("price").cast("string")
    )
    expected = [
        ("", 1, "7.0", "r0", None, 4),
        ("crowded", 1, "499.0", "r0", "r2", 2),
        ("crowded", 2, "399.0", "r2", None, 2),
        ("gaps", 1, "5.0", "r0", "r1", 1),
        ("gaps", 2, "5.0", "r3", None, 1),
        ("not finite", 1, "NaN", "r0", "r2", 2),
        ("not finite", 2, "Infinity", "r2", "r3", 1),
        ("not finite", 3, "-Infinity", "r3", None, 1),
        ("zero", 1, "0.0", "r0", "r2", 2),
        ("zero", 2, "0.0", "r3", None, 1),
    ]
    assert_same_rows(periods_df.drop("state", "city"), expected)


def test_price_history_handles_run_id_hash_collisions(spark, tmp_path):
    first, second = "r125287", "r193168"
    assert spark.sql(f"SELECT hash('{first}') = hash('{second}')").first()[0]
    write_table(
        tmp_path,
        BRONZE_LISTINGS,
        [make_listing(run_id=first, price=2), make_listing(run_id=second, price=1)],
    )
    periods_df = queries.listing_price_history(spark, str(tmp_path)).select(
        "price", "valid_from", "valid_to"
    )
    assert_same_rows(periods_df, [(2.0, first, second), (1.0, second, None)])
