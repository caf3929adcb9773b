"""Test the marts on inputs small enough to verify by hand."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthmart.catalog import get_named_queries
from hearthmart.marts import cards, gold, queries
from hearthmart.marts.indicators import current_rates, latest_observations
from hearthmart.marts.inputs import Bronze, read_rates, read_totals
from hearthmart.marts.silver import stage_indicators, stage_listings
from hearthmart.marts.totals import with_listing_totals
from hearthmart.sources.lake import Lake
from hearthmart.sources.scratch import materialize
from hearthmart.sources.tables import BRONZE_LISTINGS
from tests.support import (
    assert_same_rows,
    bronze_indicators,
    bronze_listings,
    make_listing,
    observation,
    get_physical_plan,
    collect_rows,
)

LISTINGS = [
    make_listing(
        state="A", city="X", price=200_000, bed=2, house_size=1000, acre_lot=0.1234
    ),
    make_listing(state="A", city="X", price=300_000, bed="2.5", house_size=3000),
    make_listing(state="A", city="X", price="TBD", bed=3, house_size=0),
    make_listing(state="A", city="X", price=None, bed=1),
    make_listing(state="B", city="X", price=1_000_000, house_size=0),
    make_listing(state="C", city=None, price="n/a", bed=-1),
    make_listing(state=None, city="Y", price=100_000, bed=0, house_size=500),
]
OBSERVATIONS = [
    observation("MORTGAGE30US", "2025-01-02", 7.0),
    observation("MORTGAGE30US", "2025-01-09", 6.0),
    observation("MORTGAGE30US", "2025-01-16", "."),
    observation("CSUSHPINSA", "2024-12-01", 320.5),
]


def compute_listing_totals(spark, listings=LISTINGS):
    return with_listing_totals(stage_listings(bronze_listings(spark, listings)))


def compute_current_rates(spark, observations=OBSERVATIONS):
    return current_rates(
        stage_indicators(bronze_indicators(spark, observations), "run_id")
    )


def test_price_stats(spark):
    expected = [
        ("A", 3, 250_000.0, 150.0, 300_000.0, 200_000.0, 6.0, 320.5),
        ("B", 1, 1e6, 0.0, 1e6, 1e6, 6.0, 320.5),
        ("C", 1, None, 0.0, None, None, 6.0, 320.5),
    ]
    assert (
        sorted(
            collect_rows(
                gold.price_stats(
                    compute_listing_totals(spark), compute_current_rates(spark)
                )
            )
        )
        == expected
    )


def test_city_stats(spark):
    expected = [
        ("A", "X", 3, 250_000.0, 250_000.0, 150.0, 2.7, 1333.0),
        ("B", "X", 1, 1e6, 1e6, 0.0, None, 0.0),
    ]
    assert (
        sorted(collect_rows(gold.city_stats(compute_listing_totals(spark)))) == expected
    )


def test_segments_in_display_order(spark):
    assert collect_rows(
        gold.sort_for_display(
            gold.PROPERTY_SEGMENTS,
            gold.property_segments(compute_listing_totals(spark)),
        )
    ) == [
        ("Studio", 0, 1, 100_000.0, 200.0, 500.0, None),
        ("2-Bed", 2, 1, 200_000.0, 200.0, 1000.0, 0.123),
        ("3-Bed", 3, 2, 300_000.0, 100.0, 1500.0, None),
        ("5+ Bed", 5, 1, None, 0.0, None, None),
        ("Unknown", 6, 1, 1e6, 0.0, 0.0, None),
    ]


def test_overview_counts_distinct_city_names(spark):
    overview_df = gold.market_overview(
        compute_listing_totals(spark), compute_current_rates(spark)
    )
    assert collect_rows(overview_df) == [
        (6, 3, 2, 400_000.0, 250_000.0, 166.67, 6.0, 320.5)
    ]


def test_affordability_in_display_order(spark):
    affordability_df = gold.affordability(
        compute_listing_totals(spark), compute_current_rates(spark)
    )
    assert collect_rows(
        gold.sort_for_display(gold.AFFORDABILITY, affordability_df)
    ) == [
        ("A", 250_000.0, 6.0, 1199.10, "$$"),
        ("B", 1e6, 6.0, 4796.40, "$$$$"),
        ("C", None, 6.0, None, "$$$$"),
    ]
    assert collect_rows(cards.tier_distribution(affordability_df)) == [
        ("$$", 1),
        ("$$$$", 2),
    ]
    assert collect_rows(
        cards.payment_by_state(affordability_df), "state", "sort_rank"
    ) == [("A", 1), ("B", 2), ("C", 3)]


def test_dashboard_cards_in_display_order(spark):
    bronze = Bronze(
        bronze_listings(spark, LISTINGS), bronze_indicators(spark, OBSERVATIONS)
    )
    dashboard = cards.dashboard(
        {name: materialize(mart_df) for name, mart_df in bronze.gold_marts().items()}
    )
    rows_by_card = {name: collect_rows(card_df) for name, card_df in dashboard.items()}
    assert len(rows_by_card) == 17 and all(rows_by_card.values())
    assert rows_by_card["national_median_price"] == [(250_000.0,)]
    assert rows_by_card["avg_price_by_state"] == [
        ("C", None),
        ("B", 1e6),
        ("A", 250_000.0),
    ]
    assert rows_by_card["total_listings_by_state"] == [("A", 3), ("B", 1), ("C", 1)]
    assert rows_by_card["price_range_by_state"] == [
        ("C", None, None),
        ("B", 1e6, 1e6),
        ("A", 200_000.0, 300_000.0),
    ]
    assert [segment for segment, _ in rows_by_card["avg_sqft_by_segment"]] == [
        "Studio",
        "2-Bed",
        "3-Bed",
        "5+ Bed",
        "Unknown",
    ]


def test_overview_returns_one_row_for_empty_input(spark):
    overview_df = gold.market_overview(
        compute_listing_totals(spark, []), compute_current_rates(spark, [])
    )
    assert collect_rows(overview_df) == [(0, 0, 0, None, None, 0.0, None, None)]


def test_affordability_is_empty_only_when_no_rate_was_reported(spark):
    def collect_affordability(rate):
        rates_df = compute_current_rates(
            spark, [OBSERVATIONS[-1], observation("MORTGAGE30US", "2025-01-02", rate)]
        )
        return collect_rows(
            gold.affordability(
                compute_listing_totals(spark, [make_listing()]), rates_df
            )
        )

    assert collect_affordability(".") == []
    assert collect_affordability("ND") == [("S", 100_000.0, None, None, "$$$$")]
    assert collect_affordability("0") == [("S", 100_000.0, 0.0, None, "$$$$")]


def test_latest_observation_is_selected_even_if_value_is_unparseable(spark):
    observations = [
        observation("revised", "2025-01-02", 9, "r1"),
        observation("revised", "2025/1/2", 5, "r2"),
        observation("revised", "2025-01-02", "ND", "r2"),
        observation("revised", "soon", 1, "r3"),
        observation("unreadable", "2025-01-01", 1),
        observation("unreadable", "2025-01-02", "6,5"),
        observation("undated", "2025", 2),
        observation(None, "2025-01-01", "nan"),
    ]
    latest_df = latest_observations(
        stage_indicators(bronze_indicators(spark, observations), "run_id")
    )
    expected = [
        ("revised", 5.0),
        ("unreadable", None),
        ("undated", 2.0),
        (None, math.nan),
    ]
    assert_same_rows(latest_df.select("series_id", "indicator_value"), expected)


def test_staging_unions_run_files_with_different_schemas(spark, tmp_path):
    file_contents = [
        {"run_id": ["r1"], "price": [12_345_678.9], "bed": [2.5], "zip_code": [601.0]},
        {"run_id": ["r2"], "price": [7], "bed": ["2.5"], "agent": ["ignored"]},
        {"run_id": ["r3"], "price": ["8"], "acre_lot": [0.5], "zip_code": [601]},
    ]
    (tmp_path / "bronze_listings.parquet").mkdir()
    for index, columns in enumerate(file_contents):
        pq.write_table(
            pa.table(columns),
            tmp_path / "bronze_listings.parquet" / f"part-{index}.parquet",
        )
    staged_df = queries.union_bronze_generations(spark, str(tmp_path))
    expected = [
        ("r1", 12_345_678.9, 2, "601.0", None),
        ("r2", 7.0, 3, None, None),
        ("r3", 8.0, None, "601", 0.5),
    ]
    assert (
        sorted(
            collect_rows(
                staged_df, "run_id", "price", "bedrooms", "zip_code", "acre_lot"
            )
        )
        == expected
    )

    Lake(spark, str(tmp_path)).append(
        BRONZE_LISTINGS, spark.sql("SELECT '9' AS price"), "r4", 0
    )
    assert sorted(
        collect_rows(queries.stg_listings(spark, str(tmp_path)), "price")
    ) == [(7,), (8,), (9,), (12_345_678.9,)]
    overview_df = queries.gold_market_overview(spark, str(tmp_path))
    assert collect_rows(overview_df, "total_listings", "national_median_price") == [
        (4, 8.5)
    ]


@pytest.mark.parametrize(
    "name",
    [gold.CITY_STATS, gold.MARKET_OVERVIEW, "geo_drilldown_rollup"]
    + ["card_most_expensive_cities", "card_most_listed_cities"],
)
def test_means_and_medians_scan_listings_once(
    spark, small_data_dir, written_plans, name
):
    result_df = get_named_queries()[name](spark, small_data_dir)
    scans = [
        line
        for line in "".join([*written_plans, get_physical_plan(result_df)]).splitlines()
        if "FileScan" in line
    ]
    [listings_scan] = [scan for scan in scans if "price:string" in scan]
    assert "acre_lot" not in listings_scan and "street" not in listings_scan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data_dir):
    plan = get_physical_plan(gold.city_stats(read_totals(spark, small_data_dir)))
    assert "IsNotNull(price), IsNotNull(state), IsNotNull(city)" in plan
    assert not any(
        unwanted in plan
        for unwanted in ("remarks", "street", "acre_lot", "percentile", "Python")
    )
    assert "In(series_id" in read_rates(
        spark, small_data_dir
    )._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "partial_max" in get_physical_plan(
        queries.latest_indicators(spark, small_data_dir)
    )
