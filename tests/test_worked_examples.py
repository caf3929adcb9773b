"""Test named queries against hand-computed results on small inputs, and check their invariants on edge-case data."""

import math
from collections import defaultdict
from datetime import date
from itertools import pairwise

import pytest

from hearthmart.catalog import get_named_queries
from hearthmart.marts.indicators import MORTGAGE_SERIES, PRICE_INDEX_SERIES
from hearthmart.sources.tables import (
    BRONZE_INDICATORS,
    BRONZE_LISTINGS,
    LISTING_NOTICES,
    TOPIC_MESSAGES,
)
from tests.support import (
    START,
    assert_same_rows,
    make_listing,
    make_listing_message,
    message,
    observation,
    make_observation_message,
    collect_rows,
    write_table,
)

# From a mortgage table: the monthly payment per dollar borrowed for thirty years at 6% and at 3%.
AT_6_PERCENT = 0.005995505251527569
AT_3_PERCENT = 0.004216040337294559
RATE = [observation(MORTGAGE_SERIES, "2025-01-02", 6)]
TIMELINE = [
    observation(MORTGAGE_SERIES, "2019-06-01", 0),
    observation(MORTGAGE_SERIES, "2020-06-01", 3),
    observation(PRICE_INDEX_SERIES, "2020-01-01", 100),
    observation(PRICE_INDEX_SERIES, "2025-01-02", 200),
    *RATE,
]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(name, listings=(), observations=()):
        write_table(tmp_path, BRONZE_LISTINGS, listings)
        write_table(tmp_path, BRONZE_INDICATORS, observations)
        return get_named_queries()[name](spark, str(tmp_path))

    return run_query


@pytest.fixture
def odd(spark, odd_data_dir):
    """Return a query runner for the edge-case tables that sorts by `columns` and groups by the first `num_keys`."""

    def run_query(name, num_keys, *columns):
        groups = defaultdict(list)
        for row in collect_rows(
            get_named_queries()[name](spark, odd_data_dir).orderBy(*columns), *columns
        ):
            groups[row[:num_keys]].append(row[num_keys:])
        assert groups
        return groups

    return run_query


def make_listings_with_prices(*prices, **fields):
    return [make_listing(price=price, **fields) for price in prices]


def make_listings_by_run(**prices_by_street):
    return [
        make_listing(run_id=f"r{n}", street=street, price=price)
        for street in prices_by_street
        for n, price in enumerate(prices_by_street[street])
    ]


def test_city_affordability(ask, odd):
    listings = make_listings_with_prices(
        100_000, 250_000, 500_000, 1_000_000, 0, "inf", "TBD"
    )
    assert_same_rows(
        ask("city_affordability", listings, RATE),
        [("S", "C", 4, (1199.10 + 2398.20) / 2, 1, 1, 1, 1)],
    )
    assert ask("city_affordability", listings, TIMELINE[:1]).isEmpty()
    cities = odd(
        "city_affordability", 0, "listings", "tier_1", "tier_2", "tier_3", "tier_4"
    )[()]
    assert all(count == sum(tiers) for count, *tiers in cities)


def test_affordability_history(ask, odd):
    expected = [
        ("S", date(2019, 6, 1), 0.0, None, None, None),
        ("S", date(2020, 6, 1), 3.0, 100.0, 125_000.0, 100_000 * AT_3_PERCENT),
        ("S", date(2025, 1, 2), 6.0, 200.0, 250_000.0, 200_000 * AT_6_PERCENT),
    ]
    assert_same_rows(
        ask(
            "affordability_history",
            make_listings_with_prices(2e5, 3e5)
            + make_listings_with_prices("TBD", state="T"),
            TIMELINE,
        ),
        expected,
    )
    assert (
        len(
            set(
                map(
                    tuple,
                    odd(
                        "affordability_history", 1, "state", "observation_date"
                    ).values(),
                )
            )
        )
        == 1
    )


def test_budget_reach_by_rate(ask, odd):
    """At 3% the payments are 843, 1686 and 3373; at 6% they are 1199, 2398 and 4796."""
    affordable_counts = {
        (3.0, 1000): 1,
        (3.0, 2000): 2,
        (3.0, 3500): 3,
        (6.0, 1000): 0,
        (6.0, 2000): 1,
        (6.0, 3500): 2,
    }
    result_df = ask(
        "budget_reach_by_rate",
        make_listings_with_prices(250_000, 500_000, 1_000_000, -1),
        TIMELINE,
    )
    assert_same_rows(
        result_df,
        [("S", *key, 3, count, count / 3) for key, count in affordable_counts.items()],
    )
    for counts_by_rate in odd(
        "budget_reach_by_rate",
        2,
        "state",
        "monthly_budget",
        "mortgage_rate",
        "affordable",
    ).values():
        assert all(lower[1] >= higher[1] for lower, higher in pairwise(counts_by_rate))


def test_mortgage_amortization(ask):
    balance = 200_000.0
    payment = 200_000 * AT_6_PERCENT
    expected = []
    for year in range(1, 31):
        opening_balance = balance
        for _ in range(12):
            balance += balance * 0.005 - payment
        expected.append(
            (
                "S",
                "C",
                year,
                12 * payment - (opening_balance - balance),
                opening_balance - balance,
                balance,
            )
        )
    schedule_df = ask(
        "mortgage_amortization",
        make_listings_with_prices(1, 250_000, 9e9)
        + make_listings_with_prices(0, city="free"),
        RATE,
    )
    assert_same_rows(schedule_df, expected)
    assert collect_rows(
        schedule_df.selectExpr("sum(principal_paid)", "min(end_balance)")
    ) == [(pytest.approx(200_000), 0)]


def test_indicators_at_previous_sale(ask):
    sale_dates = [
        "2001-01-01",
        "2020/5/31",
        "2020-06-01",
        "2020-06-01",
        "2099-01-01",
        "2020-02-30",
        None,
    ]
    result_df = ask(
        "indicators_at_previous_sale",
        [make_listing(prev_sold_date=sale_date) for sale_date in sale_dates],
        TIMELINE,
    )
    expected = [
        (date(2001, 1, 1), None, None, None),
        (date(2020, 5, 31), 0.0, 100.0, 2.0),
    ]
    expected += [(date(2020, 6, 1), 3.0, 100.0, 2.0)] * 2 + [
        (date(2099, 1, 1), 6.0, 200.0, 1.0)
    ]
    assert_same_rows(
        result_df.select("sold_on", "rate_then", "index_then", "index_growth"), expected
    )


def test_geo_drilldown_rollup(ask, odd):
    listings = make_listings_with_prices(
        100, zip_code="601.0", house_size=10
    ) + make_listings_with_prices(200, zip_code="00601-0042")
    listings += (
        make_listings_with_prices(600, zip_code="unknown")
        + make_listings_with_prices(700, city=None, zip_code="601")
        + make_listings_with_prices("TBD", state=None)
    )
    expected = [
        ("nation", None, None, None, 5, 400.0, 400.0, 10.0),
        ("state", "S", None, None, 4, 400.0, 400.0, 10.0),
        ("city", "S", "C", None, 3, 300.0, 200.0, 10.0),
        ("zip", "S", "C", "00601", 2, 150.0, 150.0, 10.0),
    ]
    assert_same_rows(ask("geo_drilldown_rollup", listings), expected)
    columns = ("state", "city", "total_listings", "median_price")
    cities = odd("geo_drilldown_rollup", 1, "geo_level", *columns)["city",]
    assert repr(cities) == repr(odd("gold_city_stats", 0, *columns)[()])


def test_state_segment_stats(ask, odd):
    listings = (
        make_listings_with_prices(100, 200, "TBD", bed=2)
        + make_listings_with_prices("TBD")
        + make_listings_with_prices(600, 900, bed=2, state=None)
    )
    expected = [
        ("S", "2-Bed", 3, 0.75, 150.0, 400.0, 0.375),
        ("S", "Unknown", 1, 0.25, None, None, None),
    ]
    assert_same_rows(ask("state_segment_stats", listings), expected)
    for shares in odd("state_segment_stats", 1, "state", "share_of_state").values():
        assert sum(share for (share,) in shares) == pytest.approx(1)


def test_price_outliers_by_city(ask):
    """Q1 is 20 and Q3 is 40, so the IQR outlier bounds are -10 and 70."""
    prices = [-11, -10, 15, 20, 25, 28, 30, 33, 35, 40, 70, 71, 71, "inf"]
    result_df = ask(
        "price_outliers_by_city",
        make_listings_with_prices(*prices)
        + make_listings_with_prices(5, 5, 5, city="all equal"),
    )
    expected = [
        (-11.0, 20.0, 40.0, "low"),
        (71.0, 20.0, 40.0, "high"),
        (71.0, 20.0, 40.0, "high"),
    ]
    assert_same_rows(result_df.select("price", "q1", "q3", "side"), expected)


def test_unify_place_spellings(ask, odd):
    cities = ["La Cañada", "La Cañada", " la  cañada", "La Canada", "b", "B"]
    result_df = ask(
        "unify_place_spellings", [make_listing(city=city) for city in cities]
    )
    expected = [
        (cities[0], 2, cities[0], 3),
        (cities[2], 1, cities[0], 3),
        (cities[3], 1, cities[3], 1),
    ]
    assert_same_rows(
        result_df.drop("state", "main_state"),
        [*expected, ("b", 1, "B", 2), ("B", 1, "B", 2)],
    )
    canonical_by_place = odd(
        "unify_place_spellings", 2, "state", "city", "main_state", "main_city"
    )
    assert all(
        canonical_by_place.get(canonical) == [canonical]
        for [canonical] in canonical_by_place.values()
    )


def test_suggest_missing_places(ask):
    places = [("S", "A")] * 3 + [
        ("T", "B"),
        (None, None),
        ("T", None),
        (None, "elsewhere"),
    ]
    result_df = ask(
        "suggest_missing_places",
        [
            make_listing(state=state, city=city, zip_code="601")
            for state, city in places
        ],
    )
    expected = [
        (None, None, "S", "A", 0.75),
        ("T", None, "T", "B", 1.0),
        (None, "elsewhere", None, None, None),
    ]
    assert_same_rows(result_df.drop("zip5", "listings"), expected)


def test_market_areas_by_shared_zip(ask):
    places = [
        ("S", "c", "1"),
        ("S", "b", "1.0"),
        ("S", "b", "2"),
        ("S", "a", "00002"),
        ("S", "a", None),
    ]
    places += [("S", "alone", None), ("T", "abroad", "1")]
    for repeats in (1, 2):
        listings = [
            make_listing(state=state, city=city, zip_code=zip_code)
            for state, city, zip_code in places
        ] * repeats
        expected = [("S", city, "a", 3, 5 * repeats) for city in "abc"]
        expected += [
            ("S", "alone", "alone", 1, repeats),
            ("T", "abroad", "abroad", 1, repeats),
        ]
        assert_same_rows(ask("market_areas_by_shared_zip", listings), expected)


def test_city_price_size_fit(ask):
    """The fit 100 + 5x has a residual sum of squares of 15,000; the total sum of squares is 20,000."""
    homes = [
        ("C", 10, 100),
        ("C", 20, 300),
        ("C", 30, 200),
        ("C", 0, 5),
        ("flat", 1, 7),
        ("flat", 2, 7),
        ("one", 9, 9),
    ]
    listings = [
        make_listing(street=size, city=city, house_size=size, price=price)
        for city, size, price in homes
    ]
    expected = [
        ("S", "C", 3, 100.0, 5.0, 0.25),
        ("S", "flat", 2, 7.0, 0.0, None),
        ("S", "one", 1, None, None, None),
    ]
    assert_same_rows(ask("city_price_size_fit", listings + listings[:1]), expected)


def test_listing_price_history(ask, odd):
    listings = make_listings_by_run(
        a=[5, 5, None, 5, 4, 5]
    ) * 2 + make_listings_with_prices(1, run_id="r1", street="a")
    expected = [
        (1, 5.0, "r0", "r2", 2),
        (2, 5.0, "r3", "r4", 1),
        (3, 4.0, "r4", "r5", 1),
        (4, 5.0, "r5", None, 1),
    ]
    assert_same_rows(
        ask("listing_price_history", listings).drop("state", "city", "street"), expected
    )
    for periods in odd(
        "listing_price_history", 3, "state", "city", "street", "valid_from", "valid_to"
    ).values():
        assert all(earlier[1] <= later[0] for earlier, later in pairwise(periods))


def test_run_to_run_changes(ask):
    listings = make_listings_by_run(
        cut=[200, 150, 150], free=[0, -1, -1], up=[1, 2, 2], same=[4, 4, 4]
    )
    listings += make_listings_by_run(gone=[1, "TBD"], new=[None, 3, 3])
    expected = [("r1", "S", 1, 1, 2, 1, 1, 25.0), ("r2", "S", 0, 0, 0, 0, 5, None)]
    assert_same_rows(ask("run_to_run_changes", listings * 2), expected)


def test_backfill_overview_by_run(ask, odd):
    listings = make_listings_with_prices(
        100, 200, house_size=10
    ) + make_listings_with_prices(900, run_id="r3", state="T")
    rates = [
        observation(MORTGAGE_SERIES, "2025-01-02", rate, run_id)
        for rate, run_id in ((7, "r0"), (6, "r2"))
    ]
    expected = [
        ("r0", 0, 0, 0, None, None, 0.0, 7.0, None),
        ("r1", 2, 1, 1, 150.0, 150.0, 15.0, 7.0, None),
        ("r2", 2, 1, 1, 150.0, 150.0, 15.0, 6.0, None),
        ("r3", 3, 2, 1, 400.0, 200.0, 15.0, 6.0, None),
    ]
    assert_same_rows(ask("backfill_overview_by_run", listings, rates), expected)
    columns = (
        "total_listings",
        "total_states",
        "total_cities",
        "national_median_price",
    )
    *_, latest_overview = odd(
        "backfill_overview_by_run", 1, "run_id", *columns
    ).values()
    assert latest_overview == odd("gold_market_overview", 0, *columns)[()]


def test_indicator_revisions(ask):
    values_by_date = {
        "2025-01-01": [1, 1],
        "2025-02-01": [5, 2],
        "2025-03-01": [1, 2],
        "2025-04-01": [1, "."],
    }
    observations = [
        observation("X", day, value, f"r{n}")
        for day, run_values in values_by_date.items()
        for n, value in enumerate(run_values)
    ]
    assert_same_rows(
        ask("indicator_revisions", observations=observations),
        [("X", 4, 2, -1.0, 3.0, date(2025, 2, 1))],
    )


def test_profile_bronze_columns(ask):
    listings = make_listings_with_prices(
        "5", "5.0", "inf", bed="2.5"
    ) + make_listings_with_prices("", None, city="", bed="3+")
    expected = [("price", 1, 4, 1, 5.0, 5.0), ("bed", 0, 2, 2, 3.0, 3.0)]
    expected += [("city", 0, 2, 0, None, None), ("state", 0, 1, 0, None, None)]
    expected += [
        (name, 5, 0, 0, None, None)
        for name in ("zip_code", "bath", "house_size", "acre_lot")
    ]
    assert_same_rows(
        ask("profile_bronze_columns", listings),
        [("r1", name, 5, *stats) for name, *stats in expected],
    )


def test_duplicate_address_check(ask):
    listings = (
        make_listings_with_prices("5", "5.0", 7, None, street="a")
        + make_listings_with_prices("TBD", "TBD", street="b")
        + make_listings_with_prices(1, 1, street=None)
    )
    expected = [
        ("r1", "S", "C", "a", 3, 2, 5.0, 7.0),
        ("r1", "S", "C", "b", 2, 0, None, None),
    ]
    assert_same_rows(
        ask(
            "duplicate_address_check", listings + make_listings_by_run(resent=[1, 1, 1])
        ),
        expected,
    )


def test_indicator_freshness_check(ask):
    observations = [
        observation("fresh", f"2025-01-{day}", 1, "r2")
        for day in ("01", "08", "31", "31")
    ]
    observations += [
        observation("stale", "2025-01-21", 1),
        observation("stale", "2025-03-01", ".", "r2"),
    ]
    observations += [
        observation("undated", "soon", 1),
        observation(None, "2026-01-01", 1, "r3"),
    ]
    expected = [
        ("fresh", "r2", 2, 3, date(2025, 1, 31), 0, 23),
        ("stale", "r2", 1, 1, date(2025, 1, 21), 10, None),
        ("undated", "r1", 2, 0, None, None, None),
    ]
    assert_same_rows(
        ask("indicator_freshness_check", observations=observations), expected
    )


def test_price_drift_between_runs(ask, odd):
    """At a price of 2, the empirical CDF is 3/4 for the first run and 1/3 for the second."""
    listings = make_listings_by_run(
        a=[1, 2, 2], b=[2, 3, 3], c=[2, 4, 4], d=[3, "nan"]
    ) + make_listings_with_prices(1, run_id="r2", state="T")
    expected = [
        ("r1", "S", 3, 4, 3 / 4 - 1 / 3),
        ("r2", "S", 3, 3, 0.0),
        ("r2", "T", 1, 0, None),
    ]
    assert_same_rows(ask("price_drift_between_runs", listings), expected)
    assert all(
        gap is None or 0 <= gap <= 1
        for (gap,) in odd("price_drift_between_runs", 0, "max_cdf_gap")[()]
    )


def test_reconcile_topic_to_marts(ask, odd, tmp_path):
    # The truncated message is synthetic test data.
    values = [
        b'{"price"',
        make_listing_message(state="S"),
        make_listing_message(price="TBD"),
        make_listing_message(price=1, state=""),
    ]
    values += [
        b'{"price": 1, "state": "S", "city": "C"}',
        *(make_observation_message("X", "2025", v) for v in ("1", ".")),
    ]
    write_table(
        tmp_path,
        TOPIC_MESSAGES,
        [*map(message, range(7), values), message(7, None, seconds=-7201)],
    )
    expected = [
        (date(2025, 3, 12), 1, 1, 0, 0, 0, 0, 0, 0, 0),
        (date(2025, 3, 13), 7, 1, 4, 2, 3, 2, 1, 1, 1),
    ]
    assert_same_rows(ask("reconcile_topic_to_marts"), expected)
    daily_counts = odd(
        "reconcile_topic_to_marts",
        0,
        "messages",
        "dropped",
        "listing_records",
        "indicator_records",
    )[()]
    assert all(
        message_count == sum(routed_counts)
        for message_count, *routed_counts in daily_counts
    )


def test_rate_lead_on_series(ask):
    """After a flat first year, the series' year-over-year growth is -2 times the rate lagged by three months."""
    rates = [4 + math.sin(month**2) for month in range(24)]
    values_by_series = {
        MORTGAGE_SERIES: rates,
        "led": [100] * 12 + [100 - 2 * rate for rate in rates[9:21]],
        "flat": [1] * 24,
    }
    months = [f"{year}-{month}-1" for year in (2020, 2021) for month in range(1, 13)]
    observations = [
        observation(name, month, value)
        for name in values_by_series
        for month, value in zip(months, values_by_series[name])
    ]
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(
            ask("rate_lead_on_series", observations=observations + observations)
        )
    }
    assert actual.keys() == {
        (name, lag) for name in ("led", "flat") for lag in range(13)
    }
    assert (actual["led", 3], actual["flat", 3]) == (
        pytest.approx((12, -1, -2)),
        (12, None, None),
    )
    assert all(abs(actual["led", lag][1]) < 0.9 for lag in range(13) if lag != 3)


def test_sale_to_list_by_city(ask, tmp_path):
    status_updates = [
        ("a", "sold", 1),
        ("a", " Sold ", 110),
        ("b", "sold", 160),
        ("unlisted", "sold", 900),
    ]
    status_updates += [
        ("c", "sold", 100),
        ("c", "relisted", None),
        ("d", "sold", 100),
        ("d", "sold", 0),
    ]
    notices = [
        make_listing(street=street)
        | {"notice_id": n, "reported_at": START, "status": status, "sale_price": price}
        for n, (street, status, price) in enumerate(status_updates)
    ]
    write_table(tmp_path, LISTING_NOTICES, notices)
    result_df = ask(
        "sale_to_list_by_city",
        make_listings_by_run(a=[500, 100], b=[200], c=[100], d=[100]),
    )
    assert_same_rows(result_df, [("S", "C", 3, 160.0, 2, 1, 1, (1.1 + 0.8) / 2)])
