import math
import random
from collections import defaultdict

import numpy as np
import pytest

from hearthmart.analytics import queries
from hearthmart.analytics.approximate import estimate_market_overview
from hearthmart.analytics.comparables import estimate_value_from_comparables
from hearthmart.analytics.matching import match_relisted_homes
from hearthmart.analytics.outliers import sigma_clip_prices
from hearthmart.analytics.price_fits import fit_mix_adjusted_prices
from hearthmart.crosscheck import build_sql
from hearthmart.history.current_listings import (
    build_current_listings,
    read_current_listings,
)
from hearthmart.marts.inputs import read_listings
from hearthmart.marts.silver import stage_listings
from hearthmart.operators.components import connected_components
from hearthmart.sources.tables import BRONZE_LISTINGS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bronze_listings,
    make_listing,
    collect_rows,
    write_table,
)


def test_comparables_handle_chunk_boundaries_and_tied_sizes(spark, tmp_path):
    rng = random.Random(1)
    sizes = [1000] * 40 + [rng.randrange(970, 1030) for _ in range(80)] + [5, 90_000]
    listings = [
        make_listing(street=f"{n} Elm", bed=3, house_size=size, price=1000 + n)
        for n, size in enumerate(sizes)
    ]
    write_table(
        tmp_path,
        BRONZE_LISTINGS,
        [*listings, make_listing(street="alone", bed=1, house_size=1000)],
    )
    valuations_df = estimate_value_from_comparables(
        read_current_listings(spark, str(tmp_path)), sizes_per_chunk=4
    )
    assert_matches_sql(valuations_df, build_sql("comparable_listing_prices"), tmp_path)


def test_street_matching_links_only_within_edit_distance_one(spark):
    spellings_by_home = {
        "12 Elm St": [
            "12 Elm St",
            "12 elm  st.",
            "12 Elms St",
            "12 Elms Sé",
            "12 lms Sé",
        ],
        "12 Lem Rd": ["12 Lem Rd"],
        "12 Elm Rd": ["12 Elm Rd"],
        "13 Elm St": ["13 Elm St"],
        "Elm St": ["Elm St"],
        "Elm St.": ["Elm St."],
        "7": ["7", "7\U0001f3e0"],
        "9 " + "a" * 100_000: ["9 " + "a" * 100_000, "9 " + "a" * 99_999 + "b"],
        "9 " + "ab" * 50_000: ["9 " + "ab" * 50_000],
    }
    expected = [
        (street, home, len(streets))
        for home, streets in spellings_by_home.items()
        for street in streets
    ]
    listings = [make_listing(street=street) for street, _, _ in expected] + [
        make_listing(street="12 Elm Sq", bed=2)
    ]
    matched_df = match_relisted_homes(
        build_current_listings(bronze_listings(spark, listings))
    )
    assert_same_rows(
        matched_df.select("street", "home_street", "spellings"),
        [*expected, ("12 Elm Sq", "12 Elm Sq", 1)],
    )


@pytest.mark.parametrize(
    "query", [queries.link_relisted_addresses, queries.market_areas_by_shared_zip]
)
def test_distributed_connected_components_match_reference_sql(
    spark, odd_data_dir, monkeypatch, query
):
    monkeypatch.setattr(connected_components, "__defaults__", (2, 0))
    assert_matches_sql(
        query(spark, odd_data_dir), build_sql(query.__name__), odd_data_dir
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    prices = [250_000.0, 250_000.01] * 20 + [
        250_000 * math.exp(1e-6 * 8**step) for step in range(7)
    ]
    clipped_df = sigma_clip_prices(
        stage_listings(
            bronze_listings(spark, [make_listing(price=price) for price in prices])
        )
    )
    assert collect_rows(clipped_df, "kept", "removed", "rounds", "max_price") == [
        (40, 7, 7, 250_000.01)
    ]


def test_mix_adjustment_matches_dense_least_squares(spark):
    """Studios are collinear with one city, so only the minimum-norm solution determines their effect."""
    rng = random.Random(2)
    rows = [
        (f"c{rng.randrange(8)}", rng.choice([1, 2, 3, None])) for _ in range(200)
    ] + [("island", 0)] * 3
    rows += [("pair", 4), ("pair", 5), ("pair", 5)]
    log_prices = np.array([rng.gauss(12 + 0.3 * (bed or 0), 0.4) for _, bed in rows])
    cities = sorted({city for city, _ in rows})
    city_dummies = np.array(
        [[city == name for name in cities] for city, _ in rows], dtype=float
    )
    segment_dummies = np.array(
        [[bed == count for count in (0, 1, 2, 3, 4, 5, None)] for _, bed in rows],
        dtype=float,
    )
    scaled = segment_dummies / np.sqrt(segment_dummies.sum(axis=0))
    city_pinv = np.linalg.pinv(city_dummies)
    effects = (
        scaled
        @ np.linalg.lstsq(
            scaled - city_dummies @ city_pinv @ scaled, log_prices, rcond=1e-10
        )[0]
    )
    levels = zip(
        city_dummies.sum(axis=0),
        np.exp(city_pinv @ log_prices),
        np.exp(city_pinv @ (log_prices - effects)),
    )

    listings = [
        make_listing(city=city, bed=bed, price=math.exp(log_price))
        for (city, bed), log_price in zip(rows, log_prices)
    ]
    invalid_listings = [
        make_listing(city="c0", price=price) for price in (0, "nan", "inf", "TBD")
    ] + [make_listing(city=None)]
    adjusted_df = fit_mix_adjusted_prices(
        stage_listings(bronze_listings(spark, listings + invalid_listings))
    )
    assert_same_rows(
        adjusted_df,
        [
            ("S", city, int(n), raw, adjusted)
            for city, (n, raw, adjusted) in zip(cities, levels)
        ],
    )


def test_approx_overview_is_within_error_bounds(spark, large_data_dir):
    columns = zip(
        *collect_rows(read_listings(spark, large_data_dir), "state", "city", "price")
    )
    states, cities, prices = (
        [value for value in column if value is not None] for column in columns
    )
    [(_, approx_states, approx_cities, mean, median)] = collect_rows(
        queries.approx_market_overview(spark, large_data_dir)
    )
    assert [approx_states, approx_cities] == pytest.approx(
        [len(set(states)), len(set(cities))], rel=0.05, abs=2
    )
    assert mean == pytest.approx(np.mean(prices), abs=0.0051)
    assert (
        max(np.sum(np.array(prices) < median), np.sum(np.array(prices) > median))
        <= 0.501 * len(prices) + 1
    )


def test_approx_overview_counts_empty_names_and_ranks_nan_highest(spark):
    def build_overview(*prices):
        listings = [make_listing(state="", city=None, price=price) for price in prices]
        return estimate_market_overview(
            stage_listings(bronze_listings(spark, listings))
        )

    assert_same_rows(build_overview("nan", 1, 2), [(3, 1, 0, math.nan, 2.0)])
    assert_same_rows(build_overview("nan", "nan", 2), [(3, 1, 0, math.nan, math.nan)])
    assert_same_rows(build_overview(), [(0, 0, 0, None, None)])


def test_approx_city_quantiles_are_within_error_bounds(spark, large_data_dir):
    prices_by_city = defaultdict(list)
    for *city, price in collect_rows(
        read_listings(spark, large_data_dir), "state", "city", "price"
    ):
        if None not in (*city, price) and math.isfinite(price):
            prices_by_city[tuple(city)].append(price)
    estimates = collect_rows(queries.approx_city_quantiles(spark, large_data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        city: len(values) for city, values in prices_by_city.items()
    }
    for state, city, count, *quantiles in estimates:
        values = np.array(prices_by_city[state, city])
        for fraction, estimate in zip((0.1, 0.25, 0.5, 0.75, 0.9), quantiles):
            assert np.sum(values < estimate) <= (fraction + 0.01) * count + 1
            assert np.sum(values > estimate) <= (1.01 - fraction) * count + 1
