"""Dashboard cards. Each reads one gold mart from the lake or the warehouse.

Descending sorts put nulls first to match PostgreSQL. The unpartitioned windows only rank small
inputs: one row per state, one row per segment, or an already limited top-N result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    desc_nulls_first,
    row_number,
)

from hearthmart.marts import gold
from hearthmart.marts.silver import CITY
from hearthmart.marts.totals import roll_up

TOP_CITIES = 20

_HEADLINE_METRICS = (
    "total_listings",
    "national_avg_price",
    "national_median_price",
    "current_mortgage_rate",
    "current_case_shiller_index",
    "national_avg_price_per_sqft",
)
_STATE_RANKS = {
    "price_rank": "avg_price",
    "price_per_sqft_rank": "avg_price_per_sqft",
    "listings_rank": "total_listings",
    "range_rank": "max_price",
}
_SEGMENT_METRICS = ("avg_price", "total_listings", "avg_sqft")


def _rank_by(sort_key: Column) -> Column:
    return F.rank().over(Window.orderBy(sort_key))


def national_kpis(overview: DataFrame) -> DataFrame:
    """Unpivot the six headline metrics into one row each."""
    card_structs = (
        f"struct('{metric}' AS card, {position} AS card_order, double({metric}) AS amount)"
        for position, metric in enumerate(_HEADLINE_METRICS, start=1)
    )
    return overview.selectExpr(f"inline(array({', '.join(card_structs)}))")


def payment_by_state(affordability: DataFrame) -> DataFrame:
    """Rank states by monthly payment in ascending order."""
    rank = _rank_by(asc_nulls_last("est_monthly_payment")).alias("sort_rank")
    return affordability.select(
        "state", "est_monthly_payment", "affordability_tier", rank
    ).orderBy("sort_rank")


def tier_distribution(affordability: DataFrame) -> DataFrame:
    """Count the states in each of the four affordability tiers, omitting empty tiers."""
    return (
        affordability.groupBy("affordability_tier")
        .count()
        .coalesce(1)
        .orderBy("affordability_tier")
    )


def state_rankings(price_stats: DataFrame) -> DataFrame:
    """Rank states for the price, price per square foot, listing count and price range cards."""
    ranks = (
        _rank_by(desc_nulls_first(metric)).alias(name)
        for name, metric in _STATE_RANKS.items()
    )
    metrics = (
        "avg_price",
        "avg_price_per_sqft",
        "total_listings",
        "min_price",
        "max_price",
    )
    return price_stats.select("state", *metrics, *ranks)


def segment_mix(segments: DataFrame) -> DataFrame:
    """Unpivot price, listing count and floor area per bedroom segment for the three bar charts."""
    bars = segments.withColumn(
        "bar_order", row_number().over(Window.orderBy("segment_sort_order"))
    )
    cards = bars.unpivot(
        ["bedroom_segment", "bar_order"], list(_SEGMENT_METRICS), "card", "amount"
    )
    return cards.select("card", "bedroom_segment", "bar_order", "amount")


def _city_order(sort_column: str) -> list[Column | str]:
    return [desc_nulls_first(sort_column), *CITY]


def top_city_stats(totals: DataFrame, sort_column: str) -> DataFrame:
    """Build city mart rows for the top cities from materialized totals, computing medians only for those cities."""
    cities = gold.city_metrics(roll_up(totals, CITY, "double(NULL) AS median_price"))
    top_city_keys = (
        cities.orderBy(*_city_order(sort_column)).limit(TOP_CITIES).select(*CITY)
    )
    return gold.city_stats(totals.join(broadcast(top_city_keys), list(CITY), "semi"))


def _top_cities(
    city_stats: DataFrame, sort_column: str, *extra_metrics: str
) -> DataFrame:
    sort_keys = _city_order(sort_column)
    top_cities = (
        city_stats.select("city", "state", sort_column, *extra_metrics)
        .orderBy(*sort_keys)
        .limit(TOP_CITIES)
    )
    return top_cities.withColumn(
        "sort_rank", row_number().over(Window.orderBy(*sort_keys))
    )


def most_expensive_cities(city_stats: DataFrame) -> DataFrame:
    """Return the top cities by average price. Cities with no parseable price sort first."""
    return _top_cities(
        city_stats, "avg_price", "median_price", "avg_price_per_sqft", "total_listings"
    )


def most_listed_cities(city_stats: DataFrame) -> DataFrame:
    """Return the top cities by listing count."""
    return _top_cities(
        city_stats,
        "total_listings",
        "avg_price",
        "median_price",
        "avg_bedrooms",
        "avg_sqft",
    )


def dashboard(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return all 17 cards keyed by name, each in display order and with only its displayed columns."""
    overview = marts[gold.MARKET_OVERVIEW]
    affordability = marts[gold.AFFORDABILITY]
    cities = marts[gold.CITY_STATS]
    states = state_rankings(marts[gold.PRICE_STATS])
    segments = gold.sort_for_display(
        gold.PROPERTY_SEGMENTS, marts[gold.PROPERTY_SEGMENTS]
    )

    def build_state_card(rank_column: str, *metrics: str) -> DataFrame:
        return states.orderBy(rank_column, "state").select("state", *metrics)

    return {
        **{metric: overview.select(metric) for metric in _HEADLINE_METRICS},
        "payment_by_state": payment_by_state(affordability).drop("sort_rank"),
        "tier_distribution": tier_distribution(affordability),
        "avg_price_by_state": build_state_card("price_rank", "avg_price"),
        "avg_price_per_sqft_by_state": build_state_card(
            "price_per_sqft_rank", "avg_price_per_sqft"
        ),
        "total_listings_by_state": build_state_card("listings_rank", "total_listings"),
        "price_range_by_state": build_state_card(
            "range_rank", "min_price", "max_price"
        ),
        **{
            f"{metric}_by_segment": segments.select("bedroom_segment", metric)
            for metric in _SEGMENT_METRICS
        },
        "most_expensive_cities": most_expensive_cities(cities).drop("sort_rank"),
        "most_listed_cities": most_listed_cities(cities).drop("sort_rank"),
    }
