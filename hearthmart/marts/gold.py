"""Gold layer: the five marts.

Each takes `totals` at its own grain or finer (see `totals.with_listing_totals`). Some also take the
single-row result of `indicators.current_rates` as `rates`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from hearthmart.functions.mortgage import affordability_tier, quoted_payment
from hearthmart.functions.segments import segment_label
from hearthmart.marts.indicators import current_rates
from hearthmart.marts.silver import CITY, HAS_CITY
from hearthmart.marts.totals import (
    MART_GRAIN,
    with_listing_totals,
    mean,
    median_prices,
    roll_up,
)
from hearthmart.operators.frames import union_all, with_scalar_columns
from hearthmart.sources.scratch import materialize_all

PRICE_STATS = "gold_price_stats"
CITY_STATS = "gold_city_stats"
PROPERTY_SEGMENTS = "gold_property_segments"
MARKET_OVERVIEW = "gold_market_overview"
AFFORDABILITY = "gold_affordability"
MART_NAMES = (
    PRICE_STATS,
    CITY_STATS,
    PROPERTY_SEGMENTS,
    MARKET_OVERVIEW,
    AFFORDABILITY,
)

RATE_COLUMNS = ("current_mortgage_rate", "current_case_shiller_index")
# Measures averaged in the city and overview marts.
CITY_MEASURES = ("price", "price_per_sqft", "bedrooms", "sqft")
OVERVIEW_MEASURES = ("price", "price_per_sqft")

# Sort column for each mart that has a display order.
_DISPLAY_ORDER = {
    PROPERTY_SEGMENTS: "segment_sort_order",
    AFFORDABILITY: "est_monthly_payment",
}


def state_totals(totals: DataFrame, *extra_aggs: str) -> DataFrame:
    """Roll up totals to one row per non-null state."""
    return roll_up(totals.filter("state IS NOT NULL"), ["state"], *extra_aggs)


def state_metrics(totals_by_state: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute each state's listing count, mean prices and price range from `state_totals`."""
    metrics = (
        "total_listings",
        mean("price"),
        mean("price_per_sqft"),
        "max_price",
        "min_price",
    )
    return totals_by_state.select("state", *metrics, *passthrough_columns)


def price_stats(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Build price statistics per state, with the current mortgage rate and price index."""
    return state_metrics(
        with_scalar_columns(state_totals(totals), rates), *RATE_COLUMNS
    )


def city_stats(totals: DataFrame) -> DataFrame:
    """Build price, size and bedroom statistics per city, including the exact median price."""
    valid_totals = totals.filter(HAS_CITY)
    return city_metrics(
        roll_up(valid_totals, CITY).join(
            median_prices(valid_totals, CITY), list(CITY), "left"
        )
    )


def city_metrics(totals_by_city: DataFrame) -> DataFrame:
    """Compute the `city_stats` columns from per-city totals that include the median price."""
    return totals_by_city.select(
        *CITY,
        "total_listings",
        mean("price"),
        "median_price",
        mean("price_per_sqft"),
        mean("bedrooms"),
        mean("sqft"),
    )


def property_segments(totals: DataFrame) -> DataFrame:
    """Build the inventory mix: price and size statistics per bedroom segment across all locations."""
    return roll_up(totals, ["segment"]).select(
        segment_label(col("segment")).alias("bedroom_segment"),
        col("segment").alias("segment_sort_order"),
        "total_listings",
        *map(mean, ("price", "price_per_sqft", "sqft", "acre_lot")),
    )


def overview_metrics(
    national_totals: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Compute the overview columns from national totals that include location counts, median price and rates."""
    return national_totals.select(
        *passthrough_columns,
        *(
            expr(f"coalesce({name}, 0L) AS {name}")
            for name in ("total_listings", "total_states", "total_cities")
        ),
        mean("price").alias("national_avg_price"),
        col("median_price").alias("national_median_price"),
        mean("price_per_sqft").alias("national_avg_price_per_sqft"),
        *RATE_COLUMNS,
    )


def market_overview(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the national summary. Returns exactly one row, even for empty input."""
    # Two distinct counts triple the input rows, so pre-aggregate the listings by city.
    location_counts = (
        "count(DISTINCT state) AS total_states",
        "count(DISTINCT city) AS total_cities",
    )
    national_totals = roll_up(roll_up(totals, CITY), [], *location_counts)
    one_row = totals.sparkSession.range(1, numPartitions=1)
    return overview_metrics(
        with_scalar_columns(one_row, national_totals, median_prices(totals, []), rates)
    )


def affordability(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the monthly payment and tier at each state's average price. Empty if the mortgage series is missing."""
    states = with_scalar_columns(state_totals(totals), rates).filter(
        "has_mortgage_series"
    )
    return (
        states.select("state", mean("price"), "current_mortgage_rate")
        .withColumn(
            "est_monthly_payment",
            quoted_payment(col("avg_price"), col("current_mortgage_rate")),
        )
        .withColumn(
            "affordability_tier", affordability_tier(col("est_monthly_payment"))
        )
    )


def build_marts_from_totals(
    totals: DataFrame, rates: DataFrame
) -> dict[str, DataFrame]:
    """Build the five marts, keyed by name, from materialized totals at `MART_GRAIN`."""
    return {
        PRICE_STATS: price_stats(totals, rates),
        CITY_STATS: city_stats(totals),
        PROPERTY_SEGMENTS: property_segments(totals),
        MARKET_OVERVIEW: market_overview(totals, rates),
        AFFORDABILITY: affordability(totals, rates),
    }


def build_all_marts(
    listings: DataFrame, observations: DataFrame
) -> dict[str, DataFrame]:
    """Build the five marts, keyed by name. Eagerly scans silver once to materialize the shared totals and rates."""
    return build_marts_from_totals(
        *materialize_all(
            roll_up(with_listing_totals(listings), MART_GRAIN),
            current_rates(observations),
        )
    )


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all marts, adding a `mart` column and stripping the `national_` prefix from column names."""
    return union_all(
        mart.toDF(
            *(column.removeprefix("national_") for column in mart.columns)
        ).withColumn("mart", lit(name))
        for name, mart in marts.items()
    )


def sort_for_display(name: str, mart: DataFrame) -> DataFrame:
    """Apply the mart's display order, if any, since stored tables do not preserve row order."""
    return (
        mart.orderBy(asc_nulls_last(_DISPLAY_ORDER[name]))
        if name in _DISPLAY_ORDER
        else mart
    )
