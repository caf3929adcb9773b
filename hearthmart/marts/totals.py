"""Additive totals from which the marts derive every mean, count and range.

Totals can be re-aggregated without loss, so a single definition of each metric serves direct
queries, single-scan rebuilds from bronze, incremental updates and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from hearthmart.functions.numeric import round_scaled
from hearthmart.functions.segments import segment_number
from hearthmart.operators.frames import aggregate
from hearthmart.operators.quantiles import exact_quantiles
from hearthmart.sources.scratch import materialize

# Decimal places for the reported mean of each measure.
_MEAN_DECIMALS = {
    "price": 2,
    "price_per_sqft": 2,
    "bedrooms": 1,
    "sqft": 0,
    "acre_lot": 3,
}
SUMMED_TOTALS = (
    "total_listings",
    *(f"{name}_{suffix}" for name in _MEAN_DECIMALS for suffix in ("sum", "count")),
)
TOTALS = (*SUMMED_TOTALS, "min_price", "max_price")

# The coarsest grain from which all five marts, medians included, can still be built.
MART_GRAIN = ("state", "city", "segment", "price")


def with_listing_totals(listings: DataFrame) -> DataFrame:
    """Add `segment` and initialize the totals columns, treating each silver listing as a single-row group."""
    derived = listings.withColumns(
        {
            "segment": segment_number(col("bedrooms")),
            "price_per_sqft": expr("try_divide(price, sqft)"),
        }
    )
    return derived.selectExpr(
        "*",
        "1L AS total_listings",
        "price AS min_price",
        "price AS max_price",
        *(f"double({quantity}) AS {quantity}_sum" for quantity in _MEAN_DECIMALS),
        *(
            f"bigint({quantity} IS NOT NULL) AS {quantity}_count"
            for quantity in _MEAN_DECIMALS
        ),
    )


def roll_up(totals: DataFrame, keys: Sequence[str], *extra_aggs: str) -> DataFrame:
    """Group by `keys` and re-aggregate the totals columns present in the input."""
    input_columns = set(totals.columns)
    return aggregate(
        totals,
        keys,
        *(f"sum({name}) AS {name}" for name in SUMMED_TOTALS if name in input_columns),
        "min(min_price) AS min_price",
        "max(max_price) AS max_price",
        *extra_aggs,
    )


def materialize_by_price(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Materialize the totals of `measures` by `keys` and price in one eager scan, for computing means and medians."""
    unused_columns = (
        f"{name}_{suffix}"
        for name in _MEAN_DECIMALS.keys() - measures
        for suffix in ("sum", "count")
    )
    return materialize(roll_up(totals.drop(*unused_columns), [*keys, "price"]))


def mean(quantity: str) -> Column:
    """Compute the rounded `avg_<quantity>` from totals. Null if there are no values, except 0 for `price_per_sqft`."""
    rounded = round_scaled(
        expr(f"try_divide({quantity}_sum, {quantity}_count)"), _MEAN_DECIMALS[quantity]
    )
    if quantity == "price_per_sqft":
        rounded = coalesce(rounded, lit(0.0))
    return rounded.alias(f"avg_{quantity}")


def round_median(medians: DataFrame) -> DataFrame:
    """Round `median_price` to cents, as the marts report it."""
    return medians.withColumn(
        "median_price", round_scaled(col("median_price"), _MEAN_DECIMALS["price"])
    )


def median_prices(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact `median_price` by `keys`, rounded to cents. The grain of `totals` must include price."""
    return round_median(
        exact_quantiles(
            totals, keys, "price", {"median_price": 0.5}, weight="total_listings"
        )
    )
