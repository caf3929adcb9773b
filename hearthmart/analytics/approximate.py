"""Single-pass estimates using fixed-size sketches, for when the exact marts are too expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, percentile_approx

from hearthmart.functions.numeric import is_finite, round_scaled
from hearthmart.history.incremental import SKETCH_BITS
from hearthmart.marts.silver import CITY, HAS_CITY

# A quantile's rank error is at most the row count divided by the accuracy.
MEDIAN_ACCURACY = 10_000
CITY_QUANTILE_ACCURACY = 1_000

_CITY_QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}


def _approx_distinct_sql(column: str) -> str:
    # Hash the values first, because the HLL sketch ignores empty strings.
    return f"hll_sketch_estimate(hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS}))"


def estimate_market_overview(listings: DataFrame) -> DataFrame:
    """Compute the national overview with approximate distinct counts and median. The row count and mean are exact."""
    stats = listings.selectExpr(
        "count(*) AS total_listings",
        f"{_approx_distinct_sql('state')} AS approx_states",
        f"{_approx_distinct_sql('city')} AS approx_cities",
        "avg(price) AS mean",
        # Replace NaN with infinity, because the quantile sketch can't order NaN.
        f"percentile_approx(nanvl(price, double('inf')), 0.5, {MEDIAN_ACCURACY}) AS median",
        "2 * count_if(isnan(price)) > count(price) AS mostly_nan",
    )
    return stats.select(
        "total_listings",
        "approx_states",
        "approx_cities",
        round_scaled(col("mean"), 2).alias("national_avg_price"),
        expr("if(mostly_nan, double('nan'), median) AS approx_median_price"),
    )


def estimate_city_quantiles(listings: DataFrame) -> DataFrame:
    """Compute five approximate quantiles of each city's finite prices."""
    quantiles = percentile_approx(
        "price", list(_CITY_QUANTILES.values()), CITY_QUANTILE_ACCURACY
    )
    valid_listings = listings.filter(HAS_CITY).filter(is_finite("price"))
    city_stats = valid_listings.groupBy(*CITY).agg(
        count("*").alias("listings"), quantiles.alias("quantiles")
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_CITY_QUANTILES)
    )
    return city_stats.selectExpr(*CITY, "listings", *quantile_exprs)
