"""Detect and remove price outliers, such as placeholders and typos, that distort averages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, ln, when

from hearthmart.functions.numeric import is_finite, is_positive_finite
from hearthmart.marts.silver import ADDRESS, CITY, HAS_CITY
from hearthmart.operators.frames import aggregate, filter_barrier, union_all
from hearthmart.operators.lookup import LookupTable
from hearthmart.operators.quantiles import exact_quantiles
from hearthmart.sources.scratch import materialize

IQR_MULTIPLIER = 1.5
CLIP_SIGMAS = 3
# Prevents floating-point error from removing a price that lies exactly on a bound.
CLIP_TOLERANCE = 1e-9


def find_city_price_outliers(listings: DataFrame) -> DataFrame:
    """Return the listings priced more than 1.5 interquartile ranges outside their city's exact quartiles."""
    valid_listings = filter_barrier(listings.filter(HAS_CITY), "price").filter(
        is_finite("price")
    )
    quartiles = LookupTable(
        exact_quantiles(valid_listings, CITY, "price", {"q1": 0.25, "q3": 0.75}), CITY
    )
    price = col("price")
    q1 = col("q1")
    q3 = col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    side = when(price < q1 - margin, "low").when(price > q3 + margin, "high")
    flagged = quartiles.attach_to(valid_listings).select(
        "run_id", *ADDRESS, price, q1, q3, side.alias("side")
    )
    return flagged.filter("side IS NOT NULL")


def _clip_once(prices: DataFrame) -> DataFrame:
    """Compute each state's price statistics between `low` and `high`, and tighten the bounds for the next iteration.

    Moments are computed around the previous iteration's `centre` for numerical stability.
    """
    in_bounds = prices.filter("NOT settled AND log_price BETWEEN low AND high")
    stats = aggregate(
        in_bounds.withColumn("offset", expr("log_price - centre")),
        ["state", "listings", "low", "high", "centre"],
        "sum(copies) AS kept",
        "sum(copies * price) / sum(copies) AS avg_price",
        "min(price) AS min_price",
        "max(price) AS max_price",
        "sum(copies * offset) / sum(copies) AS shift",
        "sum(copies * offset * offset) / sum(copies) AS mean_square",
    )
    margin = f"({CLIP_SIGMAS} * sqrt(greatest(mean_square - shift * shift, 0)) + {CLIP_TOLERANCE})"
    updated_bounds = stats.withColumns(
        {
            "low": expr(f"greatest(low, centre + shift - {margin})"),
            "high": expr(f"least(high, centre + shift + {margin})"),
            "centre": expr("centre + shift"),
        }
    )
    return updated_bounds.withColumn(
        "settled", expr("low <= ln(min_price) AND ln(max_price) <= high")
    )


def sigma_clip_prices(listings: DataFrame) -> DataFrame:
    """Compute each state's price statistics after iterative three-sigma clipping of log prices.

    The retained prices always form an interval, so each iteration only updates two bounds per state over a
    fixed table of distinct prices. States that have converged are excluded from later iterations.
    """
    valid_listings = listings.filter("state IS NOT NULL").filter(
        is_positive_finite("price")
    )
    counts = aggregate(valid_listings, ["state", "price"], "count(*) AS copies")
    counts = materialize(counts.withColumn("log_price", ln("price")))
    initial_bounds = aggregate(
        counts,
        ["state"],
        "sum(copies) AS listings",
        "min(log_price) AS low",
        "max(log_price) AS high",
        "sum(copies * log_price) / sum(copies) AS centre",
        "false AS settled",
    )
    state_bounds = LookupTable(initial_bounds, ["state"])
    converged: list[DataFrame] = []
    while not converged or not state_bounds.table.filter("NOT settled").isEmpty():
        state_bounds = LookupTable(
            _clip_once(state_bounds.attach_to(counts)), ["state"]
        )
        converged.append(
            state_bounds.table.filter("settled").withColumn(
                "rounds", lit(len(converged))
            )
        )
    return union_all(converged).selectExpr(
        "state",
        "kept",
        "listings - kept AS removed",
        "rounds",
        "avg_price",
        "min_price",
        "max_price",
    )
