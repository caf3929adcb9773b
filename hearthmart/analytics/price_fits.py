"""Least-squares price regressions per city, computed from sums that support map-side aggregation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ln

from hearthmart.functions.numeric import is_positive_finite
from hearthmart.functions.segments import SEGMENTS, segment_number
from hearthmart.marts.silver import CITY, HAS_CITY
from hearthmart.operators.frames import aggregate
from hearthmart.sources.scratch import materialize

_SEGMENT_NUMBERS = range(len(SEGMENTS))


def fit_price_by_size(current_listings: DataFrame) -> DataFrame:
    """Fit a linear regression of price on floor area per city, using the output of `build_current_listings`."""
    homes = current_listings.filter(
        is_positive_finite("price") & is_positive_finite("sqft")
    )
    return aggregate(
        homes,
        CITY,
        "count(*) AS homes",
        "min(sqft) < max(sqft) AS sizes_vary",
        "min(price) < max(price) AS prices_vary",
        "regr_intercept(price, sqft) AS intercept",
        "regr_slope(price, sqft) AS slope",
        "regr_r2(price, sqft) AS r2",
    ).selectExpr(
        *CITY,
        "homes",
        "if(sizes_vary, intercept, NULL) AS base_price",
        "if(sizes_vary, slope, NULL) AS price_per_extra_sqft",
        "if(sizes_vary AND prices_vary, r2, NULL) AS r_squared",
    )


def _solve_segment_effects(city_stats: DataFrame) -> np.ndarray:
    """Solve for the segment effects after eliminating the city effects from the normal equations.

    The reduced system is the graph Laplacian of the segments, weighted by their co-occurrence within cities.
    Its solution is unique only up to a constant per connected component, so each component's effects are
    constrained to have a row-weighted mean of 0.
    """
    cooccurrence_sql = ", ".join(
        f"sum(n[{s}] / listings * n[{t}])"
        for s in _SEGMENT_NUMBERS
        for t in _SEGMENT_NUMBERS
    )
    residuals_sql = ", ".join(
        f"sum(log_sum[{s}] - n[{s}] * mean_log)" for s in _SEGMENT_NUMBERS
    )
    counts_sql = ", ".join(f"sum(n[{s}])" for s in _SEGMENT_NUMBERS)
    sums = city_stats.selectExpr(
        f"array({cooccurrence_sql})", f"array({residuals_sql})", f"array({counts_sql})"
    ).first()
    weights, rhs, row_counts = (
        np.nan_to_num(np.array(values, dtype=float)) for values in sums
    )

    num_segments = len(SEGMENTS)
    weights = weights.reshape(num_segments, num_segments) * (1 - np.eye(num_segments))
    connected = (
        np.linalg.matrix_power((weights > 0) + np.eye(num_segments), num_segments) > 0
    )
    laplacian = np.diag(weights.sum(axis=1)) - weights
    return np.linalg.solve(laplacian + connected * np.maximum(row_counts, 1), rhs)


def fit_mix_adjusted_prices(listings: DataFrame) -> DataFrame:
    """Estimate city price levels from a least-squares fit of ln(price) = city effect + bedroom segment effect."""
    valid_listings = listings.filter(HAS_CITY).filter(is_positive_finite("price"))
    log_prices = valid_listings.select(
        *CITY,
        segment_number(col("bedrooms")).alias("segment"),
        ln("price").alias("log_price"),
    )
    counts_sql = ", ".join(f"count_if(segment = {s})" for s in _SEGMENT_NUMBERS)
    log_sums_sql = ", ".join(
        f"sum(if(segment = {s}, log_price, 0))" for s in _SEGMENT_NUMBERS
    )
    agg_exprs = ("count(*) AS listings", "avg(log_price) AS mean_log")
    city_stats = materialize(
        aggregate(
            log_prices,
            CITY,
            *agg_exprs,
            f"array({counts_sql}) AS n",
            f"array({log_sums_sql}) AS log_sum",
        )
    )
    mix_effect_sql = " + ".join(
        f"n[{s}] * {effect}D"
        for s, effect in enumerate(_solve_segment_effects(city_stats).tolist())
    )
    return city_stats.selectExpr(
        *CITY,
        "listings",
        "exp(mean_log) AS geometric_mean_price",
        f"exp(mean_log - ({mix_effect_sql}) / listings) AS adjusted_price",
    )
