"""Affordability analyses: payments by city, historical payments, rate sensitivity and loan amortization."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, try_divide, when

from hearthmart.analytics.series_trends import build_headline_timeline
from hearthmart.functions import mortgage
from hearthmart.functions.numeric import is_positive_finite
from hearthmart.marts import gold
from hearthmart.marts.indicators import MORTGAGE_SERIES, mortgage_rate_literal
from hearthmart.marts.silver import CITY, HAS_CITY
from hearthmart.marts.totals import mean, median_prices
from hearthmart.operators.frames import aggregate, union_all, with_scalar_columns
from hearthmart.operators.ordered import value_band, with_running_totals
from hearthmart.operators.quantiles import exact_quantiles
from hearthmart.sources.scratch import materialize, materialize_all


def compute_city_payments(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each city's median monthly payment and listing count per tier. Return no rows if there is no rate."""
    rate = mortgage_rate_literal(rates)
    valid_listings = listings.filter(HAS_CITY).filter(
        is_positive_finite("price") & (rate != 0)
    )
    payments = (
        aggregate(valid_listings, [*CITY, "price"], "count(*) AS copies")
        .withColumn("payment", mortgage.quoted_payment(col("price"), rate))
        .withColumn("tier", mortgage.affordability_tier(col("payment")))
    )
    tiers = enumerate([*mortgage.TIER_LIMITS, mortgage.TOP_TIER], start=1)
    tier_columns = {f"tier_{number}": tier for number, tier in tiers}
    tier_count_exprs = (
        f"sum(if(tier = '{tier}', copies, 0)) AS {name}"
        for name, tier in tier_columns.items()
    )
    counts = aggregate(payments, CITY, "sum(copies) AS listings", *tier_count_exprs)
    medians = exact_quantiles(
        payments, CITY, "payment", {"median_payment": 0.5}, weight="copies"
    )
    return counts.join(medians, list(CITY), "left").select(
        *CITY, "listings", "median_payment", *tier_columns
    )


def compute_historical_payments(totals: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each state's payment at every historical mortgage rate, scaling its average price by the price index."""
    # One entry per observation date, so the date range bounds the size of the collected list.
    timeline_summary = build_headline_timeline(history).selectExpr(
        "collect_list(struct(observation_date, mortgage_rate, price_index)) FILTER (WHERE has_new_rate) AS dates",
        "max_by(price_index, observation_date) AS newest_index",
    )
    state_prices = (
        gold.state_totals(totals)
        .select("state", mean("price"))
        .filter("avg_price IS NOT NULL")
    )
    return (
        with_scalar_columns(state_prices, timeline_summary)
        .selectExpr("state", "avg_price", "newest_index", "inline(dates)")
        .withColumn(
            "indexed_price", expr("try_divide(avg_price * price_index, newest_index)")
        )
        .withColumn(
            "monthly_payment",
            mortgage.monthly_payment(col("indexed_price"), col("mortgage_rate")),
        )
        .drop("avg_price", "newest_index")
    )


def _compute_price_limits(history: DataFrame) -> DataFrame:
    """Return a single row with an array of exclusive upper price limits, one per historical rate and budget."""
    rates = history.filter(col("series_id") == MORTGAGE_SERIES).selectExpr(
        "indicator_value AS mortgage_rate"
    )
    limit = try_divide(
        "monthly_budget", mortgage.monthly_payment(lit(1.0), col("mortgage_rate"))
    )
    return (
        rates.filter(is_positive_finite("mortgage_rate"))
        .distinct()
        .withColumn("monthly_budget", explode(lit(list(mortgage.TIER_LIMITS.values()))))
        .withColumn("price", when(limit <= math.inf, limit).otherwise(0.0))
        .selectExpr(
            "collect_list(struct(mortgage_rate, monthly_budget, price)) AS limits"
        )
    )


def count_affordable_listings(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Count the listings with a payment below each tier's budget, per state and historical rate.

    Payments increase with price, so each rate and budget maps to a price limit. Sorting the limits together
    with a state's prices lets a running total give the counts, which avoids cross joining listings with rates.
    """
    valid_listings = listings.filter("state IS NOT NULL").filter(
        is_positive_finite("price")
    )
    counts, limits = materialize_all(
        aggregate(valid_listings, ["state", "price"], "count(*) AS homes"),
        _compute_price_limits(history),
    )
    states = counts.select("state").distinct()
    state_limits = with_scalar_columns(states, limits).selectExpr(
        "state", "inline(limits)", "0L AS homes"
    )
    # Limit rows have homes = 0, so they sort before listings with exactly the same price.
    counts_and_limits = materialize(union_all([counts, state_limits]))
    running_totals = with_running_totals(
        counts_and_limits, ["state"], value_band("price"), ["price", "homes"], ["homes"]
    )
    return running_totals.filter("homes = 0").selectExpr(
        "state",
        "mortgage_rate",
        "monthly_budget",
        "homes_total AS listings",
        "homes_so_far AS affordable",
        "homes_so_far / homes_total AS affordable_share",
    )


def build_amortization_schedules(totals: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the yearly interest, principal and balance of the standard mortgage at each city's median price."""
    rate = mortgage_rate_literal(rates)
    price = col("median_price")
    year = col("loan_year")
    city_medians = median_prices(totals.filter(HAS_CITY), CITY).filter(
        is_positive_finite(price) & is_positive_finite(rate)
    )
    schedules = city_medians.selectExpr(
        "*", f"explode(sequence(1, {mortgage.TERM_MONTHS // 12})) AS loan_year"
    ).withColumns(
        {
            "paid": 12 * mortgage.monthly_payment(price, rate),
            "start_balance": mortgage.remaining_balance(price, rate, 12 * (year - 1)),
            "end_balance": mortgage.remaining_balance(price, rate, 12 * year),
        }
    )
    return schedules.selectExpr(
        *CITY,
        "loan_year",
        "paid - (start_balance - end_balance) AS interest_paid",
        "start_balance - end_balance AS principal_paid",
        "end_balance",
    )
