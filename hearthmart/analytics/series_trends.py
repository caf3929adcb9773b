"""Time series analyses of the economic indicators. All take the output of `build_indicator_history` as `history`.

The history has one row per series and day, so the date range bounds the size of a per-series window
partition, no matter how often the series was redelivered.
"""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_date, when

from hearthmart.functions.casts import to_day
from hearthmart.functions.numeric import is_finite
from hearthmart.marts.indicators import MORTGAGE_SERIES, PRICE_INDEX_SERIES
from hearthmart.marts.silver import ADDRESS, stage_listings
from hearthmart.operators.frames import aggregate, filter_barrier, with_scalar_columns
from hearthmart.operators.lookup import LookupTable
from hearthmart.sources.scratch import materialize

# Converts `month_no` from `compute_monthly_means` to the first day of that month.
MONTH_START = "make_date(int(month_no DIV 12), month_no % 12 + 1, 1) AS month_start"
MAX_LAG_MONTHS = 12
# Values with a smaller range are constant up to rounding error, so their correlation is undefined.
_MIN_RANGE = 1e-6


def build_headline_timeline(history: DataFrame) -> DataFrame:
    """Return the forward-filled mortgage rate and price index for each date on which either was observed."""
    pivoted = aggregate(
        history.filter(col("series_id").isin(MORTGAGE_SERIES, PRICE_INDEX_SERIES)),
        ["observation_date"],
        f"max(indicator_value) FILTER (WHERE series_id = '{MORTGAGE_SERIES}') AS new_rate",
        f"max(indicator_value) FILTER (WHERE series_id = '{PRICE_INDEX_SERIES}') AS new_index",
    )
    return pivoted.selectExpr(
        "observation_date",
        "new_rate IS NOT NULL AS has_new_rate",
        "last(new_rate) IGNORE NULLS OVER (ORDER BY observation_date) AS mortgage_rate",
        "last(new_index) IGNORE NULLS OVER (ORDER BY observation_date) AS price_index",
    )


def join_indicators_as_of_sale(
    bronze_listings: DataFrame, history: DataFrame
) -> DataFrame:
    """Return listings that have a sale date, with the rate and index as of that date and the index growth since.

    The timeline is exploded to one row per day, which turns the as-of join into an equi-join.
    """
    timeline = materialize(
        build_headline_timeline(history).withColumn(
            "since", unix_date("observation_date")
        )
    )
    intervals = timeline.selectExpr(
        "*", "coalesce(lead(since) OVER (ORDER BY since) - 1, since) AS until"
    )
    daily_indicators = intervals.selectExpr(
        "explode(sequence(since, until)) AS day", "mortgage_rate", "price_index"
    )
    latest_index = timeline.selectExpr(
        "max(since) AS newest_day", "max_by(price_index, since) AS newest_index"
    )
    listings = stage_listings(
        bronze_listings,
        "run_id",
        "street",
        to_day(col("prev_sold_date")).alias("sold_on"),
    )
    sold_listings = with_scalar_columns(
        filter_barrier(listings, "sold_on").filter("sold_on IS NOT NULL"), latest_index
    )
    keyed_listings = sold_listings.withColumn(
        "day", expr("least(unix_date(sold_on), newest_day)")
    )
    joined = LookupTable(daily_indicators, ["day"]).attach_to(keyed_listings, "left")
    return joined.selectExpr(
        "run_id",
        *ADDRESS,
        "price",
        "sold_on",
        "mortgage_rate AS rate_then",
        "price_index AS index_then",
        "try_divide(newest_index, price_index) AS index_growth",
    )


def compute_monthly_means(history: DataFrame) -> DataFrame:
    """Compute each series' mean for every month with observations. `month_no` counts months since year 0."""
    observations = history.selectExpr(
        "*", "year(observation_date) * 12 + month(observation_date) - 1 AS month_no"
    )
    return aggregate(
        observations,
        ["series_id", "month_no"],
        "count(*) AS observations",
        "avg(indicator_value) AS monthly_value",
    )


def compute_monthly_trend(history: DataFrame) -> DataFrame:
    """Resample each series to monthly frequency, forward-fill gaps, and compute the year-over-year change."""
    series_window = "OVER (PARTITION BY series_id ORDER BY month_no)"
    filled = (
        compute_monthly_means(history)
        .selectExpr(
            "*",
            f"coalesce(lead(month_no) {series_window} - month_no, 1) AS months_in_force",
        )
        .selectExpr("*", "explode(sequence(0, months_in_force - 1)) AS age")
        .withColumns(
            {
                "month_no": expr("month_no + age"),
                "observations": expr("if(age = 0, observations, 0)"),
            }
        )
    )
    yoy_pct = f"100 * (try_divide(monthly_value, lag(monthly_value, 12) {series_window}) - 1) AS yoy_pct"
    return filled.selectExpr(
        "series_id", MONTH_START, "observations", "monthly_value", yoy_pct
    )


def compute_lagged_rate_correlations(history: DataFrame) -> DataFrame:
    """Correlate year-over-year growth with the lagged mortgage rate, for each series and lag in months."""
    monthly_trend = materialize(compute_monthly_trend(history))
    is_rate = col("series_id") == MORTGAGE_SERIES
    valid_rates = monthly_trend.filter(is_rate & is_finite("monthly_value"))
    rates = valid_rates.selectExpr("month_start AS rate_month", "monthly_value AS rate")
    growth = when((col("observations") > 0) & is_finite("yoy_pct"), col("yoy_pct"))
    lagged = (
        monthly_trend.filter(~is_rate)
        .select(
            "*",
            growth.alias("growth"),
            expr(f"explode(sequence(0, {MAX_LAG_MONTHS})) AS lag_months"),
        )
        .withColumn("rate_month", expr("add_months(month_start, -lag_months)"))
    )
    range_exprs = (
        f"max(nvl2({a}, {b}, NULL)) - min(nvl2({a}, {b}, NULL))"
        for a, b in permutations(("rate", "growth"))
    )
    regression_stats = aggregate(
        LookupTable(rates, ["rate_month"]).attach_to(lagged, "left"),
        ["series_id", "lag_months"],
        "regr_count(growth, rate) AS pairs",
        f"least({', '.join(range_exprs)}) >= {_MIN_RANGE} AS both_vary",
        *(
            f"regr_{moment}(growth, rate) AS {moment}"
            for moment in ("sxx", "sxy", "syy")
        ),
    )
    return regression_stats.withColumn(
        "sxy", expr("if(pairs >= 3 AND both_vary, sxy, NULL)")
    ).selectExpr(
        "series_id",
        "lag_months",
        "pairs",
        "nvl2(sxy, greatest(least(try_divide(sxy, sqrt(sxx) * sqrt(syy)), 1), -1), NULL) AS correlation",
        "try_divide(sxy, sxx) AS growth_per_rate_point",
    )
