"""Named queries that run the market analyses against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthmart.analytics import (
    affordability,
    approximate,
    drilldown,
    matching,
    outliers,
    price_fits,
    series_trends,
)
from hearthmart.analytics.comparables import estimate_value_from_comparables
from hearthmart.analytics.sales import compare_sales_to_asking
from hearthmart.history.current_listings import read_current_listings
from hearthmart.history.indicator_history import read_indicator_history
from hearthmart.marts.inputs import read_listings, read_rates, read_totals
from hearthmart.sources.tables import BRONZE_LISTINGS, LISTING_NOTICES


def city_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's median monthly payment and listing count per tier."""
    return affordability.compute_city_payments(
        read_listings(spark, data_dir), read_rates(spark, data_dir)
    )


def affordability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly payment at every historical mortgage rate and price level."""
    return affordability.compute_historical_payments(
        read_totals(spark, data_dir), read_indicator_history(spark, data_dir)
    )


def budget_reach_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings per state under each tier's budget at every historical mortgage rate."""
    return affordability.count_affordable_listings(
        read_listings(spark, data_dir), read_indicator_history(spark, data_dir)
    )


def mortgage_amortization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly amortization schedule for each city's median-priced home."""
    return affordability.build_amortization_schedules(
        read_totals(spark, data_dir), read_rates(spark, data_dir)
    )


def indicators_at_previous_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing with the mortgage rate and price index as of its previous sale date."""
    history = read_indicator_history(spark, data_dir)
    return series_trends.join_indicators_as_of_sale(
        BRONZE_LISTINGS.read(spark, data_dir), history
    )


def indicator_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every series at monthly frequency, with its year-over-year change."""
    return series_trends.compute_monthly_trend(read_indicator_history(spark, data_dir))


def rate_lead_on_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' year-over-year growth with the mortgage rate at lags of up to a year."""
    return series_trends.compute_lagged_rate_correlations(
        read_indicator_history(spark, data_dir)
    )


def sale_to_list_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sale prices with the latest asking prices in each city."""
    return compare_sales_to_asking(
        LISTING_NOTICES.read(spark, data_dir), read_current_listings(spark, data_dir)
    )


def geo_drilldown_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics at the national, state, city and zip code levels."""
    return drilldown.build_geo_rollup(read_totals(spark, data_dir))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's 20 most expensive cities, compared with the state overall."""
    return drilldown.rank_cities_by_price(read_totals(spark, data_dir))


def state_segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's bedroom mix and median prices, compared with the national medians."""
    return drilldown.compute_state_segment_stats(read_totals(spark, data_dir))


def price_outliers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that are price outliers for their city under the IQR rule."""
    return outliers.find_city_price_outliers(read_listings(spark, data_dir))


def clipped_state_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's price statistics after sigma clipping to remove placeholders and typos."""
    return outliers.sigma_clip_prices(read_listings(spark, data_dir))


def comparable_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active listing's value from its five closest comparables."""
    return estimate_value_from_comparables(read_current_listings(spark, data_dir))


def unify_place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a city to its most frequent variant."""
    return matching.get_canonical_spellings(read_listings(spark, data_dir))


def suggest_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the state and city from the zip code for listings missing either."""
    return matching.infer_locations_from_zip(read_listings(spark, data_dir))


def market_areas_by_shared_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each state's cities into market areas by shared zip codes."""
    return matching.build_market_areas(read_listings(spark, data_dir))


def link_relisted_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link addresses that refer to the same home under different street spellings."""
    return matching.match_relisted_homes(read_current_listings(spark, data_dir))


def city_price_size_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal price per square foot in each city."""
    return price_fits.fit_price_by_size(read_current_listings(spark, data_dir))


def mix_adjusted_city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's price level, adjusted for its bedroom mix."""
    return price_fits.fit_mix_adjusted_prices(read_listings(spark, data_dir))


def approx_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national overview in a single cheap pass, with approximate distinct counts and median."""
    return approximate.estimate_market_overview(read_listings(spark, data_dir))


def approx_city_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles for each city."""
    return approximate.estimate_city_quantiles(read_listings(spark, data_dir))
