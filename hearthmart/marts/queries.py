"""Named queries over a data directory for the silver views, gold marts and dashboard cards.

Gold queries write their mart to `state_dir`, or to a scratch directory if none is given.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthmart.marts import cards, gold
from hearthmart.marts.indicators import latest_observations
from hearthmart.marts.inputs import (
    read_city_totals,
    read_observations,
    read_overview,
    read_rates,
    read_totals,
)
from hearthmart.marts.silver import CITY, HAS_CITY, stage_indicators, stage_listings
from hearthmart.marts.totals import with_listing_totals, materialize_by_price
from hearthmart.operators.frames import union_all
from hearthmart.sources import files
from hearthmart.sources.scratch import make_scratch_folder
from hearthmart.sources.snapshots import SnapshotStore
from hearthmart.sources.tables import BRONZE_INDICATORS, BRONZE_LISTINGS


def stg_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver listings: rows with a non-null raw price, with columns renamed and cast."""
    return stage_listings(BRONZE_LISTINGS.read(spark, data_dir))


def stg_economic_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver observations: rows that have a raw date and value, cast to their silver types."""
    return stage_indicators(BRONZE_INDICATORS.read(spark, data_dir))


def union_bronze_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all `bronze_listings*` tables into silver listings with `run_id`, tolerating schema drift."""
    names = {name.removesuffix(".parquet") for name in files.children(spark, data_dir)}
    tables = sorted(
        {
            BRONZE_LISTINGS.name,
            *(name for name in names if name.startswith(BRONZE_LISTINGS.name)),
        }
    )
    bronze = union_all(
        replace(BRONZE_LISTINGS, name=name).read(spark, data_dir) for name in tables
    )
    return stage_listings(bronze, "run_id")


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation per series, breaking ties by the most recent run."""
    return latest_observations(read_observations(spark, data_dir)).drop("run_id")


def pivoted_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current mortgage rate and price index, pivoted into one row."""
    return read_rates(spark, data_dir).select(*gold.RATE_COLUMNS)


def _rebuild_mart(name: str, mart: DataFrame, state_dir: str | None) -> DataFrame:
    spark = mart.sparkSession
    published = SnapshotStore(spark, state_dir or make_scratch_folder(spark)).publish(
        {name: mart}
    )
    return gold.sort_for_display(name, published[name])


def gold_price_stats(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of prices per state."""
    mart = gold.price_stats(read_totals(spark, data_dir), read_rates(spark, data_dir))
    return _rebuild_mart(gold.PRICE_STATS, mart, state_dir)


def gold_city_stats(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of prices, sizes and bedrooms per city."""
    return _rebuild_mart(
        gold.CITY_STATS, gold.city_stats(read_city_totals(spark, data_dir)), state_dir
    )


def gold_property_segments(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of prices and sizes per bedroom segment."""
    return _rebuild_mart(
        gold.PROPERTY_SEGMENTS,
        gold.property_segments(read_totals(spark, data_dir)),
        state_dir,
    )


def gold_market_overview(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rebuild the one-row national summary."""
    return _rebuild_mart(
        gold.MARKET_OVERVIEW, read_overview(spark, data_dir), state_dir
    )


def gold_affordability(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of monthly payments and tiers per state."""
    mart = gold.affordability(read_totals(spark, data_dir), read_rates(spark, data_dir))
    return _rebuild_mart(gold.AFFORDABILITY, mart, state_dir)


def latest_run_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city statistics for the latest run only, so listings resent daily do not inflate the counts."""
    bronze = BRONZE_LISTINGS.read(spark, data_dir)
    # A literal run ID enables partition and row group pruning in every downstream scan.
    latest_run_id = lit(
        max(BRONZE_LISTINGS.run_ids(spark, data_dir), default=None)
    ).cast("string")
    totals = with_listing_totals(
        stage_listings(bronze.filter(col("run_id") == latest_run_id))
    ).filter(HAS_CITY)
    return gold.city_stats(
        materialize_by_price(totals, CITY, gold.CITY_MEASURES)
    ).withColumn("run_id", latest_run_id)


def card_national_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's six headline metrics."""
    return cards.national_kpis(read_overview(spark, data_dir))


def card_payment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by monthly payment in ascending order."""
    return cards.payment_by_state(
        gold.affordability(read_totals(spark, data_dir), read_rates(spark, data_dir))
    )


def card_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the states in each affordability tier."""
    return cards.tier_distribution(
        gold.affordability(read_totals(spark, data_dir), read_rates(spark, data_dir))
    )


def card_state_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by average price, price per square foot, listing count and maximum price."""
    return cards.state_rankings(
        gold.state_metrics(gold.state_totals(read_totals(spark, data_dir)))
    )


def card_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for price, listing count and floor area per bedroom segment."""
    return cards.segment_mix(gold.property_segments(read_totals(spark, data_dir)))


def card_most_expensive_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cities by average price."""
    return cards.most_expensive_cities(
        cards.top_city_stats(read_city_totals(spark, data_dir), "avg_price")
    )


def card_most_listed_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cities by listing count."""
    return cards.most_listed_cities(
        cards.top_city_stats(read_city_totals(spark, data_dir), "total_listings")
    )
