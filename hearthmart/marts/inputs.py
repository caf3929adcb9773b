"""Common report inputs, read from the bronze tables in a data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthmart.marts.gold import (
    CITY_MEASURES,
    OVERVIEW_MEASURES,
    build_all_marts,
    market_overview,
)
from hearthmart.marts.indicators import current_rates
from hearthmart.marts.silver import (
    CITY,
    HAS_CITY,
    INDICATORS_VIEW,
    LISTINGS_VIEW,
    stage_indicators,
    stage_listings,
)
from hearthmart.marts.totals import with_listing_totals, materialize_by_price
from hearthmart.sources.tables import BRONZE_INDICATORS, BRONZE_LISTINGS


class Bronze(NamedTuple):
    """The two bronze tables, with builders for their seven downstream models."""

    listings: DataFrame
    indicators: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Bronze":
        return cls(
            BRONZE_LISTINGS.with_lots.read(spark, data_dir),
            BRONZE_INDICATORS.with_lots.read(spark, data_dir),
        )

    def silver_views(self) -> dict[str, DataFrame]:
        """Return the two lazily evaluated silver views, keyed by name."""
        return {
            LISTINGS_VIEW: stage_listings(self.listings),
            INDICATORS_VIEW: stage_indicators(self.indicators),
        }

    def gold_marts(self) -> dict[str, DataFrame]:
        """Build the five marts, keyed by name. Eagerly scans each bronze table once."""
        return build_all_marts(
            stage_listings(self.listings), stage_indicators(self.indicators, "run_id")
        )


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver listings from all runs, including `run_id` and `street`."""
    return stage_listings(BRONZE_LISTINGS.read(spark, data_dir), "run_id", "street")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver observations from all runs, including `run_id`."""
    return stage_indicators(BRONZE_INDICATORS.read(spark, data_dir), "run_id")


def read_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read silver listings as listing-level totals, ready to be rolled up."""
    return with_listing_totals(read_listings(spark, data_dir))


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the single-row result of `current_rates`."""
    return current_rates(read_observations(spark, data_dir))


def read_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the totals required by `gold.city_stats` in one scan of the listings."""
    return materialize_by_price(
        read_totals(spark, data_dir).filter(HAS_CITY), CITY, CITY_MEASURES
    )


def read_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the national overview. Eagerly scans the listings once."""
    totals = materialize_by_price(read_totals(spark, data_dir), CITY, OVERVIEW_MEASURES)
    return market_overview(totals, read_rates(spark, data_dir))
