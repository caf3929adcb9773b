"""Silver layer: rename and cast the bronze string columns. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hearthmart.functions.casts import to_day, to_integer, to_number

LISTINGS_VIEW = "stg_listings"
INDICATORS_VIEW = "stg_economic_indicators"

CITY = ("state", "city")
ADDRESS = ("state", "city", "street")
HOME_FACTS = ("price", "bedrooms", "bathrooms", "sqft", "acre_lot")

# Source fields read by the silver layer.
LISTING_INPUTS = (
    "city",
    "state",
    "zip_code",
    "price",
    "bed",
    "bath",
    "house_size",
    "acre_lot",
)
OBSERVATION_INPUTS = ("date", "value")

# Bronze-to-silver filters. Both check the raw strings, so rows with unparseable values are kept and
# surface in the column tests. The source service uses '.' as its sentinel for a missing observation.
IS_STAGED_LISTING = "price IS NOT NULL"
IS_STAGED_OBSERVATION = "date IS NOT NULL AND value <> '.'"

HAS_CITY = "state IS NOT NULL AND city IS NOT NULL"
HAS_ADDRESS = f"{HAS_CITY} AND street IS NOT NULL"


def listing_columns() -> list[Column]:
    """Return the silver column expressions for a bronze listing. City and state names are not normalized."""
    return [
        *map(col, ("city", "state", "zip_code")),
        to_number(col("price")).alias("price"),
        to_integer(col("bed")).alias("bedrooms"),
        to_number(col("bath")).alias("bathrooms"),
        to_number(col("house_size")).alias("sqft"),
        to_number(col("acre_lot")).alias("acre_lot"),
    ]


def observation_columns() -> list[Column]:
    """Return the silver column expressions for a bronze observation."""
    return [
        to_day(col("date")).alias("observation_date"),
        to_number(col("value")).alias("indicator_value"),
        col("series_id"),
    ]


def stage_listings(bronze: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Filter to listings that have a raw price and cast leniently. Passthrough columns come first."""
    return bronze.filter(IS_STAGED_LISTING).select(
        *passthrough_columns, *listing_columns()
    )


def stage_indicators(
    bronze: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Filter to observations that have a raw date and value and cast leniently. Passthrough columns come first."""
    return bronze.filter(IS_STAGED_OBSERVATION).select(
        *passthrough_columns, *observation_columns()
    )
