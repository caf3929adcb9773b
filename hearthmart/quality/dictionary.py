"""Data dictionary with the description, tests and null count of each silver and gold column."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from hearthmart.operators.frames import union_all
from hearthmart.quality.column_tests import MART_TESTS

# A column name has the same meaning in every model that uses it.
COLUMN_DESCRIPTIONS = {
    "state": "State, spelled as in the listing",
    "city": "City, spelled as in the listing",
    "zip_code": "Postal code, spelled as in the listing",
    "price": "Asking price in dollars; null if unreadable",
    "bedrooms": "Bedrooms, rounded to a whole number",
    "bathrooms": "Bathrooms, halves included",
    "sqft": "Floor area in square feet",
    "acre_lot": "Lot size in acres",
    "series_id": "The economic series that was observed",
    "observation_date": "The day to which the value refers; null if unreadable",
    "indicator_value": "The observed value in the unit of its series; null if unreadable",
    "bedroom_segment": "Class of home by number of bedrooms",
    "segment_sort_order": "Place of the segment in charts, from 0",
    "total_listings": "Listings of all runs; a home counts each time it was sent",
    "total_states": "Distinct state names",
    "total_cities": "Distinct city names, whatever their state",
    "avg_price": "Mean asking price in dollars",
    "median_price": "Exact median asking price in dollars",
    "min_price": "Lowest asking price in dollars",
    "max_price": "Highest asking price in dollars",
    "avg_price_per_sqft": "Mean of price divided by floor area; 0 if no listing has both",
    "avg_bedrooms": "Mean number of bedrooms",
    "avg_sqft": "Mean floor area in square feet",
    "avg_acre_lot": "Mean lot size in acres",
    "current_mortgage_rate": "Newest 30-year fixed mortgage rate in percent",
    "current_case_shiller_index": "Newest value of the national home price index",
    "est_monthly_payment": "Principal and interest per month on 80% of the mean price over 30 years",
    "affordability_tier": "Class of the monthly payment, from $ to $$$$; the highest if it is unknown",
}


def _column_entry(model: str, position: int, column: str, data_type: str) -> Column:
    test_names = ",".join(
        test.test_name
        for test in MART_TESTS
        if (test.model, test.column_name) == (model, column)
    )
    metadata = {
        "position": position,
        "column_name": column,
        "data_type": data_type,
        "meaning": COLUMN_DESCRIPTIONS[column.removeprefix("national_")],
        "tests": test_names,
    }
    literals = (lit(value).alias(name) for name, value in metadata.items())
    return struct(
        *literals,
        expr("count(*) AS total_rows"),
        expr(f"count_if({column} IS NULL) AS null_rows"),
    )


def _describe_model(name: str, model: DataFrame) -> DataFrame:
    entries = (
        _column_entry(name, position, *column)
        for position, column in enumerate(model.dtypes, start=1)
    )
    return model.agg(array(*entries).alias("entries")).select(
        lit(name).alias("model"), inline("entries")
    )


def data_dictionary(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model column, scanning each model once."""
    return union_all(_describe_model(name, model) for name, model in models.items())
