"""Latest values of the economic indicator series.

The latest row is selected with `max(struct(...))` rather than a window, so each task shuffles only
one row per series, and nulls sort lowest without special handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from hearthmart.operators.frames import aggregate

# Series IDs of the 30-year fixed mortgage rate and the national home price index.
MORTGAGE_SERIES = "MORTGAGE30US"
PRICE_INDEX_SERIES = "CSUSHPINSA"

# Columns that order revisions of the same observation, in the lake and on the topic.
LAKE_ORDER = ("run_id",)
TOPIC_ORDER = ("sent_at", "msg_offset")


def recency_struct_sql(revision_order: Sequence[str]) -> str:
    """Return SQL for a struct that orders observations by date, then revision, then value."""
    return f"struct(observation_date, {', '.join(revision_order)}, indicator_value)"


def latest_observations(
    observations: DataFrame, revision_order: Sequence[str] = LAKE_ORDER
) -> DataFrame:
    """Return the latest silver row per series, even if its date or value failed to parse."""
    latest = aggregate(
        observations,
        ["series_id"],
        f"max({recency_struct_sql(revision_order)}) AS newest",
    )
    return latest.select("series_id", "newest.*")


def headline_observations(
    observations: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest `mortgage` and `price_index` structs (see `recency_struct_sql`), grouped by `keys`."""
    return aggregate(
        observations.filter(col("series_id").isin(MORTGAGE_SERIES, PRICE_INDEX_SERIES)),
        keys,
        f"max({recency_struct_sql(LAKE_ORDER)}) FILTER (WHERE series_id = '{MORTGAGE_SERIES}') AS mortgage",
        f"max({recency_struct_sql(LAKE_ORDER)}) FILTER (WHERE series_id = '{PRICE_INDEX_SERIES}') AS price_index",
    )


def extract_rates(latest: DataFrame) -> DataFrame:
    """Replace the structs from `headline_observations` with their indicator values.

    When the rate is null, `has_mortgage_series` distinguishes an unparseable value from a missing series.
    """
    return latest.selectExpr(
        "* EXCEPT (mortgage, price_index)",
        "mortgage.indicator_value AS current_mortgage_rate",
        "price_index.indicator_value AS current_case_shiller_index",
        "mortgage IS NOT NULL AS has_mortgage_series",
    )


def current_rates(observations: DataFrame) -> DataFrame:
    """Return exactly one row with the current mortgage rate and price index."""
    return extract_rates(headline_observations(observations))


def mortgage_rate_literal(rates: DataFrame) -> Column:
    """Eagerly collect the mortgage rate from `current_rates` as a literal, so it is compounded once, not per row."""
    return lit(rates.first()["current_mortgage_rate"]).cast("double")
