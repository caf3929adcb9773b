"""Mart drill-downs by location and bedroom segment. All take the output of `marts.totals.with_listing_totals`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    try_divide,
    when,
)

from hearthmart.functions.places import zip5
from hearthmart.functions.segments import segment_label
from hearthmart.marts.cards import TOP_CITIES
from hearthmart.marts.silver import CITY
from hearthmart.marts.totals import mean, median_prices, roll_up, materialize_by_price
from hearthmart.operators.frames import aggregate, union_all
from hearthmart.operators.quantiles import exact_quantiles

_GEO_PATH = ("state", "city", "zip5")
_GEO_LEVELS = ("nation", "state", "city", "zip")


def _explode_geo_levels(df: DataFrame, geo_columns: tuple[str, ...]) -> DataFrame:
    """Explode each row into the national level and each null-free prefix of `geo_columns`, stored in `place`."""
    max_depth = coalesce(
        *(when(isnull(name), depth) for depth, name in enumerate(geo_columns)),
        lit(len(geo_columns)),
    )
    exploded = df.withColumn("depth", explode(sequence(lit(0), max_depth)))
    return exploded.withColumn("place", F.slice(array(*geo_columns), 1, "depth"))


def build_geo_rollup(totals: DataFrame) -> DataFrame:
    """Compute counts, means and exact median prices at the national, state, city and zip code levels."""
    price_totals = materialize_by_price(
        totals.withColumn("zip5", zip5("zip_code")),
        _GEO_PATH,
        ("price", "price_per_sqft"),
    )
    # Pre-aggregate to the finest level so that far fewer rows are exploded across the four levels.
    by_zip = _explode_geo_levels(roll_up(price_totals, _GEO_PATH), _GEO_PATH)
    by_zip_and_price = _explode_geo_levels(price_totals, _GEO_PATH)
    default_national_row = totals.sparkSession.sql(
        "SELECT CAST(array() AS array<string>) AS place, 0L AS total_listings"
    )
    geo_totals = roll_up(union_all([by_zip, default_national_row]), ["place"])
    return geo_totals.join(
        median_prices(by_zip_and_price, ["place"]), "place", "left"
    ).select(
        get(lit(list(_GEO_LEVELS)), size("place")).alias("geo_level"),
        *(get("place", depth).alias(name) for depth, name in enumerate(_GEO_PATH)),
        "total_listings",
        mean("price"),
        "median_price",
        mean("price_per_sqft"),
    )


def rank_cities_by_price(totals: DataFrame) -> DataFrame:
    """Return each state's most expensive cities, with average price and listing count relative to the state."""
    city_totals = roll_up(totals.filter("state IS NOT NULL"), CITY)
    state_stats = roll_up(city_totals, ["state"]).select(
        "state",
        mean("price").alias("state_price"),
        col("total_listings").alias("state_listings"),
    )
    # Drop null cities by nulling their price rather than filtering on city, so both join sides share one scan.
    top_cities = (
        city_totals.withColumn("avg_price", when(isnotnull("city"), mean("price")))
        .filter("avg_price IS NOT NULL")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY state ORDER BY avg_price DESC, city) AS sort_rank",
        )
        .filter(col("sort_rank") <= TOP_CITIES)
    )
    return top_cities.join(state_stats, "state").selectExpr(
        *CITY,
        "sort_rank",
        "avg_price",
        "total_listings",
        "try_divide(avg_price, state_price) AS price_to_state",
        "total_listings / state_listings AS listing_share",
    )


def compute_state_segment_stats(totals: DataFrame) -> DataFrame:
    """Compute each state's bedroom mix and median prices, compared with the same segment nationwide."""
    prices = _explode_geo_levels(
        roll_up(totals, ["state", "segment", "price"]), ("state",)
    )
    keys = ["place", "segment"]
    counts = aggregate(prices, keys, "sum(total_listings) AS total_listings")
    medians = exact_quantiles(
        prices, keys, "price", {"median_price": 0.5}, weight="total_listings"
    )
    segment_stats = counts.join(medians, keys, "left").select(
        get("place", 0).alias("state"),
        segment_label(col("segment")).alias("bedroom_segment"),
        "total_listings",
        expr(
            "total_listings / sum(total_listings) OVER (PARTITION BY place) AS share_of_state"
        ),
        "median_price",
        expr(
            "max(if(size(place) = 0, median_price, NULL)) OVER (PARTITION BY segment) AS national_median_price"
        ),
    )
    ratio = try_divide("median_price", "national_median_price")
    return segment_stats.filter("state IS NOT NULL").withColumn(
        "price_to_national", ratio
    )
