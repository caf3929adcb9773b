"""Entity resolution and clustering for location spellings, market areas and relisted homes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from hearthmart.functions.places import clean_street, house_number, place_key, zip5
from hearthmart.marts.silver import ADDRESS, CITY, HAS_CITY
from hearthmart.operators.components import with_component_aggregates
from hearthmart.operators.frames import aggregate
from hearthmart.operators.lookup import LookupTable
from hearthmart.sources.scratch import materialize

STREETS_PER_TASK = 200_000


def get_canonical_spellings(listings: DataFrame) -> DataFrame:
    """Map each spelling of a state and city to the variant with the most listings."""
    spellings = aggregate(listings.filter(HAS_CITY), CITY, "count(*) AS listings")
    location_window = Window.partitionBy("state_key", "city_key")
    return (
        spellings.withColumns(
            {"state_key": place_key("state"), "city_key": place_key("city")}
        )
        .withColumns(
            {
                "main": expr("min(struct(-listings, state, city))").over(
                    location_window
                ),
                "place_listings": F.sum("listings").over(location_window),
            }
        )
        .selectExpr(
            *CITY,
            "listings",
            "main.state AS main_state",
            "main.city AS main_city",
            "place_listings",
        )
    )


def infer_locations_from_zip(listings: DataFrame) -> DataFrame:
    """Infer locations from zip codes for listings excluded from a mart by a missing state or city.

    Returns one row per zip code and incomplete location, with the most frequent complete location in that
    zip code that matches the known fields, or null if there is none. Each complete location is exploded
    into its three possible partial keys, which avoids a self-join.
    """
    location_counts = aggregate(
        listings.withColumn("zip5", zip5("zip_code")),
        ["zip5", *CITY],
        "count(*) AS copies",
    )
    partial_keys = "array(array(state, NULL), array(NULL, city), array(NULL, NULL))"
    match_keys = f"if({HAS_CITY}, {partial_keys}, array(array(state, city)))"
    candidates = location_counts.selectExpr(
        "*",
        f"{HAS_CITY} AND zip5 IS NOT NULL AS is_vote",
        f"explode({match_keys}) AS form",
    )
    best_matches = aggregate(
        candidates,
        ["zip5", "form"],
        f"sum(copies) FILTER (WHERE NOT ({HAS_CITY})) AS listings",
        "min(struct(-copies, state, city, copies)) FILTER (WHERE is_vote) AS winner",
        "sum(copies) FILTER (WHERE is_vote) AS all_votes",
    )
    return best_matches.filter("listings > 0").selectExpr(
        "form[0] AS state",
        "form[1] AS city",
        "zip5",
        "listings",
        "winner.state AS likely_state",
        "winner.city AS likely_city",
        "winner.copies / all_votes AS vote_share",
    )


def build_market_areas(listings: DataFrame) -> DataFrame:
    """Assign each city to a market area: a connected component of same-state cities linked by shared zip codes."""
    city_listings = listings.filter(HAS_CITY).withColumn("zip5", zip5("zip_code"))
    # Use a bipartite graph of cities and zip codes, so a code shared by n cities creates n edges rather than n^2.
    city_zips = materialize(
        aggregate(city_listings, [*CITY, "zip5"], "count(*) AS listings")
    )
    city_zips = city_zips.selectExpr(
        "*", "state AS graph", "concat('city ', city) AS node"
    )
    edges = city_zips.filter("zip5 IS NOT NULL").selectExpr(
        "graph", "node AS source", "concat('zip ', zip5) AS target"
    )
    cities = aggregate(city_zips, [*CITY, "graph", "node"], "sum(listings) AS listings")
    agg_exprs = (
        "min(city) AS area_city",
        "count(*) AS area_cities",
        "sum(listings) AS area_listings",
    )
    return with_component_aggregates(cities, edges, *agg_exprs).selectExpr(
        *CITY,
        "coalesce(area_city, city) AS area_city",
        "coalesce(area_cities, 1) AS area_cities",
        "coalesce(area_listings, listings) AS area_listings",
    )


def _explode_wildcard_patterns(nodes: DataFrame) -> DataFrame:
    """Explode each `node` into one row per pattern made by substituting or inserting one wildcard in its street.

    Characters before the wildcard are hashed with their position from the left, those after it with their
    position from the right, and the hashes are XORed together. A single running XOR therefore yields a
    128-bit hash for every pattern of a street, in time linear in its length.
    """
    # Each street explodes into dozens of patterns, so use far smaller partitions than the input size suggests.
    num_partitions = max(
        nodes.sparkSession.sparkContext.defaultParallelism,
        nodes.count() // STREETS_PER_TASK,
    )
    # Append a sentinel, which never occurs in cleaned streets, so that the trailing wildcard gets a row.
    characters = nodes.repartition(num_partitions, "graph", "node").selectExpr(
        "* EXCEPT (cleaned)",
        "length(cleaned) AS length",
        "posexplode(split(cleaned || '.', '')) AS (place, letter)",
    )
    window_prefix = (
        "PARTITION BY graph, node ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    hash_columns = {}
    for half in ("high", "low"):
        left_hash, right_hash = (
            f"xxhash64('{half}', letter, {position})"
            for position in ("place", "place - length - 1")
        )
        prefix_delta = f"coalesce(bit_xor({left_hash} ^ {right_hash}) OVER ({window_prefix} 1 PRECEDING), 0)"
        hash_columns[f"before_{half}"] = expr(
            f"bit_xor({right_hash}) OVER ({window_prefix} UNBOUNDED FOLLOWING) ^ {prefix_delta}"
        )
        hash_columns[f"own_{half}"] = expr(right_hash)
    stack_expr = "stack(2, true, before_high, before_low, false, before_high ^ own_high, before_low ^ own_low)"
    patterns = characters.withColumns(hash_columns).selectExpr(
        "*", f"{stack_expr} AS (is_inserted, high, low)"
    )
    return patterns.filter("is_inserted OR place < length")


def _build_one_edit_edges(streets: DataFrame) -> DataFrame:
    """Build the edges that connect cleaned streets (`node`) within edit distance 1 in the same `graph`.

    Two streets share a wildcard pattern if and only if they are within that distance, so patterns act as
    intermediate nodes. Unshared patterns are pruned using a shorter hash; a collision only keeps an extra pattern.
    """
    candidates = LookupTable(
        streets.groupBy("graph").count().filter("count > 1"), ["graph"]
    ).attach_to(streets)
    nodes = materialize(
        aggregate(candidates, ["graph", "node", "cleaned"], "count(*) AS spellings")
    )
    patterns = _explode_wildcard_patterns(nodes).withColumn(
        "hash", xxhash64("graph", "high")
    )
    # Spellings that are identical after cleaning share every pattern, so one pattern is enough to link them.
    pattern_counts = aggregate(
        patterns, ["hash"], "sum(if(place = length, spellings, 1)) AS sharers"
    )
    shared_patterns = patterns.join(
        materialize(pattern_counts.filter("sharers > 1")), "hash", "semi"
    )
    return shared_patterns.selectExpr(
        "graph", "node AS source", "concat_ws(' ', hex(high), hex(low)) AS target"
    )


def match_relisted_homes(current_listings: DataFrame) -> DataFrame:
    """Map each row from `build_current_listings` to its home's lexicographically first street and spelling count.

    Rows are linked if they match on location, bedrooms, size and house number and their cleaned streets are
    within edit distance 1. Each connected component is one home.
    """
    # A street without a house number gets its own blocking key, so it matches no other street.
    street_key = "if(number = '', array('', street), array(number))"
    streets = materialize(
        current_listings.withColumn("cleaned", clean_street("street"))
        .withColumn("number", house_number("cleaned"))
        .withColumn(
            "graph",
            expr(
                f"md5(to_json(struct(state, city, bedrooms, sqft + 0, {street_key})))"
            ),
        )
        .selectExpr(*ADDRESS, "graph", "cleaned", "md5(cleaned) AS node")
    )
    agg_exprs = ("min(street) AS home_street", "count(*) AS spellings")
    return with_component_aggregates(
        streets, _build_one_edit_edges(streets), *agg_exprs
    ).selectExpr(
        *ADDRESS,
        "coalesce(home_street, street) AS home_street",
        "coalesce(spellings, 1) AS spellings",
    )
