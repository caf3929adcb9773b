"""Estimate home values from comparables: the homes closest in size with the same city and bedroom count.

There is no pairwise comparison. Homes of the same size share a shortlist of candidates, drawn from the
first few homes (ordered by street) of that size and of the neighboring sizes. The cost is linear in the
number of homes, and neither a large city nor a very common size is skewed onto a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, flatten, row_number

from hearthmart.functions.numeric import is_positive_finite
from hearthmart.marts.silver import ADDRESS
from hearthmart.operators.frames import aggregate
from hearthmart.operators.lookup import LookupTable
from hearthmart.operators.ordered import value_band, with_running_totals
from hearthmart.sources.scratch import materialize

NUM_COMPARABLES = 5
SIZES_PER_CHUNK = 10_000

_MARKET_KEYS = ("state", "city", "bedrooms")
# Keep one extra candidate, because a home may appear in its own shortlist.
_SHORTLIST_SIZE = NUM_COMPARABLES + 1


def _get_first_homes_per_size(homes: DataFrame) -> DataFrame:
    street_rank = row_number().over(
        Window.partitionBy(*_MARKET_KEYS, "sqft").orderBy("street")
    )
    candidates = homes.withColumn("place", street_rank).filter(
        col("place") <= _SHORTLIST_SIZE
    )
    collect_expr = "collect_list(struct(street, sqft AS size, price / sqft AS unit_price)) AS homes"
    return aggregate(candidates, [*_MARKET_KEYS, "sqft"], collect_expr, "1 AS sizes")


def _build_shortlists(homes_by_size: DataFrame, sizes_per_chunk: int) -> DataFrame:
    """Rank each market's sizes, split them into overlapping chunks, and find candidates with a sliding window."""
    ranked = with_running_totals(
        homes_by_size, _MARKET_KEYS, value_band("sqft"), ["sqft"], ["sizes"]
    )
    first_chunk, last_chunk = (
        f"(sizes_so_far + {offset}) DIV {sizes_per_chunk}"
        for offset in (-NUM_COMPARABLES, NUM_COMPARABLES)
    )
    neighbor_window = (
        Window.partitionBy(*_MARKET_KEYS, "chunk")
        .orderBy("sqft")
        .rowsBetween(-NUM_COMPARABLES, NUM_COMPARABLES)
    )
    distances_expr = "transform(nearby, home -> struct(abs(home.size - sqft), home.street, home.unit_price))"
    return (
        ranked.selectExpr(
            "*", f"explode(sequence({first_chunk}, {last_chunk})) AS chunk"
        )
        .withColumn("nearby", flatten(collect_list("homes").over(neighbor_window)))
        .filter(f"chunk = sizes_so_far DIV {sizes_per_chunk}")
        .selectExpr(
            *_MARKET_KEYS,
            "sqft",
            f"slice(sort_array({distances_expr}), 1, {_SHORTLIST_SIZE}) AS shortlist",
        )
    )


def estimate_value_from_comparables(
    current_listings: DataFrame, sizes_per_chunk: int = SIZES_PER_CHUNK
) -> DataFrame:
    """Estimate each active listing's value as its size times its comparables' mean price per square foot.

    Takes the output of `build_current_listings`.
    """
    active_listings = current_listings.filter("active AND bedrooms IS NOT NULL").select(
        *_MARKET_KEYS, "street", "price", "sqft"
    )
    homes = materialize(
        active_listings.filter(is_positive_finite("price") & is_positive_finite("sqft"))
    )
    shortlists = LookupTable(
        _build_shortlists(_get_first_homes_per_size(homes), sizes_per_chunk),
        [*_MARKET_KEYS, "sqft"],
    )
    return (
        shortlists.attach_to(homes)
        .withColumn(
            "others",
            expr(
                f"slice(filter(shortlist, home -> home.street <> street), 1, {NUM_COMPARABLES})"
            ),
        )
        .selectExpr(
            *ADDRESS,
            "price",
            "sqft",
            "size(others) AS comparables",
            "get(others, 0).street AS nearest_street",
            "sqft * try_divide(aggregate(others.unit_price, 0D, (a, b) -> a + b), size(others)) AS estimated_price",
        )
    )
