"""Exact quantiles computed without collecting a group's values in a single task.

Spark's `percentile` keeps every distinct value of a group in the memory of one task. Instead:

1. count each distinct value, which allows map-side aggregation and distributes a skewed group by value;
2. sum the counts per narrow value band to find the bands that contain the target ranks;
3. sort only those bands and interpolate between the two adjacent ranks.

Nulls are ignored and NaN ranks above every number. Keys must not be null: wrap nullable ones in a struct.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from hearthmart.operators.frames import aggregate
from hearthmart.operators.ordered import add_block_offsets, block_offsets, value_band


def _quantile_position(fraction: float) -> str:
    """Return the SQL expression for a quantile's zero-based position in the group's sorted values."""
    return f"((weight_total - 1) * {fraction}D)"


def count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return each distinct `value` per group, with its frequency as `weight` and its band as `block`."""
    # Give nulls zero weight instead of filtering them out, because the filter would parse the value again.
    count_expr = (
        f"sum(if({value_col} IS NULL, 0, {weight}))"
        if weight
        else f"count({value_col})"
    )
    counts = aggregate(df, [*keys, value_col], f"{count_expr} AS weight")
    return counts.withColumn("block", value_band(value_col)).withColumnRenamed(
        value_col, "value"
    )


def find_quantile_bands(
    counts: DataFrame, keys: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Find the one or two blocks per group that contain each quantile, given `weight`s per group and `block`."""
    overlap_conditions = (
        f"weight_before_block <= ceil({position}) AND floor({position}) < weight_before_block + weight_in_block"
        for position in map(_quantile_position, fractions)
    )
    return block_offsets(counts, keys, ["weight"]).filter(
        f"weight_in_block > 0 AND ({' OR '.join(overlap_conditions)})"
    )


def quantiles_from_bands(
    counts: DataFrame,
    bands: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles from `find_quantile_bands` output and value counts covering at least those bands."""
    ranked = add_block_offsets(counts, bands, keys, ["value"], ["weight"])
    bound_exprs, quantile_exprs = [], []
    for name, fraction in fractions.items():
        position = _quantile_position(fraction)
        low = f"{name}_low"
        high = f"{name}_high"
        ratio = f"{name}_share"
        bound_exprs += [
            f"min(if(weight_so_far > floor({position}), value, NULL)) AS {low}",
            f"min(if(weight_so_far > ceil({position}), value, NULL)) AS {high}",
            f"min({position} - floor({position})) AS {ratio}",
        ]
        quantile_exprs.append(
            f"if({low} = {high}, {low}, {low} * (1 - {ratio}) + {high} * {ratio}) AS {name}"
        )
    return aggregate(ranked, keys, *bound_exprs).selectExpr(*keys, *quantile_exprs)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute one quantile column per named fraction for each group that has non-null values.

    Always returns one row if `keys` is empty. `weight` optionally names a column of frequency weights.
    """
    counts = count_values(df, keys, value_col, weight)
    return quantiles_from_bands(
        counts, find_quantile_bands(counts, keys, fractions.values()), keys, fractions
    )
