"""Running totals and lag over groups that are too large for a single task.

A regular window sorts an entire group in one task. Here the caller splits the sort order into `block`s of
bounded size. Window functions run within each block, and only one summary row per block is sorted per group.
Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lag, lead, lit, when, xxhash64

from hearthmart.operators.frames import aggregate

BANDS_PER_E_FOLD = 512
_LOG_UPPER_BOUND = 710.0


def value_band(value_col: str) -> Column:
    """Bucket a double into a logarithmic band and return its index, which preserves the sort order.

    Each band is 0.2% wide, so there are fewer than a million in total and real prices span a few thousand.
    The band around $250,000 holds at most 50,000 distinct amounts in cents, regardless of the row count.
    Null, NaN and infinity share the top band.
    """
    magnitude = f"least(log1p(abs({value_col})), {_LOG_UPPER_BOUND}D)"
    return expr(
        f"coalesce(floor(if({value_col} < 0, -1, 1) * {magnitude} * {BANDS_PER_E_FOLD}), 0)"
    )


def block_offsets(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute the sums `<col>_in_block`, `<col>_before_block` and `<col>_total` per group and `block`."""
    group_window = Window.partitionBy(*keys).orderBy("block")
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = {}
    for col in sum_cols:
        block_sum = F.col(f"{col}_in_block")
        offset_cols[f"{col}_before_block"] = (
            F.sum(block_sum).over(running_window) - block_sum
        )
        offset_cols[f"{col}_total"] = F.sum(block_sum).over(full_window)
    block_sums = aggregate(
        df, [*keys, "block"], *(f"sum({col}) AS {col}_in_block" for col in sum_cols)
    )
    return block_sums.withColumns(offset_cols)


def add_block_offsets(
    df: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Join rows to their `block_offsets` and add the running total `<col>_so_far`. Unmatched rows are dropped."""
    block_window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.join(offsets, [*keys, "block"]).withColumns(
        {
            f"{col}_so_far": F.col(f"{col}_before_block")
            + F.sum(col).over(running_window)
            for col in sum_cols
        }
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total `<col>_so_far` and the group total `<col>_total` for each of `sum_cols`."""
    bucketed = df.withColumn("block", block)
    totals = add_block_offsets(
        bucketed, block_offsets(bucketed, keys, sum_cols), keys, order_by, sum_cols
    )
    return totals.selectExpr(
        *df.columns,
        *(f"{col}_{suffix}" for col in sum_cols for suffix in ("so_far", "total")),
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order_by: Sequence[str],
    value_col: str,
    lag_col: str,
) -> DataFrame:
    """Add the previous row's `value_col`, which must be non-null, as `lag_col`; null for each group's first row.

    `blocks` partition the sort order from fine to coarse. Only the first and last row of each block are merged
    into the next coarser block. Interior rows are already resolved, so they are salted to avoid skew.
    """
    lagged = df.withColumns({lag_col: lit(None), "_aside": lit(None).cast("bigint")})
    for block in (*blocks, lit(True)):
        window = Window.partitionBy(*keys, block, "_aside").orderBy(*order_by)
        prev_value = lag(value_col).over(window)
        next_value = lead(value_col).over(window)
        salt = when(
            prev_value.isNotNull() & next_value.isNotNull(), xxhash64(*order_by)
        )
        lagged = lagged.withColumns(
            {lag_col: coalesce(lag_col, prev_value), "_aside": coalesce("_aside", salt)}
        )
    return lagged.drop("_aside")
