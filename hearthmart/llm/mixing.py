"""Mix sources to target weights by upsampling and downsampling their documents.

Only per-source totals are shuffled. Each document's copy count is derived from its source's sampling rate
and its own hash, so results are deterministic across reruns and task retries.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, when

from hearthmart.llm.rows import unpack_rows, join_group_stats
from hearthmart.operators.frames import aggregate, with_scalar_columns
from hearthmart.operators.ordered import value_band, with_running_totals
from hearthmart.sources.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]

WORD_COUNT = r"coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0)"
# Null-safe join key: the array is never null, even when the source is.
_SOURCE_KEY = "array(source)"


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return assign_weights


def cycling_weights(*weights: float) -> Weights:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        partitioned_df = sources.repartitionByRange(asc_nulls_last("source"))
        staged_df = materialize(
            partitioned_df.selectExpr(
                "*", "spark_partition_id() AS part", "isnull(source) AS last", "1 AS n"
            )
        )
        numbered_df = with_running_totals(
            staged_df, [], col("part"), ["last", "source"], ["n"]
        )
        index = expr(f"int((n_so_far - 1) % {len(weights)})")
        return numbered_df.select(
            *sources.columns,
            lit([float(weight) for weight in weights])[index].alias("weight"),
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Compute a `target` size and sampling `rate` for each `source` from its `source_size` and `weight`.

    Uses water-filling: repeatedly redistributing the excess of capped sources converges to a single level,
    the allocation per unit of weight. Sources saturate in order of capacity per weight, and the level is the
    highest that any source would get if all preceding sources were saturated.
    """
    capacity_df = sources.selectExpr("*", f"source_size * {float(max_rate)}D AS room")
    saturation_df = capacity_df.filter("weight > 0").selectExpr(
        "*", "room / weight AS brim"
    )
    cumulative_df = with_running_totals(
        saturation_df, [], value_band("brim"), ["brim", "source"], ["room", "weight"]
    )
    budget_df = with_scalar_columns(
        cumulative_df,
        sources.selectExpr(f"sum(source_size) * {float(budget)}D AS total"),
    )
    level_df = budget_df.selectExpr(
        "max((total - (room_so_far - room)) / greatest(weight_total - weight_so_far + weight, weight)) AS level"
    )
    targets_df = with_scalar_columns(capacity_df, level_df).selectExpr(
        "*", "least(room, coalesce(level, 0) * weight) AS target"
    )
    rate_sql = f"least(coalesce(try_divide(target, source_size), 0), {float(max_rate)}D) AS rate"
    return targets_df.selectExpr("source", "source_size", "target", rate_sql)


def with_copy_counts(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    size: str = WORD_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of `copies` in the mix, and its source's `source_size`, `target` and `rate`.

    A total of `budget` times the corpus size is allocated by weight, with each source capped at `max_rate`
    times its own size. `size` is a SQL expression for a document's size, such as a token count column.
    A document gets floor(rate) copies, plus one more with probability equal to the rate's fractional part.

    Null is treated as its own source. Null and empty texts have size 0 and are sampled like any other; a source
    of total size 0 gets no copies. Every row counts, even with a null id, and duplicate rows get the same count.
    """
    sizes_df = materialize(
        aggregate(docs, ["source"], f"coalesce(sum({size}), 0) AS source_size")
    )
    targets_df = compute_source_targets(weights(sizes_df), budget, max_rate)
    stats_df = targets_df.selectExpr(
        f"{_SOURCE_KEY} AS source_key", "* EXCEPT (source)"
    )
    uniform_sample = (
        f"shiftrightunsigned(xxhash64({seed}, row.doc_id, row.text), 11) / {2**53}D"
    )
    return unpack_rows(
        join_group_stats(docs, "source_key", _SOURCE_KEY, stats_df),
        source_size="source_size",
        target="target",
        rate="rate",
        copies=f"int(floor(rate)) + int({uniform_sample} < rate - floor(rate))",
    )


def mix(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Build the mixed corpus by exploding `with_copy_counts` into one row per copy, with a 1-based `copy_no`."""
    copy_numbers = expr("explode(if(copies > 0, sequence(1, copies), array()))")
    return with_copy_counts(docs, weights, **options).withColumn(
        "copy_no", copy_numbers
    )
