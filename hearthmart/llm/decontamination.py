"""Benchmark contamination detection using spaced seeds, which tolerate some word substitutions.

A mask such as `##-#` hashes the words at `#` and ignores those at `-`. The masks are chosen so that for
any placement of the allowed substitutions in a window, at least one avoids them all (Kucherov, Noé and
Roytberg, 2005). Matching hashes therefore finds every overlap, and each candidate is verified against its context.

Everything here runs in the JVM. A bounded-size Bloom filter drops nearly all corpus seeds before the join.
A hot seed shared by many passages, such as one from a question template, is not joined to each of them: its
candidates are verified by hashing every set of words that would confirm an overlap. Either way a match references
only the group of items that it overlaps, and a group's members are looked up once per document.
"""

import json
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, from_json, lit

from hearthmart.llm.rows import (
    BLOOM_FILTER_WORDS,
    select_keyed_texts,
    apply_bloom_filter,
    unpack_rows,
    join_row_results,
)
from hearthmart.operators.frames import aggregate, filter_barrier
from hearthmart.operators.lookup import LookupTable
from hearthmart.sources.scratch import materialize

_WORDS = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)"
_ITEM_GROUP_SQL = "xxhash64(item_ids) AS item_group"
_ALL_ITEMS = "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
# Above this many passages per seed, hashing a candidate's match signatures is cheaper than pairwise comparison.
CROWDED_PASSAGES = 32


@dataclass(frozen=True)
class SeedScheme:
    """Spaced seed settings. Texts overlap where `window` consecutive words have at most `substitutions` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####-##", "###-#--##")

    def __post_init__(self):
        placements = [
            {start + offset for offset, char in enumerate(mask) if char == "#"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {substituted}"
                )

    @property
    def span(self) -> int:
        """The minimum number of words needed to produce a seed."""
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """The maximum offset, in words, of a seed within a window that contains it."""
        return self.window - self.span

    @property
    def required(self) -> int:
        """The number of words in a window that must match."""
        return self.window - self.substitutions

    def proofs(self, mask: str) -> list[tuple[int, ...]]:
        """Return every set of `required` context positions that fits in one window and includes the mask's own."""
        mask_positions = {
            self.reach + offset for offset, char in enumerate(mask) if char == "#"
        }
        windows = (range(start, start + self.window) for start in range(self.reach + 1))
        subsets = (
            subset
            for positions in windows
            for subset in combinations(positions, self.required)
        )
        return sorted(set(filter(mask_positions.issubset, subsets)))


def _extract_seeds(texts: DataFrame, key: str, scheme: SeedScheme) -> DataFrame:
    """Explode each text into one row per `mask` and `position`, with the `seed` hash and the text's `words`."""
    words = filter_barrier(texts.selectExpr(key, f"{_WORDS} AS words"), key, "words")
    last_position = f"size(words) - {scheme.span}"
    positions = words.selectExpr(
        "*",
        f"explode(if({last_position} >= 0, sequence(0, {last_position}), array())) AS position",
    )
    seeds = []
    for mask_index, mask in enumerate(scheme.masks):
        seed_words = ", ".join(
            f"get(words, position + {offset})"
            for offset, char in enumerate(mask)
            if char == "#"
        )
        seeds.append(f"xxhash64({mask_index}, {seed_words})")
    return positions.selectExpr(
        "*", f"posexplode(array({', '.join(seeds)})) AS (mask, seed)"
    )


def _seed_context_sql(scheme: SeedScheme) -> str:
    """Return SQL for the words spanned by all windows containing a seed, null-padded beyond the ends of the text."""
    return f"array({', '.join(f'get(words, position + {offset})' for offset in range(-scheme.reach, scheme.window))})"


def _verify_by_comparison(
    candidates: DataFrame, passages: DataFrame, scheme: SeedScheme
) -> DataFrame:
    """Join candidates to passages on seed and return the matching positions (`places`) in qualifying windows."""
    pairs = LookupTable(
        passages.selectExpr("seed", "around AS expected", "required", _ITEM_GROUP_SQL),
        ["seed"],
    ).attach_to(candidates)
    compared = pairs.selectExpr(
        "*",
        "filter(sequence(0, size(around) - 1), i -> around[i] = expected[i]) AS equal",
    )
    in_window = f"filter(equal, i -> i >= start AND i < start + {scheme.window})"
    windows = f"transform(sequence(0, {scheme.reach}), start -> {in_window})"
    verified = f"array_distinct(flatten(filter({windows}, agreeing -> size(agreeing) >= required))) AS places"
    return filter_barrier(compared, "equal").selectExpr(
        "row_key", "position", "item_group", verified
    )


def _explode_match_signatures(df: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Emit a row per position set (`places`) that would confirm an overlap, with the hash of its words (`proof`)."""
    position_sets = from_json(
        lit(json.dumps(list(map(scheme.proofs, scheme.masks)))),
        "array<array<array<int>>>",
    )
    exploded = df.withColumn("places", explode(position_sets[col("mask")]))
    in_bounds = exploded.filter("forall(places, i -> around[i] IS NOT NULL)")
    return in_bounds.withColumn(
        "proof", expr("xxhash64(places, transform(places, i -> around[i]))")
    )


def _verify_by_hash(
    candidates: DataFrame, signatures: DataFrame, scheme: SeedScheme
) -> DataFrame:
    """Join candidates to the passages' match `signatures` and return the positions (`places`) of each match."""
    candidate_signatures = _explode_match_signatures(candidates, scheme).select(
        "row_key", "position", "places", "proof"
    )
    return (
        LookupTable(signatures.selectExpr("proof", _ITEM_GROUP_SQL), ["proof"])
        .attach_to(candidate_signatures)
        .drop("proof")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SeedScheme, bloom_filter_size: int
) -> DataFrame:
    """Return the matched `item_ids` and the `overlap_words` count for each `row_key` with verified overlaps."""
    context = f"{_seed_context_sql(scheme)} AS around"
    normalised = benchmark.selectExpr("item_id", f"array_join({_WORDS}, ' ') AS text")
    item_seeds = _extract_seeds(
        aggregate(normalised, ["text"], "min(item_id) AS item_id"), "item_id", scheme
    ).selectExpr(
        "item_id",
        "mask",
        "seed",
        context,
        f"least(size(words), {scheme.required}) AS required",
    )
    item_ids_sql = "sort_array(collect_set(item_id)) AS item_ids"
    distinct_passages = materialize(
        aggregate(item_seeds, ["mask", "seed", "around", "required"], item_ids_sql)
    )
    hot_seed_flags = LookupTable(
        aggregate(
            distinct_passages, ["seed"], f"count(*) > {CROWDED_PASSAGES} AS is_crowded"
        ),
        ["seed"],
    )
    passages = materialize(hot_seed_flags.attach_to(distinct_passages))
    filtered_seeds = apply_bloom_filter(
        _extract_seeds(select_keyed_texts(docs), "row_key", scheme),
        passages,
        "seed",
        bloom_filter_size,
    )
    candidates = materialize(
        filtered_seeds.selectExpr("row_key", "position", "mask", "seed", context)
    )
    use_signatures = expr(f"is_crowded AND required = {scheme.required}")
    passages_to_compare = passages.filter(~use_signatures)
    passages_to_hash = passages.filter(use_signatures)
    signatures = materialize(
        aggregate(
            _explode_match_signatures(passages_to_hash, scheme), ["proof"], _ALL_ITEMS
        )
    )
    verified = _verify_by_comparison(
        candidates, passages_to_compare, scheme
    ).unionByName(
        _verify_by_hash(
            apply_bloom_filter(candidates, passages_to_hash, "seed"), signatures, scheme
        )
    )
    matched_positions = verified.selectExpr(
        "*", "explode_outer(places) AS place"
    ).filter("place IS NOT NULL")
    matched_words = matched_positions.selectExpr(
        "row_key", "item_group", f"position - {scheme.reach} + place AS word"
    )
    agg_exprs = (
        "collect_set(item_group) AS item_groups",
        "size(collect_set(word)) AS overlap_words",
    )
    overlaps = materialize(aggregate(matched_words, ["row_key"], *agg_exprs))
    item_groups = (
        passages_to_compare.select("item_ids")
        .union(signatures.select("item_ids"))
        .distinct()
        .selectExpr("*", _ITEM_GROUP_SQL)
    )
    matched_groups = overlaps.selectExpr(
        "row_key", "overlap_words", "explode(item_groups) AS item_group"
    )
    return aggregate(
        LookupTable(item_groups, ["item_group"]).attach_to(matched_groups),
        ["row_key", "overlap_words"],
        _ALL_ITEMS,
    )


def with_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SeedScheme = SeedScheme(),
    bloom_filter_size: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add a `contaminated` flag, the matched `item_ids` and an `overlap_words` count to each document.

    `benchmark` has `item_id` and `text` columns. Words are lowercased sequences of letters and digits. An item
    shorter than the scheme's minimum overlap must match in full; one shorter than every mask is ignored.
    Every overlapping item is listed, however many share the passage, except that items with identical words
    are deduplicated to the smallest id. `bloom_filter_size` does not affect results, but should be at least
    roughly the number of words in the benchmark.

    Every row is returned and checked on its own full text, even if its id is null or duplicated. Null and empty
    texts are clean, as is everything if the benchmark is empty. An item with a null id counts but is not listed.
    """
    return unpack_rows(
        join_row_results(
            docs, _find_overlaps(docs, benchmark, scheme, bloom_filter_size)
        ),
        contaminated="overlap_words IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        overlap_words="coalesce(overlap_words, 0)",
    )
