"""Exact similarity self-join of documents by the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, keeping a count of copies.
2. Apply a prefix filter. Similar sets share several prefix tokens, so a set whose prefix tokens are mostly
   unique has no match. This prunes most of a corpus in one aggregation. Sets that differ only in an equal
   number of unique tokens, such as pages from one template, have the same core (the remaining tokens) and the
   same matches, so only one representative is searched. A token counts as unique only if no possible match
   contains it, in either its prefix or its suffix.
3. Build one posting list per prefix token and set size band. Each list is assigned to the cell of its largest
   set, so a cluster of near-duplicates is compared in a few cells rather than once per token. Cells are
   partitioned into blocks of bounded size.
4. Search each block pair with DivideSkip. Each link is counted once, in the cell that owns the pair's minimum
   shared token in the smaller set's band. Tasks emit only a spanning forest and link counts, never the pairs.

Because every link is counted, a cluster of near-duplicates with m distinct cores takes m^2 / 256 bitmap
operations, distributed across its block pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    when,
)
from xxhash import xxh3_128_digest

from hearthmart.llm.divide_skip import InvertedIndex
from hearthmart.llm.rows import (
    ROW_KEY,
    doc_id_sql,
    select_keyed_texts,
    pack_rows,
    apply_bloom_filter,
    iter_batch_slices,
)
from hearthmart.llm.shingles import build_frequency_classes, get_shingle_tokens
from hearthmart.operators.components import connected_components
from hearthmart.operators.frames import aggregate
from hearthmart.operators.lookup import LookupTable
from hearthmart.sources.scratch import materialize

BLOCK_TOKENS = 2**18
_EDGES_PER_TASK = 250_000
# The screening prefix extends the standard prefix by one token for every _SCREEN_STEP tokens in the set.
_SCREEN_STEP = 20


@dataclass(frozen=True)
class _SimilarityMeasure:
    """Shingling settings and the overlap bounds implied by the Jaccard threshold."""

    width: int
    threshold: Fraction
    classes: Broadcast

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            get_shingle_tokens(text, self.width, self.classes.value)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def prefix_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to include the minimum token shared with any matching set."""
        return sizes - self.least_overlap(sizes) + 1

    def screened_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return the length of each set's screening prefix."""
        return np.minimum(self.prefix_size(sizes) + sizes // _SCREEN_STEP, sizes)

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Bucket sizes into bands wide enough that a set's smaller matches fall in its band or the one below."""
        return (np.log1p(sizes) // max(-3 * math.log(self.threshold), 0.4)).astype(
            np.int64
        )

    def links(
        self, overlaps: np.ndarray | Column, summed_sizes: np.ndarray | Column
    ) -> np.ndarray | Column:
        return (
            overlaps * self.threshold.denominator
            >= (summed_sizes - overlaps) * self.threshold.numerator
        )


def _summarise_sets(docs: DataFrame, measure: _SimilarityMeasure) -> DataFrame:
    """Compute each row's set size, size bands, `fingerprint` and screening `prefix`.

    `spare` is the maximum number of unshared prefix tokens that still allows a match.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            sets = measure.sets(batch["text"])
            sizes = np.array([len(tokens) for tokens in sets])
            prefix_ends = measure.screened_size(sizes)
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "fingerprint": [xxh3_128_digest(tokens) for tokens in sets],
                    "prefix": pa.array(
                        [tokens[:end] for tokens, end in zip(sets, prefix_ends)],
                        pa.list_(pa.int64()),
                    ),
                    "n_shingles": sizes,
                    "xor": np.array([np.bitwise_xor.reduce(tokens) for tokens in sets]),
                    "prefix_size": measure.prefix_size(sizes),
                    "spare": prefix_ends
                    - 1
                    - measure.least_overlap(sizes) // _SCREEN_STEP,
                    "band": measure.band(sizes),
                    "lowest_band": measure.band(measure.least_overlap(sizes)),
                }
            )

    texts = select_keyed_texts(docs)
    numeric_fields = "n_shingles bigint, xor bigint, prefix_size bigint, spare bigint, band bigint, lowest_band bigint"
    schema = f"row_key {dict(texts.dtypes)['row_key']}, fingerprint binary, prefix array<bigint>, {numeric_fields}"
    return texts.mapInArrow(summarise_batches, schema)


def _find_singleton_tokens(summaries: DataFrame) -> DataFrame:
    """Return each `token` that occurs in exactly one of the given prefixes, with its `set_no`."""
    postings = summaries.selectExpr("set_no", "explode(prefix) AS token")
    token_counts = aggregate(
        postings, ["token"], "min(set_no) AS set_no", "count(*) AS length"
    )
    return token_counts.filter("length = 1").drop("length")


def _apply_prefix_filter(sets: DataFrame, summaries: DataFrame) -> DataFrame:
    """Keep the `sets` that share enough prefix tokens with other rows to match, and add a provisional `core`."""
    singleton_stats = aggregate(
        _find_singleton_tokens(summaries),
        ["set_no"],
        "count(*) AS unshared",
        "bit_xor(token) AS own_xor",
    )
    sets_with_stats = sets.join(singleton_stats, "set_no", "left").fillna(
        0, ["unshared", "own_xor"]
    )
    core_expr = "struct(n_shingles, unshared, xor ^ own_xor AS xor) AS core"
    return sets_with_stats.filter("unshared <= spare").selectExpr(
        "set_no", "row_key", "copies", "xor", core_expr
    )


def _extract_suffix_tokens(texts: DataFrame, measure: _SimilarityMeasure) -> DataFrame:
    """Return one row per `token` after each text's screening prefix."""

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            sets = measure.sets(batch["text"])
            starts = measure.screened_size(np.array([len(tokens) for tokens in sets]))
            yield pa.record_batch(
                {
                    "token": np.concatenate(
                        [tokens[start:] for tokens, start in zip(sets, starts)]
                    )
                }
            )

    return texts.select("text").mapInArrow(extract_suffixes, "token bigint")


def _verify_cores(
    candidates: DataFrame,
    summaries: DataFrame,
    docs: DataFrame,
    measure: _SimilarityMeasure,
) -> DataFrame:
    """Verify each provisional `core`, falling back to the full set if another set contains a token it excludes.

    Such a token is in the other set's suffix, and therefore in its core, so checking one text per core is enough.
    """
    cores = materialize(
        aggregate(
            candidates, ["core"], "min(row_key) AS row_key", "count(*) AS members"
        )
    )
    shared_core_sets = LookupTable(
        cores.filter("members > 1").select("core"), ["core"]
    ).attach_to(candidates.select("core", "set_no"))
    members = materialize(shared_core_sets.select("set_no"))
    # Sets with the same core have identical prefixes apart from the excluded tokens.
    excluded_tokens = materialize(
        _find_singleton_tokens(
            apply_bloom_filter(summaries, members, "set_no").join(
                members.hint("merge"), "set_no"
            )
        )
    )
    suffix_tokens = apply_bloom_filter(
        _extract_suffix_tokens(
            apply_bloom_filter(select_keyed_texts(docs), cores, "row_key"), measure
        ),
        excluded_tokens,
        "token",
    ).distinct()
    fallback_sets = (
        excluded_tokens.join(suffix_tokens, "token")
        .selectExpr("set_no", "true AS is_apart")
        .distinct()
    )
    core_expr = "if(is_apart, struct(core.n_shingles AS n_shingles, 0L AS unshared, xor), core) AS core"
    return candidates.join(fallback_sets, "set_no", "left").selectExpr(
        "set_no", "copies", core_expr
    )


def _assign_to_cells(cores: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return one row per core representative and `cell`; `owns` holds the set's posting lists in that cell."""
    sets = materialize(
        apply_bloom_filter(summaries, cores, "set_no").join(
            cores.drop("core").hint("merge"), "set_no"
        )
    )
    tokens = sets.selectExpr(
        "* EXCEPT (prefix)", "explode(slice(prefix, 1, prefix_size)) AS token"
    )
    postings = tokens.selectExpr(
        "*", "explode(sequence(lowest_band, band)) AS listed_band"
    ).selectExpr(
        "set_no",
        "n_shingles",
        "token ^ listed_band AS list",
        "listed_band = band AS is_at_home",
    )
    cell_key = "shiftleft(n_shingles, 32) | shiftrightunsigned(xxhash64(set_no), 32)"
    posting_lists = aggregate(
        postings,
        ["list"],
        f"max({cell_key}) AS cell",
        "count(*) > 1 AND bool_or(is_at_home) AS has_pair",
    )
    cell_postings = LookupTable(
        posting_lists.filter("has_pair").drop("has_pair"), ["list"]
    ).attach_to(postings)
    members = aggregate(cell_postings, ["cell", "set_no"], "collect_list(list) AS owns")
    return members.join(
        sets.select("set_no", "row_key", "n_shingles", "copies").hint("merge"), "set_no"
    )


def _dealt_to_blocks(
    members: DataFrame, docs: DataFrame, block_tokens: int
) -> DataFrame:
    """Hash-partition each cell into blocks and replicate each member to every pair that includes its block.

    Text is shuffled instead of tokens because it is half the size.
    """
    block_counts = aggregate(
        members,
        ["cell"],
        f"int(least(ceil(sum(n_shingles) / {block_tokens}), count(*))) AS blocks",
    )
    texts = apply_bloom_filter(
        select_keyed_texts(docs), members, "row_key"
    ).dropDuplicates(["row_key"])
    replicated = (
        texts.join(
            LookupTable(block_counts, ["cell"]).attach_to(members).hint("merge"),
            "row_key",
        )
        .withColumn("block", expr("int(pmod(xxhash64(cell, set_no), blocks))"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
    )
    pair_exprs = ("least(block, other) AS low", "greatest(block, other) AS high")
    return replicated.selectExpr(
        "cell", *pair_exprs, "block", "set_no", "copies", "owns", "text"
    )


def _search_blocks(sets: pa.Table, measure: _SimilarityMeasure) -> pa.Table:
    """Search one block pair and return each matched set's linked document count and spanning tree `root`."""
    sets = sets.sort_by("block").combine_chunks().to_batches()[0]
    set_ids = sets["set_no"].to_numpy()
    copies = sets["copies"].to_numpy()
    token_sets = measure.sets(sets["text"])
    sizes = np.array([len(tokens) for tokens in token_sets])
    index = InvertedIndex(np.concatenate(token_sets), sizes)
    min_overlaps = measure.least_overlap(sizes)
    bands = measure.band(sizes)
    owned_lists = np.sort(sets["owns"].flatten().to_numpy())
    low = sets["low"][0].as_py()
    high = sets["high"][0].as_py()
    first_query = int(np.searchsorted(sets["block"].to_numpy(), high))
    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    for query in range(first_query, len(sets)):
        for candidates, overlaps, min_tokens in index.search(
            query, min_overlaps[query], query if low == high else first_query
        ):
            list_keys = min_tokens ^ np.minimum(bands[candidates], bands[query])
            is_owned = (
                owned_lists.take(np.searchsorted(owned_lists, list_keys), mode="clip")
                == list_keys
            )
            matches = candidates[
                is_owned & measure.links(overlaps, sizes[candidates] + sizes[query])
            ]
            link_counts[matches] += copies[query]
            link_counts[query] += copies[matches].sum()
            merge_mask = np.zeros(len(sets), bool)
            merge_mask[roots[matches]] = True
            roots[merge_mask[roots]] = roots[query]
    return pa.table(
        {"set_no": set_ids, "root": set_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _aggregate_set_links(
    set_cores: DataFrame,
    cores: DataFrame,
    forests: DataFrame,
    measure: _SimilarityMeasure,
) -> DataFrame:
    """Return the linked document count (`links`) and `component` id for each `set_no` with a match."""
    edge_exprs = ("'' AS graph", "string(set_no) AS source", "string(root) AS target")
    nodes = connected_components(
        forests.filter("set_no <> root").selectExpr(*edge_exprs).distinct(),
        _EDGES_PER_TASK,
    )
    components = nodes.selectExpr(
        "bigint(node) AS set_no", "bigint(component) AS component"
    )
    degrees = aggregate(forests, ["set_no"], "sum(links) AS links").join(
        components, "set_no"
    )
    core_links = cores.join(degrees, "set_no", "left").selectExpr(
        "core",
        "copies AS core_copies",
        "coalesce(links, 0) AS outward",
        "coalesce(component, set_no) AS component",
    )
    size = col("core.n_shingles")
    intra_core_links = when(
        measure.links(size - col("core.unshared"), 2 * size),
        expr("core_copies - copies"),
    ).otherwise(0)
    set_links = (
        LookupTable(core_links, ["core"])
        .attach_to(set_cores)
        .withColumn("links", intra_core_links + col("outward"))
    )
    return set_links.filter("links > 0").select("set_no", "links", "component")


def _resolve_set_components(sets: DataFrame, set_links: DataFrame) -> DataFrame:
    """Return per-document `n_links` and the component's `first_row` for each `fingerprint` with copies or matches."""
    link_counts = sets.join(set_links, "set_no", "left").selectExpr(
        "fingerprint",
        "row_key",
        "coalesce(component, set_no) AS component",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    linked_sets = materialize(link_counts.filter("n_links > 0"))
    first_row_lookup = LookupTable(
        aggregate(linked_sets, ["component"], "min(row_key) AS first_row"),
        ["component"],
    )
    return first_row_lookup.attach_to(linked_sets).select(
        "fingerprint", "n_links", "first_row"
    )


def _rows_with_components(
    docs: DataFrame, width: int, threshold: float, block_tokens: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    measure = _SimilarityMeasure(
        width,
        Fraction(threshold).limit_denominator(),
        build_frequency_classes(docs, width),
    )
    summaries = materialize(
        _summarise_sets(docs, measure).withColumn(
            "set_no", monotonically_increasing_id()
        )
    )
    agg_exprs = (
        "min(set_no) AS set_no",
        "min(row_key) AS row_key",
        "count(*) AS copies",
    )
    dedup_keys = ["fingerprint", "n_shingles", "xor", "spare"]
    sets = materialize(
        aggregate(summaries.filter("n_shingles > 0"), dedup_keys, *agg_exprs)
    )
    set_cores = materialize(
        _verify_cores(
            materialize(_apply_prefix_filter(sets, summaries)), summaries, docs, measure
        )
    )
    cores = materialize(
        aggregate(set_cores, ["core"], "min(set_no) AS set_no", "sum(copies) AS copies")
    )
    members = materialize(_assign_to_cells(cores, summaries))

    def search_block_pair(block_pair: pa.Table) -> pa.Table:
        return _search_blocks(block_pair, measure)

    block_pairs = _dealt_to_blocks(members, docs, block_tokens).groupBy(
        "cell", "low", "high"
    )
    forests = materialize(
        block_pairs.applyInArrow(
            search_block_pair, "set_no bigint, root bigint, links bigint"
        )
    )
    component_lookup = LookupTable(
        _resolve_set_components(
            sets, _aggregate_set_links(set_cores, cores, forests, measure)
        ),
        ["fingerprint"],
    )
    return component_lookup.attach_to(
        summaries.select("row_key", "n_shingles", "fingerprint"), "left"
    )


def find_similarity_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least
    `threshold`; a text with fewer words is a single shingle. `component_id` is the smallest id in the connected
    component, and `n_links` counts directly linked documents. The result is exact barring shingle hash collisions.

    Null texts and texts without words are never linked. Rows are also identified by text, so null and duplicate
    ids are safe: duplicate rows count as copies, and `component_id` is null only if the component has no other id.
    Texts are never split across blocks, regardless of length. Other columns are ignored.
    """
    return _rows_with_components(docs, width, threshold, block_tokens).selectExpr(
        f"{doc_id_sql('row_key')} AS doc_id",
        "n_shingles",
        f"{doc_id_sql('coalesce(first_row, row_key)')} AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Keep the row with the smallest id in each component from `find_similarity_components`, with all its columns.

    Rows with the same id and text, including texts without words, are deduplicated deterministically.
    """
    components = _rows_with_components(docs, width, threshold, block_tokens)
    duplicate_keys = materialize(
        components.filter("row_key <> first_row").select("row_key")
    )
    packed_rows = pack_rows(
        docs,
        f"{ROW_KEY} AS row_key",
        "xxhash64(to_json(struct(* EXCEPT (text)))) AS tie_break",
    )
    ranked_rows = packed_rows.withColumn(
        "repeat", row_number().over(Window.partitionBy("row_key").orderBy("tie_break"))
    )
    return (
        ranked_rows.filter("repeat = 1")
        .join(duplicate_keys, "row_key", "left_anti")
        .select("row.*")
    )
