"""Main text extraction from web pages, using wrapper induction over all pages of a host.

Each page's DOM tree is aligned with the host's most common tree, which assigns its text blocks to slots.
Text frequencies per slot then identify the template: slots with constant or link-heavy text, and individual
texts found on nearly every page. Variable slots are content, and the highest-weighted one locates the article.
Elements with names such as `comments` are excluded, unless their variable text far outweighs that of other elements.

Pages are never repartitioned by host. Alignment runs within each partition, and only counts are shuffled.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from hearthmart.llm.markup import HEADINGS, Page
from hearthmart.llm.page_regions import (
    Block,
    select_article_blocks,
    extract_text_blocks,
    remove_boilerplate,
)
from hearthmart.llm.rows import (
    iter_batch_slices,
    unicode_texts,
    unpack_rows,
    join_group_stats,
)
from hearthmart.llm.tree_matching import TreeAligner, outline_of, shape_from_json
from hearthmart.operators.frames import aggregate
from hearthmart.operators.lookup import LookupTable
from hearthmart.sources.scratch import materialize

# A text counts as repeated if its page count in a slot reaches REPEAT_PAGES, REPEAT_SHARE of the host's pages and
# the square root of the host's page count. The last stops a few versions of one article qualifying on a small host.
REPEAT_PAGES = 3
REPEAT_SHARE = 0.05
# A slot is part of the template if at least this fraction of its distinct text is repeated.
TEMPLATE_SHARE = 0.8
# In a variable slot, a text is part of the template if it is on TEMPLATE_SHARE of the pages and at least this many.
FIXED_PAGES = 5
LINK_SHARE = 0.7
# Slots on a smaller fraction of pages are dropped, bounding wrapper size by a multiple of the mean page size.
RARE_SLOT_SHARE = 0.01
# Element names are ignored for a slot with over this multiple of the host's non-boilerplate, non-heading variable text.
DOMINANCE = 8

_HOST_SQL = r"lower(regexp_extract(coalesce(url, ''), r'^\s*(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)'))"
_BLOCK_FEATURE_FIELDS = [
    ("text_hash", pa.int64()),
    ("chars", pa.int32()),
    ("link_chars", pa.int32()),
    ("is_plain", pa.bool_()),
]
_SKELETON_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape": pa.string(),
        "fingerprint": pa.int64(),
        "blocks": pa.list_(pa.struct([("leaf", pa.int32()), *_BLOCK_FEATURE_FIELDS])),
    }
)


def _text_hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _fingerprint(blocks: Sequence[Block]) -> int:
    """Hash a page for deduplication, ignoring boilerplate such as ads except at the address with the most text."""
    chars_by_address = Counter()
    for block in blocks:
        chars_by_address[block.address] += len(block.text)
    top_address = max(chars_by_address, key=chars_by_address.get, default=None)
    return _text_hash(
        "\n".join(
            block.text
            for block in blocks
            if not block.furniture or block.address == top_address
        )
    )


def _is_plain(block: Block) -> bool:
    return not block.furniture and block.around[-1].node.tag not in HEADINGS


def _extract_skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each page to its tree shape and the `leaf` index, hash and size of each distinct block."""
    aligner = TreeAligner()
    for batch in iter_batch_slices(batches):
        shapes, fingerprints, blocks = [], [], []
        for html in unicode_texts(batch["html"]):
            outline = outline_of(Page(html).root)
            leaf_index = {
                address: leaf
                for leaf, address in enumerate(aligner.slots(outline.shape, None))
            }
            text_blocks = extract_text_blocks(outline)
            block_features = (
                (
                    leaf_index[block.address],
                    _text_hash(block.text),
                    len(block.text),
                    block.link_chars,
                    _is_plain(block),
                )
                for block in text_blocks
            )
            shapes.append(json.dumps(outline.shape, separators=(",", ":")))
            fingerprints.append(_fingerprint(text_blocks))
            blocks.append(list(dict.fromkeys(block_features)))
        yield pa.record_batch(
            [batch["host"], shapes, fingerprints, blocks], _SKELETON_SCHEMA
        )


def _align_leaf_slots(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    aligner = TreeAligner()
    parse = lru_cache(1000)(shape_from_json)
    for shapes, pivots in batches:
        aligned = (
            aligner.slots(parse(shape.as_py()), parse(pivot.as_py()))
            for shape, pivot in zip(shapes, pivots)
        )
        yield pa.array(
            [list(slots.values()) for slots in aligned], pa.list_(pa.int64())
        )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per `host` in the pages' URLs, with its `wrapper` as JSON. Duplicate pages count once.

    A wrapper holds the `pivot` shape, each slot's weight (0 for template) and the `fixed` texts of variable slots.
    Its `dominant` slots hold enough variable text to be treated as content regardless of element names.
    """
    valid_pages = pages.selectExpr(f"{_HOST_SQL} AS host", "html").where(
        "host <> '' AND html <> ''"
    )
    raw_skeletons = valid_pages.mapInArrow(
        _extract_skeletons, from_arrow_schema(_SKELETON_SCHEMA)
    )
    skeletons = materialize(
        aggregate(
            raw_skeletons, ["fingerprint", "host", "shape"], "min(blocks) AS blocks"
        )
    )
    shape_counts = aggregate(skeletons, ["host", "shape"], "count(*) AS pages")
    pivots = aggregate(
        shape_counts,
        ["host"],
        "max(struct(pages, shape)).shape AS pivot",
        "sum(pages) AS total",
    )
    host_lookup = LookupTable(pivots, ["host"])
    align_udf = arrow_udf(_align_leaf_slots, "array<bigint>")
    aligned = host_lookup.attach_to(skeletons).withColumn(
        "slots", align_udf("shape", "pivot")
    )
    # Emit one row per block, plus one null-hash row per page and slot, used to count the pages per slot.
    occurrences = aligned.selectExpr(
        "host",
        "total",
        """inline(concat(
            transform(blocks, b -> struct(slots[b.leaf] AS slot, b.text_hash, b.chars, b.link_chars, b.is_plain)),
            transform(array_distinct(transform(blocks, b -> slots[b.leaf])),
                s -> struct(s AS slot, bigint(NULL) AS text_hash, 0 AS chars, 0 AS link_chars, false AS is_plain))))""",
    )
    agg_exprs = (
        "count(*) AS n",
        "sum(link_chars) AS linked",
        "sum(if(is_plain, chars - link_chars, 0)) AS plain",
    )
    text_stats = aggregate(
        occurrences, ["host", "total", "slot", "text_hash", "chars"], *agg_exprs
    )
    is_fixed = f"text_hash IS NOT NULL AND n >= greatest({FIXED_PAGES}, {TEMPLATE_SHARE} * total)"
    is_repeated = f"n >= greatest({REPEAT_PAGES}, {REPEAT_SHARE} * total, sqrt(total))"
    slot_stats = aggregate(
        text_stats,
        ["host", "total", "slot"],
        "sum(if(text_hash IS NULL, n, 0)) AS pages",
        "sum(chars * n) - sum(linked) AS prose",
        "sum(plain) AS plain",
        f"""sum(if({is_repeated}, chars, 0)) >= {TEMPLATE_SHARE} * sum(chars)
            OR sum(linked) >= {LINK_SHARE} * sum(chars * n) AS is_template""",
        f"sort_array(collect_list(if({is_fixed}, text_hash, NULL))) AS fixed",
    )
    rules = aggregate(
        slot_stats.where(f"pages >= {RARE_SLOT_SHARE} * total"),
        ["host"],
        "sort_array(collect_list(struct(slot, if(is_template, 0, prose / pages) AS weight, fixed))) AS slots",
        f"collect_list(if(NOT is_template AND pages >= {REPEAT_PAGES}, struct(slot, prose), NULL)) AS varying",
        "sum(if(is_template, 0, plain)) AS plain",
    )
    dominant_sql = f"sort_array(filter(varying, one -> one.prose > {DOMINANCE} * plain).slot) AS dominant"
    return host_lookup.table.join(rules, "host").selectExpr(
        "host", f"to_json(struct(pivot, slots, {dominant_sql})) AS wrapper"
    )


class _Wrapper:
    """A host's deserialized wrapper. If the host has none, extraction uses only the page's own markup."""

    def __init__(self, wrapper_json: str | None):
        wrapper = (
            json.loads(wrapper_json) if wrapper_json else {"pivot": None, "slots": []}
        )
        self._pivot = wrapper["pivot"] and shape_from_json(wrapper["pivot"])
        self._weights = {rule["slot"]: rule["weight"] for rule in wrapper["slots"]}
        self._fixed = {
            rule["slot"]: set(rule["fixed"])
            for rule in wrapper["slots"]
            if rule["fixed"]
        }
        self._dominant = set(wrapper.get("dominant", ()))

    def _is_template(self, slot: int, text: str) -> bool:
        return (
            self._weights.get(slot) == 0
            or slot in self._fixed
            and _text_hash(text) in self._fixed[slot]
        )

    def main_text(self, html: str, aligner: TreeAligner) -> str:
        outline = outline_of(Page(html).root)
        blocks = extract_text_blocks(outline)
        slots = aligner.slots(outline.shape, self._pivot)
        variable_blocks = [
            block
            for block in blocks
            if not self._is_template(slots[block.address], block.text)
        ]
        content_blocks = remove_boilerplate(
            variable_blocks, slots, self._weights, self._dominant
        )
        return "\n".join(
            block.text
            for block in select_article_blocks(content_blocks, slots, self._weights)
        )


def _extract_main_texts(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    aligner = TreeAligner()
    load_wrapper = lru_cache(1000)(_Wrapper)
    for pages, wrappers in batches:
        for page_slice, wrapper_slice in zip(
            iter_batch_slices([pages]), iter_batch_slices([wrappers])
        ):
            pairs = zip(unicode_texts(page_slice), wrapper_slice.to_pylist())
            yield pa.array(
                [
                    load_wrapper(wrapper).main_text(html, aligner)
                    for html, wrapper in pairs
                ],
                pa.string(),
            )


def with_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a `text` column with the article extracted from the full `html`, one block per line in document order.

    Wrappers are induced from `pages` unless precomputed ones are provided.

    All rows are preserved regardless of ID, and duplicate rows get the same text. Null, empty and
    template-only pages yield an empty string. A page with no host, or the only page of its host, has no
    template to remove and is extracted from its own markup. Nesting depth and length are not limited.
    """
    joined = join_group_stats(
        pages,
        "host",
        _HOST_SQL,
        induce_wrappers(pages) if wrappers is None else wrappers,
    )
    return unpack_rows(
        joined.withColumn(
            "text", arrow_udf(_extract_main_texts, "string")("row.html", "wrapper")
        ),
        text="text",
    )
