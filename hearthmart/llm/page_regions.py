"""Separate a page's article from other page-specific content, such as teasers, adverts and comments."""

import re
from collections import Counter
from collections.abc import Container, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from hearthmart.llm.markup import TEXT, Node, parse_attributes
from hearthmart.llm.tree_matching import FLOW_TAGS, NodePath, Outline

# Tags, roles, and words in class names or ids that suggest an element is boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer form masthead menu modal nav navbar navigation newsletter notice popup
    promo related share sidebar social sponsor sponsored""".split()
)
# Names such as `has-comments` or `tag-social` describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_A-Z]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MAIN_CONTENT_TAGS = ("article", "main")
# Weight multiplier for text that the page explicitly marks as main content.
_MAIN_CONTENT_WEIGHT = 4


class Block(NamedTuple):
    """A text block with its path in the page outline (`address`) and its ancestors, root first (`around`).

    `furniture` holds the object ids of the ancestor nodes whose names suggest boilerplate.
    """

    text: str
    link_chars: int
    address: NodePath
    around: tuple[Outline, ...]
    furniture: tuple[int, ...]

    def is_in(self, *tags: str) -> bool:
        return any(element.node.tag in tags for element in self.around)


def _is_hidden(attributes: Mapping[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: Mapping[str, str], in_article: bool) -> bool:
    names = {tag}
    if attributes:
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        names.update(
            map(str.lower, _NAME_WORDS.findall(_QUALIFIER.sub("", attribute_text)))
        )
    return (
        not names.isdisjoint(_BOILERPLATE_NAMES) or "header" in names and not in_article
    )


def _wraps_article(node: Node, page_chars: int) -> bool:
    """Return whether an element contains the page's heading and most of its text, regardless of its class or id."""
    subtree = list(node.walk())
    has_heading = any(part.tag in ("h1", "main") for part in subtree)
    prose_chars = sum(len(part.text) for part in subtree) - sum(
        len(part.text) for part in subtree if part.link_chars
    )
    return has_heading and node.tag != "header" and 2 * prose_chars > page_chars


def extract_text_blocks(page: Outline) -> list[Block]:
    """Return the page's visible text blocks in document order."""
    blocks = []
    page_chars = sum(len(part.text) for part in page.node.walk())

    def visit(
        ancestors: tuple[Outline, ...],
        path: NodePath,
        boilerplate_ids: tuple[int, ...],
        in_article: bool,
    ) -> None:
        for step, child in ancestors[-1].children:
            node = child.node
            if node.tag == TEXT:
                blocks.append(
                    Block(
                        node.text,
                        node.link_chars,
                        (*path, step),
                        ancestors,
                        boilerplate_ids,
                    )
                )
                continue
            attributes = (
                parse_attributes(node.attributes)
                if node.attributes and node.tag not in _MAIN_CONTENT_TAGS
                else {}
            )
            if not _is_hidden(attributes):
                is_boilerplate = _is_boilerplate(
                    node.tag, attributes, in_article
                ) and not _wraps_article(node, page_chars)
                child_boilerplate_ids = (
                    (*boilerplate_ids, id(node)) if is_boilerplate else boilerplate_ids
                )
                visit(
                    (*ancestors, child),
                    (*path, step),
                    child_boilerplate_ids,
                    in_article or node.tag == "article",
                )

    visit((page,), (), (), False)
    return blocks


def remove_boilerplate(
    blocks: Sequence[Block],
    slots: Mapping[NodePath, int],
    weights: Mapping[int, float],
    dominant_slots: Container[int],
) -> list[Block]:
    """Drop blocks inside boilerplate. Ancestors of the highest-weighted dominant slot never count as boilerplate."""
    page_slots = (slots[block.address] for block in blocks)
    top_slot = max(
        (slot for slot in page_slots if slot in dominant_slots),
        key=weights.get,
        default=None,
    )
    exempt_ids = {
        node_id
        for block in blocks
        if slots[block.address] == top_slot
        for node_id in block.furniture
    }
    return [block for block in blocks if exempt_ids.issuperset(block.furniture)]


def _region_depth(main_blocks: Sequence[Block]) -> int:
    """Return the 1-based depth of the article container among the common ancestors of `main_blocks`."""
    levels = zip(*(block.around for block in main_blocks))
    path = [
        shared[0]
        for shared in takewhile(
            lambda level: all(ancestor is level[0] for ancestor in level), levels
        )
    ]
    tags = [element.node.tag for element in path]
    if "article" in tags:
        return len(tags) - tags[::-1].index("article")

    def is_article_fragment(parent: Outline, element: Outline) -> bool:
        same_shape_count = sum(
            child.shape == element.shape for _, child in parent.children
        )
        return (
            same_shape_count > 1
            or element.node.tag in FLOW_TAGS
            or element.node.tag in ("dl", "ol", "ul")
        )

    while len(path) > 1 and is_article_fragment(*path[-2:]):
        path.pop()
    return len(path)


def select_article_blocks(
    blocks: Sequence[Block], slots: Mapping[NodePath, int], weights: Mapping[int, float]
) -> list[Block]:
    """Return the blocks in the highest-weighted slot's container, prepending the preceding title if it has none.

    A slot's weight is its text length averaged over the host's pages, so one long comment can't displace a short
    article. Slots missing from `weights` fall back to their non-link text length on this page.
    """
    if not blocks:
        return []
    page_weights = Counter()
    for block in blocks:
        page_weights[slots[block.address]] += len(block.text) - block.link_chars
    block_by_slot = {slots[block.address]: block for block in blocks}

    def get_weight(slot: int) -> float:
        return weights.get(slot, page_weights[slot]) * (
            _MAIN_CONTENT_WEIGHT
            if block_by_slot[slot].is_in(*_MAIN_CONTENT_TAGS)
            else 1
        )

    top_slot = max(block_by_slot, key=get_weight)
    depth = _region_depth(
        [block for block in blocks if slots[block.address] == top_slot]
    )
    region = block_by_slot[top_slot].around[depth - 1]
    article = [
        block
        for block in blocks
        if len(block.around) >= depth and block.around[depth - 1] is region
    ]
    if any(block.is_in("h1") for block in article):
        return article
    preceding_blocks = takewhile(lambda block: block is not article[0], blocks)
    return [block for block in preceding_blocks if block.is_in("h1")][-1:] + article
