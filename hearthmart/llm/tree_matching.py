"""DOM tree alignment between pages using simple tree matching (Yang, 1991).

A shape is a tree with its text removed: a label and a tuple of child shapes. Alignment assigns each node a slot,
an id shared by all pages for the same position in their common template. An unmatched node derives its slot from
its parent's slot and its own label, so slots are also consistent across pages that share a different layout.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from hearthmart.llm.markup import HEADINGS, TEXT, Node, parse_attributes

Shape = tuple[str, tuple["Shape", ...]]
# Path from the root of a shape to one of its nodes, as a sequence of child indices.
NodePath = tuple[int, ...]

# These tags repeat any number of times in body text, so they are identified by label rather than by position.
FLOW_TAGS = HEADINGS | {TEXT, "blockquote", "dd", "dt", "li", "p", "pre", "tr"}
# A run of identical sibling shapes, such as a comment list, is capped at this length; the rest share the last index.
_DISTINCT_IN_A_ROW = 4
_DIGITS = re.compile(r"\d+")


class Outline(NamedTuple):
    """A node, its shape, and its children paired with their indices in that shape."""

    node: Node
    shape: Shape
    children: list[tuple[int, "Outline"]]


def _node_label(node: Node) -> str:
    """Return the tag plus its first class (falling back to its id), stripping digits that vary between pages."""
    if not node.attributes:
        return node.tag
    attributes = parse_attributes(node.attributes)
    names = attributes.get("class", "").split() or attributes.get("id", "").split()
    return f"{node.tag}.{_DIGITS.sub('', names[0])}" if names else node.tag


def outline_of(node: Node) -> Outline:
    shapes, children, flow_indices = [], [], {}
    for child in map(outline_of, node.children):
        if child.node.tag in FLOW_TAGS:
            index = flow_indices.setdefault(child.shape, len(shapes))
        else:
            index = len(shapes) - (
                shapes[-_DISTINCT_IN_A_ROW:] == [child.shape] * _DISTINCT_IN_A_ROW
            )
        if index == len(shapes):
            shapes.append(child.shape)
        children.append((index, child))
    return Outline(node, (_node_label(node), tuple(shapes)), children)


def shape_from_json(text: str) -> Shape:
    def to_shape(label: str, children: list) -> Shape:
        return label, tuple(to_shape(*child) for child in children)

    return to_shape(*json.loads(text))


def _tree_size(shape: Shape) -> int:
    return 1 + sum(map(_tree_size, shape[1]))


def _alignment_scores(rows: Iterator[np.ndarray], num_columns: int) -> np.ndarray:
    """Return the best order-preserving alignment score of all `rows` against each prefix of the columns."""
    scores = np.zeros(num_columns + 1, int)
    for weights in rows:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weights)
        )
    return scores


def _max_weight_alignment(
    get_weights: Callable[[int], np.ndarray], rows: range, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) pairs of a maximum-weight, order-preserving alignment over columns `start` to `end`.

    Ties go to earlier pairs. Hirschberg's algorithm (1975) keeps memory linear, even for elements with many children.
    """
    if not rows or start == end:
        return
    if len(rows) == 1:
        if (weights := get_weights(rows[0])[start:end]).any():
            yield rows[0], start + int(weights.argmax())
        return
    upper = rows[: len(rows) // 2]
    lower = rows[len(rows) // 2 :]
    forward = _alignment_scores(
        (get_weights(row)[start:end] for row in upper), end - start
    )
    backward = _alignment_scores(
        (get_weights(row)[start:end][::-1] for row in reversed(lower)), end - start
    )[::-1]
    split = start + int(
        np.where(forward + backward == (forward + backward).max(), forward, -1).argmax()
    )
    yield from _max_weight_alignment(get_weights, upper, start, split)
    yield from _max_weight_alignment(get_weights, lower, split, end)


class TreeAligner:
    """Simple tree matching, memoized because pages from the same host have few distinct shapes."""

    def __init__(self):
        self.match = lru_cache(20_000)(self._match)
        self.slots = lru_cache(500)(self._slots)

    def _match(self, left: Shape, right: Shape) -> tuple[int, dict[int, int]]:
        """Return the size and child index mapping of the largest matching that preserves labels, parents and order."""
        if left[0] != right[0]:
            return 0, {}
        if left == right:
            return _tree_size(left), {index: index for index in range(len(left[1]))}
        shape_ids = {}
        right_ids = np.array(
            [shape_ids.setdefault(other, len(shape_ids)) for other in right[1]], int
        )

        @lru_cache(64)
        def get_weights(child: Shape) -> np.ndarray:
            return np.array(
                [
                    self.match(child, other)[0] if child[0] == other[0] else 0
                    for other in shape_ids
                ],
                int,
            )[right_ids]

        pairs = dict(
            _max_weight_alignment(
                lambda row: get_weights(left[1][row]),
                range(len(left[1])),
                0,
                len(right[1]),
            )
        )
        return (
            1
            + sum(
                self.match(left[1][row], right[1][column])[0]
                for row, column in pairs.items()
            ),
            pairs,
        )

    def _slots(self, shape: Shape, pivot: Shape | None) -> dict[NodePath, int]:
        """Align `shape` with `pivot` and map the path of each text node to its slot."""
        return dict(self._descend(shape, pivot, (), 0))

    def _descend(
        self, shape: Shape, pivot: Shape | None, path: NodePath, slot: int
    ) -> Iterator[tuple[NodePath, int]]:
        if shape[0] == TEXT:
            yield path, slot
        pairs = self.match(shape, pivot)[1] if pivot else {}
        for index, child in enumerate(shape[1]):
            pivot_index = (
                None if child[0].partition(".")[0] in FLOW_TAGS else pairs.get(index)
            )
            child_slot = (
                xxh3_64_intdigest(f"{child[0]} {pivot_index}".encode(), slot) >> 1
            )
            yield from self._descend(
                child,
                None if pivot_index is None else pivot[1][pivot_index],
                (*path, index),
                child_slot,
            )
