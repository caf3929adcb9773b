"""Parse HTML, including malformed HTML, into a tree of block elements with text nodes as leaves.

Inline markup is merged into the surrounding text. Parsing time is linear in the length of the page.
"""

import re
from collections.abc import Iterator
from html import unescape

TEXT = "#text"
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
# HTML elements that delimit a block of text.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Maps each start tag to the open elements it implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}
# Text in more deeply nested elements is attached to the ancestor at this depth.
MAX_DEPTH = 100

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|template|noscript|iframe|textarea|select|button|svg)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
            (.*?)(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | !(?=--).*?(?:-->|\Z)
        | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def _normalise_whitespace(fragments: list[str]) -> str:
    return " ".join("".join(fragments).split())


class Node:
    """A block element with its raw `attributes` string, or a `text` node with the tag `TEXT`."""

    def __init__(
        self, tag: str, attributes: str = "", text: str = "", link_chars: int = 0
    ):
        self.tag = tag
        self.attributes = attributes
        self.text = text
        self.link_chars = link_chars
        self.children: list[Node] = []

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children[::-1]


class Page:
    """A parsed page with its tree `root`, `title`, `metas`, and `links` as (attributes, text) pairs.

    Comments, scripts, styles and form controls produce no text. Character references are decoded, and
    whitespace within a text node, including line breaks, is collapsed to a single space.
    """

    def __init__(self, html: str):
        self.root = Node("body")
        self.title: str | None = None
        self.metas: list[str] = []
        self.links: list[tuple[str, str]] = []
        self._open: list[tuple[str, Node]] = [("body", self.root)]
        self._open_counts = dict.fromkeys(BLOCK_TAGS, 0)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link: tuple[str, list[str]] | None = None
        parts = iter(_MARKUP.split(html))
        self._add_text(next(parts))
        for skipped_tag, content, slash, tag, attributes, text in zip(*[parts] * 6):
            if tag:
                self._add_tag(tag.lower(), bool(slash), attributes)
            elif skipped_tag and self.title is None and skipped_tag.lower() == "title":
                self.title = _normalise_whitespace([unescape(content)])
            if text:
                self._add_text(text)
        self._end_link()
        self._end_run()

    def _add_text(self, source: str) -> None:
        text = unescape(source)
        self._pieces.append(text)
        if self._link:
            self._link[1].append(text)
            self._link_chars += len(text.strip())

    def _add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
            if not is_end:
                self._start_block(tag, attributes)
            elif self._open_counts[tag]:
                while self._end_block() != tag:
                    pass
        elif tag == "a":
            self._end_link()
            self._link = (
                None if is_end or "href" not in attributes.lower() else (attributes, [])
            )
        elif tag == "br":
            self._add_text(" ")
        elif tag == "meta" and not is_end:
            self.metas.append(attributes)

    def _start_block(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end_block()
        if tag == "hr":
            return
        node = self._open[-1][1]
        if len(self._open) < MAX_DEPTH:
            node.children.append(Node(tag, attributes))
            node = node.children[-1]
        self._open.append((tag, node))
        self._open_counts[tag] += 1

    def _end_block(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag

    def _end_link(self) -> None:
        if self._link:
            self.links.append((self._link[0], _normalise_whitespace(self._link[1])))
            self._link = None

    def _end_run(self) -> None:
        if self._pieces:
            if text := _normalise_whitespace(self._pieces):
                self._open[-1][1].children.append(
                    Node(TEXT, "", text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0
