"""Parse the block structure of HTML pages into arrays in document order. Malformed markup is repaired, never rejected."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Elements that break the flow of text, grouped by role. All others are treated as inline.
ROLES = {
    "page": "html body",
    "article": "article",
    "main": "main",
    "section": "section",
    "box": "div center details summary hgroup",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "quote": "blockquote pre",
    "figure": "figure figcaption",
    "header": "header",
    "margin": "nav menu aside footer address dialog",
    "form": "form fieldset legend",
    "unseen": "noscript template svg select button iframe object canvas video audio",
}
_ROLE_BY_TAG = {
    tag: role_id for role_id, tags in enumerate(ROLES.values()) for tag in tags.split()
}
PAGE = _ROLE_BY_TAG["html"]
_BOX = _ROLE_BY_TAG["div"]
_UNSEEN = _ROLE_BY_TAG["template"]

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
}
_TEXT_ONLY_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}

# Matches comments, raw text elements, tags and declarations. Unclosed ones extend to the end of the input.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_LONG_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Forest(NamedTuple):
    """The DOM nodes of a batch of pages. A node is a page root, a block element, or a text run, which is a leaf.

    A node's subtree spans the indices from itself up to its ``end``. A page root is its own ``parent``. Text runs
    inherit the ``role`` and ``attributes`` of their element, and store their ``text`` and, in ``links``, the
    number of its characters that are link text.
    """

    parent: np.ndarray
    end: np.ndarray
    role: np.ndarray
    links: np.ndarray
    attributes: tuple[str, ...]
    text: tuple[str, ...]

    def pages(self) -> np.ndarray:
        """Return the index of each page's root node."""
        return np.flatnonzero(self.parent == np.arange(len(self.parent)))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse one or more pages in linear time, regardless of nesting depth."""
    nodes: list[list] = []
    for html in pages:
        _PageParser(nodes).read(html)
    parent, end, role, links, attributes, text = zip(*nodes)
    return Forest(*map(np.array, (parent, end, role, links)), attributes, text)


class _PageParser:
    """Parses one page and appends its nodes to a shared list."""

    def __init__(self, nodes: list[list]):
        self.nodes = nodes
        self.open = [("", len(nodes))]
        self.open_counts = Counter()
        self.run: list[str] = []
        self.linked = self.link_depth = self.unseen = 0
        nodes.append([len(nodes), 0, PAGE, 0, "", ""])

    def read(self, html: str) -> None:
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self.add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self.end_tag(tag.lower())
            elif tag:
                self.start_tag(tag.lower(), attributes)
            if text:
                self.add_text(text)
        self.end_run()
        while self.open:
            self.close()

    def add_text(self, text: str) -> None:
        if not self.unseen:
            # Truncate numeric references: int() rejects thousands of digits, and eight are already out of range.
            self.run.append(
                unescape(
                    _LONG_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            self.linked += len(text.strip()) if self.link_depth else 0

    def start_tag(self, tag: str, attributes: str) -> None:
        role = _ROLE_BY_TAG.get(tag, _BOX if "-" in tag else None)
        if role == _UNSEEN:
            if not attributes.endswith("/"):
                self.unseen += 1
                self.push(tag, -1)
        elif role is not None and self.unseen:
            self.push(tag, -1)
        elif role is not None or tag == "hr":
            self.end_run()
            while self.open[-1][0] in _TEXT_ONLY_TAGS or self.open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self.close()
            if role is not None:
                self.nodes.append([self.open[-1][1], 0, role, 0, attributes, ""])
                self.push(tag, len(self.nodes) - 1)
        elif tag == "a":
            self.link_depth = len(self.open) if "href" in attributes.lower() else 0
        elif tag == "br":
            self.add_text(" ")

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        elif self.open_counts.get(tag):
            while self.open[-1][0] != tag:
                self.close()
            self.close()
        elif tag in _TEXT_ONLY_TAGS:
            self.end_run()

    def push(self, tag: str, node: int) -> None:
        self.open.append((tag, node))
        self.open_counts[tag] += 1

    def close(self) -> None:
        tag, node = self.open[-1]
        if node >= 0:
            self.end_run()
            self.nodes[node][1] = len(self.nodes)
        self.open.pop()
        self.open_counts[tag] -= 1
        self.unseen -= _ROLE_BY_TAG.get(tag) == _UNSEEN
        if len(self.open) < self.link_depth:
            self.link_depth = 0

    def end_run(self) -> None:
        if self.run and not self.unseen:
            if text := " ".join("".join(self.run).split()):
                element = self.open[-1][1]
                _, _, role, _, attributes, _ = self.nodes[element]
                self.nodes.append(
                    [
                        element,
                        len(self.nodes) + 1,
                        role,
                        min(self.linked, len(text)),
                        attributes,
                        text,
                    ]
                )
            self.run, self.linked = [], 0
