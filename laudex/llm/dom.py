"""Web pages as trees of blocks, with the features that tell main text from everything around it.

The reader forgives what browsers forgive: missing and stray end tags, unquoted attributes, text after
the end of the body. Inline tags make no nodes, they only pass their text on. Scripts, styles and
other parts that show no text are skipped whole.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np

# A part without text, up to its end tag; a comment; a tag; anything else in angle brackets. No tag runs
# past the next "<", so that an open quote or bracket can't make the reader search the rest of the page.
TOKEN = re.compile(
    r"<(script|style|title|textarea|iframe|noscript|noembed|noframes|template|svg|math|object)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>"
    r"|<[!?/][^<>]*+>"
    r"|<[a-z!?/][^<>]*+\Z",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
ATTRIBUTE_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var".split()
)
KEEPS_P_OPEN = frozenset("button label select option".split())
#: Tags that end open ones by themselves: which ones, and where the search for them stops.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"tbody", "thead", "tfoot", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

#: Groups of tags that mean the same for the text inside.
TAG_GROUPS = [
    set(g.split())
    for g in (
        "article main", "nav menu", "header hgroup", "footer address", "aside dialog", "form fieldset button select option label legend",
        "ul ol dl", "li dt dd", "p", "h1 h2 h3 h4 h5 h6", "table tbody thead tfoot tr td th caption", "figure figcaption picture",
        "blockquote pre", "head", "body",
    )
]
#: Groups of words in attributes that tell what a part is for.
WORD_GROUPS = [
    set(g.split())
    for g in (
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs",
        "header masthead topbar branding logo",
        "footer colophon copyright legal bottom",
        "sidebar aside side widget widgets rail secondary complementary",
        "ad ads adv advert advertisement adsense banner sponsor sponsored promo promotion dfp",
        "notice cookie cookies consent gdpr alert popup modal overlay warning message",
        "form search login signup subscribe newsletter register contact",
        "comment comments reply replies discussion respond disqus thread feedback",
        "share sharing social related recommended recommendations trending popular tags more",
        "content article post entry story main body text page blog news",
    )
]
_TAGS = {tag: n for n, group in enumerate(TAG_GROUPS) for tag in group}
_WORDS = {word: n for n, group in enumerate(WORD_GROUPS) for word in group}
#: The first groups of tags say what a whole part is for, and hold for everything inside.
PART_TAGS = 6


@lru_cache(maxsize=1 << 14)
def _hints(attributes: str) -> int:
    """The word groups in a tag's attributes, one bit for each."""
    bits = 0
    for value in ATTRIBUTE.findall(attributes):
        for word in ATTRIBUTE_WORD.findall(value):
            group = _WORDS.get(word.lower())
            if group is not None:
                bits |= 1 << group
    return bits


class Forest:
    """The nodes of many pages in page order, and the pieces of text that belong to them.

    Each page has a root node of its own. ``pages`` holds where each page's nodes and pieces start.
    """

    def __init__(self) -> None:
        self.pages: list[tuple[int, int]] = []
        self.parent: list[int] = []
        self.tag: list[int] = []
        #: The kind of part that each node belongs to, by the innermost tag or attribute that tells.
        self.part: list[int] = []
        self.hints: list[int] = []
        self.depth: list[int] = []
        self.end: list[int] = []
        self.first: list[int] = []
        self.last: list[int] = []
        #: Of each piece: its node, the number of its block, the text, and whether a link holds it.
        self.node: list[int] = []
        self.block: list[int] = []
        self.text: list[str] = []
        self.linked: list[bool] = []

    def _open(self, name: str, attributes: str, parent: int, depth: int) -> int:
        tag, hints = _TAGS.get(name, -1), _hints(attributes) if attributes else 0
        self.parent.append(parent)
        self.tag.append(tag)
        tells = parent < 0 or 0 <= tag < PART_TAGS
        self.part.append(tag if tells else self.part[parent])
        self.hints.append(hints if tells or hints else self.hints[parent])
        self.depth.append(depth)
        self.first.append(len(self.text))
        self.end.append(0)
        self.last.append(0)
        return len(self.parent) - 1

    def _close(self, stack: list[tuple[str, int]], size: int) -> None:
        for _, node in stack[size:]:
            self.end[node], self.last[node] = len(self.parent), len(self.text)
        del stack[size:]

    def _piece(self, text: str, node: int, block: int, linked: bool) -> None:
        self.node.append(node)
        self.block.append(block)
        self.text.append(html.unescape(text) if "&" in text else text)
        self.linked.append(linked)

    def add(self, page: str) -> None:
        """Read one page."""
        self.pages.append((len(self.parent), len(self.text)))
        stack = [("", self._open("", "", -1, 0))]
        block = at = 0
        link = 0  # how many nodes were open when the current link began; 0 outside links
        for token in TOKEN.finditer(page):
            start = token.start()
            if start > at:
                self._piece(page[at:start], stack[-1][1], block, link > 0)
            at = token.end()
            name = token[3]
            if name is None:
                continue
            name = name.lower()
            if name in INLINE:
                if name == "a":
                    link = 0 if token[2] else len(stack)
                continue
            if name in VOID:
                if name == "br":
                    self._piece(" ", stack[-1][1], block, link > 0)
                elif name == "hr":
                    block += 1
                continue
            if name == "html":
                continue
            block += 1
            if token[2]:
                if name != "body":
                    size = next((n for n in range(len(stack) - 1, 0, -1) if stack[n][0] == name), len(stack))
                    self._close(stack, size)
            else:
                # Whatever shows text ends the head, and a block ends a paragraph.
                if stack[-1][0] == "head" or stack[-1][0] == "p" and name not in KEEPS_P_OPEN:
                    self._close(stack, len(stack) - 1)
                if name in ENDS:
                    ended, stops = ENDS[name]
                    size = len(stack)
                    for n in range(len(stack) - 1, 0, -1):
                        if stack[n][0] in stops:
                            break
                        if stack[n][0] in ended:
                            size = n
                    self._close(stack, size)
                stack.append((name, self._open(name, token[4], stack[-1][1], len(stack))))
            if link > len(stack):
                link = 0
        if at < len(page):
            self._piece(page[at:], stack[-1][1], block, link > 0)
        self._close(stack, 0)

    def features(self) -> np.ndarray:
        """One row for each node: text and link density, place among its siblings and on the page, tag and words."""
        parent, depth = np.array(self.parent), np.array(self.depth)
        first, last, end = np.array(self.first), np.array(self.last), np.array(self.end)
        starts = np.array([n for n, _ in self.pages])
        sizes = np.diff(np.append(starts, len(parent)))
        root = np.repeat(starts, sizes)
        length = np.array([len(t.strip()) for t in self.text], dtype=np.float64)
        marks = np.array([t.count(".") + t.count(",") + t.count("?") + t.count("!") for t in self.text], dtype=np.float64)

        def inside(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0.0], np.cumsum(values)])
            return total[last] - total[first]

        before = np.concatenate([[0.0], np.cumsum(length)])
        chars, links, dots = inside(length), inside(length * np.array(self.linked, dtype=bool)), inside(marks)
        whole = np.maximum(chars[root], 1)
        up = np.maximum(parent, 0)
        order = np.argsort(parent, kind="stable")
        place = np.empty(len(parent))
        place[order] = np.arange(len(parent)) - np.searchsorted(parent[order], parent[order])
        siblings = np.bincount(up, minlength=len(parent))[up]
        columns = [
            np.log1p(chars), links / np.maximum(chars, 1), 100 * dots / np.maximum(chars, 1), np.minimum(depth, 20), np.minimum(place, 50),
            np.minimum(siblings, 50), chars / whole, chars / np.maximum(chars[up], 1), (before[first] - before[first[root]]) / whole,
            (before[last] - before[first[root]]) / whole, np.log1p(chars / (end - np.arange(len(parent)))),
        ]
        tags, parts, hints = np.array(self.tag), np.array(self.part), np.array(self.hints)
        columns += [tags == n for n in range(len(TAG_GROUPS))]
        columns += [parts == n for n in range(PART_TAGS)]
        columns += [hints >> n & 1 for n in range(len(WORD_GROUPS))]
        return np.stack(columns, axis=1).astype(np.float32)
