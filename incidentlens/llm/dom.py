"""Read HTML into the tree of its block elements, as far as the extraction of main text needs it."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form frameset h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split())
HIDDEN = frozenset("audio button canvas datalist iframe math noembed noframes noscript object script select style svg template textarea title video".split())
# An opening tag ends the nearest open element of the second column, unless one of the third lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
NAMES = ("class", "id", "role", "itemprop", "aria-label")
TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
LABEL = "data-part"  # marks the regions of pages made for training


class Page(HTMLParser):
    """Block elements in page order, each with its parent, and the blocks of text that stand directly in them.

    Inline elements belong to the block around them. Scripts, styles, menus of
    forms and the like are elements without text. Tags left open are closed
    as browsers do, as far as that changes the blocks.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths = ["page"], [0], [0]
        self.tokens: list[list[str]] = [[]]
        self.labels: list[str | None] = [None]
        self.texts: list[str] = []
        self.owners: list[int] = []
        self.linked: list[int] = []
        self._open, self._names, self._hidden = [0], Counter(), 0
        self._parts: list[str] = []
        self._owner, self._links, self._link_at = 0, 0, 0
        self.feed(html)
        self.close()
        self._hidden = 0
        self._flush()

    def _flush(self) -> None:
        """End the current block of text."""
        if self._parts and not self._hidden:
            text = " ".join("".join(self._parts).split())
            if text:
                self.texts.append(text)
                self.owners.append(self._owner)
                self.linked.append(min(self._links, len(text)))
            self._parts, self._links = [], 0

    def _end(self) -> None:
        self._flush()
        node = self._open.pop()
        self._names[self.tags[node]] -= 1
        self._hidden -= self.tags[node] in HIDDEN
        if self._link_at == node:
            self._link_at = 0

    def _end_nearest(self, tags: set[str], within: set[str]) -> None:
        if any(self._names[t] for t in tags):
            for k in range(len(self._open) - 1, 0, -1):
                tag = self.tags[self._open[k]]
                if tag in within:
                    return
                if tag in tags:
                    while len(self._open) > k:
                        self._end()
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in HIDDEN:
            if tag in BLOCKS and not self._hidden:
                self._flush()
                if self.tags[self._open[-1]] == "p":
                    self._end()
                if tag in ENDS:
                    self._end_nearest(*ENDS[tag])
            named = dict(attrs) if attrs else {}
            words = [w.lower() for name in NAMES if named.get(name) for w in TOKEN.findall(named[name])]
            parent = self._open[-1]
            self._open.append(len(self.tags))
            self._names[tag] += 1
            self._hidden += tag in HIDDEN
            self.tags.append(tag)
            self.parents.append(parent)
            self.depths.append(self.depths[parent] + 1)
            self.tokens.append(words)
            self.labels.append(named.get(LABEL))
        elif tag == "a":
            self._link_at = self._open[-1]
        elif tag == "br":
            self._add(" ")
        elif tag == "hr":
            self._flush()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML, except in drawings
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_at = 0
        elif self._names[tag]:
            while self.tags[self._open[-1]] != tag:
                self._end()
            self._end()
        elif tag in BLOCKS:
            self._flush()

    def handle_data(self, data: str) -> None:
        self._add(data)

    def _add(self, text: str) -> None:
        if not self._hidden:
            if not self._parts:
                self._owner = self._open[-1]
            self._parts.append(text)
            if self._link_at:
                self._links += len(text.strip())
