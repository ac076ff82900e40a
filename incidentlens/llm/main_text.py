"""Extract the main text of web pages: the article without menus, adverts, comments and the like.

Boosted trees judge every block element of a page from its place in the page:
how much text and how many links it holds, what its class names and those
around it mean, how deep it lies and how it compares with its neighbours.
Each element is part of the article (``TEXT``), of something else (``REST``)
or holds both (``BOTH``). These judgements are then made consistent over the
page: within the article there may be other things, but nothing inside those
belongs to the article.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm import boosting
from incidentlens.llm.arrow_text import blocks
from incidentlens.llm.dom import Page
from incidentlens.llm.page_layouts import Layout
from incidentlens.session import ship_package

TEXT, REST, BOTH = range(3)
TRAINING_PAGES = 1000
BATCH = 2 << 20  # bytes of pages that are judged at a time
KINDS = [{"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"p", "blockquote", "pre"}, {"li", "dt", "dd"}, {"ul", "ol", "dl"}, {"table", "tbody", "tr", "td", "th"}, {"div", "section"}]


class Forest:
    """The elements of several pages as arrays, with the sums and extremes that the features need."""

    def __init__(self, pages: list[Page]) -> None:
        sizes = [len(p.tags) for p in pages]
        self.first = np.cumsum([0, *sizes])
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.depth = np.concatenate([np.zeros(0, np.int64), *(np.array(p.depths) for p in pages)])
        self.parent = np.concatenate([np.zeros(0, np.int64), *(np.array(p.parents) + at for p, at in zip(pages, self.first, strict=False))])
        self.owner = np.array([o + at for p, at in zip(pages, self.first, strict=False) for o in p.owners], np.int64)
        order = np.argsort(self.depth, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(self.depth))[:-1]) if len(order) else []

    def upward(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Each element's value combined with those of all elements inside it."""
        out = values.copy()
        for level in self.levels[:0:-1]:
            combine.at(out, self.parent[level], out[level])
        return out

    def downward(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """The values of all elements around each element, combined; 0 at the top."""
        out = np.zeros_like(values)
        for level in self.levels[1:]:
            above = self.parent[level]
            out[level] = combine(out[above], values[above])
        return out


def features(forest: Forest, pages: list[Page], meaning: dict[str, float]) -> np.ndarray:
    """Elements x features. ``meaning`` gives the log-odds that a tag or a word in a class name marks an article."""
    def by_element(values: list) -> np.ndarray:
        return np.bincount(forest.owner, np.array(values, float), len(forest.page)) if len(forest.owner) else np.zeros(len(forest.page))

    texts = [t for p in pages for t in p.texts]
    own = by_element([len(t) for t in texts])
    chars, blocks_in = forest.upward(own, np.add), forest.upward(by_element([1] * len(texts)), np.add)
    links = forest.upward(by_element([n for p in pages for n in p.linked]), np.add)
    stops = forest.upward(by_element([t.count(".") + t.count(",") + t.count("?") + t.count("!") for t in texts]), np.add)
    elements = forest.upward(np.ones(len(forest.page)), np.add)

    found = [[meaning.get(w, 0.0) for w in (f"<{tag}>", *words)] for p in pages for tag, words in zip(p.tags, p.tokens, strict=True)]
    low, high = np.array([min(0.0, *f) for f in found] or [0.0])[: len(found)], np.array([max(0.0, *f) for f in found] or [0.0])[: len(found)]

    page, parent = forest.first[forest.page], forest.parent
    before = np.cumsum(own) - own
    before -= before[page]
    siblings = np.bincount(parent, minlength=len(parent))[parent]
    beside = (np.bincount(parent, chars, len(parent))[parent] - chars) / np.maximum(siblings - 1, 1)
    linked_beside = (np.bincount(parent, links, len(parent))[parent] - links) / np.maximum(np.bincount(parent, chars, len(parent))[parent] - chars, 1)
    tags = np.array([next((k for k, kind in enumerate(KINDS) if tag in kind), len(KINDS)) for p in pages for tag in p.tags])
    columns = [
        np.log1p(chars), np.log1p(own), links / np.maximum(chars, 1), stops / np.maximum(chars, 1), np.log1p(chars / np.maximum(blocks_in, 1)),
        np.log1p(elements), chars / np.maximum(elements, 1), chars / np.maximum(chars[page], 1), chars / np.maximum(chars[parent], 1),
        before / np.maximum(chars[page], 1), forest.depth, siblings, np.log1p(beside), linked_beside,
        low, high, forest.downward(low, np.minimum), forest.downward(high, np.maximum), forest.upward(low, np.minimum), forest.upward(high, np.maximum),
        low[parent], high[parent], *(tags == k for k in range(len(KINDS)))]
    return np.stack(columns, axis=1) if len(forest.page) else np.zeros((0, len(columns)))


def decode(forest: Forest, chances: np.ndarray) -> np.ndarray:
    """The most likely classes of all elements that fit each other, given log-probabilities (elements x classes).

    ``BOTH`` may hold anything, ``TEXT`` everything but ``BOTH``, and ``REST`` only ``REST``.
    """
    best = chances.copy()
    for level in forest.levels[:0:-1]:
        text, rest, both = best[level].T
        inside = np.stack([np.maximum(text, rest), rest, np.maximum(np.maximum(text, rest), both)], axis=1)
        np.add.at(best, forest.parent[level], inside)
    classes = np.zeros(len(best), np.int64)
    allowed = np.array([[0, 0, -np.inf], [-np.inf, 0, -np.inf], [0, 0, 0]])
    for k, level in enumerate(forest.levels):
        classes[level] = (best[level] + (allowed[classes[forest.parent[level]]] if k else 0)).argmax(1)
    return classes


@dataclass
class Extractor:
    meaning: dict[str, float]
    trees: boosting.Trees

    def main_texts(self, pages: list[Page]) -> list[str]:
        """The blocks of text in each page that stand in elements of the article, joined by empty lines."""
        forest = Forest(pages)
        kept = decode(forest, self.trees.log_probabilities(features(forest, pages, self.meaning))) == TEXT
        return ["\n\n".join(t for t, o in zip(p.texts, p.owners, strict=True) if kept[at + o]) for p, at in zip(pages, forest.first, strict=False)]


def true_classes(forest: Forest, pages: list[Page]) -> np.ndarray:
    """Classes of the elements of marked pages; elements above the marks follow from the text inside them."""
    marks = np.array([{"1": TEXT, "0": REST, None: -1}[m] for p in pages for m in p.labels])
    inside = marks.copy()
    for level in forest.levels[1:]:
        inside[level] = np.where(marks[level] < 0, inside[forest.parent[level]], marks[level])
    has = [forest.upward(np.bincount(forest.owner[inside[forest.owner] == k], minlength=len(marks)), np.add) > 0 for k in (TEXT, REST)]
    return np.where(inside >= 0, inside, np.where(has[TEXT] & has[REST], BOTH, np.where(has[REST], REST, TEXT)))


@cache
def train(count: int = TRAINING_PAGES, seed: int = 0) -> Extractor:
    """Fit on ``count`` made-up pages, which takes the driver some seconds; the same for every corpus."""
    pages = [Page(Layout(seed + i).html) for i in range(count)]
    forest = Forest(pages)
    classes = true_classes(forest, pages)
    seen: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for k, (tag, words) in zip(classes, ((t, w) for p in pages for t, w in zip(p.tags, p.tokens, strict=True)), strict=True):
        if k != BOTH:
            for word in {f"<{tag}>", *words}:
                seen[word][k] += 1
    meaning = {word: float(np.log((text + 1) / (rest + 1))) for word, (text, rest) in seen.items() if text + rest >= 5}
    rows = features(forest, pages, meaning)
    return Extractor(meaning, boosting.fit(rows, classes, 3))


def extract(pages: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of ``html`` and its length ``n_chars``.

    White space within a block becomes one space and blocks are joined by
    empty lines. Null and empty pages have an empty text, as have pages
    without an article. Repeated rows stay; extra columns are left out.
    """
    ship_package(pages.sparkSession)
    model = pages.sparkSession.sparkContext.broadcast(extractor or train())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html", BATCH):
            texts = model.value.main_texts([Page(html.as_py() or "") for html in batch.column(2)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    found = pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(read, f"{kinds}, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
