"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

Words are vectors of letter counts. One edit moves such a vector by a squared
distance of 1 (another length) or 2 (the same length), so near words are found
among the entries of at most 2 in the products of blocks of such vectors, and
their letters are compared only then.

Blocks follow from the counts themselves. The letters fall into five classes;
words with equal counts by class, and so of equal length, make a cell. One
edit changes at most one count up and one down, so a word only has to meet
the words of its own and of 30 neighbouring cells. Each pair of cells meets
once: the home words of a cell are held in parts of bounded size, while the
visitors from other cells stream past.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.arrow_text import utf8
from incidentlens.session import ship_package, stored

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
RUN = re.compile(f"[{LETTERS}]+")
OTHER = re.compile(f"[^{LETTERS}]")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PIECE = 1 << 20  # characters of a text that are split into words at a time
ROWS = 1 << 16  # rows of an output batch

CLASSES = 5
PART = 1 << 14  # home words of a cell that a task holds at a time
ENTRIES = 1 << 22  # entries of a product of two blocks
SHORT = 2000  # up to this length, single precision holds all products exactly

COLUMN = np.zeros(256, np.int64)  # of the count matrix, by letter
COLUMN[list(LETTERS.encode("latin-1"))] = np.arange(len(LETTERS))


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``word`` and ``n``, how often the text of a document has it.

    Words are runs of A-Z, a-z and the characters U+00C0 to U+00FF; only A-Z
    are put in lower case. Null and empty texts have no words; long texts are
    read in pieces that end between words.
    """
    ship_package(docs.sparkSession)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words, counts = [], [], []
            for row, value in enumerate(batch.column(1)):
                found: Counter = Counter()
                text = (value.as_py() or "").encode().translate(LOWER).decode()
                at = 0
                while at < len(text):
                    gap = OTHER.search(text, at + PIECE)
                    end = gap.start() if gap else len(text)
                    found.update(RUN.findall(text, at, end))
                    at = end
                rows += [row] * len(found)
                words += found.keys()
                counts += found.values()
                if len(rows) >= ROWS:
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(words), pa.array(counts)], names=["doc_id", "word", "n"])
                    rows, words, counts = [], [], []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(words), pa.array(counts)], names=["doc_id", "word", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(split, f"doc_id {kind}, word string, n long")


def frequent_words(words: DataFrame, least: int = 3, letters: int = 5) -> DataFrame:
    """``word`` and its total ``n``, for words of at least ``letters`` letters that occur ``least`` times or more."""
    long = words.filter(F.char_length("word") >= letters)
    return long.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def class_counts(word: Column) -> list[Column]:
    """How many letters of each class a word has; every fifth letter of the alphabet is in one class."""
    return [F.char_length(word) - F.char_length(F.translate(word, LETTERS[k::CLASSES], "")) for k in range(CLASSES)]


def meetings(words: DataFrame) -> DataFrame:
    """Rows of ``cell`` in which each word takes part: at home, and as a visitor to its own and to neighbouring cells.

    A word visits the cells of words with one letter more, and those where a
    letter of a later class is replaced by one of an earlier class; the other
    words near it come to visit its own cell.
    """
    moves = [[0] * CLASSES]
    for i in range(CLASSES):
        moves.append([int(k == i) for k in range(CLASSES)])
        moves += [[int(k == i) - int(k == j) for k in range(CLASSES)] for j in range(i + 1, CLASSES)]
    held = words.select("word", "n", F.array(*class_counts(F.col("word"))).alias("own"))
    sizes = held.groupBy("own").agg(F.ceil(F.count("*") / PART).alias("parts")).withColumnRenamed("own", "cell")
    home = held.select("word", "n", F.col("own").alias("cell"), F.lit(0).alias("visit")).join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    cells = F.array(*(F.array(*(F.col("own")[k] + step for k, step in enumerate(move))) for move in moves))
    away = held.select("word", "n", F.posexplode(cells).alias("move", "cell")).select("word", "n", "cell", F.when(F.col("move") == 0, 1).otherwise(2).alias("visit"))
    away = away.join(sizes, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    columns = [F.concat_ws(",", F.col("cell").cast("array<string>"), "part").alias("cell"), "visit", "n", F.encode("word", "ISO-8859-1").alias("word")]
    return home.select(*columns).unionByName(away.select(*columns))


class Home:
    """The home words of one part of a cell, most frequent first, and the best word found near each."""

    def __init__(self) -> None:
        self.codes: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.n: list[np.ndarray] = []
        self.near: np.ndarray | None = None

    def close(self) -> None:
        """Called when the first visitor arrives."""
        self.letters, self.n_all = np.concatenate(self.codes), np.concatenate(self.n)
        counts = np.concatenate(self.counts)
        norms = (counts * counts).sum(1, keepdims=True)
        self.right = np.concatenate([counts, np.full_like(norms, -0.5), 1 - norms / 2], axis=1).T
        self.near = np.zeros(len(counts), np.int64)
        self.form: list[bytes | None] = [None] * len(counts)
        self.form_n = np.zeros(len(counts), np.int64)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced letter, or by one that only ``long`` has."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(1) == 1
    ahead = np.minimum.accumulate(short == long[:, :-1], axis=1).sum(1)
    behind = np.minimum.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= short.shape[1]


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of the words in each part of a cell: how many, and the first by frequency and letters.

    Rows come sorted by cell, then home words before visitors, then most
    frequent words first. One row leaves for each word and part in which it
    has near words, never one for each pair.
    """
    key, home = None, Home()
    names = ["word", "n_near", "form", "form_n"]

    def finish(home: Home) -> Iterator[pa.RecordBatch]:
        if home.near is not None and home.near.any():
            at = np.flatnonzero(home.near)
            yield pa.RecordBatch.from_arrays([
                pa.array([home.letters[i].tobytes() for i in at], pa.binary()), pa.array(home.near[at]),
                pa.array([home.form[i] for i in at], pa.binary()), pa.array(home.form_n[at])], names=names)

    for batch in batches:
        data, offsets = utf8(batch.column(3))
        lengths = np.diff(offsets)
        exact = np.float32 if not len(lengths) or lengths.max() <= SHORT else np.float64
        place = np.repeat(np.arange(len(lengths)) * len(LETTERS), lengths) + COLUMN[data]
        counts = np.bincount(place, minlength=len(lengths) * len(LETTERS)).reshape(len(lengths), -1).astype(exact)
        visit, n = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        cells = batch.column(0).dictionary_encode()
        index = cells.indices.to_numpy()
        cuts = np.flatnonzero(np.diff(index, prepend=-1, append=-1))
        found: list[tuple] = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            cell = cells.dictionary[int(index[a])].as_py()
            if cell != key:
                yield from finish(home)
                key, home = cell, Home()
            m = a + int(np.searchsorted(visit[a:b] > 0, True))
            if m > a:
                home.codes.append(data[offsets[a]: offsets[m]].reshape(m - a, -1))
                home.counts.append(counts[a:m])
                home.n.append(n[a:m])
            if m == b:
                continue
            if home.near is None:
                home.close()
            own_norms = (counts[m:b] ** 2).sum(1, keepdims=True)
            left = np.concatenate([counts[m:b], own_norms, np.ones_like(own_norms)], axis=1)
            step = max(1, ENTRIES // len(home.near))
            for start in range(0, b - m, step):
                close = left[start: start + step] @ home.right >= 0  # half the squared distance is at most 1
                guests, hosts = np.divmod(np.flatnonzero(close), len(home.near))
                guests += m + start
                size = home.letters.shape[1]
                sure = np.zeros(len(guests), bool)
                for length in (size - 1, size):
                    own = np.flatnonzero(lengths[guests] == length)
                    sure[own] = one_edit(data[offsets[guests[own]][:, None] + np.arange(length)], home.letters[hosts[own]])
                guests, hosts = guests[sure], hosts[sure]
                who, first, times = np.unique(guests, return_index=True, return_counts=True)
                for i, f, t in zip(who.tolist(), hosts[first].tolist(), times.tolist(), strict=True):
                    found.append((data[offsets[i]: offsets[i + 1]].tobytes(), t, home.letters[f].tobytes(), int(home.n_all[f])))
                strangers = visit[guests] == 2
                order = np.lexsort((guests[strangers], hosts[strangers]))
                who, first, times = np.unique(hosts[strangers][order], return_index=True, return_counts=True)
                best = guests[strangers][order][first]
                home.near[who] += times
                for i, f in zip(who.tolist(), best.tolist(), strict=True):
                    if home.form[i] is None:
                        home.form[i], home.form_n[i] = data[offsets[f]: offsets[f + 1]].tobytes(), n[f]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), (pa.binary(), pa.int64(), pa.binary(), pa.int64()), strict=True)], names=names)
    yield from finish(home)


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word with its likely right form.

    Takes distinct words and their frequency ``n``. A word's ``form`` is the
    most frequent word near it (of equal ones the first by code point), if
    that is at least twice as frequent, with its ``form_n``; else both are
    null. ``root`` is where following forms ends, the word itself without a
    form. ``n_near`` counts all near words.
    """
    ship_package(words.sparkSession)
    words = stored(words.select("word", "n"), "spelling-words")
    order = ["cell", (F.col("visit") > 0), F.col("n").desc(), "word"]
    rows = meetings(words).repartition("cell").sortWithinPartitions(*order)
    partial = rows.mapInArrow(compare, "word binary, n_near long, form binary, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.decode("form", "ISO-8859-1").alias("form")))
    near = partial.groupBy(F.decode("word", "ISO-8859-1").alias("word")).agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    likely = -F.col("best.n") >= 2 * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.form")).alias("form"), F.when(likely, -F.col("best.n")).alias("form_n")), "spelling-forms")
    return found.join(roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(found: DataFrame) -> DataFrame:
    """``root`` of every word with a form. Frequencies double with each form, so chains are short; each round halves them."""
    ends = stored(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    moved = True
    while moved:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        moved = not ends.filter("moved").isEmpty()
        ends = ends.drop("moved")
    return ends
