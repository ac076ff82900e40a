"""Join near-duplicate texts on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; texts that agree on a band share a
bucket. Texts with the same n-grams are one vertex from the start, so copies
cost nothing. A bucket is not expanded into all its pairs: its members are
compared with a leader, on their full n-gram sets, and those that it links
form one class. Jaccard distance obeys the triangle inequality, which rules out
most of what is left; the rest is compared inside tasks, in parts of bounded
size, and only links that join two classes become rows. Links are counted
afterwards in the same way, between all texts of a class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.arrow_text import LEAN_BYTES, blocks, mix, utf8, words
from incidentlens.llm.membership import maybe_member, without_keys
from incidentlens.operators.graph import connected_components
from incidentlens.session import ship_package, stored

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.995  # chance that a pair just at the threshold shares a band
BAND_ROWS = 8
BLOCK = 128  # n-gram sets compared at once
PART_SETS = 1024  # n-gram sets in a part of a group, about; a task holds two parts
PART_GRAMS = 1 << 22  # n-grams in a part, about


def band_count(threshold: float = THRESHOLD, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Bands of ``rows`` hashes that find a pair at ``threshold`` with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1


def ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit n-gram hashes of each text, and their offsets by text.

    A text of fewer than ``n`` words, but not none, has all its words as its only n-gram.
    """
    found = words(data, offsets)
    size = np.diff(found.first)
    rows = found.rows
    left = found.first[1:][rows] - np.arange(len(rows))  # words from here to the end of the text
    grams = np.zeros(len(rows), np.uint64)
    padded = np.append(found.hashes, np.zeros(n, np.uint64))
    for k in range(n):
        term = mix(padded[k: k + len(rows)] + np.uint64(k + 1))
        grams += np.where(left > k, term, 0)
    whole = (left >= n) | ((size[rows] < n) & (left == size[rows]))
    keys = np.unique(rows[whole].astype(np.uint64) << np.uint64(32) | mix(grams[whole]) >> np.uint64(32))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(32))


def set_hash(grams: np.ndarray, split: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty set."""
    return mix(np.add.reduceat(mix(grams.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), split[:-1])).view(np.int64)


def signatures(docs: DataFrame, text: str, key: str, n: int, bands: int, rows: int) -> DataFrame:
    """``key``, ``vertex`` (hash of the text's n-gram set, null without words) and a hash per band."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11)
        factor = random.integers(1 << 31, size=bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        shift = random.integers(1 << 32, size=bands * rows, dtype=np.uint32)
        for block in blocks(batches, "text", LEAN_BYTES):
            grams, split = ngrams(*utf8(block.column("text")), n)
            filled = np.flatnonzero(np.diff(split))
            vertex, band = np.zeros(block.num_rows, np.int64), np.zeros((len(filled), bands), np.uint64)
            if len(filled):
                at = split[filled]
                vertex[filled] = set_hash(grams, np.append(at, split[-1]))
                for i in range(bands * rows):
                    least = np.minimum.reduceat(grams * factor[i] + shift[i], at)
                    band[:, i // rows] = mix(band[:, i // rows] + least + np.uint64(i + 1))
            empty = np.ones(block.num_rows, bool)
            empty[filled] = False
            ends = np.cumsum(np.append(0, np.where(empty, 0, bands))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                block.column("key"), pa.array(vertex, mask=empty), pa.ListArray.from_arrays(pa.array(ends), pa.array(band.ravel().view(np.int64)))],
                names=["key", "vertex", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(sign, f"key {kind}, vertex long, bands array<long>")


def ngram_sets(docs: DataFrame, text: str, n: int, wanted: DataFrame) -> DataFrame:
    """``vertex``, ``grams`` (its n-gram set) and ``size`` of the texts whose vertex is in ``wanted``."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", LEAN_BYTES):
            grams, split = ngrams(*utf8(block.column("text")), n)
            filled = np.flatnonzero(np.diff(split))
            if len(filled):
                ends = np.append(split[filled], split[-1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(set_hash(grams, ends)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(grams.view(np.int32))),
                    pa.array(np.diff(ends).astype(np.int32))], names=["vertex", "grams", "size"])

    sets = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(collect, "vertex long, grams array<int>, size int")
    return maybe_member(sets, F.col("vertex"), wanted, wanted.count()).dropDuplicates(["vertex"])


def similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Jaccard similarity of each pair (``a``, ``b``) of vertices, from their full n-gram sets."""
    left = sets.select(F.col("vertex").alias("a"), F.col("grams").alias("own"))
    right = sets.select(F.col("vertex").alias("b"), F.col("grams").alias("other"))
    both = F.size(F.array_intersect("own", "other"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", (both / (F.size("own") + F.size("other") - both)).alias("similarity"))


def common_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 1 << 14) -> np.ndarray:
    """How many values each set of ``left`` has in common with each set of ``right``."""
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    _, column, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    several = times > 1
    row, column = row[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    found = np.zeros((len(left), len(right)))
    for start in range(0, int(several.sum()), width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        has = np.zeros((len(left) + len(right), min(width, column[-1] + 1 - start)), np.float32)
        has[row[part], column[part] - start] = 1
        found += has[:len(left)] @ has[len(left):].T
    return found


class Sets:
    """The n-gram sets of two parts of a group, compared block by block."""

    def __init__(self, table: pa.Table, threshold: float) -> None:
        grams = table.column("grams").combine_chunks()
        self.size, self.threshold = grams.value_lengths().to_numpy(), threshold
        self.grams = np.split(grams.flatten().to_numpy(), np.cumsum(self.size)[:-1])
        self.part, self.low, self.high = table.column("part").to_numpy(), table.column("low")[0].as_py(), table.column("high")[0].as_py()

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every pair of blocks once, as the rows of both."""
        low, high = np.flatnonzero(self.part == self.low), np.flatnonzero(self.part == self.high)
        for i in range(0, len(low), BLOCK):
            for j in range(i if self.low == self.high else 0, len(high), BLOCK):
                yield low[i: i + BLOCK], high[j: j + BLOCK]

    def linked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which sets of two blocks are different rows and similar enough."""
        both = common_counts([self.grams[k] for k in a], [self.grams[k] for k in b])
        return (both / (self.size[a][:, None] + self.size[b] - both) >= self.threshold) & (a[:, None] != b)


def dealt_in_parts(members: DataFrame, group: str, sets: DataFrame) -> DataFrame:
    """``members`` with their n-gram sets, once for every two parts of their ``group`` to be compared.

    Rows marked ``inside`` are compared with the others only, not among
    themselves, so a large class costs one pass for each part of the rest.
    """
    def parts(chosen: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(chosen) / PART_SETS, F.sum(F.when(chosen, F.col("size"))) / PART_GRAMS)).cast("int")

    sized = members.join(sets.select("vertex", "size"), "vertex")
    counts = sized.groupBy(group).agg(parts(~F.col("inside")).alias("open"), parts(F.col("inside")).alias("closed"))
    place = F.when(F.col("inside"), F.col("open") + F.pmod(F.xxhash64("vertex"), "closed")).otherwise(F.pmod(F.xxhash64("vertex"), "open"))
    others = F.when(F.col("inside"), F.col("open")).otherwise(F.col("open") + F.col("closed"))
    dealt = members.join(counts, group).select(group, "vertex", "label", place.cast("int").alias("part"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
    return dealt.join(sets, "vertex").select(
        group, "vertex", "label", "grams", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def joining_links(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) between the classes (``label``) of similar ``members`` of a ``bucket``, no more than it takes to join them."""
    def compare(table: pa.Table) -> pa.Table:
        sets = Sets(table, threshold)
        classes, own = np.unique(table.column("label").to_numpy(), return_inverse=True)
        root, links = np.arange(len(classes)), []
        for a, b in sets.blocks():
            if len(np.unique(root[own[np.append(a, b)]])) == 1:
                continue  # one class already
            i, j = np.nonzero(sets.linked(a, b))
            for x, y in set(zip(own[a[i]].tolist(), own[b[j]].tolist(), strict=True)):
                if root[x] != root[y]:
                    links.append((x, y))
                    root[root == root[y]] = root[x]
        ends = classes[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return dealt_in_parts(members, "bucket", sets).groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def link_counts(labels: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``vertex`` and ``count``: how many other sets of its class have a similarity of at least ``threshold`` with it."""
    def compare(table: pa.Table) -> pa.Table:
        sets, count = Sets(table, threshold), np.zeros(len(table), np.int64)
        for a, b in sets.blocks():
            linked = sets.linked(a, b)
            count[a] += linked.sum(axis=1)
            if a[0] != b[0]:
                count[b] += linked.sum(axis=0)
        return pa.table({"vertex": table.column("vertex"), "count": count})

    members = labels.select("vertex", "label", F.col("label").alias("class"), F.lit(False).alias("inside"))
    pairs = dealt_in_parts(members, "class", sets)
    return pairs.groupBy("class", "low", "high").applyInArrow(compare, "vertex long, count long").groupBy("vertex").agg(F.sum("count").alias("count"))


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = THRESHOLD,
                           n: int = NGRAM, recall: float = RECALL, count_links: bool = True) -> DataFrame:
    """One row per row of ``docs``: its class of texts linked by similarities of at least ``threshold``.

    Returns ``key``, ``class_id`` (smallest key of the class), ``class_size``,
    ``n_links`` (other n-gram sets of the class that are similar to the text's
    own; null unless ``count_links``) and ``kept``, true for one row of each
    class. Texts without words, null ones included, are classes of their own.
    Null keys sort last. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    signed = signatures(docs, text, key, n, band_count(threshold, recall), BAND_ROWS).withColumn("row", F.monotonically_increasing_id())
    signed = stored(signed, "signatures")

    buckets = signed.filter("vertex is not null").select("vertex", F.posexplode("bands").alias("band", "hash")).select(
        F.xxhash64("band", "hash").alias("bucket"), "vertex")
    leaders = buckets.groupBy("bucket").agg(F.min("vertex").alias("leader"), F.max("vertex").alias("last")).filter("leader < last").drop("last")
    members = stored(buckets.join(leaders, "bucket").distinct(), "bucket-members")
    sets = stored(ngram_sets(docs, text, n, members.select("vertex").distinct()), "ngram-sets")

    # Every member against the leader of its bucket.
    tested = stored(similarity(members.filter("vertex != leader").select(F.col("leader").alias("a"), F.col("vertex").alias("b")).distinct(), sets), "tested-pairs")
    labels = _labels(tested.filter(F.col("similarity") >= threshold).select("a", "b"))
    distance = tested.select(F.col("a").alias("leader"), F.col("b").alias("vertex"), (1 - F.col("similarity")).alias("distance"))
    rest = _split(members.join(distance, ["leader", "vertex"]), labels)

    # Members outside the leader's class against all that are near enough to link.
    outside = rest.filter("not inside").groupBy("bucket").agg(F.min("distance").alias("nearest"))
    may_link = ~F.col("inside") | (F.col("distance") >= F.col("nearest") - (1 - threshold) - 1e-9)
    rest = rest.join(outside, "bucket").filter(may_link).select("bucket", "vertex", "label", "inside")
    several = rest.groupBy("bucket").agg(F.count_distinct("label").alias("classes")).filter("classes > 1")
    joined = stored(joining_links(stored(rest.join(several, "bucket", "left_semi"), "open-members"), sets, threshold), "joining-links")
    labels = stored(_relabelled(labels, _labels(joined)), "labels")

    placed = signed.select("key", "row", "vertex").join(labels, "vertex", "left").withColumn("class", F.coalesce("label", "vertex"))
    if count_links:
        placed = placed.join(stored(link_counts(labels, sets, threshold), "link-counts"), "vertex", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    else:
        placed = placed.withColumn("count", F.lit(None).cast("long"))
    first = F.min(F.struct(F.col("key").isNull(), F.col("key"), F.col("row"))).alias("first")
    classes = placed.filter("class is not null").groupBy("class").agg(first, F.count("*").alias("size"))
    alone = F.col("size").isNull()
    return placed.join(classes, "class", "left").select(
        F.col("key").alias(key), F.when(alone, F.col("key")).otherwise(F.col("first.key")).alias("class_id"),
        F.coalesce("size", F.lit(1)).alias("class_size"), F.col("count").alias("n_links"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"))


def _labels(links: DataFrame) -> DataFrame:
    """Component ``label`` of every vertex that has a link."""
    return connected_components(links.select(F.explode(F.array("a", "b")).alias("vertex")), links, "vertex", "a", "b").withColumnRenamed("component", "label")


def _relabelled(labels: DataFrame, moved: DataFrame) -> DataFrame:
    """``labels`` after classes were joined: ``moved`` holds the new label of the vertex that named each of them."""
    known = labels.unionByName(moved.select("vertex", F.col("vertex").alias("label"))).distinct()
    return known.join(moved.select(F.col("vertex").alias("label"), F.col("label").alias("new")), "label", "left").select(
        "vertex", F.coalesce("new", "label").alias("label"))


def _split(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with their class ``label`` and whether it is that of their leader (``inside``).

    A vertex without links is its own label.
    """
    led = labels.select(F.col("vertex").alias("leader"), F.col("label").alias("home"))
    found = members.join(labels, "vertex", "left").join(led, "leader", "left")
    label = F.coalesce("label", "vertex")
    return found.select(*members.columns, label.alias("label"), (label == F.coalesce("home", "leader")).alias("inside"))


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest key; rows with a null key stay.

    Rows that repeat the key of the document that stays all stay.
    """
    classes = near_duplicate_classes(docs, text, key, threshold, count_links=False)
    gone = classes.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max("kept").alias("kept")).filter("not kept").select(key)
    return without_keys(docs, stored(gone, "near-duplicate-keys"), key)
