"""Remove every passage that already occurs earlier in the corpus, byte for byte.

A passage goes if it is covered by strings of ``WINDOW`` bytes that also start
earlier. Such strings are looked up in suffix arrays, but only over text that
can repeat: each window belongs to the least of the hashed grams inside it, its
anchor, so equal windows share an anchor and most anchors occur once. Runs of
windows that repeat as a whole are reduced to their first occurrence. Different
runs around one anchor, cut down to windows that may repeat among them, meet in
a suffix array, which finds those they have in common. Where an anchor has too many different runs for one array,
the runs are split again by longer anchors, which fewer of them share, and at last by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.arrow_text import BASE, all_codes, blocks, mix, powers, utf8
from incidentlens.llm.suffix_array import suffix_array
from incidentlens.session import ship_package, stored

WINDOW = 100  # bytes a repeated string has at least
GRAM = 32  # bytes of the anchors inside a window
SHORT_STEP = 8  # bytes by which anchors are at least shorter than a window, or else equal to it
ARRAY_RUNS = 1000  # different runs of one anchor that one suffix array takes
ARRAY_BYTES = 1 << 16  # bytes after which an array takes no further anchor
CHUNK = 1 << 18  # window starts looked at together
PARTITION_BYTES = 1 << 40  # room for the corpus positions of one partition


def anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int = WINDOW, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of adjacent windows that share their anchor: the gram of least hash, the leftmost of equals.

    Yields arrays of the runs' first window start, number of windows, hash of
    the anchor, and hash of the bytes under the run. Windows lie within one text.
    """
    inverse = pow(BASE, -1, 1 << 64)
    ends = offsets[1:]
    for begin in range(0, len(data) - window + 1, CHUNK):
        piece = data[begin: begin + CHUNK + window - 1]
        windows = len(piece) - window + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(all_codes()[piece] * powers(len(piece)), out=sums[1:])
        unshift = powers(len(piece) + 1, inverse)
        grams = mix((sums[gram:] - sums[:-gram]) * unshift[: len(piece) - gram + 1])
        low = np.uint64((1 << 20) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        span, width = 1, window - gram + 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = (least & low).astype(np.int64)
        edges = ends[(ends > begin) & (ends < begin + len(piece))] - begin
        across = np.zeros(windows + 1, np.int64)
        np.add.at(across, np.clip(edges - window + 1, 0, windows), 1)
        np.add.at(across, np.clip(edges, 0, windows), -1)
        inside = np.cumsum(across[:-1]) == 0
        first = inside.copy()
        first[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
        starts = np.flatnonzero(first)
        stops = np.append(starts[1:], windows)
        count = np.add.reduceat(inside.astype(np.int64), starts) if len(starts) else stops[:0]
        last = starts + count + window - 1
        text = mix((sums[last] - sums[starts]) * unshift[starts] + count.astype(np.uint64))
        yield starts + begin, count, grams[at[starts]], text


def hash_windows(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A 64-bit hash of the ``window`` bytes from each start."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(all_codes()[data] * powers(len(data)), out=sums[1:])
    return mix((sums[starts + window] - sums[starts]) * powers(len(data) + 1, pow(BASE, -1, 1 << 64))[starts])


def earlier_windows(passages: list[bytes], places: np.ndarray, window: int = WINDOW) -> list[np.ndarray]:
    """For each passage the offsets of windows that some passage holds at an earlier place.

    ``places`` are the corpus positions of the passages' first bytes.
    """
    joined = b"\0".join(passages) + b"\0"
    sizes = np.array([len(passage) for passage in passages])
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.frombuffer(joined, np.uint8).astype(np.int64) + 2
    symbols[begins + sizes] = 1
    symbols[-1] = 0
    order = np.array(suffix_array(symbols.tolist()))
    owner = np.repeat(np.arange(len(passages)), sizes + 1)
    offset = np.arange(len(symbols)) - begins[owner]
    order = order[(offset + window <= sizes[owner])[order]]
    strings = [joined[i: i + window] for i in order.tolist()]
    fresh = np.array([True, *(a != b for a, b in zip(strings, strings[1:], strict=False))])[: len(order)]
    place = places[owner[order]] + offset[order]
    first = np.minimum.reduceat(place, np.flatnonzero(fresh)) if len(order) else place
    later = np.sort(order[place > first[np.cumsum(fresh) - 1]])
    return np.split(offset[later], np.searchsorted(owner[later], np.arange(1, len(passages))))


def common_parts(passages: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, start and end of all parts whose windows each share their hash with another window."""
    data = np.frombuffer(b"".join(passages), np.uint8)
    sizes = np.array([len(passage) for passage in passages])
    owner = np.repeat(np.arange(len(passages)), sizes - window + 1)
    offset = np.arange(len(owner)) - (np.cumsum(sizes - window + 1) - (sizes - window + 1))[owner]
    at = offset + (np.cumsum(sizes) - sizes)[owner]
    _, kind, count = np.unique(hash_windows(data, at, window), return_inverse=True, return_counts=True)
    common = np.flatnonzero(count[kind] > 1)
    fresh = np.diff(common, prepend=-2) != 1
    fresh |= np.diff(owner[common], prepend=-1) != 0
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(common))[: len(first)] - 1
    return owner[common[first]], offset[common[first]], offset[common[last]] + window


def _placed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Stored (key, base, text) in the order of keys; ``base`` is the corpus position of a text's first byte."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() * PARTITION_BYTES
        for batch in batches:
            _, offsets = utf8(batch.column("text"))
            starts = base + offsets[:-1] + np.arange(batch.num_rows)
            base += int(offsets[-1]) + batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(starts), batch.column("text")], names=["key", "base", "text"])

    rows = docs.select(F.col(key).alias("key"), F.encode(F.coalesce(F.col(text).cast("string"), F.lit("")), "UTF-8").alias("text"))
    ordered = rows.orderBy(F.col("key").asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.mapInArrow(place, f"key {docs.schema[key].dataType.simpleString()}, base long, text binary"), "placed-texts")


def _runs(passages: DataFrame, window: int, gram: int) -> DataFrame:
    """Anchor runs of passages, which lie ``at`` bytes behind ``base``.

    Returns the corpus position of each run's passage as ``base`` and the run's offset in it as ``at``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, offsets = utf8(block.column("text"))
            base, at = (block.column(name).to_numpy(zero_copy_only=False) for name in ("base", "at"))
            for starts, count, anchor, content in anchor_runs(data, offsets, window, gram):
                row = np.searchsorted(offsets, starts, side="right") - 1
                columns = [base[row] + at[row], (starts - offsets[row]).astype(np.int32), count.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["base", "at", "count", "anchor", "content"])

    return passages.mapInArrow(find, "base long, at int, count int, anchor long, content long")


def _shared_windows(passages: DataFrame, window: int) -> DataFrame:
    """Windows (base, at, count) of passages (anchor, base, at, text) that another one of the same anchor holds earlier."""

    def search(held: list[tuple]) -> pa.RecordBatch:
        owner, starts, ends = (part.tolist() for part in common_parts([row[3] for row in held], window))
        base, at, count = [], [], []
        parts = [held[i][3][start:end] for i, start, end in zip(owner, starts, ends, strict=True)]
        places = np.array([held[i][1] + held[i][2] + start for i, start in zip(owner, starts, strict=True)], np.int64)
        found = earlier_windows(parts, places, window) if parts else []
        for i, start, offsets in zip(owner, starts, found, strict=True):
            for run in np.split(offsets, np.flatnonzero(np.diff(offsets) != 1) + 1) if len(offsets) else []:
                base.append(held[i][1])
                at.append(held[i][2] + start + int(run[0]))
                count.append(len(run))
        return pa.RecordBatch.from_arrays([pa.array(base, pa.int64()), pa.array(at, pa.int32()), pa.array(count, pa.int32())], names=["base", "at", "count"])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("anchor", "base", "at", "text")), strict=True):
                if size > ARRAY_BYTES and row[0] != held[-1][0]:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield search(held)

    together = passages.select("anchor", "base", "at", "text").repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(groups, "base long, at int, count int")


def _longer(gram: int, window: int) -> int:
    """The next length of anchors: half as many fit into a window, until it is a window itself."""
    longer = gram + (window - gram + 1) // 2
    return longer if window - longer >= SHORT_STEP else window


def _repeats(passages: DataFrame, window: int, gram: int, array_runs: int) -> DataFrame:
    """Runs of windows that also start earlier in passages (base, at, text).

    Returns the corpus position of each run's passage as ``base``, the run's offset in it and its number of windows.
    """
    runs = _runs(passages, window, gram)  # found twice, which costs less than to store them
    again = runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    again = stored(runs.join(again, "anchor"), "repeated-anchors")
    first = again.groupBy("anchor", "content").agg(F.min(F.col("base") + F.col("at")).alias("first"))
    if gram == window:  # a window is its own anchor, so its runs do not differ
        return again.join(first, ["anchor", "content"]).filter("base + at > first").select("base", "at", "count")
    first = stored(first, "first-runs")
    mixed = first.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    marked = stored(again.join(first, ["anchor", "content"]).withColumn("copy", F.expr("base + at > first")).drop("first", "content"), "marked-runs")
    copies = marked.filter("copy").select("base", "at", "count")

    wanted = marked.filter("not copy").join(mixed, "anchor").groupBy("base").agg(F.collect_list(F.struct("anchor", "kinds", "at", "count")).alias("runs"))
    # Each run's text is cut before the runs become rows, which would repeat the whole text otherwise.
    passage = f"transform(runs, run -> struct(run.anchor, run.kinds, run.at, substring(text, run.at + 1, run.count + {window - 1}) AS text))"
    texts = passages.select((F.col("base") + F.col("at")).alias("base"), "text")
    cut = texts.join(wanted, "base").select("base", F.explode(F.expr(passage)).alias("run")).select("base", "run.*")
    cut = stored(cut, "differing-runs")
    found = copies.unionAll(_shared_windows(cut.filter(F.col("kinds") <= array_runs), window))
    many = cut.filter(F.col("kinds") > array_runs)
    if many.isEmpty():
        return found
    inner = _repeats(many, window, _longer(gram, window), array_runs).select(F.col("base").alias("place"), F.col("at").alias("start"), "count")
    outer = many.select((F.col("base") + F.col("at")).alias("place"), "base", "at")
    return found.unionAll(inner.join(outer, "place").select("base", (F.col("at") + F.col("start")).alias("at"), "count"))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW, array_runs: int = ARRAY_RUNS) -> DataFrame:
    """One row per row of ``docs``: what is left of its text when repeated passages are gone.

    Returns ``key``, ``n_bytes``, ``spans`` (start and end of every removed
    passage, in bytes) and ``kept`` (binary, since a passage may end inside a
    character). Earlier means a smaller key, or the same text further left;
    null keys come last, and rows with equal keys follow each other in an order
    of their own. A null text is empty. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = _placed(docs, text, key)
    found = _repeats(texts.select("base", F.lit(0).alias("at"), "text"), window, min(GRAM, window), array_runs)
    found = found.groupBy("base").agg(F.collect_list("at").alias("at"), F.collect_list("count").alias("count"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for row, at, count in zip(batch.column("text"), batch.column("at"), batch.column("count"), strict=True):
                data = np.frombuffer(row.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if at.is_valid:
                    starts = at.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + count.values.to_numpy() + window - 1, -1)
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(gone, prepend=False))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(data[~gone[:-1]].tobytes())
            sizes = pa.array([len(value.as_buffer()) for value in batch.column("text")], pa.int64())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("key"), sizes, pa.array(spans, kind), pa.array(kept, pa.binary())], names=["key", "n_bytes", "spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    left = texts.join(found, "base", "left").select("key", "text", "at", "count")
    return left.mapInArrow(remove, f"key {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary").withColumnRenamed("key", key)
