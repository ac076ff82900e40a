"""Find benchmark passages in a training corpus with a positional inverted index.

``build_index`` stores, for every document, its distinct terms with the
positions of each. The index is partitioned by document, as search engines
shard theirs: a phrase never spans documents, so lists are intersected where
they lie and no posting is shuffled. ``search`` takes the windows of a
benchmark, starts each from its rarest term in the batch at hand, shifts the
list by the term's place in the window and keeps the starts at which every
other term lies at its own place (``slop=0``: an exact phrase) or at most
``slop`` words from it (a proximity match).

The benchmark is the query set. It travels to the tasks in blocks of at most
``block_words`` words, so what is broadcast has a fixed bound; a larger
benchmark means more passes over the stored index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.arrow_text import LEAN_BYTES, blocks, utf8, words
from incidentlens.llm.membership import without_keys
from incidentlens.session import ship_package, stored, work_dir

WINDOW_WORDS = 10
BLOCK_WORDS = 4_000_000
CANDIDATES = 250_000  # places looked at together
POSTINGS = 250_000  # word positions of an index searched together
TERM_BITS = np.uint64(16)  # terms keep the upper 48 bits of a word's hash


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``row`` (unique), ``key``, ``n_words`` and its postings.

    ``terms`` holds the document's distinct terms in ascending order,
    ``counts`` how often each occurs and ``positions`` the word positions,
    term by term. A null text has no words. Rows with equal or null keys
    stay apart. Write the result once and search it for any benchmark.
    """
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", LEAN_BYTES):
            found = words(*utf8(block.column("text")))
            n = len(found.hashes)
            rows, terms = found.rows, (found.hashes >> TERM_BITS).astype(np.int64)
            order = np.lexsort((terms, rows))  # keeps text order among equal terms
            rows, terms = rows[order], terms[order]
            new = np.ones(n, bool)
            new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
            at = np.flatnonzero(new)
            split = pa.array(np.searchsorted(at, found.first).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                block.column("row"), block.column("key"), pa.array(np.diff(found.first)),
                pa.ListArray.from_arrays(split, pa.array(terms[at])),
                pa.ListArray.from_arrays(split, pa.array(np.diff(at, append=n).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(found.first.astype(np.int32)), pa.array((order - found.first[rows]).astype(np.int32))),
            ], names=["row", "key", "n_words", "terms", "counts", "positions"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(index, f"row long, key {kind}, n_words long, terms array<long>, counts array<int>, positions array<int>")


def _windows(batch_words: list[tuple[object, np.ndarray]], length: int) -> dict:
    """Distinct windows of a block of items as arrays: places of their terms in the vocabulary (padded with -1), length, and the items of each."""
    table: dict[bytes, set[int]] = {}
    names: list[object] = []
    for item, terms in batch_words:
        names.append(item)
        for i in range(max(1, len(terms) - length + 1)):
            table.setdefault(terms[i: i + length].tobytes(), set()).add(len(names) - 1)
    grid = np.full((len(table), length), -1, np.int64)
    for i, window in enumerate(table):
        grid[i, : len(window) // 8] = np.frombuffer(window, np.int64)
    vocabulary = np.unique(grid[grid >= 0])
    index = np.where(grid >= 0, np.searchsorted(vocabulary, grid), -1)
    return {"vocabulary": vocabulary, "index": index, "length": (grid >= 0).sum(1), "names": [str(x) for x in names],
            "items": [np.fromiter(sorted(x), np.int64) for x in table.values()]}


def benchmark_blocks(benchmark: DataFrame, text: str, item: str, length: int, block_words: int) -> Iterator[dict]:
    """The benchmark's windows, in blocks of at most ``block_words`` words (or one item)."""
    held, size = [], 0
    for name, value in benchmark.select(item, F.col(text).cast("string")).toLocalIterator():
        terms = (words(*utf8(pa.array([value], pa.string()))).hashes >> TERM_BITS).astype(np.int64)
        if not len(terms) or name is None:
            continue
        if held and size + len(terms) > block_words:
            yield _windows(held, length)
            held, size = [], 0
        held.append((name, terms))
        size += len(terms)
    if held:
        yield _windows(held, length)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def _parts(batch: pa.RecordBatch, limit: int = POSTINGS) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of the index that hold at most ``limit`` word positions, or one document."""
    offsets = batch.column("positions").offsets.to_numpy()
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def _match(batch: pa.RecordBatch, query: dict, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row in batch, window, start) of every match in a batch of the index."""
    terms, split = _flat(batch.column("terms"))
    counts, _ = _flat(batch.column("counts"))
    positions, first = _flat(batch.column("positions"))
    vocabulary, index = query["vocabulary"], query["index"]
    none = (np.zeros(0, np.int64),) * 3
    if not len(terms):
        return none
    # Postings of the benchmark's terms only, as one list ordered by (term, place in the batch).
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == terms)
    each = counts[known].astype(np.int64)
    begin = (np.cumsum(counts, dtype=np.int64) - counts)[known]
    within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    row = np.repeat(np.searchsorted(split, known, side="right") - 1, each)
    gap = index.shape[1] + slop + 1  # so that no window reaches the next document
    base = first[:-1] + gap * np.arange(1, batch.num_rows + 1)
    place = positions[np.repeat(begin, each) + within] + base[row]
    span = int(first[-1]) + gap * (batch.num_rows + 2)
    postings = np.sort(np.repeat(at[known], each) * span + place)
    bounds = np.searchsorted(postings, np.arange(len(vocabulary) + 1) * span)
    df = np.diff(bounds)

    present = np.append(df > 0, True)  # the last one stands for the padding of short windows
    live = np.flatnonzero(present[index].all(1))
    index = index[live]
    frequency = np.where(index >= 0, df[index], np.iinfo(np.int64).max)
    rank = np.argsort(frequency, axis=1, kind="stable")  # rarest term first
    found = [none]
    todo = np.cumsum(np.take_along_axis(frequency, rank[:, :1], 1)[:, 0]) // CANDIDATES
    for part in np.split(np.arange(len(live)), np.flatnonzero(np.diff(todo)) + 1):
        if not len(part):
            continue
        lead = rank[part, 0]
        term = index[part, lead]
        n = df[term]
        window = np.repeat(part, n)
        start = postings[np.repeat(bounds[term], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)] % span - np.repeat(lead, n)
        for k in range(1, index.shape[1]):
            offset = rank[window, k]
            term = index[window, offset]
            wanted = term * span + start + offset
            near = np.searchsorted(postings, wanted - slop)
            hit = (term < 0) | ((near < len(postings)) & (postings[np.minimum(near, len(postings) - 1)] <= wanted + slop))
            window, start = window[hit], start[hit]
        row = np.searchsorted(base, start + slop, side="right") - 1
        if slop:
            ok = row >= 0
        else:
            ok = (row >= 0) & (start >= base[np.maximum(row, 0)])
        found.append((row[ok], live[window[ok]], (start - base[np.maximum(row, 0)])[ok]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _marked(batches: Iterator[pa.RecordBatch], query: dict, slop: int) -> Iterator[pa.RecordBatch]:
    """Spans and items of every document of the index, searched in parts so that memory does not follow the batches' size."""
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in (part for whole in batches for part in _parts(whole)):
        spans: list[list] = [[] for _ in range(batch.num_rows)]
        items: list[set] = [set() for _ in range(batch.num_rows)]
        row, window, start = _match(batch, query, slop)
        total = batch.column("n_words").to_numpy()
        for i in np.lexsort((start, row)):
            r, s = int(row[i]), int(start[i])
            e = min(s + int(query["length"][window[i]]) + slop, int(total[r]))
            s = max(0, s - slop)
            if spans[r] and s <= spans[r][-1]["end"]:
                spans[r][-1]["end"] = max(spans[r][-1]["end"], e)
            else:
                spans[r].append({"start": s, "end": e})
            items[r].update(query["items"][window[i]].tolist())
        named = [sorted({query["names"][i] for i in x}) for x in items]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("key"), batch.column("n_words"), pa.array(spans, span_type), pa.array(named, pa.list_(pa.string()))],
            names=["row", "key", "n_words", "spans", "items"])


def search(index: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
           length: int = WINDOW_WORDS, slop: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Matches of a benchmark in a stored index, one row per document of the index.

    A window is ``length`` consecutive words of an item; a shorter item is one
    window, an item without words or with a null id none. Returns ``row``,
    ``key``, ``n_words``, ``spans`` (maximal runs of words inside a match,
    as first word and end) and ``items`` (ids, as text, of the items that
    match, sorted). Documents without a match have empty lists.
    """
    ship_package(index.sparkSession)
    kind = index.schema["key"].dataType.simpleString()
    schema = f"row long, key {kind}, n_words long, spans array<struct<start:int,end:int>>, items array<string>"

    def matcher(shared):
        return lambda batches: _marked(batches, shared.value, slop)

    results = [
        index.mapInArrow(matcher(index.sparkSession.sparkContext.broadcast(query)), schema)
        for query in benchmark_blocks(benchmark, text, item, length, block_words)
    ]
    if not results:
        return index.select("row", "key", "n_words", F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
                            F.expr("cast(array() as array<string>)").alias("items"))
    out = results[0]
    if len(results) > 1:
        for other in results[1:]:
            out = out.unionAll(other)
        merged = F.aggregate(
            F.array_sort(F.flatten(F.collect_list("spans"))), F.expr("cast(array() as array<struct<start:int,end:int>>)"),
            lambda done, x: F.when((F.size(done) > 0) & (x["start"] <= F.element_at(done, -1)["end"]), F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))),
            )).otherwise(F.concat(done, F.array(x))))
        out = out.groupBy("row", "key", "n_words").agg(merged.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return out


def stored_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Build the index of ``docs``, write it under the session's shared folder and read it back."""
    spark = docs.sparkSession
    path = work_dir(spark, "positional-index")
    index = build_index(docs, text, key)
    index.write.parquet(path)
    return spark.read.schema(index.schema).parquet(path)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: how many of its words lie in benchmark windows, and which items those come from."""
    found = search(stored_index(docs), benchmark)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        F.col("key").alias("doc_id"), "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"), "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold any benchmark window; rows with a null id stay."""
    leaked = contamination(docs, benchmark).filter("contaminated and doc_id is not null").select("doc_id").distinct()
    return without_keys(docs, stored(leaked, "contaminated-keys"), "doc_id")
