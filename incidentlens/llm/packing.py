"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths is planned centrally; it has at most
``capacity`` entries however large the corpus is. Long pieces follow the
linear grouping scheme: sorted by length and cut into groups of equal
cardinality, each rounded up to its longest, they leave a problem of few
sizes whose configurations a linear program chooses. Actual pieces then take
the places of their group, and best fit puts what is left, the short pieces
above all, into the gaps. Spark ranks the pieces of each length and looks up
the place the plan gives to that rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.llm.arrow_text import LEAN_BYTES, blocks, utf8
from incidentlens.llm.pretokens import piece_table
from incidentlens.session import ship_package, work_dir

CAPACITY = 4096
GROUPS = 256
SHORT = 3  # pieces of at most capacity / SHORT tokens fill gaps
REMEMBERED = 150_000  # pre-tokens a worker remembers; more save time and cost memory
RANKED_ROWS = 100_000  # rows of one length that one task ranks


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                     text: str = "text", key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Token pieces of every document: its ids, closed by ``end_id``, cut where they exceed ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` (over little-endian 32-bit ids) and, if
    ``with_ids``, the ids themselves. A null text is empty: one piece that
    holds the end id alone.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # left over from earlier steps of the same worker
        table = piece_table(tokenizer, REMEMBERED)
        for block in blocks(batches, "text", LEAN_BYTES):
            data, offsets = utf8(block.column("text"))
            starts, begin, count = table.look_up(data, offsets)
            running = np.concatenate([[0], np.cumsum(count)])
            ends = running[np.searchsorted(starts, offsets[1:])] + np.arange(1, block.num_rows + 1)
            ids = np.full(int(ends[-1]), end_id, "<u4")
            own = np.ones(len(ids), bool)
            own[ends - 1] = False
            ids[own] = table.ids[np.repeat(begin - running[:-1], count) + np.arange(running[-1])]
            rows, piece, start, length, crc, held = [], [], [], [], [], []
            first = 0
            for row, end in enumerate(ends.tolist()):
                for k, at in enumerate(range(first, end, capacity)):
                    part = ids[at: min(at + capacity, end)]
                    rows.append(row)
                    piece.append(k)
                    start.append(at - first)
                    length.append(len(part))
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        held.append(part.astype(np.int32))
                first = end
            columns = [block.column("key").take(pa.array(rows)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            names = ["key", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(held, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return rows.mapInArrow(cut, schema).withColumnRenamed("key", key)


# Planning over the length histogram -------------------------------------------


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes within ``capacity`` that is worth most, by dynamic programming over the room used."""
    worth = np.zeros(capacity + 1)
    choices = []
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for _ in range(capacity // int(sizes.min())):
        offer = np.where(room >= 0, worth[np.maximum(room, 0)] + values[:, None], 0.0)
        choice = offer.argmax(0)
        best = offer[choice, np.arange(capacity + 1)]
        choices.append(np.where(best > 0, choice, -1))
        worth = best
    counts, left = np.zeros(len(sizes), np.int64), capacity
    for choice in reversed(choices):
        if choice[left] >= 0:
            counts[choice[left]] += 1
            left -= int(sizes[choice[left]])
    return float(values @ counts), counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """How often to use which configuration of few sizes: the linear program's optimum, rounded down.

    Column generation: a configuration enters while it is worth more than one
    sequence at the current prices of the sizes.
    """
    base = np.diag(capacity // sizes).astype(float)
    used = np.linalg.solve(base, demand.astype(float))
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(base.T, np.ones(len(sizes)))
        value, column = _best_configuration(sizes, np.maximum(prices, 0), capacity)
        if value <= 1 + 1e-6:
            break
        change = np.linalg.solve(base, column.astype(float))
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        base[:, out] = column
        used = np.maximum(np.linalg.solve(base, demand.astype(float)), 0)
    return [(int(n + 1e-6), base[:, i].astype(np.int64)) for i, n in enumerate(used) if n + 1e-6 >= 1]


def plan(histogram: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, lengths of the pieces in each) that hold exactly the pieces of ``histogram``.

    More groups round lengths up by less, but make the linear program larger.
    """
    left = {n: c for n, c in histogram.items() if c}
    long = sorted((n for n in left if n > capacity // SHORT), reverse=True)
    made: list[tuple[int, list[int]]] = []
    if long:
        total = sum(left[n] for n in long)
        quota, streams = -(-total // groups), [[]]
        for n in long:  # equal cardinality; one length may span groups
            todo = left[n]
            while todo:
                if streams[-1] and sum(c for _, c in streams[-1]) >= quota:
                    streams.append([])
                take = min(todo, quota - sum(c for _, c in streams[-1]))
                streams[-1].append([n, take])
                todo -= take
        sizes: dict[int, list[list[int]]] = {}
        for runs in streams:
            sizes.setdefault(runs[0][0], []).extend(runs)
        streams = list(sizes.values())
        demand = np.array([sum(c for _, c in runs) for runs in streams])
        for times, column in configurations(np.array(list(sizes)), demand, capacity):
            slots = [i for i, n in enumerate(column) for _ in range(n)]
            taken = []
            for i in slots:  # the next ``times`` actual pieces of each slot's group
                runs, need = [], times
                while need:
                    length, count = streams[i][0]
                    use = min(count, need)
                    runs.append([length, use])
                    streams[i][0][1] -= use
                    if not streams[i][0][1]:
                        streams[i].pop(0)
                    left[length] -= use
                    need -= use
                taken.append(runs)
            while taken[0]:
                use = min(runs[0][1] for runs in taken)
                made.append((use, [runs[0][0] for runs in taken]))
                for runs in taken:
                    runs[0][1] -= use
                    if not runs[0][1]:
                        runs.pop(0)
    return _best_fit(made, left, capacity)


def _best_fit(made: list[tuple[int, list[int]]], left: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Put the pieces in ``left``, longest first, where they leave the smallest gap; open sequences as needed."""
    open_: dict[int, list[tuple[int, list[int]]]] = {}
    gaps: list[int] = []

    def add(count: int, lengths: list[int], gap: int) -> None:
        if gap not in open_:
            open_[gap] = []
            insort(gaps, gap)
        open_[gap].append((count, lengths))

    for count, lengths in made:
        add(count, lengths, capacity - sum(lengths))
    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(todo, capacity // length)
                add(todo // each, [length] * each, capacity - each * length)
                todo %= each
                continue
            gap = gaps[at]
            count, lengths = open_[gap].pop()
            if not open_[gap]:
                del open_[gap], gaps[at]
            each = min(todo, gap // length)
            use = min(count, todo // each)
            add(use, lengths + [length] * each, gap - each * length)
            if use < count:
                add(count - use, lengths, gap)
            todo -= use * each
    return [x for held in open_.values() for x in held]


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and the ``offset`` at which it lies there, without gaps.

    ``length`` must lie between 1 and ``capacity``. ``pieces`` is read three
    times; pass a stored table. Equal rows are interchangeable and all kept.
    """
    spark = pieces.sparkSession
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most ``capacity`` rows
    rows, following, sequence = [], dict.fromkeys(histogram, 0), 0
    for count, lengths in plan(histogram, capacity):
        offset = 0
        for n in lengths:
            rows.append((n, following[n], following[n] + count, sequence, offset))
            following[n] += count
            offset += n
        sequence += count
    places = spark.createDataFrame(rows, "_length long, _from long, _to long, _sequence long, _offset long")
    parts = spark.createDataFrame([(n, -(-c // RANKED_ROWS)) for n, c in histogram.items()], "_length long, _parts long")

    own = pieces.columns
    dealt = pieces.join(F.broadcast(parts), F.col(length) == F.col("_length")).drop("_length").withColumn(
        "_part", F.pmod(F.xxhash64(*(F.col(c) for c in own)), F.col("_parts")))
    before = Window.partitionBy(length).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = dealt.groupBy(length, "_part").count().select(
        F.col(length).alias("_l"), F.col("_part").alias("_p"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(length, "_part").orderBy(*own)) - 1)
    ranked = ranked.join(shift, (F.col(length) == F.col("_l")) & (F.col("_part") == F.col("_p"))).withColumn("_rank", F.col("_rank") + F.col("_shift"))
    at = (F.col(length) == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(F.broadcast(places), at).select(
        *own, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), F.col("_offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` once, store the pieces in the session's shared folder and pack them."""
    spark = docs.sparkSession
    path = work_dir(spark, "token-pieces")
    pieces = tokenized_pieces(docs, tokenizer, end_id, capacity)
    pieces.write.parquet(path)
    return pack(spark.read.schema(pieces.schema).parquet(path), capacity)
