"""Repair the turn structure of conversations at the least cost, with an audit of every edit.

A sound conversation is empty, or one optional system turn followed by one or
more pairs of a user and an assistant turn. Turns are kept, given another
role or deleted, and empty turns are inserted, until that form is reached.

Only four things matter of what has been written so far: nothing, a system
turn, a user turn or an assistant turn came last. A turn is therefore a 4 x 4
matrix of costs from one such state to another, and a row of turns is the
min-plus product of their matrices. Turns of equal role and fault come in
runs, which are crossed by the cached binary powers of one matrix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.session import ship_package

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3  # cost of a truncated turn that stays
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what was written last
NEXT = (USER, USER, ASSISTANT, USER)  # what can be written next, whatever the turn was
ROLES = {USER: "user", ASSISTANT: "assistant"}
END = np.array([0, 2 * INSERT, INSERT, 0])  # cost to complete a conversation that has no more turns
NEVER = 1 << 40

# A turn's symbol: 0 if it must go, else 2 * role + 1, or + 2 if it is truncated; roles are numbered as above, others 0.
GONE = 0
SYMBOLS = 9
BLOCK = 1024  # turns of a run whose costs are held at a time


def edits_of(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What can happen to a turn in ``state``: (edit, cost, next state), deletion first, then keeping, then a new role."""
    found = [("D", DELETE, state)]
    if symbol != GONE:
        role, extra = (symbol - 1) // 2, TRUNCATED * ((symbol - 1) % 2)
        if role == NEXT[state] or (role == SYSTEM and state == NOTHING):
            found.append(("K", KEEP + extra, role))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


@cache
def power(symbol: int, bit: int) -> np.ndarray:
    """Least costs from state to state over ``2 ** bit`` turns of one symbol, insertions before each turn included."""
    if bit:
        half = power(symbol, bit - 1)
        return (half[:, :, None] + half[None]).min(1)
    costs = np.full((4, 4), NEVER)
    for state in range(4):
        spent, at = 0, state
        for _ in range(3):  # more insertions only come back to a state seen before
            for _, cost, then in edits_of(symbol, at):
                costs[state, then] = min(costs[state, then], spent + cost)
            spent, at = spent + INSERT, NEXT[at]
    return costs


def cross(symbol: int, length: int, after: np.ndarray) -> np.ndarray:
    """Cost to go before a run of ``length`` turns, given that after it, by state."""
    bit = 0
    while length >> bit:
        if length >> bit & 1:
            after = (power(symbol, bit) + after).min(1)
        bit += 1
    return after


def cheapest_edits(runs: list[tuple[int, int]]) -> Iterator[tuple[str, int]]:
    """The cheapest edits of a conversation given as (symbol, length) runs, as (edit, state after it).

    Of equally cheap ones, the first in ASCII order: the smallest letter that
    still leads to the least cost is taken at every step.
    """
    after = [END]
    for symbol, length in reversed(runs):
        after.append(cross(symbol, length, after[-1]))
    after.reverse()
    state = NOTHING
    for (symbol, length), end in zip(runs, after[1:], strict=True):
        for start in range(0, length, BLOCK):
            size = min(BLOCK, length - start)
            to_go = [cross(symbol, length - start - size, end)]
            for _ in range(size):
                to_go.append(cross(symbol, 1, to_go[-1]))
            for k in range(size, 0, -1):
                done = False
                while not done:
                    least = to_go[k][state]
                    ways = [(edit, then, True) for edit, cost, then in edits_of(symbol, state) if cost + to_go[k - 1][then] == least]
                    if INSERT + to_go[k][NEXT[state]] == least:
                        ways.append(("I", NEXT[state], False))
                    edit, state, done = min(ways)
                    yield edit, state
    while END[state]:
        state = NEXT[state]
        yield "I", state


def faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every turn with its ``place`` from 1 and its first ``fault``.

    Turns are taken by turn number, null numbers first, then by role and
    text. A turn is ``blank`` if it has only white space (null counts as
    empty), a ``duplicate`` if an earlier turn has the same role and text, and
    ``truncated`` if it does not end in a full stop, question or exclamation
    mark; else the fault is null.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    one = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    rows = rows.withColumn("place", F.count("*").over(one)).withColumn("earlier", F.lag("place").over(same))
    last = F.right(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("earlier").isNotNull(), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.withColumn("fault", fault).drop("earlier")


def initial(role: str = "role") -> Column:
    return F.left(role, F.lit(1))


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation: the turns as they were and as they are after it.

    Returns ``conv_id``, ``step`` (order of the edits, from 1), ``edit`` (K
    keep, R new role, D delete, I insert), ``turn``, ``place``, ``old_role``,
    ``fault`` (null for an inserted turn), ``role`` and ``text`` (null for a
    deleted one) and ``cost``. Conversations may be longer than memory: a
    task holds the runs of one, not its texts, and texts are joined to their
    edits by place, so a long one is spread over many tasks. Null ids make one
    conversation; extra columns are left out.
    """
    ship_package(turns.sparkSession)
    found = faults(turns)
    role = F.when(initial() == "s", SYSTEM).when(initial() == "u", USER).when(initial() == "a", ASSISTANT).otherwise(NOTHING)
    gone = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    symbol = F.when(gone, GONE).otherwise(2 * role + 1 + F.col("fault").isNotNull().cast("int"))
    narrow = found.select("conv_id", "place", symbol.cast("int").alias("symbol")).repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, key, runs = None, None, []

        def steps() -> Iterator[pa.RecordBatch]:
            edits, place = cheapest_edits(runs), 0
            step = 0
            while True:
                part = [e for _, e in zip(range(1 << 16), edits)]
                if not part:
                    return
                letters = np.array([e for e, _ in part])
                own = letters != "I"
                places = place + np.cumsum(own)
                roles = pa.array([ROLES[state] if e in "RI" else None for e, state in part], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(part), kind), pa.array(step + 1 + np.arange(len(part))), pa.array(letters), pa.array(places, mask=~own), roles],
                    names=["conv_id", "step", "edit", "place", "new_role"])
                place, step = int(places[-1]), step + len(part)

        for batch in batches:
            kind = batch.schema.field(0).type
            symbols, first = batch.column(2).to_numpy(), batch.column(1).to_numpy() == 1
            if not len(symbols):
                continue
            cuts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]) | first)
            for at, length in zip(cuts.tolist(), np.diff(np.append(cuts, len(symbols))).tolist(), strict=True):
                if first[at]:
                    yield from steps()
                    key, runs = batch.column(0)[at].as_py(), []
                if runs and runs[-1][0] == symbols[at]:
                    length += runs.pop()[1]
                runs.append((int(symbols[at]), length))
        yield from steps()

    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = narrow.mapInArrow(plan, f"conv_id {kind}, step long, edit string, place long, new_role string")
    known = found.withColumnsRenamed({"conv_id": "_conv", "place": "_place", "role": "old_role", "text": "old_text"})
    joined = edits.join(known, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
    stays = F.col("edit") != "D"
    price = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).when(F.col("edit") == "R", REROLE).otherwise(KEEP)
    return joined.select(
        "conv_id", "step", "edit", "turn", "place", "old_role", "fault",
        F.when(stays, F.coalesce("new_role", "old_role")).alias("role"), F.when(stays, F.coalesce("old_text", F.lit(""))).alias("text"),
        (price + F.when(stays & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0)).cast("long").alias("cost"))


def summary(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: its faults, the cost and letters of its edits and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` the neighbouring turns whose roles do not follow each other.
    The digest is SHA-256 of the lines ``role:text``. Conversations without
    any turn get zeros, no letters and the digest of an empty text.
    """
    ship_package(edits.sparkSession)
    own = edits.filter(F.col("place").isNotNull())
    pair = F.concat(F.lag(initial("old_role")).over(Window.partitionBy("conv_id").orderBy("place")), initial("old_role"))
    counted = own.select("conv_id", "turn", "fault", pair.alias("pair")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"))

    line = F.concat_ws(":", "role", "text")
    ordered = edits.select("conv_id", "step", "edit", "cost", F.when(F.col("role").isNotNull(), line).alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "step")
    kind = edits.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        key, cost, letters, text, empty = None, 0, [], None, True
        schema = None
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv, step, edit, price, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if step == 1:
                    if text:
                        done.append((key, cost, "".join(letters), text.hexdigest()))
                    key, cost, letters, text, empty = conv, 0, [], hashlib.sha256(), True
                cost += price
                letters.append(edit)
                if line is not None:
                    text.update(("" if empty else "\n").encode() + line.encode())
                    empty = False
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
                done = []
        if text:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((key, cost, "".join(letters), text.hexdigest()), schema, strict=True)], schema=schema)

    written = ordered.mapInArrow(digest, f"conv_id {kind}, cost long, audit string, repaired_sha256 string")
    found = conversations.select("conv_id").distinct()
    for part in (counted, written):
        found = found.join(part.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    nothing = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return found.fillna(nothing).select("conv_id", *nothing)
