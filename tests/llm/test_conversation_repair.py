"""Repair of conversations against an exhaustive search, on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from incidentlens.llm import conversation_repair as cr


def search(symbols):
    """Cost and letters of the cheapest edits, the first of them in ASCII order, by uniform-cost search over whole edit strings."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if len(audit) < 2 * len(symbols) + 2:
            for role in "ua":
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role)) if re.fullmatch("s?(ua)*u?", roles + role) else None
        if at < len(symbols):
            role, fault = symbols[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if fault != "gone":
                extra = 3 if fault == "truncated" else 0
                if re.fullmatch("s?(ua)*u?", roles + role):
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role))
                for new in "ua":
                    if re.fullmatch("s?(ua)*u?", roles + new):
                        heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, roles + new))
    return None


def symbol(role, fault):
    return cr.GONE if fault == "gone" else 2 * "-sua".index(role) + 1 + (fault == "truncated")


@pytest.mark.parametrize("seed", range(4))
def test_edits_equal_an_exhaustive_search(seed):
    rng = random.Random(seed)
    for _ in range(60):
        turns = [(rng.choice("suuaa-"), rng.choice(["", "", "truncated", "gone"])) for _ in range(rng.randrange(7))]
        runs = []
        for t in turns:
            if runs and runs[-1][0] == symbol(*t):
                runs[-1] = (runs[-1][0], runs[-1][1] + 1)
            else:
                runs.append((symbol(*t), 1))
        cost, audit = search(turns)
        assert "".join(e for e, _ in cr.cheapest_edits(runs)) == audit
        assert (cr.END if not runs else cr.cross(*runs[0], _after(runs[1:])))[cr.NOTHING] == cost


def _after(runs):
    return cr.cross(*runs[0], _after(runs[1:])) if runs else cr.END


def test_long_runs_cross_block_borders():
    edits = "".join(e for e, _ in cr.cheapest_edits([(symbol("u", ""), 2 * cr.BLOCK + 5), (symbol("a", ""), 1)]))
    assert edits == "KR" * (cr.BLOCK + 2) + "KK"


def test_summary_of_small_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Ho."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "user", "More"), (2, 5, "assistant", " \n"),
        (None, None, None, None), (4, None, "system", "S."), (4, 1, "user", "a."), (4, 2, "assistant", "b!"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, step string")
    ids = spark.createDataFrame([(1,), (2,), (None,), (4,), (9,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in cr.summary(cr.repair(turns), ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.", "assistant:Ho."))
    assert found[2] == (3, 1, 1, 1, 2, 14, "KDRD", sha("user:Hi.", "assistant:More"))
    assert found[None] == (0, 1, 0, 0, 0, 4, "D", sha())
    assert found[4] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:S.", "user:a.", "assistant:b!"))
    assert found[9] == (0, 0, 0, 0, 0, 0, "", sha())


def test_no_turns_at_all(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cr.summary(cr.repair(turns), turns).count() == 0
