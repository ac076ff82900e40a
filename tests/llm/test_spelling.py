"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from incidentlens.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    forms, out = {}, {}
    for w, n in words.items():
        close = sorted((-words[v], v) for v in words if near(w, v))
        good = close and -close[0][0] >= 2 * n
        forms[w] = close[0][1] if good else None
        out[w] = [forms[w], w, n, len(close), -close[0][0] if good else None]
    for w in out:
        while forms[out[w][1]]:
            out[w][1] = forms[out[w][1]]
    return {w: tuple(v) for w, v in out.items()}


def some_words():
    rng = random.Random(5)
    words = {}
    for _ in range(150):
        w = "".join(rng.choice("abceoéß") for _ in range(rng.randrange(5, 9)))
        for _ in range(5):
            words[w] = rng.choice([3, 4, 9, 9, 30, 100])
            i = rng.randrange(len(w))
            w = w[:i] + rng.choice(["", "a", "oé", w[i]]) + w[i + rng.randrange(2):]
    words |= {"x" * 2500 + "y": 3, "x" * 2500: 7, "x" * 2499 + "zy": 9}
    return {w: n for w, n in words.items() if len(w) >= 5}


@pytest.mark.parametrize("part", [spelling.PART, 7])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    words = some_words()
    rows = spark.createDataFrame([(w, n, 1) for w, n in words.items()], "word string, n long, cell int")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(rows).collect()}
    assert found == expected(words)


def test_words_of_documents(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 3)
    texts = ["Été, ÉTÉ! a1b_c Straße×÷ œuvre", None, "", "Word word\nWORD", "x" * 50 + " y"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = Counter({(r["doc_id"], r["word"]): r["n"] for r in spelling.document_words(docs).collect()})
    assert found == {(0, "Été"): 1, (0, "ÉtÉ"): 1, (0, "a"): 1, (0, "b"): 1, (0, "c"): 1, (0, "straße×÷"): 1, (0, "uvre"): 1,
                     (3, "word"): 3, (4, "x" * 50): 1, (4, "y"): 1}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
