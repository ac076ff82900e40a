"""Suffix arrays and the removal of repeated passages against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from incidentlens.llm import repeated_text
from incidentlens.llm.repeated_text import remove_repeats
from incidentlens.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, base string, at string, count int"  # the last three clash with names the operator uses


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40))
def test_suffix_array_equals_sorting(symbols):
    text = [*symbols, 0]
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(texts, window):
    """Kept bytes and removed spans of each text, in the order given."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - window + 1):
            if data[i: i + window] in seen:
                gone[i: i + window] = True
            seen.add(data[i: i + window])
        edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
        out.append((bytes(b for b, g in zip(data, gone, strict=False) if not g), [tuple(e) for e in edges.tolist()]))
    return out


def prose(seed, n):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdeé"), random.integers(2, 8))) for _ in range(n))


@pytest.mark.parametrize("array_runs", [4000, 2])  # the second spreads nearly all windows over tasks
def test_removal_equals_brute_force(spark, array_runs):
    passage = prose(1, 60)
    texts = [prose(2, 50), None, "", "short", passage, *(prose(10 + i, 9) + passage[i * 7: 200 + i * 9] + prose(50 + i, 9) for i in range(12)),
             passage, passage[:100], passage[:99], "x" * 700, "ab" * 300 + "x" * 150, "日本語" * 80, "\0" * 250, prose(2, 50)[20:] + "\0" * 120, prose(3, 60_000), passage]
    docs = spark.createDataFrame([(i - 3, t, "b", None, 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r["doc_id"]: r for r in remove_repeats(docs, array_runs=array_runs).collect()}
    assert len(found) == len(texts)
    for i, (kept, spans) in enumerate(brute_force(texts, 100)):
        assert (bytes(found[i - 3]["kept"]), [tuple(s) for s in found[i - 3]["spans"]]) == (kept, spans), i


def test_texts_around_a_common_phrase_do_not_fall_apart_into_windows(spark, monkeypatch):
    phrase = "this phrase stands in each of the texts; "
    texts = [prose(100 + i, 30) + phrase + prose(300 + i, 30) for i in range(60)]
    found, made = repeated_text._runs, []

    def counted(passages, window, gram):
        runs = found(passages, window, gram)
        made.append((passages.count(), runs.count()))
        return runs

    monkeypatch.setattr(repeated_text, "_runs", counted)
    docs = spark.createDataFrame([(i, t, "b", None, 1) for i, t in enumerate(texts)], SCHEMA)
    assert all(not r["spans"] for r in remove_repeats(docs, array_runs=10).collect())
    assert len(made) > 1 and all(runs <= 6 * passages for passages, runs in made[1:])


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = prose(4, 40)
    docs = spark.createDataFrame([(None, text, "", "", 0), (7, text, "", "", 0), (7, text, "", "", 0)], SCHEMA)
    rows = remove_repeats(docs).collect()
    assert sorted((r["doc_id"] is None, len(r["kept"])) for r in rows) == [(False, 0), (False, len(text.encode())), (True, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
