"""Grade texts by ordinal regression on rated examples.

The model is a cumulative link: P(grade > k) = sigmoid(score - threshold k),
where one weight for each hashed word, shared by all thresholds, makes the
score and the thresholds are in ascending order. It gives a text's expected
grade and the probability that it reaches a grade, which selection needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.arrow_text import blocks, hash_spans, utf8
from incidentlens.llm.pretokens import SPACE, pretoken_starts
from incidentlens.session import ship_package

BUCKETS = 1 << 18
STEMS = (4, 5, 6)  # bytes
REPEATED = 0  # bucket of words that repeat the one before
SAMPLE_TEXTS = 8_000  # rated texts that fitting reads, at most
EPOCHS = 20
BATCH = 64
RATE = 0.05
PENALTY = 60.0  # pull of all weights towards 0, shared out among the sample's texts
LEAST_TEXTS = 0.002  # share of the sample that must hold a word for it to get a weight


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed stems and words of each text: distinct buckets, weights and their offsets by text.

    A stem is the first bytes of a word, which inflected and compound forms
    share; a run of punctuation is a word, and a word said twice in a row
    counts as a word of its own kind. One that occurs c times weighs 1 + log c.
    """
    starts = pretoken_starts(data, offsets)
    ends = np.append(starts[1:], len(data))
    starts = starts + (SPACE[data[starts]] & (ends - starts > 1))
    row = (np.searchsorted(offsets, starts, side="right") - 1).astype(np.uint64) * np.uint64(BUCKETS)
    word = hash_spans(data, starts, ends)
    again = np.flatnonzero((word[1:] == word[:-1]) & (row[1:] == row[:-1]))
    keys = [row + (word >> np.uint64(46)), row[again] + np.uint64(REPEATED)]
    for size in STEMS:
        longer = ends - starts > size
        keys.append(row[longer] + (hash_spans(data, starts[longer], starts[longer] + size) + np.uint64(size) >> np.uint64(46)))
    keys, count = np.unique(np.concatenate(keys), return_counts=True)
    split = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) * np.uint64(BUCKETS))
    return (keys % np.uint64(BUCKETS)).astype(np.int32), (1 + np.log(count)).astype(np.float32), split


def _all_features(texts: list[bytes], at_once: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``features`` of many texts, a few at a time."""
    found = []
    for i in range(0, len(texts), at_once):
        part = texts[i: i + at_once]
        found.append(features(np.frombuffer(b"".join(part), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in part])])))
    sizes = np.concatenate([np.diff(x[2]) for x in found])
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found]), np.concatenate([[0], np.cumsum(sizes)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class GradeModel:
    """``grades`` in ascending order, a weight per bucket and a threshold between each two grades."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, buckets: np.ndarray, weight: np.ndarray, split: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and threshold k."""
        running = np.concatenate([[0.0], np.cumsum(self.weights[buckets] * weight, dtype=np.float64)])
        return sigmoid((running[split[1:]] - running[split[:-1]])[:, None] - self.thresholds)


def fit(texts: list[bytes], grades: list[int], seed: int = 5) -> GradeModel | None:
    """Fit by stochastic gradient steps on the likelihood of each text's grade, grades weighed equally; None without texts."""
    if not texts:
        return None
    random = np.random.default_rng(seed)
    levels, grade = np.unique(np.array(grades), return_inverse=True)
    buckets, weight, split = _all_features(texts)
    common = np.bincount(buckets, minlength=BUCKETS) >= max(2, LEAST_TEXTS * len(texts))  # rare words would only be learned by heart
    weight = weight * common[buckets]
    share = len(grade) / (len(levels) * np.bincount(grade))
    weights, thresholds = np.zeros(BUCKETS), np.arange(len(levels) - 1) - (len(levels) - 2) / 2.0
    squares, threshold_squares = np.full(BUCKETS, 1e-3), np.full(len(thresholds), 1e-3)
    for _ in range(EPOCHS):
        order = random.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            own = order[i: i + BATCH]
            sizes = split[own + 1] - split[own]
            at = np.repeat(split[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            text = np.repeat(np.arange(len(own)), sizes)
            score = np.bincount(text, weights[buckets[at]] * weight[at], minlength=len(own))
            above = np.hstack([np.ones((len(own), 1)), sigmoid(score[:, None] - thresholds), np.zeros((len(own), 1))])
            rows, y = np.arange(len(own)), grade[own]
            upper, lower = above[rows, y], above[rows, y + 1]
            scale = share[y] / np.maximum(upper - lower, 1e-6) / len(own)
            d_upper, d_lower = upper * (1 - upper) * scale, lower * (1 - lower) * scale
            slope = np.bincount(buckets[at], (d_lower - d_upper)[text] * weight[at], minlength=BUCKETS) + PENALTY / len(texts) * weights
            squares += slope * slope
            weights -= RATE * slope / np.sqrt(squares)
            d_threshold = np.bincount(y, d_upper, minlength=len(levels) + 1)[1: len(levels)] - np.bincount(y, d_lower, minlength=len(levels))[: len(levels) - 1]
            threshold_squares += d_threshold**2
            thresholds = np.sort(thresholds - RATE * d_threshold / np.sqrt(threshold_squares))
    return GradeModel(levels, weights, thresholds)


def train(docs: DataFrame, ratings: DataFrame, text: str = "text", key: str = "doc_id", grade: str = "grade", sample: int = SAMPLE_TEXTS) -> GradeModel | None:
    """Fit a model on at most ``sample`` ratings (``key``, ``grade``), those with the smallest hashes of their key.

    The sample is small enough to be broadcast, so the texts are not
    shuffled. Null texts, keys and grades are left out.
    """
    known = ratings.filter(F.col(key).isNotNull() & F.col(grade).isNotNull()).select(F.col(key).alias("_key"), F.col(grade).cast("int").alias("_grade"))
    picked = known.orderBy(F.xxhash64("_key"), "_key", "_grade").limit(sample)
    rated = docs.filter(F.col(text).isNotNull()).join(F.broadcast(picked), F.col(key) == F.col("_key")).select("_key", F.col(text).alias("_text"), "_grade")
    held = sorted((r["_key"], r["_text"].encode(), r["_grade"]) for r in rated.toLocalIterator())
    return fit([x for _, x, _ in held], [y for _, _, y in held])


def grade_texts(docs: DataFrame, model: GradeModel | None, reaches: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``expected_grade`` and ``probability`` that the grade is at least ``reaches``.

    A null text is empty; without a model both are null.
    """
    ship_package(docs.sparkSession)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            if model is None:
                expected = tail = pa.nulls(block.num_rows, pa.float64())
            else:
                above = np.hstack([np.ones((block.num_rows, 1)), model.above(*features(*utf8(block.column("text"))))])
                expected = pa.array(model.grades[0] + above[:, 1:] @ np.diff(model.grades))
                level = int(np.searchsorted(model.grades, reaches))
                tail = pa.array(above[:, level] if level < len(model.grades) else np.zeros(block.num_rows))
            yield pa.RecordBatch.from_arrays([block.column("key"), expected, tail], names=["key", "expected_grade", "probability"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(grade, f"key {kind}, expected_grade double, probability double").withColumnRenamed("key", key)
