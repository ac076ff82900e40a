"""Language identification with a bidirectional gated recurrent network over bytes.

The network is small enough to be trained in numpy by backpropagation through
time. It labels every byte of a text; a document's probabilities are the mean
over its positions. Fitting uses a bounded sample of labelled texts,
prediction reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.llm.arrow_text import LEAN_BYTES, blocks, utf8
from incidentlens.session import ship_package

UNKNOWN = "und"
SAMPLE_TEXTS = 400  # labelled texts per language that fitting reads, at most
SAMPLE_CHARS = 1000  # characters of each, from a place that the text's hash picks
UNITS = 8  # hidden units in each direction
SPAN = 64  # bytes the network reads at a time; longer texts are read in spans
STEPS = 300
BATCH = 128

FOLD = np.arange(256)
FOLD[65:91] += 32  # A-Z are read as a-z


@dataclass
class Direction:
    """Gated recurrent units: weights of the update gate, the reset gate and the candidate state, in this order."""

    inputs: np.ndarray  # 3 x 256 x H, by byte
    recurrent: np.ndarray  # 3 x H x H

    def run(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (steps + 1 x texts x H) before and after each row of bytes in ``steps`` (steps x texts)."""
        states = np.zeros((len(steps) + 1, steps.shape[1], self.inputs.shape[2]), np.float32)
        for t, codes in enumerate(steps):
            before = states[t]
            gates = []
            for k in (0, 1):
                gate = self.inputs[k].take(codes, axis=0)
                gate += before @ self.recurrent[k]
                np.tanh(gate, out=gate)
                gate += 1
                gate *= 0.5
                gates.append(gate)
            past = before @ self.recurrent[2]
            new = gates[1] * past
            new += self.inputs[2].take(codes, axis=0)
            np.tanh(new, out=new)
            np.subtract(before, new, out=states[t + 1])
            states[t + 1] *= gates[0]
            states[t + 1] += new
            if trace is not None:
                trace.append((*gates, new, past))
        return states

    def gradients(self, steps: np.ndarray, states: np.ndarray, trace: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``recurrent``, given those of the states (steps x texts x H)."""
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        carry = np.zeros_like(states[0])
        for t in range(len(steps) - 1, -1, -1):
            update, reset, new, past = trace[t]
            carry = carry + wanted[t]
            d_new = carry * (1 - update) * (1 - new * new)
            d_update = 2 * carry * (states[t] - new) * update * (1 - update)
            d_reset = 2 * d_new * past * reset * (1 - reset)
            carry = carry * update
            for k, (own, behind) in enumerate(((d_update, d_update), (d_reset, d_reset), (d_new, d_new * reset))):
                np.add.at(d_inputs[k], steps[t], own)
                d_recurrent[k] += states[t].T @ behind
                carry += behind @ self.recurrent[k].T
        return d_inputs, d_recurrent


@dataclass
class LanguageModel:
    """``languages`` in the order of the rows of ``output`` (languages x 2H + 1)."""

    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray

    def positions(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Probabilities (steps x languages x texts) at every position, from the states of both directions.

        States lie between -1 and 1, so the exponentials stay finite.
        """
        h = ahead.shape[2]
        out = np.empty((len(ahead) - 1, len(self.languages), ahead.shape[1]), np.float32)
        for t in range(len(out)):
            np.matmul(self.output[:, :h], ahead[t + 1].T, out=out[t])
            out[t] += self.output[:, h: 2 * h] @ back[len(out) - t].T
            out[t] += self.output[:, 2 * h:]
            np.exp(out[t], out=out[t])
            out[t] /= out[t].sum(0)
        return out

    def label(self, steps: np.ndarray) -> np.ndarray:
        return self.positions(self.forward.run(steps), self.backward.run(steps[::-1]))

    def pool(self, data: np.ndarray, offsets: np.ndarray, at_once: int = 2048) -> np.ndarray:
        """Mean probabilities (texts x languages) over all bytes of each text; zeros for an empty one."""
        spans = -(-np.diff(offsets) // SPAN)
        text = np.repeat(np.arange(len(spans)), spans)
        start = offsets[text] + SPAN * (np.arange(len(text)) - np.repeat(np.cumsum(spans) - spans, spans))
        total = np.zeros((len(spans), len(self.languages)))
        codes = np.append(FOLD[data], np.full(SPAN, 32))
        for i in range(0, len(start), at_once):
            first, own = start[i: i + at_once], text[i: i + at_once]
            place = first + np.arange(SPAN)[:, None]
            inside = place < offsets[own + 1]
            labels = self.label(np.where(inside, codes[place], 32))
            labels *= inside[:, None, :]
            np.add.at(total, own, labels.sum(0).T)
        return total / np.maximum(np.diff(offsets), 1)[:, None]


def fit(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 7) -> LanguageModel | None:
    """Train on labelled texts by Adam over random spans, every language equally often; None without texts."""
    pairs = [(x, y) for x, y in zip(texts, labels, strict=True) if x]
    if not pairs:
        return None
    random = np.random.default_rng(seed)
    languages = sorted({y for _, y in pairs})
    held = [[FOLD[np.frombuffer(x, np.uint8)] for x, y in pairs if y == name] for name in languages]

    def matrix(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.2).astype(np.float32)

    weights = [matrix(3, 256, UNITS), matrix(3, UNITS, UNITS), matrix(3, 256, UNITS), matrix(3, UNITS, UNITS), matrix(len(languages), 2 * UNITS + 1)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        model = LanguageModel(languages, Direction(*weights[:2]), Direction(*weights[2:4]), weights[4])
        truth = random.integers(len(languages), size=BATCH)
        batch = np.full((SPAN, BATCH), 32)
        for j, y in enumerate(truth):
            text = held[y][random.integers(len(held[y]))]
            at = random.integers(max(1, len(text) - SPAN + 1))
            part = text[at: at + SPAN]
            batch[: len(part), j] = part
        traces: tuple[list, list] = ([], [])
        ahead, back = model.forward.run(batch, traces[0]), model.backward.run(batch[::-1], traces[1])
        error = model.positions(ahead, back)
        error[:, truth, np.arange(BATCH)] -= 1
        error /= error.shape[0] * BATCH
        d_output = np.concatenate([(error @ ahead[1:]).sum(0), (error @ back[:0:-1]).sum(0), error.sum((0, 2))[:, None]], axis=1)
        d_ahead, d_back = error.transpose(0, 2, 1) @ weights[4][:, :UNITS], error.transpose(0, 2, 1) @ weights[4][:, UNITS: 2 * UNITS]
        slopes = [*model.forward.gradients(batch, ahead, traces[0], d_ahead), *model.backward.gradients(batch[::-1], back, traces[1], d_back[::-1]), d_output]
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope * slope
            weights[i] = (weights[i] - rate * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return LanguageModel(languages, Direction(*weights[:2]), Direction(*weights[2:4]), weights[4])


def train(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Fit a model on at most ``sample`` texts of each non-null value of ``lang``, picked by a hash of the text."""
    pick = F.xxhash64(F.col(text).cast("string"))
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    at = 1 + F.pmod(pick, F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1)))
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), pick.alias("pick"), F.substr(F.col(text), at.cast("int"), F.lit(SAMPLE_CHARS)).alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "part"))
    held = rows.withColumn("rank", rank).filter(F.col("rank") <= sample).select("part", "lang", "pick").collect()
    held.sort(key=lambda r: (r["lang"], r["pick"], r["part"]))
    return fit([r["part"].encode() for r in held], [r["lang"] for r in held])


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over the text's bytes.

    A text that is null or has no letter gets ``und`` and 0, as does every
    text if there is no model.
    """
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    inner = [f"_{i}" for i in range(len(names))]
    kinds = [docs.schema[c].dataType.simpleString() for c in names]
    readable = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*(F.col(f"`{c}`").alias(i) for c, i in zip(names, inner, strict=True)), F.when(readable, F.col(text).cast("string")).alias("_text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text", LEAN_BYTES):
            known = block.column("_text").is_valid().to_numpy(zero_copy_only=False)
            best, score = np.full(block.num_rows, len(model.languages) if model else 0), np.zeros(block.num_rows)
            if model:
                shares = model.pool(*utf8(block.column("_text")))
                best[known], score[known] = shares.argmax(1)[known], shares.max(1)[known]
            languages = pa.array([*(model.languages if model else []), UNKNOWN])
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], languages.take(pa.array(best)), pa.array(np.minimum(score, 1.0))], names=[*inner, "lang_pred", "score"])

    schema = ", ".join(f"{i} {k}" for i, k in zip(inner, kinds, strict=True)) + ", lang_pred string, score double"
    return rows.mapInArrow(predict, schema).withColumnsRenamed(dict(zip(inner, names, strict=True)))
