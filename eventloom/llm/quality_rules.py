"""Keeps or drops documents by fixed rules on repetition and by a calibrated classifier on hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.storage import stored
from eventloom.llm.texts import Slices, chunks, flat, mix, words
from eventloom.llm.workers import released

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: Hashed n-grams share this many weights.
WEIGHTS = 1 << 18
#: Characters and words of the n-grams.
CHARACTERS, WORDS = 4, 2


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring offsets."""
    sums = np.concatenate([[0], np.cumsum(marks)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _seen(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each name occurs earlier in its row, and whether it occurs anywhere else in it."""
    order = np.lexsort((names, rows))
    same = (np.diff(names[order]) == 0) & (np.diff(rows[order]) == 0)
    earlier, other = np.zeros(len(names), bool), np.zeros(len(names), bool)
    earlier[order[1:]] = same
    other[order[1:]], other[order[:-1]] = same, same | other[order[:-1]]
    return earlier, other | earlier


class Texts:
    """The words of some rows of UTF-8 text, and what the rules and the classifier take from them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        self.starts, self.ends, self.at = words(data, offsets)
        self.slices = Slices(data)
        self.names = self.slices.of(self.starts, self.ends)
        self.row = np.repeat(np.arange(self.n), np.diff(self.at))
        self.leads = (data & 0xC0) != 0x80

    def counts(self) -> dict[str, np.ndarray]:
        """Words, characters in words, symbols, lines that repeat an earlier one, and words in repeated triples."""
        characters = np.concatenate([[0], np.cumsum(self.leads)])
        triples = np.flatnonzero(self.row[2:] == self.row[:-2])
        _, again = _seen(Slices(self.names).every(3)[triples], self.row[triples]) if len(triples) else (None, np.zeros(0, bool))
        repeated = np.zeros(len(self.names), bool)
        for k in range(3):
            repeated[triples[again] + k] = True
        first = np.unique(np.concatenate([self.offsets[:-1], np.flatnonzero(self.data == 10) + 1]))
        first = first[first < len(self.data)]
        last = np.append(first[1:], len(self.data))
        last -= self.data[last - 1] == 10
        line = np.searchsorted(self.ends, first, "right")
        worded = line < np.searchsorted(self.starts, last)
        first, last = first[worded], last[worded]
        row = np.searchsorted(self.offsets, first, "right") - 1
        twice, _ = _seen(self.slices.of(first, last), row)
        return {"n_words": np.diff(self.at), "word_chars": _per_row(characters[self.ends] - characters[self.starts], self.at),
                "n_symbols": _per_row(_SYMBOL[self.data], self.offsets), "n_dup_lines": np.bincount(row[twice], minlength=self.n),
                "n_repeat_words": _per_row(repeated, self.at)}

    def features(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For words, word pairs and character n-grams: the weight that each stands for, and the rows' offsets."""
        out = [(self.names, self.at)]
        pair = np.flatnonzero(self.row[1:] == self.row[:-1]) if len(self.row) > 1 else np.zeros(0, np.int64)
        out.append((mix(self.names[pair] * np.uint64(3) + self.names[np.minimum(pair + 1, len(self.names) - 1)]) if len(pair) else self.names[:0],
                    np.searchsorted(self.row[pair], np.arange(self.n + 1))))
        starts = np.flatnonzero(np.append(self.leads, True))
        row = np.searchsorted(self.offsets, starts[:-1], "right") - 1
        whole = np.flatnonzero(row[CHARACTERS - 1:] == row[:len(row) - CHARACTERS + 1]) if len(row) >= CHARACTERS else np.zeros(0, np.int64)
        out.append((self.slices.of(starts[whole], starts[whole + CHARACTERS]), np.searchsorted(row[whole], np.arange(self.n + 1))))
        return [((names + np.uint64(k) & np.uint64(WEIGHTS - 1)).astype(np.int64), at) for k, (names, at) in enumerate(out)]


@dataclass
class Model:
    """Weights of the hashed n-grams, and the line that turns a raw score into a probability."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The bias plus the mean weight of each kind of n-gram."""
        return self.bias + sum(_per_row(self.weights[f], at) / np.maximum(np.diff(at), 1) for f, at in features)

    def probability(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -50, 50)))


def _learnt(model: Model, blocks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float) -> tuple[Model, int]:
    """One pass of adaptive gradient steps, a block of texts each; returns the new weights and the rows seen."""
    weights, bias, seen = model.weights.astype(np.float64), model.bias, 0
    steps, bias_steps = np.full(WEIGHTS, 1e-8), 1e-8
    for data, offsets, label in blocks:
        features = Texts(data, offsets).features()
        error = 1 / (1 + np.exp(-np.clip(Model(weights, bias).raw(features), -50, 50))) - label
        slope = np.zeros(WEIGHTS)
        for f, at in features:
            count = np.diff(at)
            slope += np.bincount(f, np.repeat(error / np.maximum(count, 1), count), WEIGHTS)
        steps += slope**2
        weights -= rate * slope / np.sqrt(steps)
        bias_steps += error.sum()**2
        bias -= rate * error.sum() / np.sqrt(bias_steps)
        seen += len(label)
    return Model(weights, bias), seen


def calibrated(raw: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the labels, by damped Newton steps with smoothed targets."""
    ones = label.sum()
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (len(label) - ones + 2))
    x, line = np.column_stack([raw / max(raw.std(), 1e-9), np.ones(len(raw))]), np.zeros(2)

    def loss(line: np.ndarray) -> float:
        return float((np.logaddexp(0, x @ line) - target * (x @ line)).sum() + 1e-3 * line @ line)

    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 2e-3 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (chance - target) + 2e-3 * line)
        while loss(line - step) > loss(line) and np.abs(step).max() > 1e-9:
            step /= 2
        line = line - step
    return float(line[0] / max(raw.std(), 1e-9)), float(line[1])


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        data, offsets = flat(batch["text"])
        for a, b in chunks(offsets, size):
            yield batch.slice(a, b - a), data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]


def train(labelled: DataFrame, rounds: int, tasks: int, rate: float) -> Model:
    """Fits the weights to ``text`` and ``quality``; a fifth of the rows (``checked``) only calibrates.

    In each round every task makes one pass over its rows from the same weights, and the results are averaged.
    """
    send, model = labelled.sparkSession.sparkContext.broadcast, Model(np.zeros(WEIGHTS, np.float32))
    rows = stored(labelled.repartition(tasks), "labelled")
    for _ in range(rounds):
        start = send(model)

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            blocks = ((data, at, part["quality"].to_numpy().astype(float)) for part, data, at in _blocks(batches, 1 << 17))
            new, seen = _learnt(start.value, blocks, rate)
            if seen:
                yield pa.RecordBatch.from_pydict({"weights": [new.weights.astype(np.float32).tobytes()], "bias": [new.bias], "seen": [seen]})

        parts = rows.filter("not checked").select("text", "quality").mapInArrow(released(learn), "weights binary, bias double, seen long").collect()
        if parts:
            shares = np.array([p["seen"] for p in parts]) / sum(p["seen"] for p in parts)
            model = Model(sum(s * np.frombuffer(p["weights"], np.float32) for s, p in zip(shares, parts)).astype(np.float32),
                          float(sum(s * p["bias"] for s, p in zip(shares, parts))))
    final = send(model)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in _blocks(batches, 1 << 19):
            yield pa.RecordBatch.from_arrays([pa.array(final.value.raw(Texts(data, at).features())), part["quality"]], ["raw", "quality"])

    held = rows.filter("checked").select("text", "quality").mapInArrow(released(check), "raw double, quality int").toPandas()
    if len(held):
        model.slope, model.shift = calibrated(held["raw"].to_numpy(), held["quality"].to_numpy())
    return model


def apply_rules(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, least_words: int = 50, most_repeated: int = 50,
                sample: int = 20_000, rounds: int = 4, tasks: int = 6, rate: float = 1.0) -> DataFrame:
    """Counts what the rules read in every text and says whether to keep the document.

    Needs ``doc_id``, ``text`` and ``doc_id``, ``quality`` (0 or 1; nulls are left out). A document fails the
    rules with fewer than ``least_words`` words or with more than ``most_repeated`` percent of them in
    three-word windows that the text holds twice. Of the others those stay whose probability of label 1 is at
    least ``threshold``. It comes from a logistic regression on hashed words, word pairs and character
    n-grams, fitted to about ``sample`` labelled documents picked by a hash of the id (all of a smaller
    table), of which a fifth calibrates the probability.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``kept`` and ``probability``, one row per row of ``docs``. A null text has no words. Without
    labels every probability is 0.5.
    """
    marked = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    share = min(1.0, sample / max(1, marked.count()))
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    picked = (docs.select("doc_id", "text").join(marked.filter(spread < int(share * 1_000_000) + 1), "doc_id")
              .select("text", "quality", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias("checked")))
    sent = docs.sparkSession.sparkContext.broadcast(train(picked, rounds, tasks, rate))
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for part, data, at in _blocks(batches, 1 << 19):
            texts = Texts(data, at)
            counts = texts.counts()
            failed = (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > most_repeated * counts["n_words"])
            chance = model.probability(model.raw(texts.features()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(counts[k].astype(np.int64)) for k in numbers), pa.array(failed), pa.array(~failed & (chance >= threshold)), pa.array(chance)],
                ["doc_id", *numbers, "base_failed", "kept", "probability"])

    kinds = "".join(f"{k} long, " for k in numbers)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        released(score), f"doc_id long, {kinds}base_failed boolean, kept boolean, probability double")
