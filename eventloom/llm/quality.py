"""Text quality from gradient-boosted trees over statistics of the whole document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.sampling import sampled
from eventloom.llm.storage import stored
from eventloom.llm.texts import SPACES, Slices, chunks, flat, words
from eventloom.llm.workers import released

_CLASSES = ["lower", "upper", "digit", "space", "line", "stop", "comma", "bang", "quote", "bracket", "sign", "bar", "wide", "control"]
_CLASS = np.full(256, _CLASSES.index("sign"))
for _name, _bytes in {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "control": range(32), "space": b" \t\r",
                      "line": b"\n", "stop": b".", "comma": b",;:", "bang": b"!?", "quote": b"\"'`", "bracket": b"()[]{}<>", "bar": b"|",
                      "wide": range(128, 256)}.items():
    _CLASS[list(_bytes)] = _CLASSES.index(_name)
STATISTICS = [*(f"{c}_share" for c in _CLASSES), "bytes", "words", "word_length", "distinct_words", "stutter", "top_word", "capitalised",
              "marked_end", "line_length", "distinct_lines"]


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty text has zeros."""
    n, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    shares = np.bincount(row * len(_CLASSES) + _CLASS[data], minlength=n * len(_CLASSES)).reshape(n, -1)

    def each(x: np.ndarray, over: np.ndarray) -> np.ndarray:
        return x / np.maximum(over, 1)

    def distinct(starts: np.ndarray, ends: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        name = slices.of(starts, ends)
        order = np.lexsort((name, of))
        new = np.ones(len(name), bool)
        new[1:] = (np.diff(name[order]) != 0) | (np.diff(of[order]) != 0)
        runs = np.diff(np.append(np.flatnonzero(new), len(name)))
        most = np.zeros(n)
        np.maximum.at(most, of[order][new], runs)
        return name, np.bincount(of[order][new], minlength=n), most

    slices = Slices(data)
    starts, ends, at = words(data, offsets)
    count = np.diff(at)
    of = np.repeat(np.arange(n), count)
    name, kinds, most = distinct(starts, ends, of)
    again = np.bincount(of[1:][(name[1:] == name[:-1]) & (of[1:] == of[:-1])], minlength=n) if len(of) else count
    upper, lower = _CLASSES.index("upper"), _CLASSES.index("lower")
    first, last = _CLASS[data[starts]], _CLASS[data[np.maximum(ends - 1, 0)]] if len(ends) else ends
    marked = ~np.isin(last, [lower, upper, _CLASSES.index("digit"), _CLASSES.index("wide")])
    breaks = np.unique(np.concatenate([offsets[:-1][size > 0], np.flatnonzero(data == 10) + 1]))
    breaks = breaks[breaks < len(data)]
    line_row = np.searchsorted(offsets, breaks, "right") - 1
    _, line_kinds, _ = distinct(breaks, np.append(breaks[1:], len(data)), line_row)
    lines = np.bincount(line_row, minlength=n)
    return np.column_stack([
        each(shares, size[:, None]), np.log1p(size), np.log1p(count), each(np.bincount(of, ends - starts, n), count), each(kinds, count),
        each(again, count), each(most, count), each(np.bincount(of, first == upper, n), count), each(np.bincount(of, marked, n), count),
        np.log1p(each(size, lines)), each(line_kinds, lines)]).astype(np.float32)


@dataclass
class Trees:
    """Complete binary trees in flat arrays: inner nodes by level, then the leaves' values."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1; every row walks all trees at once, a level a step."""
        tree, node = np.arange(len(self.feature)), np.zeros((len(x), len(self.feature)), np.int64)
        for _ in range(int(np.log2(self.value.shape[1]))):
            right = np.take_along_axis(x, self.feature[tree, node], axis=1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.value[tree, node - self.feature.shape[1]].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64,
              penalty: float = 1.0, least: float = 1.0) -> Trees:
    """Boosts trees on the logistic loss; splits are chosen from histograms of the binned features."""
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins)[1:-1])).astype(np.float32) for k in range(x.shape[1])]
    coded = np.column_stack([np.searchsorted(c, x[:, k], "left") for k, c in enumerate(cuts)]) + np.arange(x.shape[1]) * bins
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    out = Trees(np.zeros((trees, 2**depth - 1), np.int64), np.full((trees, 2**depth - 1), np.inf, np.float32),
                np.zeros((trees, 2**depth)), float(np.log(share / (1 - share))))
    margin, width = np.full(len(y), out.base), x.shape[1] * bins
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, bend, node = y - chance, chance * (1 - chance), np.zeros(len(y), np.int64)
        for level in range(depth):
            at, size = node - (2**level - 1), 2**level
            key = (at[:, None] * width + coded).ravel()
            g, h = (np.bincount(key, np.repeat(v, x.shape[1]), size * width).reshape(size, -1, bins).cumsum(axis=2) for v in (slope, bend))
            whole_g, whole_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + penalty) + (whole_g - g)**2 / (whole_h - h + penalty) - whole_g**2 / (whole_h + penalty)
            gain[(h < least) | (whole_h - h < least)] = 0
            best = gain.reshape(size, -1).argmax(axis=1)
            for k, b in enumerate(best):
                feature, cut = divmod(int(b), bins)
                if gain[k, feature, cut] > 1e-9 and cut < len(cuts[feature]):
                    out.feature[t, size - 1 + k], out.threshold[t, size - 1 + k] = feature, cuts[feature][cut]
            right = x[np.arange(len(y)), out.feature[t, node]] > out.threshold[t, node]
            node = 2 * node + 1 + right
        leaf = node - (2**depth - 1)
        out.value[t] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + penalty)
        margin += out.value[t, leaf]
    return out


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, fold: int = 5, threshold: float = 0.3) -> DataFrame:
    """A quality score between 0 and 1 for every text, learnt from labelled ones.

    Needs ``doc_id``, ``text`` and ``doc_id``, ``quality`` (0 or 1; nulls are left out). Only statistics
    of the text enter the score. The trees learn from at most ``sample`` labelled documents, picked by a
    hash of the id, outside the held-out fold (CRC-32 of the id's digits divisible by ``fold``). Returns
    ``doc_id``, ``held_out``, ``score`` and ``predicted``, one row per row of ``docs``; null and empty
    texts are scored as empty. Without labels every score is 0.5.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch["text"])
            for a, b in chunks(offsets):
                x = statistics(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), lists], ["doc_id", "x"])

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % fold == 0, F.lit(False))
    measured = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(released(emit), "doc_id long, x array<float>"), "statistics")
    marked = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = sampled(measured.filter(~held_out).join(marked, "doc_id"), "doc_id", sample).toPandas()
    width = len(STATISTICS)
    x, y = np.array(picked["x"].tolist(), np.float32).reshape(-1, width), picked["quality"].to_numpy(float)
    model = fit_trees(x, y) if len(y) else fit_trees(np.zeros((2, width), np.float32), np.array([0.0, 1.0]), trees=1)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["x"].values.to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sent.value.score(values))], ["doc_id", "score"])

    return measured.mapInArrow(released(score), "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
