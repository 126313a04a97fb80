"""Log-likelihood of whole documents under a gated recurrent language model with a class-factored output."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.storage import stored
from eventloom.llm.texts import Slices, chunks, flat, words
from eventloom.llm.workers import keep_freed_memory, released

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
END = 0
#: Held-out documents by the CRC-32 of the id's digits.
FOLD, HELD_OUT = 7, 2
#: States that meet the output's weights at once. Up to a million multiplications, a product takes a faster way in OpenBLAS.
ROWS = 240


@dataclass
class Recurrent:
    """A gated recurrent network over word classes. Its parts are the weights by name.

    Those read from a class and from the state come in three layers: how much to keep, how much of the old state
    the new one sees, and the new state.
    """

    parts: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, classes: int, width: int, seed: int = 0) -> Recurrent:
        draw = np.random.default_rng(seed)
        parts = {"into": draw.normal(0, 0.1, (3, classes, width)), "state": draw.normal(0, width**-0.5, (3, width, width)),
                 "out": draw.normal(0, 0.1, (width, classes)), "bias": np.zeros(classes)}
        return cls({k: v.astype(np.float32) for k, v in parts.items()})

    def step(self, before: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The next state after reading a class per lane, the new state in it, and what is kept, seen and the new state's view of the old."""
        # The layers lie one after another, so that each operation runs over one piece of memory.
        read, seen = self.parts["into"].take(before, axis=1), h @ self.parts["state"]
        # The logistic function, by way of the faster tanh.
        gates = seen[:2]
        gates += read[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        new = np.multiply(seen[1], seen[2])
        new += read[2]
        np.tanh(new, out=new)
        after = h - new
        after *= seen[0]
        after += new
        return after, new, seen

    @property
    def steep(self) -> bool:
        """Whether scores need their row's maximum taken off before ``exp``; states lie between -1 and 1, which bounds them."""
        return np.abs(self.parts["out"]).sum(axis=0).max() + np.abs(self.parts["bias"]).max() > 60

    def log_chances(self, h: np.ndarray, target: np.ndarray, rows: int = ROWS) -> np.ndarray:
        """The log probability of each state's target; ``rows`` at a time, so that their scores stay in cache."""
        out, steep, bias = np.empty(len(target), np.float32), self.steep, self.parts["bias"]
        weight = np.ones_like(bias) if steep else np.exp(bias)
        each = np.arange(rows) * len(bias)
        for low in range(0, len(target), rows):
            part = slice(low, low + rows)
            scores = h[part] @ self.parts["out"]
            if steep:
                scores += bias
                scores -= scores.max(axis=1, keepdims=True)
            out[part] = scores.ravel().take(each[:len(scores)] + target[part])
            out[part] -= np.log(np.exp(scores, out=scores) @ weight)
        return out if steep else out + bias.take(target)

    def gradients(self, before: np.ndarray, target: np.ndarray, h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Mean gradient over one window (steps x lanes), cut off at its start, and the state at its end."""
        (steps, lanes), (_, classes, width) = before.shape, self.parts["into"].shape
        states, passed = np.empty((steps + 1, lanes, width), np.float32), []
        states[0] = h
        for t in range(steps):
            states[t + 1], *rest = self.step(before[t], states[t])
            passed.append(rest)
        d_out, d_bias, from_out = self._output_gradients(states[1:].reshape(-1, width), target.ravel())
        from_out = from_out.reshape(steps, lanes, width)
        # Slopes of the new state, what is kept, what is seen and the new state's view of the old.
        slopes = np.empty((4, steps, lanes, width), np.float32)
        back, into_state = np.zeros_like(states[0]), np.ascontiguousarray(self.parts["state"].transpose(0, 2, 1))
        d_state = np.zeros_like(into_state)
        for t in range(steps - 1, -1, -1):
            new, (keep, reset, inner) = passed.pop()
            d_new, d_keep, d_reset, d_inner = slopes[:, t]
            back += from_out[t]
            np.subtract(states[t], new, out=d_keep)
            d_keep *= keep
            fresh = np.subtract(1, keep)
            fresh *= back
            d_keep *= fresh
            back *= keep
            new *= new
            np.subtract(1, new, out=new)
            np.multiply(new, fresh, out=d_new)
            np.multiply(d_new, reset, out=d_inner)
            inner *= d_inner
            np.subtract(1, reset, out=reset)
            np.multiply(reset, inner, out=d_reset)
            for part in slopes[1:, t] @ into_state:
                back += part
            d_state += states[t].T @ slopes[1:, t]
        # The rows of each class lie together once sorted, so each class takes one sum.
        read = before.ravel().astype(np.uint16)
        ends = np.cumsum(np.bincount(read, minlength=classes))
        by_class, ones = slopes[:3].reshape(3, -1, width).take(np.argsort(read, kind="stable"), axis=1), np.ones(len(read), np.float32)
        d_into = np.array([ones[a:b] @ by_class[:, a:b] for a, b in zip(np.append(0, ends), ends)])
        return {"into": np.stack([d_into[:, k] for k in (1, 2, 0)]), "state": d_state, "out": d_out, "bias": d_bias}, states[-1]

    def _output_gradients(self, h: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mean gradient of the output's weights and bias, and that of each state."""
        out, bias, steep = self.parts["out"], self.parts["bias"], self.steep
        # exp(score + bias) is exp(score) times a weight per class, which the small factors of each product take.
        weight = np.ones_like(bias) if steep else np.exp(bias)
        weighted_out = np.ascontiguousarray((out * weight).T)
        d_out, d_bias, from_out = np.zeros_like(out), np.zeros_like(bias), np.empty_like(h)
        each, ones, mean = np.arange(ROWS) * len(bias), np.ones(ROWS, np.float32), np.float32(1 / len(h))
        for low in range(0, len(h), ROWS):
            part = slice(low, low + ROWS)
            error, own = h[part] @ out, target[part]
            if steep:
                error += bias
                error -= error.max(axis=1, keepdims=True)
            np.exp(error, out=error)
            total = error @ weight
            error.ravel()[each[:len(own)] + own] -= total / weight[own]
            error *= (mean / total)[:, None]
            np.matmul(error, weighted_out, out=from_out[part])
            d_out += h[part].T @ error
            d_bias += ones[:len(own)] @ error
        return d_out * weight, d_bias * weight, from_out


def lanes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows from long to short, and how many of them are still going at each step."""
    order = np.argsort(-rows, kind="stable")
    return order, len(rows) - np.searchsorted(np.sort(rows), np.arange(rows.max(initial=0)), "right")


def learn(model: Recurrent, blocks: Iterator[np.ndarray], rate: float, window: int = 24, lane_count: int = 256) -> int:
    """Truncated backpropagation through time, with Adam, over all tokens of the blocks in parallel lanes; returns their count."""
    first, second = ({k: np.zeros_like(v) for k, v in model.parts.items()} for _ in range(2))
    n = seen = 0
    for tokens in blocks:
        if not len(tokens):
            continue
        seen += len(tokens)
        # Smaller blocks get fewer lanes, for enough steps. Lanes may overlap by a few tokens, so that none is left over.
        count = max(1, min(lane_count, max(48, len(tokens) // (100 * window)), len(tokens) // window))
        length = -(-len(tokens) // count)
        at = np.arange(count) * (len(tokens) - length) // max(1, count - 1) + np.arange(length)[:, None]
        before, target = np.append(END, tokens)[at], tokens[at]
        h = np.zeros((count, model.parts["state"].shape[-1]), np.float32)
        for low in range(0, length, window):
            slopes, h = model.gradients(before[low:low + window], target[low:low + window], h)
            n += 1
            # A Python number, as one of NumPy's would turn all that follows from single to double precision.
            norm = float(np.sqrt(sum(float((g**2).sum()) for g in slopes.values())))
            pace = rate * min(1.0, n / 50)
            for k, g in slopes.items():
                g = g / max(1.0, norm)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                model.parts[k] -= (pace * (first[k] / (1 - 0.9**n)) / (np.sqrt(second[k] / (1 - 0.99**n)) + 1e-6)).astype(np.float32)
    return seen


def class_log10(model: Recurrent, classes: np.ndarray, offsets: np.ndarray, together: int = 4 * ROWS) -> np.ndarray:
    """Sum of the log10 class probabilities of each row; the state is carried through the whole row.

    Rows of like length go ``together``, as a step costs about the same for one row as for many.
    """
    length, out = np.diff(offsets), np.zeros(len(offsets) - 1)
    by_length = np.argsort(-length, kind="stable")
    for low in range(0, len(by_length), together):
        group = by_length[low:low + together]
        order, going = lanes(length[group])
        base, lane, sums = offsets[group[order]], np.arange(len(group)), np.zeros(len(group))
        h, before = np.zeros((len(group), model.parts["state"].shape[-1]), np.float32), np.full(len(group), END)
        steps, held = [], 0
        for t, n in enumerate(going):
            h = model.step(before[:n], h[:n])[0]
            before = classes[base[:n] + t]
            steps.append((h, before, lane[:n]))
            held += n
            # Their states are scored while they are still in cache.
            if held >= together or t == len(going) - 1:
                states, targets, at = map(np.concatenate, zip(*steps))
                sums += np.bincount(at, model.log_chances(states, targets), len(group))
                steps, held = [], 0
        out[group[order]] = sums
    return out / np.log(10)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending (last two bytes) of each lower-cased word, and the rows' offsets."""
    hashes, endings, rows, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], 0
    for a, b in chunks(offsets):
        part = _LOWER[data[offsets[a]:offsets[b]]]
        starts, ends, at = words(part, offsets[a:b + 1] - offsets[a])
        hashes.append(Slices(part).of(starts, ends).view(np.int64))
        endings.append((part[np.maximum(starts, ends - 2)].astype(np.int64) << 8) | part[ends - 1])
        rows.append(n + at[1:])
        n += len(starts)
    return np.concatenate(hashes), np.concatenate(endings), np.concatenate(rows)


def _tally(row: np.ndarray, word: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """The distinct pairs in order, and how often each occurs."""
    order = np.lexsort((word, row))
    row, word = row[order], word[order]
    first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(word) != 0))[:len(row)])
    return (row[first], word[first]), np.diff(np.append(first, len(row)))


def word_counts(rows: DataFrame) -> DataFrame:
    """``word`` (64-bit hash), ``ending`` and ``n`` over all texts, summed in the tasks before the shuffle."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, ending, _ = _tokens(*flat(batch["text"]))
            name, first, n = np.unique(word, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(ending[first]), pa.array(n)], ["word", "ending", "n"])
    return (rows.select("text").mapInArrow(released(emit), "word long, ending long, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """The commonest words with their counts, and the classes: the end, single words, word endings, the rest."""

    words: np.ndarray
    counts: np.ndarray
    singles: np.ndarray
    endings: np.ndarray
    weight: np.ndarray

    @property
    def classes(self) -> int:
        return 2 + len(self.singles) + len(self.endings)

    def class_of(self, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        # An ending is two bytes, so a table over all of them gives its class at once.
        by_ending = np.full(1 << 16, self.classes - 1)
        by_ending[self.endings] = 1 + len(self.singles) + np.arange(len(self.endings))
        out = by_ending[ending]
        if len(self.singles):
            at = np.minimum(np.searchsorted(self.singles, word), len(self.singles) - 1)
            same = self.singles[at] == word
            out[same] = 1 + at[same]
        return out


def build_vocabulary(counts: DataFrame, common: int, singles: int, endings: int) -> Vocabulary:
    # How many words share a count tells which counts are among the commonest; only their words reach the driver.
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    least = sizes["n"][sizes["words"].cumsum() <= common].min() if len(sizes) else 0
    head = counts.filter(F.col("n") >= (int(least) if least == least else 2**62)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    single = np.sort(head["word"].to_numpy()[:singles])
    by_ending = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(int(w),) for w in single], "word long")), "word", "left_anti")
    by_ending = by_ending.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).toPandas().sort_values(["n", "ending"], ascending=[False, True])
    ending = by_ending["ending"].to_numpy()[:endings]
    order = np.argsort(ending)
    weight = np.ones(2 + len(single) + len(ending))
    weight[1 + len(single):-1] += by_ending["n"].to_numpy()[:endings][order]
    weight[-1] += by_ending["n"].to_numpy()[endings:].sum()
    head = head.sort_values("word")
    return Vocabulary(head["word"].to_numpy(), head["n"].to_numpy(), single, ending[order], weight)


def fit(texts: DataFrame, vocabulary: Vocabulary, ends: int, width: int = 32, rates: tuple[float, ...] = (0.01, 0.003)) -> Recurrent:
    """Trains over every text, in one round per rate.

    In a round each task starts from the shared weights and passes once over its texts; the mean of
    the tasks' weights, by their tokens, is shared in the next round. Partial sums are formed in
    Spark, so the driver gets about the square root of the number of tasks.
    """
    model = Recurrent.fresh(vocabulary.classes, width)
    seen = vocabulary.weight.copy()
    seen[END] += ends
    seen[1:1 + len(vocabulary.singles)] += vocabulary.counts[np.searchsorted(vocabulary.words, vocabulary.singles)]
    model.parts["bias"][:] = np.log(seen / seen.sum())
    names, shapes = list(model.parts), [v.shape for v in model.parts.values()]
    cuts = np.cumsum([v.size for v in model.parts.values()])[:-1]
    groups = max(1, int(texts.rdd.getNumPartitions() ** 0.5))
    schema = "tokens long, weights array<double>"

    def row(tokens: int, weights: np.ndarray) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array([0, len(weights)], pa.int32()), pa.array(weights))
        return pa.RecordBatch.from_arrays([pa.array([tokens]), lists], ["tokens", "weights"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, weights = 0, 0.0
        for batch in batches:
            for i in range(batch.num_rows):
                tokens += batch["tokens"][i].as_py()
                weights = weights + batch["weights"][i].values.to_numpy()
        if tokens:
            yield row(tokens, weights)

    for rate in rates:
        sent = texts.sparkSession.sparkContext.broadcast((vocabulary, model))

        def train(batches: Iterator[pa.RecordBatch], sent=sent, rate=rate) -> Iterator[pa.RecordBatch]:
            keep_freed_memory()
            known, shared = sent.value
            own = Recurrent({k: v.copy() for k, v in shared.parts.items()})

            def blocks() -> Iterator[np.ndarray]:
                for batch in batches:
                    data, offsets = flat(batch["text"])
                    for a, b in chunks(offsets, 4 << 20):
                        word, ending, at = _tokens(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                        yield np.insert(known.class_of(word, ending), at[1:], END)

            tokens = learn(own, blocks(), rate)
            if tokens:
                yield row(tokens, tokens * np.concatenate([v.ravel() for v in own.parts.values()]).astype(np.float64))

        sums = texts.mapInArrow(released(train), schema).repartition(groups).mapInArrow(released(total), schema).collect()
        if sums:
            mean = sum(np.array(r["weights"]) for r in sums) / sum(r["tokens"] for r in sums)
            model = Recurrent({k: v.reshape(s).astype(np.float32) for k, v, s in zip(names, np.split(mean, cuts), shapes)})
    return model


def score_documents(docs: DataFrame, common: int = 1 << 17, singles: int = 47, endings: int = 79) -> DataFrame:
    """The log10 probability of every whole text, beside that of an add-one unigram model.

    Tokens are lower-cased (A-Z) words split at ASCII white space and one end. A token's probability
    is that of its class given all tokens before it in the document, from a gated recurrent network,
    times the word's share of its class. Word counts cover all training documents and grow with them;
    of these the commonest, up to ``common``, travel to the tasks, and rarer words of the texts are joined with
    their counts. The network learns from all training documents too (see ``fit``).

    Training documents are those whose id's digits have a CRC-32 that leaves another remainder than 2
    by 7. Needs ``doc_id`` and ``text``; returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` and ``score``, one row per row of ``docs``. A null or empty
    text is the end alone. A null id is a training document.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLD == HELD_OUT, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    training = rows.filter(~F.col("held_out"))
    counts = stored(word_counts(training), "counts")
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    vocabulary = build_vocabulary(counts, common, singles, endings)
    sent = spark.sparkContext.broadcast((vocabulary, fit(training.select("text"), vocabulary, ends)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        known, model = sent.value
        share = np.log10(known.weight)
        for batch in batches:
            data, offsets = flat(batch["text"])
            # The network reads more rows at once than the other steps, so that long ones find others of their length.
            for low, high in chunks(offsets, 32 << 20):
                parts, read = [], []
                for a, b in chunks(offsets[low:high + 1], 4 << 20):
                    a, n = low + a, b - a
                    word, ending, at = _tokens(data[offsets[a]:offsets[a + n]], offsets[a:a + n + 1] - offsets[a])
                    row = np.repeat(np.arange(n), np.diff(at))
                    coded = known.class_of(word, ending)
                    single = (coded >= 1) & (coded <= len(known.singles))
                    place = np.minimum(np.searchsorted(known.words, word), max(0, len(known.words) - 1))
                    found = known.words[place] == word if len(known.words) else np.zeros(len(word), bool)
                    value = np.zeros(len(word))
                    value[found] = np.log10(known.counts[place[found]] + 1)
                    own = np.bincount(row, np.where(single, 0, value - share[coded]), n)
                    rare, times = _tally(row[~found], word[~found])
                    lists = pa.ListArray.from_arrays(np.searchsorted(rare[0], np.arange(n + 1)).astype(np.int32),
                                                     pa.StructArray.from_arrays([pa.array(rare[1]), pa.array(times)], ["word", "times"]))
                    read.append(np.insert(coded, at[1:], END).astype(np.uint16))
                    parts.append((a, np.diff(at) + 1, np.bincount(row, found, n).astype(np.int64), np.bincount(row, value, n), own, lists))
                ends = np.append(0, np.cumsum(np.concatenate([tokens for _, tokens, *_ in parts])))
                by_class = class_log10(model, np.concatenate(read), ends)
                for a, tokens, common, base, own, lists in parts:
                    n = len(tokens)
                    own += by_class[a - low:a - low + n]
                    yield pa.RecordBatch.from_arrays(
                        [*(batch[c].slice(a, n) for c in ("doc_id", "held_out")), *map(pa.array, (tokens, common, base, own)), lists],
                        ["doc_id", "held_out", "n_tokens", "common", "base", "own", "rare"])

    scored = stored(rows.mapInArrow(released(score), "doc_id long, held_out boolean, n_tokens long, common long, base double, own double, "
                                    "rare array<struct<word: long, times: long>>").withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.explode("rare").alias("of")).select("row", "of.*").join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("value")))
    more, value = F.coalesce("more", F.lit(0)), F.coalesce("value", F.lit(0.0))
    each = float(np.log10(total + distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + more + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + value + float(np.log10(ends + 1)) - F.col("n_tokens") * each).alias("base_score"), (F.col("own") + value).alias("score"))
