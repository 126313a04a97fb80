"""Packs tokenised documents into fixed windows by non-negative least squares over the length histogram."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.storage import stored
from eventloom.llm.texts import chunks, flat
from eventloom.llm.tokens import WordEncoder
from eventloom.llm.workers import released, remember


def pieces_of(docs: DataFrame, definition: str, window: int, end_id: int, with_ids: bool) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``window`` ids and a shorter last one; the ids only on request."""
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    name = f"encoder {zlib.crc32(definition.encode())}"

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remember(name, lambda: WordEncoder(sent.value))
        tail = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            _, offsets = flat(batch["text"])
            for a, b in chunks(offsets, 3 << 20):
                ids, at = encoder.encode(batch["text"].slice(a, b - a))
                held, rows = memoryview(ids.tobytes()), []
                for i in range(b - a):
                    first, total = int(at[i]), int(at[i + 1] - at[i]) + 1
                    for start in range(0, total, window):
                        stop = min(total, start + window)
                        crc = zlib.crc32(held[4 * (first + start):4 * (first + min(stop, total - 1))])
                        rows.append((a + i, start, stop - start, zlib.crc32(tail, crc) if stop == total else crc, total))
                row, *rest = (np.array(x, np.int64) for x in zip(*rows))
                columns = [batch["doc_id"].take(pa.array(row)), *map(pa.array, rest)]
                if with_ids:
                    # Pieces follow each other, so their ids are one run, cut by the lengths.
                    cuts = np.concatenate([[0], np.cumsum(rest[1])]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(cuts, np.insert(ids, at[1:], end_id).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(released(emit, keep=name), schema)


def length_bins(window: int) -> np.ndarray:
    """Upper bounds of the length bins: exact for short pieces, 1/256 of the window for long ones."""
    step, fine = max(1, window // 256), min(window, max(1, window // 128))
    return np.unique(np.concatenate([np.arange(1, fine + 1), np.arange(fine, window, step), [window]]))


def combinations_of(bins: np.ndarray, window: int) -> np.ndarray:
    """Rows of up to three bins (else -1) that fill a window but for less than the width of a bin."""
    i, j = np.triu_indices(len(bins))
    room = window - bins[i] - bins[j]
    i, j, room = i[room >= 0], j[room >= 0], room[room >= 0]
    k = np.searchsorted(bins, room, "right") - 1
    rows = np.stack([i, j, k], axis=1)
    single = np.full((1, 3), -1)
    single[0, 0] = len(bins) - 1
    filled = np.where(rows >= 0, bins[rows], 0).sum(axis=1)
    return np.unique(np.sort(np.concatenate([rows[window - filled <= max(1, window // 256)], single]), axis=1), axis=0)


def non_negative_fit(rows: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How often to use each row so that the bins' totals come closest to the target, by the active-set method."""
    uses, active, size = np.zeros(len(rows)), np.zeros(len(rows), bool), len(target)
    padded = np.where(rows < 0, size, rows)

    def matrix(chosen: np.ndarray) -> np.ndarray:
        out = np.zeros((size + 1, len(chosen)))
        for c in range(rows.shape[1]):
            np.add.at(out, (padded[chosen, c], np.arange(len(chosen))), 1)
        return out[:size]

    left = target.astype(float)
    tiny = 1e-9 * max(1.0, float(target.max(initial=0)))
    for _ in range(3 * size):
        gain = np.append(left, 0)[padded].sum(axis=1)
        gain[active] = 0
        if gain.max(initial=0) <= 1000 * tiny:
            break
        active[gain.argmax()] = True
        while active.any():
            chosen = np.flatnonzero(active)
            fit, old = np.linalg.lstsq(matrix(chosen), target, rcond=None)[0], uses[chosen]
            low = fit <= tiny
            if not low.any():
                uses[chosen] = fit
                break
            # Goes towards the fit until the first use reaches zero, and leaves that one out.
            step = (old[low] / np.maximum(old[low] - fit[low], tiny)).min()
            moved = old + min(1.0, step) * (fit - old)
            moved[low & (moved <= tiny)] = 0
            uses[chosen] = moved
            active[chosen[moved <= 0]] = False
        chosen = np.flatnonzero(active)
        left = target - matrix(chosen) @ uses[chosen]
    return uses


def plan(histogram: np.ndarray, bins: np.ndarray, window: int) -> list[tuple[int, Counter]]:
    """(repeats, pieces per bin) of sequences that use up the histogram; its size depends on the bins alone."""
    left, out = histogram.astype(np.int64).copy(), []

    def take(content: Counter, most: int) -> None:
        repeats = min([most, *(int(left[b]) // n for b, n in content.items())])
        if repeats > 0:
            out.append((repeats, content))
            for b, n in content.items():
                left[b] -= repeats * n

    rows = combinations_of(bins, window)
    uses = np.round(non_negative_fit(rows, histogram)).astype(np.int64)
    for r in np.argsort(-uses, kind="stable"):
        if uses[r] <= 0:
            break
        take(Counter(int(b) for b in rows[r] if b >= 0), int(uses[r]))
    while left.any():
        room, content = window, Counter()
        for b in np.flatnonzero(left)[::-1]:
            n = min(int(left[b]), room // int(bins[b]))
            if n:
                content[int(b)] = n
                room -= n * int(bins[b])
        take(content, int(left.max()))
    return out


def pack_documents(docs: DataFrame, definition: str, window: int = 4096, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Says where each piece of each tokenised document goes so that sequences of ``window`` ids have little padding.

    Documents longer than the window fill sequences of their own; what is left of them and shorter
    documents are counted by length. Combinations of up to three lengths that fill a window are fitted
    to this histogram by non-negative least squares and rounded; the lengths that remain are packed
    greedily, largest first. Only the histogram, of a fixed number of bins, reaches the driver.

    ``definition`` is the JSON text of a tokenizer (see ``WordEncoder``). Needs ``doc_id`` and ``text``;
    returns per piece ``doc_id``, ``start`` and ``length`` in the document's ids, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``, and
    with ``with_ids`` the piece's ``ids``. Null and empty texts have the end id alone. Rows with equal ids are packed each for itself.
    """
    bins = length_bins(window)
    pieces = pieces_of(docs, definition, window, end_id, with_ids).withColumn(
        "bin", F.expr(f"array_position(transform(array({', '.join(map(str, bins))}), u -> u >= length), true)").cast("int") - 1)
    whole = pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    shares = max(1, pieces.count() // 100_000)
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("piece"), F.lit(shares)).cast("int"))
    counts = pieces.groupBy("bin", "share").count()
    histogram = np.zeros(len(bins), np.int64)
    for r in counts.groupBy("bin").agg(F.sum("count").alias("n")).collect():
        histogram[r["bin"]] = r["n"]

    # Ranks of a bin from ``low`` on go to sequences from ``first`` on, ``each`` to a sequence.
    parts, used, sequence = [], np.zeros(len(bins), np.int64), 0
    for repeats, content in plan(histogram, bins, window):
        for b, n in content.items():
            parts.append((b, int(used[b]), n, sequence))
            used[b] += repeats * n
        sequence += repeats
    parts.sort()
    table = docs.sparkSession.sparkContext.broadcast(np.array(parts, np.int64).reshape(-1, 4))

    before = Window.partitionBy("bin").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("bin", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("bin", "share").orderBy("piece")
    ranked = pieces.withColumn("own", F.row_number().over(own)).join(counts, ["bin", "share"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "piece", "bin", (F.col("before") + F.col("own") - 1).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b, low, each, first = table.value.T
        key = (b << 48) | low
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(key, (batch["bin"].to_numpy().astype(np.int64) << 48) | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:6], pa.array(first[at] + (rank - low[at]) // each[at])], [*batch.schema.names[:6], "sequence_id"])

    placed = ranked.mapInArrow(released(place), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, piece long, sequence_id long")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    return (placed.join(whole.select("piece", "ids"), "piece") if with_ids else placed).drop("piece")
