"""Hard negatives for contrastive training, scored exactly by table lookups on packed bits.

A candidate's integer components are cut into bit planes, and each plane's bits are packed eight
dimensions to a byte. For every group of eight dimensions an anchor has a table of its 256 subset
sums. The byte picks the sum of the anchor's components where the candidate has a bit, and the
planes' sums, doubled from plane to plane, add up to the full inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.storage import stored
from eventloom.llm.texts import flat
from eventloom.llm.workers import released

#: Components from here on (after scaling) are left out, so that scores of up to 2,048 dimensions fit in 64 bits.
LARGEST = 2**26
NOTHING = -2**62


def packed_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bytes (row, plane, group) of integers (row, dimension) in two's complement, the lowest plane first."""
    return np.stack([np.packbits((values >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(planes)], axis=1)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For every group of eight dimensions and every byte, each anchor's sum over the byte's bits."""
    groups = -(-anchors.shape[1] // 8)
    parts = np.zeros((groups * 8, len(anchors)), kind)
    parts[:anchors.shape[1]] = anchors.T
    parts = parts.reshape(groups, 8, len(anchors))
    sums = np.zeros((groups, 256, len(anchors)), kind)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + parts[:, bit, None]
    return sums


def looked_up(bits: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products (candidate, anchor) from packed planes and subset sums; the highest plane is the sign's."""
    total = np.zeros((len(bits), sums.shape[2]), sums.dtype)
    picked = np.empty_like(total)
    for plane in reversed(range(bits.shape[1])):
        total <<= 1
        for group, table in enumerate(sums):
            np.take(table, bits[:, plane, group], axis=0, out=picked, mode="clip")
            total += picked
        if plane == bits.shape[1] - 1:
            np.negative(total, out=total)
    return total


class Best:
    """The ``k`` best rows of every query so far: greater scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.score, self.id = np.full((queries, k), NOTHING), np.full((queries, k), 2**63 - 1)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(query):
            return
        k, touched = self.score.shape[1], np.unique(query)
        query = np.concatenate([query, np.repeat(touched, k)])
        score = np.concatenate([score, self.score[touched].ravel()])
        ids = np.concatenate([ids, self.id[touched].ravel()])
        order = np.lexsort((ids, -score, query))
        first = np.searchsorted(query[order], touched)
        chosen = order[first[:, None] + np.arange(k)]
        self.score[touched], self.id[touched] = score[chosen], ids[chosen]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, at = np.nonzero(self.score > NOTHING)
        return query, self.id[query, at], self.score[query, at]


@dataclass
class Anchors:
    """Anchors of one length; each asks ``low.shape[1]`` queries, and a query's rows score between its low and high."""

    first: int
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def best_rows(batches: Iterator[pa.RecordBatch], blocks: list[Anchors], planes: int, k: int, same_label: bool) -> Best:
    """The ``k`` best candidates of one task for every query.

    With ``same_label`` the anchors of a block share a label and only other rows with it count, else only
    rows with a different one.
    """
    width = blocks[0].low.shape[1]
    best = Best(sum(len(b.ids) for b in blocks) * width, k)
    for batch in batches:
        ids, labels, sizes = (batch[c].to_numpy() for c in ("id", "label", "size"))
        for block in blocks:
            dimensions = block.vectors.shape[1]
            rows = np.flatnonzero((sizes == dimensions) & (labels == block.labels[0] if same_label else True))
            if not len(rows):
                continue
            # Sums of products up to this bound fit in 32 bits, which is twice as fast.
            bound = 4 * max(1, dimensions) * (int(np.abs(block.vectors).max(initial=0)) + 1) << planes
            kind = np.int32 if bound < 2**31 else np.int64
            fits = np.iinfo(kind)
            sums = subset_sums(block.vectors, kind)
            bits = flat(batch["bits"].take(pa.array(rows)))[0].reshape(len(rows), planes, len(sums))
            step = max(64, (1 << 17) // len(block.ids))
            for at in range(0, len(rows), step):
                own = rows[at:at + step]
                scores = looked_up(bits[at:at + step], sums)
                allowed = ids[own, None] != block.ids if same_label else labels[own, None] != block.labels
                for j in range(width):
                    query = (block.first + np.arange(len(block.ids))) * width + j
                    low = np.clip(np.maximum(block.low[:, j], best.score[query, -1]), fits.min, fits.max).astype(kind)
                    high = np.clip(block.high[:, j], fits.min, fits.max).astype(kind)
                    row, column = np.nonzero((scores >= low) & (scores <= high) & allowed)
                    best.add(query[column], scores[row, column].astype(np.int64), ids[own[row]])
    return best


def packed(rows: DataFrame, scale: int, planes: int) -> DataFrame:
    """``id``, ``label``, ``size`` and the packed ``bits`` of each vector."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, parts = batch["embedding"].offsets.to_numpy(), batch["embedding"].values.to_numpy()
            sizes = np.diff(ends)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                values = np.floor(scale * parts[ends[own][:, None] + np.arange(size)].astype(float)).astype(np.int64)
                bits = packed_planes(values, planes).reshape(len(own), -1)
                cuts = np.arange(len(own) + 1, dtype=np.int32) * bits.shape[1]
                column = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(bits))])
                at = pa.array(own)
                yield pa.RecordBatch.from_arrays([batch["id"].take(at), batch["label"].take(at), pa.array(np.full(len(own), size, np.int32)), column],
                                                 ["id", "label", "size", "bits"])
    return rows.mapInArrow(released(emit), "id long, label long, size int, bits binary")


def blocks_of(ids: np.ndarray, labels: np.ndarray, vectors: list[np.ndarray], low: np.ndarray, high: np.ndarray,
              by_label: bool, most: int = 512) -> list[Anchors]:
    """Anchors, sorted by length and label, cut where the length (and label) changes and after ``most``."""
    key = np.array([len(v) for v in vectors]), labels if by_label else labels * 0
    new = np.flatnonzero(np.diff(key[0], prepend=-1) | np.diff(key[1], prepend=key[1][:1]))
    edges = [*new, len(ids)]
    cuts = [(a, min(a + most, end)) for start, end in zip(edges[:-1], edges[1:]) for a in range(start, end, most)]
    return [Anchors(a, ids[a:b], labels[a:b], np.stack(vectors[a:b]), low[a:b], high[a:b]) for a, b in cuts]


def first_rows(rows: DataFrame, k: int, *query: str) -> DataFrame:
    """The ``k`` best rows of each query over all tasks, with their ``rank`` from 1."""
    order = Window.partitionBy(*query).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256, held: int = 1 << 20) -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the best rows of other labels that are not too near.

    Needs ``vec_id``, ``embedding`` and an integer ``label``; ``anchors`` is a condition on these columns.
    A component x counts as floor(``scale`` * x), and a row's score is its integer inner product with the
    anchor. Higher scores come first, ties by smaller id. An anchor's positives are its first ``positives``
    other rows of its label. For each of them the first ``negatives`` rows of another label are returned
    whose score lies between ``low`` and ``high`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Every anchor meets every row of its length. Anchors travel to the tasks in groups that hold about ``held``
    components, with one pass over the packed rows for the positives and one for the negatives; tasks send only
    their best rows. Rows with a null id, label, vector or component, a component that is not finite or one
    beyond ``LARGEST`` after scaling take no part. A repeated row counts each time, a repeated id is one anchor.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    rows = (vectors.withColumn("chosen", F.coalesce(anchors, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding", "chosen")
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable))
    span = rows.agg(F.max(F.array_max(F.transform("embedding", F.abs))), F.sum(F.when(F.col("chosen"), F.size("embedding") + 1))).first()
    planes = int(np.ceil(scale * (span[0] or 0))).bit_length() + 1
    candidates = stored(packed(rows.drop("chosen"), scale, planes), "planes")
    chosen = rows.filter("chosen").groupBy("id").agg(F.min(F.struct("label", "embedding")).alias("first")).select("id", "first.*")
    groups, send = max(1, -(-(span[1] or 0) // held)), vectors.sparkSession.sparkContext.broadcast
    found = []
    for group in range(groups):
        part = chosen.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toPandas()
        part = part.iloc[np.lexsort((part["id"], part["label"], part["embedding"].map(len)))] if len(part) else part
        if not len(part):
            continue
        ids, labels = part["id"].to_numpy(np.int64), part["label"].to_numpy(np.int64)
        values = [np.floor(scale * np.asarray(v, float)).astype(np.int64) for v in part["embedding"]]
        any_score = np.full((len(ids), 1), NOTHING)
        alike = send(blocks_of(ids, labels, values, any_score, -any_score, True))

        def nearest(batches: Iterator[pa.RecordBatch], alike=alike) -> Iterator[pa.RecordBatch]:
            query, row, score = best_rows(batches, alike.value, planes, positives, True).found()
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(row), pa.array(score)], ["query", "id", "score"])

        near = first_rows(candidates.mapInArrow(released(nearest), "query long, id long, score long"), positives, "query").toPandas()
        positive, reached = np.full((len(ids), positives), -1), np.zeros((len(ids), positives), np.int64)
        least, most = np.ones_like(reached), np.zeros_like(reached)
        at = near["query"].to_numpy(int), near["rank"].to_numpy(int) - 1
        positive[at], reached[at] = near["id"], near["score"]
        least[at], most[at] = -(-low * reached[at] // 100), high * reached[at] // 100
        others = send((blocks_of(ids, labels, values, least, most, False), ids, positive, reached))

        def apart(batches: Iterator[pa.RecordBatch], others=others) -> Iterator[pa.RecordBatch]:
            blocks, ids, positive, reached = others.value
            query, row, score = best_rows(batches, blocks, planes, negatives, False).found()
            anchor, place = np.divmod(query, positives)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[anchor], place, positive[anchor, place], reached[anchor, place], row, score)],
                ["anchor_id", "place", "positive_id", "positive_score", "id", "score"])

        some = candidates.mapInArrow(released(apart), "anchor_id long, place long, positive_id long, positive_score long, id long, score long")
        found.append(stored(first_rows(some, negatives, "anchor_id", "place"), "negatives"))
    if not found:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    return every.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
