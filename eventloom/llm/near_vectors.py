"""Near-duplicate embeddings by counting collisions on one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.components import components, smallest_reached, tiled
from eventloom.llm.repeats import NO_ID, known_id
from eventloom.llm.storage import stored
from eventloom.llm.workers import released


def projections(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, count))


def least_collisions(chance: float, count: int, recall: float) -> int:
    """The largest number of collisions that a pair with this chance of each reaches with probability ``recall``."""
    missed = 0.0
    for k in range(count + 1):
        missed += comb(count, k) * chance**k * (1 - chance)**(count - k)
        if missed > 1 - recall:
            return k
    return count


def link_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.999, cell: int = 1024, lines: int = 24) -> DataFrame:
    """Links vectors with a cosine of at least ``least`` and groups them.

    Vectors are projected on random lines. The sides on which a vector falls on a few of them name
    its cell; there are as many tables of cells as it takes for a linked pair to share one with
    probability ``recall``, and their number grows with the logarithm of the rows. Within a cell each
    vector counts, over ``lines`` further lines, how often another lies in the window around it. Pairs
    with as many collisions as linked pairs reach with probability ``recall`` are verified by their
    cosine in double precision. A pair counts in the first table in which it meets. Large cells are
    compared in blocks by separate tasks; pairs never leave a task, only sums and spanning links do.

    Needs ``vec_id`` and ``embedding``; returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (it is its component's smallest). Equal vectors are
    linked and compared once. Null, empty and zero vectors and those with null or non-finite parts
    link with nothing, nor do vectors of different lengths. A null id counts as the largest.
    """
    rows = vectors.select(F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("id"), "embedding")
    usable = F.expr("exists(embedding, x -> x != 0) and forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    classes = stored(rows.filter(F.coalesce(usable, F.lit(False))).groupBy("embedding").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vectors")
    together = 1 - acos(least) / pi
    sides = max(1, ceil(log2(max(2, classes.count() / cell))))
    tables = max(1, ceil(log(1 - recall) / log(1 - together**sides)))
    spread = sqrt(2 - 2 * least)
    window = 1.5 * spread
    enough = least_collisions(erf(1.5 / sqrt(2)), lines, recall)

    def name_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, parts = batch["embedding"].offsets.to_numpy(), batch["embedding"].values.to_numpy().astype(float)
            keys = np.zeros((batch.num_rows, tables), np.int64)
            size = np.diff(ends)
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                x = parts[ends[own][:, None] + np.arange(n)]
                bits = (x @ projections(n, tables * sides, 1) > 0).reshape(len(own), tables, sides)
                keys[own] = (int(n) << 40) + bits @ (1 << np.arange(sides))
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])

    kind = classes.schema["embedding"].dataType.simpleString()
    celled = classes.mapInArrow(released(name_cells), f"embedding {kind}, first long, copies long, cells array<long>")
    members = (celled.select("*", F.posexplode("cells").alias("table", "named"))
               .withColumn("cell", F.struct("table", "named")).drop("named"))
    tiles = tiled(members, "cell", F.col("first"), cell).groupBy("cell", "low", "high").agg(
        F.first("table").alias("table"), *(F.collect_list(c).alias(c) for c in ("first", "copies", "side", "embedding", "cells")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                table = batch["table"][row].as_py()
                ids, copies, side = (batch[c][row].values.to_numpy() for c in ("first", "copies", "side"))
                x = batch["embedding"][row].values.flatten().to_numpy().astype(float).reshape(len(ids), -1)
                cells = batch["cells"][row].values.flatten().to_numpy().reshape(len(ids), -1)[:, :table]
                x /= np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) * np.abs(x).max(axis=1, keepdims=True)
                on_lines = (x @ projections(x.shape[1], lines, 2)).astype(np.float32)
                low, high = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
                columns, pairs = high if len(high) else low, []
                for at in range(0, len(low), 128):
                    own = low[at:at + 128]
                    hits = np.zeros((len(own), len(columns)), np.uint8)
                    for k in range(lines):
                        hits += np.abs(on_lines[own, k, None] - on_lines[None, columns, k]) <= window
                    i, j = np.nonzero(hits >= enough)
                    i, j = own[i], columns[j]
                    new = (i < j) if not len(high) else np.ones(len(i), bool)
                    new &= ~(cells[i] == cells[j]).any(axis=1)
                    i, j = i[new], j[new]
                    near = np.einsum("ij,ij->i", x[i], x[j]) >= least
                    pairs.append((i[near], j[near]))
                i, j = map(np.concatenate, zip(*pairs)) if pairs else (low, low)
                if len(i):
                    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                    root, linked = smallest_reached(len(ids), i, j), np.flatnonzero(links)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(links[linked].astype(np.int64))], ["a", "b", "links"])

    links = stored(tiles.mapInArrow(released(compare), "a long, b long, links long"), "links")
    found = (classes.join(links.groupBy("a").agg(F.sum("links").alias("links")), F.col("first") == F.col("a"), "left")
             .join(components(links.select("a", "b")), F.col("first") == F.col("node"), "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "first").alias("component")))
    return (rows.join(found, "embedding", "left").withColumn("component", F.coalesce("component", "id"))
            .select(known_id("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    known_id("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")))
