"""Near-duplicate documents by SimHash fingerprints, matched through an inverted index of byte positions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.components import components, smallest_reached, tiled
from eventloom.llm.repeats import NO_ID, known_id
from eventloom.llm.storage import stored
from eventloom.llm.texts import chunks, flat, words
from eventloom.llm.workers import released

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprints_of(data: np.ndarray, offsets: np.ndarray, shingle: int, seed: int = 42) -> np.ndarray:
    """A 64-bit fingerprint per row: each bit as in over half of the hashes of the row's shingles."""
    starts, ends, rows = words(data, offsets)
    sizes, n_words = ends - starts, np.diff(rows)
    # The words with exactly one space after each, so that every shingle is one slice.
    inside = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(sizes) else starts, sizes)
    source = inside + np.arange(len(inside))
    joined = np.full(len(source) + len(sizes), 32, np.uint8)
    joined[np.arange(len(source)) + np.repeat(np.arange(len(sizes)), sizes)] = _LOWER[data[source]]
    left = np.concatenate([[0], np.cumsum(sizes + 1)])
    count = np.where(n_words >= shingle, n_words - shingle + 1, np.minimum(n_words, 1))
    ends_at = np.cumsum(count)
    first = np.repeat(rows[:-1] - (ends_at - count), count) + np.arange(count.sum())
    last = first + np.repeat(np.minimum(n_words, shingle), count)
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], seed) for a, b in zip(left[first].tolist(), (left[last] - 1).tolist())),
                         np.uint64, len(first))
    out = np.zeros(len(n_words), np.uint64)
    full = np.flatnonzero(count)
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (ends_at - count)[full], axis=0, dtype=np.int32)
        most = np.packbits(2 * ones > count[full, None], axis=1, bitorder="little")
        out[full] = most.view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc`` (null ids as the largest) and ``print`` of each row."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch["text"])
            found = [fingerprints_of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], shingle)
                     for a, b in chunks(offsets)]
            prints = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(prints.view(np.int64))], ["doc", "print"])
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    return rows.mapInArrow(released(emit), "doc long, print long")


def close_pairs(a: np.ndarray, b: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with at most ``bits`` differing bits: first those that share enough positional bytes."""
    differs = a[:, None] ^ b[None, :]
    spread = differs | (differs >> np.uint64(4))
    spread |= spread >> np.uint64(2)
    spread |= spread >> np.uint64(1)
    i, j = np.nonzero(np.bitwise_count(spread & _LOW_BITS) <= bits)
    near = np.bitwise_count(differs[i, j]) <= bits
    return i[near], j[near]


def _spanning(n: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same members as the given ones do, one per member at most."""
    root = smallest_reached(n, i, j)
    moved = np.flatnonzero(root != np.arange(n))
    return moved, root[moved]


def _linked(prints: np.ndarray, ids: np.ndarray, side: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the tile's members as all their close pairs do; only 256 rows' pairs are held at a time."""
    low, high = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    columns, links = high if len(high) else low, []
    for at in range(0, len(low), 256):
        i, j = close_pairs(prints[low[at:at + 256]], prints[columns], bits)
        links.append(_spanning(len(prints), low[at + i], columns[j]))
    i, j = _spanning(len(prints), *map(np.concatenate, zip(*links)))
    return ids[i], ids[j]


def simhash_components(docs: DataFrame, shingle: int = 3, bits: int = 3, block: int = 2048) -> DataFrame:
    """Groups documents whose SimHash fingerprints differ in at most ``bits`` (0 to 3) of 64 bits.

    Equal fingerprints are one entry. The index maps three positional bytes of one half of the
    fingerprint to its entries: with at most 3 bits apart, 5 of the 8 bytes are equal, so three of
    them lie in one half. Per pair of a posting list the equal positional bytes are tallied, and pairs
    with at least ``8 - bits`` are verified. Long lists are compared in blocks by separate tasks, and
    each task returns links that span its groups, not all pairs.

    Needs ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable, one row per row of ``docs``. Texts without words, null
    ones too, have fingerprint 0 and link like others. A null id counts as larger than any other.
    """
    if not 0 <= bits <= 3:
        raise ValueError("bits must be 0 to 3: the index guarantees no more")
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    entries = prints.groupBy("print").agg(F.min("doc").alias("first"))
    byte = [F.shiftright("print", 8 * k).bitwiseAND(F.lit(255)) for k in range(8)]
    triples = [x for half in (byte[:4], byte[4:]) for x in combinations(half, 3)]
    keys = [F.lit(n << 24) + F.shiftleft(a, 16) + F.shiftleft(b, 8) + c for n, (a, b, c) in enumerate(triples)]
    postings = entries.select("print", "first", F.explode(F.array(*keys)).alias("posting"))
    tiles = (tiled(postings, "posting", F.col("print"), block).groupBy("posting", "low", "high")
             .agg(F.collect_list("print").alias("prints"), F.collect_list("first").alias("ids"),
                  F.collect_list("side").alias("sides")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["prints"].offsets.to_numpy()
            prints = batch["prints"].values.to_numpy().view(np.uint64)
            ids, sides = batch["ids"].values.to_numpy(), batch["sides"].values.to_numpy()
            found = [_linked(prints[a:b], ids[a:b], sides[a:b], bits) for a, b in zip(ends[:-1], ends[1:])]
            if found:
                a, b = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    roots = components(tiles.mapInArrow(released(link), "a long, b long"))
    named = (entries.join(roots, entries["first"] == roots["node"], "left")
             .select("print", F.coalesce("root", "first").alias("component")))
    return prints.join(named, "print").select(
        known_id("doc").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        known_id("component").alias("component_id"))
