"""Finds benchmark items inside training documents with a block-max BM25 index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.repeats import NO_ID, known_id
from eventloom.llm.storage import stored
from eventloom.llm.texts import Slices, chunks, flat, words
from eventloom.llm.workers import released

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: BM25's saturation and length parameters.
K1, B = 1.2, 0.75


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, and the rows' offsets in them."""
    starts, ends, rows = words(data, offsets)
    return Slices(_LOWER[data]).of(starts, ends), rows


def _shingles(terms: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """The distinct shingles and their size, less than ``size`` for shorter texts."""
    size = min(size, len(terms))
    return np.unique(Slices(terms).every(size)), size


def _overlap(part: tuple[np.ndarray, int], held: Slices) -> float:
    shingles, size = part
    return float(np.isin(shingles, held.every(size)).mean()) if len(held.sums) > size else 0.0


class ItemIndex:
    """BM25 weights of the items' terms, each item's own full score being 1, with the largest per block of items.

    ``total`` and ``mean``, the number and mean length of items, and ``in_items``, how many items hold each
    term (a table of ``term`` and ``items``), cover the whole benchmark, whatever part of it is indexed here.
    """

    def __init__(self, ids: list[int], texts: pa.Array, total: int, mean: float, in_items: pa.Table, block: int = 8, shingle: int = 5):
        terms, rows = _terms(*flat(texts))
        items = [(i, terms[a:b]) for i, a, b in zip(ids, rows[:-1], rows[1:]) if b > a]
        items.sort(key=lambda x: (len(x[1]), x[0]))
        self.shingle, self.block = shingle, block
        self.ids = np.array([i for i, _ in items], np.int64)
        self.longest = max((len(w) for _, w in items), default=1)
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else terms[:0]
        counts = [np.unique(np.searchsorted(self.vocabulary, w), return_counts=True) for _, w in items]
        known, held = in_items["term"].to_numpy().view(np.uint64), in_items["items"].to_numpy()
        order = np.argsort(known)
        held = held[order][np.searchsorted(known[order], self.vocabulary)]
        weight = np.log1p((total - held + 0.5) / (held + 0.5))
        self.blocks, n_blocks = [], -(-len(items) // block)
        self.most = np.zeros((len(self.vocabulary), n_blocks), np.float32)
        for k in range(n_blocks):
            own = counts[k * block:(k + 1) * block]
            local = np.unique(np.concatenate([t for t, _ in own]))
            scores = np.zeros((len(local), len(own)), np.float32)
            for j, (t, n) in enumerate(own):
                length = 1 - B + B * n.sum() / mean
                score = weight[t] * n * (K1 + 1) / (n + K1 * length)
                scores[np.searchsorted(local, t), j] = score / score.sum()
            self.blocks.append((local, scores))
            self.most[local, k] = scores.max(axis=1)
        # The question is the first three quarters of an item, the answer the rest.
        cut = [max(1, len(w) * 3 // 4) for _, w in items]
        self.parts = [(_shingles(w[:c], shingle), _shingles(w[min(c, max(0, len(w) - shingle)):], shingle))
                      for (_, w), c in zip(items, cut)]
        known = np.zeros(1 << 20, bool)
        known[(self.vocabulary & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        self.known = known

    def lookup(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that occur in items, and their term numbers."""
        at = np.flatnonzero(self.known[(terms & np.uint64((1 << 20) - 1)).astype(np.int64)])
        found = np.searchsorted(self.vocabulary, terms[at])
        same = self.vocabulary[np.minimum(found, len(self.vocabulary) - 1)] == terms[at]
        return at[same], found[same]

    def search(self, terms: np.ndarray, rows: np.ndarray, least: float, overlap: float) -> Iterator[tuple]:
        """Row, item, score, question and answer overlap of every passage that passes."""
        if not len(self.ids):
            return
        # Passages overlap by the longest item, so that each occurrence lies whole in one of them.
        step = max(32, self.longest)
        at, term = self.lookup(terms)
        row = np.searchsorted(rows, at, "right") - 1
        base = np.concatenate([[0], np.cumsum(np.diff(rows) // step + 2)])
        passage = base[row] + (at - rows[row]) // step + 1
        key = np.unique(np.concatenate([passage, passage - 1]) * len(self.vocabulary) + np.concatenate([term, term]))
        passage, term = np.divmod(key, len(self.vocabulary))
        first = np.flatnonzero(np.diff(passage, prepend=-1))
        if not len(first):
            return
        bounds = np.add.reduceat(self.most[term], first, axis=0)
        ends = np.append(first[1:], len(term))
        for p, k in zip(*np.nonzero(bounds >= least)):
            own, (local, scores) = term[first[p]:ends[p]], self.blocks[k]
            total = scores[np.isin(local, own, assume_unique=True)].sum(axis=0)
            for j in np.flatnonzero(total >= least):
                r = int(np.searchsorted(base, passage[first[p]], "right")) - 1
                start = int(passage[first[p]] - base[r] - 1) * step
                held = Slices(terms[rows[r] + max(0, start):min(rows[r + 1], rows[r] + start + 2 * step)])
                item = k * self.block + j
                shares = [_overlap(part, held) for part in self.parts[item]]
                if min(shares) >= overlap:
                    yield r, int(self.ids[item]), float(total[j]), *shares


def item_terms(items: DataFrame) -> DataFrame:
    """``part``, ``words`` (how many the item has, in its first row, else null) and ``term``, a row per different word of an item."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, at = _terms(*flat(batch["text"]))
            for part, a, b in zip(batch["part"].to_pylist(), at[:-1], at[1:]):
                if b > a:
                    own = np.unique(terms[a:b]).view(np.int64)
                    words = pa.array([int(b - a)] + [None] * (len(own) - 1), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), part, np.int32)), words, pa.array(own)], ["part", "words", "term"])
    return items.select("part", "text").mapInArrow(released(emit), "part int, words long, term long")


def benchmark_hits(docs: DataFrame, items: DataFrame, least: float = 0.6, overlap: float = 0.8,
                   shard: int = 2048) -> DataFrame:
    """Documents that hold the text of a benchmark item.

    Every passage of every document queries a BM25 index of the items. A block of items is scored
    only if the sum of its terms' largest weights reaches ``least`` (a share of the score that the item
    itself would get), and all items at or above it are retrieved. Of these, a hit holds at least
    ``overlap`` of the five-word shingles of the item's question and of its answer.

    The index travels to every task in shards of about ``shard`` items, one pass over the documents each;
    its weights come from the whole benchmark, so scores don't depend on the shards.
    Needs ``doc_id``, ``text`` and ``item_id``, ``text``; returns ``doc_id``, ``item_id``, ``score``,
    ``question_overlap`` and ``answer_overlap`` of the best passage, one row per pair. Null and empty texts
    never match; items without an id are left out.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    known = items.filter("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    shards = max(1, -(-known.count() // shard))
    known = known.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(shards)).cast("int"))
    terms = stored(item_terms(known), "terms")
    total, mean = terms.agg(F.count("words"), F.coalesce(F.avg("words"), F.lit(1.0))).first()
    in_items = terms.groupBy("term").agg(F.count("*").alias("items"), F.collect_set("part").alias("parts"))
    found = None
    for n in range(shards):
        part = known.filter(F.col("part") == n).select("item_id", "text").toArrow()
        texts = pa.concat_arrays(part["text"].chunks) if len(part) else pa.array([], pa.string())
        held = in_items.filter(F.array_contains("parts", n)).select("term", "items").toArrow()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(part["item_id"].to_pylist(), texts, total, mean, held))

        def look(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, offsets = flat(batch["text"])
                ids = batch["doc_id"].to_numpy()
                for a, b in chunks(offsets):
                    terms, at = _terms(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    hits = list(index.value.search(terms, at, least, overlap))
                    if hits:
                        row, *rest = zip(*hits)
                        yield pa.RecordBatch.from_arrays([pa.array(ids[a + np.array(row)]), *map(pa.array, rest)],
                                                         ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
        some = rows.mapInArrow(released(look), schema)
        found = some if found is None else found.unionAll(some)
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return (found.groupBy("doc_id", "item_id").agg(best)
            .select(known_id("doc_id").alias("doc_id"), "item_id", "best.*"))
