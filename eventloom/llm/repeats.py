"""Windows of a fixed length that occur more than once in a corpus, without a row per position.

Every window of L symbols holds the slice of K symbols whose hash is its smallest: its
anchor. Equal windows have equal anchors, so neighbouring windows with one anchor (a run)
travel as one row: the anchor's hash, the hash of all the text the run spans, the document
and the place. Spark sorts the runs by these hashes:

- a run whose whole text starts earlier too is repeated altogether;
- a run whose anchor occurs in no other text has no repeated window;
- the few that remain (text around the ends of repeated passages) are open, and the calling
  operator decides their windows one by one.

The hashes are gone through in slices, one after the other, so that only one slice's rows are
on disk at a time. Copies that meet in one task settle there and are dealt out evenly, so a
passage that fills a third of the corpus sends few rows to the task of its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.storage import stored
from eventloom.llm.texts import Slices, chunks, flat, mix, words
from eventloom.llm.workers import released

NO_ID = 2**63 - 1
#: A place is the text's number among those of one id, the first window's start, and the count of windows.
COUNT_BITS, START_BITS = 6, 34
COVERED, OPEN = 0, 1
#: Parts of the hashes that are sorted one after the other.
SLICES = 2
#: Set in the place of a row that is known to be covered.
SETTLED = -2**63


def known_id(column: str) -> Column:
    """The id, null again where it was."""
    return F.when(F.col(column) < NO_ID, F.col(column))


def numbered(docs: DataFrame) -> DataFrame:
    """``doc``, ``part`` and ``text`` of each row. Null ids come last; different texts under one id get parts."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.col("text"))
    if rows.groupBy("doc").count().filter("count > 1").isEmpty():
        return rows.withColumn("part", F.lit(0).cast("long"))
    by_text = Window.partitionBy("doc").orderBy("text")
    return rows.withColumn("part", F.dense_rank().over(by_text).cast("long") - 1)


def symbols(data: np.ndarray, offsets: np.ndarray, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of the rows, bytes or word hashes, and the rows' offsets in them."""
    if not by_word:
        return data, offsets
    starts, ends, rows = words(data, offsets)
    return Slices(data).of(starts, ends), rows


def runs_of(values: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, whole hash, row, start in the row and window count of each run."""
    width = length - anchor + 1
    if len(values) < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    slices = Slices(values)
    names = slices.every(anchor)
    # The smallest hash comes first, of equal ones the leftmost.
    least = (names & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(names), dtype=np.uint64)
    seen = 1
    while seen < width:
        step = min(seen, width - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(at) + 1, bool)
    for end in offsets[1:]:
        inside[max(0, end - length + 1):end] = False
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | ~inside[:-2]
    first = np.flatnonzero(new & inside[:-1])
    stop = np.append(new | ~inside[:-1], True)
    ends = np.flatnonzero(stop)
    last = ends[np.searchsorted(ends, first, "right")]
    row = np.searchsorted(offsets, first, "right") - 1
    return names[at[first]], slices.of(first, last - 1 + length), row, first - offsets[row], last - first


def settled(name: np.ndarray, whole: np.ndarray, doc: np.ndarray, place: np.ndarray, within: bool, part: int) -> pa.RecordBatch:
    """The rows of one slice. Those that another of them covers are marked, and named so that they spread over all tasks."""
    own = name % np.uint64(SLICES) == part
    name, whole, doc, place = name[own], whole[own], doc[own], place[own]
    order = np.lexsort((place, doc, whole, name))
    name, whole, doc, place = name[order], whole[order], doc[order], place[order]
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (whole[1:] != whole[:-1])
    gone = ~new if within else doc != doc[new][np.cumsum(new) - 1]
    name[gone] = mix(mix(doc[gone].view(np.uint64)) ^ place[gone].view(np.uint64))
    place[gone] |= SETTLED
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (name, whole, doc, place)], ["name", "whole", "doc", "place"])


def run_rows(rows: DataFrame, length: int, anchor: int, by_word: bool, within: bool, slice_: int) -> DataFrame:
    """One row per run of a slice: ``name``, ``whole``, ``doc``, ``place``."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch["text"])
            doc, part = batch["doc"].to_numpy(), batch["part"].to_numpy()
            for low, high in chunks(offsets):
                part_data = data[offsets[low]:offsets[high]]
                values, at = symbols(part_data, offsets[low:high + 1] - offsets[low], by_word)
                name, whole, row, start, count = runs_of(values, at, length, anchor)
                place = (part[low + row] << (COUNT_BITS + START_BITS)) | (start << COUNT_BITS) | count
                yield settled(name, whole, doc[low + row], place, within, slice_)
    return rows.mapInArrow(released(emit), "name long, whole long, doc long, place long")


class _Sorted:
    """Reads rows sorted by name, whole, doc and place in batches; keeps one group's first rows at most."""

    def __init__(self, within: bool):
        self.within = within
        self.name = self.whole = self.least = None
        self.several = False
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def judge(self, name, whole, doc, place) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        n = len(name)
        new_name, new = np.ones(n, bool), np.ones(n, bool)
        new_name[1:] = name[1:] != name[:-1]
        new_name[0] = self.name is None or name[0] != self.name
        new[1:] = new_name[1:] | (whole[1:] != whole[:-1])
        new[0] = new_name[0] or whole[0] != self.whole
        group, of_name = np.cumsum(new), np.cumsum(new_name)
        least = np.concatenate([[self.least if self.least is not None else 0], doc[new]])[group]
        first = new if self.within else doc == least
        yield doc[~first], place[~first], COVERED
        texts = np.bincount(of_name, weights=new, minlength=of_name[-1] + 1)
        several = texts >= 2
        several[0] = self.several or texts[0] >= 1
        if several[0] and self.waiting:
            for rows in self.waiting:
                yield *rows, OPEN
            self.waiting = []
        picked = first & several[of_name]
        yield doc[picked], place[picked], OPEN
        if of_name[-1]:
            self.waiting = []
        if not several[of_name[-1]]:
            left = first & (of_name == of_name[-1])
            self.waiting.append((doc[left], place[left]))
        self.several = bool(several[of_name[-1]])
        self.name, self.whole, self.least = name[-1], whole[-1], least[-1]


def judged(rows: DataFrame, within: bool) -> DataFrame:
    """``doc``, ``place`` and ``kind`` of the covered and the open rows.

    A row is covered if its ``name`` and ``whole`` also occur in an earlier document, with
    ``within`` also at an earlier place of its own.
    """
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Sorted(within)
        for batch in batches:
            if not batch.num_rows:
                continue
            name, whole, doc, place = (batch[k].to_numpy() for k in ("name", "whole", "doc", "place"))
            known = place < 0
            left = [x[~known] for x in (name, whole, doc, place)]
            for doc, place, kind in [(doc[known], place[known] - SETTLED, COVERED), *(state.judge(*left) if len(left[0]) else ())]:
                if len(doc):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc), pa.array(place), pa.array(np.full(len(doc), kind, np.int8))],
                        ["doc", "place", "kind"])
    return (rows.repartition("name").sortWithinPartitions("name", "whole", "doc", "place")
            .mapInArrow(released(emit), "doc long, place long, kind byte"))


def spans(part: int, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and window counts of the places that belong to this part of a document."""
    listed = listed[listed >> (COUNT_BITS + START_BITS) == part]
    return (listed >> COUNT_BITS) & (2**START_BITS - 1), listed & (2**COUNT_BITS - 1)


def open_windows(rows: DataFrame, found: DataFrame, by_word: bool, within: bool, slice_: int,
                 names: Callable[[Slices, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """One row per window of an open run, with the two hashes that ``names`` gives its start; one slice of them."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            data, offsets = flat(batch["text"])
            for i in range(batch.num_rows):
                doc, part = batch["doc"][i].as_py(), batch["part"][i].as_py()
                start, count = spans(part, batch["places"][i].values.to_numpy())
                if not len(start):
                    continue
                own = data[offsets[i]:offsets[i + 1]]
                values, _ = symbols(own, np.array([0, len(own)]), by_word)
                steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(start, count) + steps
                name, whole = names(Slices(values), at)
                place = (part << (COUNT_BITS + START_BITS)) | (at << COUNT_BITS) | 1
                held.append((name, whole, np.full(len(at), doc), place))
                size += len(at)
                if size > 1 << 18:
                    yield settled(*map(np.concatenate, zip(*held)), within, slice_)
                    held, size = [], 0
        if held:
            yield settled(*map(np.concatenate, zip(*held)), within, slice_)
    return (rows.join(found.filter("size(open) > 0").select("doc", F.col("open").alias("places")), "doc")
            .mapInArrow(released(emit), "name long, whole long, doc long, place long"))


def repeated_places(rows: DataFrame, length: int, anchor: int, by_word: bool, within: bool,
                    names: Callable[[Slices, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``doc`` and the ``places`` of all its windows that start earlier too. A document's list is bounded by its length."""
    def listed(kind: int) -> Column:
        return F.collect_list(F.when(F.col("kind") == kind, F.col("place")))

    def every(parts: list[DataFrame], *columns: str) -> DataFrame:
        together = parts[0]
        for part in parts[1:]:
            together = together.unionAll(part)
        return together.groupBy("doc").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in columns))

    found = stored(every([stored(judged(run_rows(rows, length, anchor, by_word, within, k), within).groupBy("doc").agg(
        listed(COVERED).alias("covered"), listed(OPEN).alias("open")), "runs") for k in range(SLICES)], "covered", "open"), "found")
    single = every([stored(judged(open_windows(rows, found, by_word, within, k, names), within).filter(F.col("kind") == COVERED)
                           .groupBy("doc").agg(F.collect_list("place").alias("single")), "windows") for k in range(SLICES)], "single")
    return (found.filter("size(covered) > 0").select("doc", "covered").join(single, "doc", "full")
            .select("doc", F.concat(F.coalesce("covered", F.array()), F.coalesce("single", F.array())).alias("places")))


def covered(n: int, start: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Marks the symbols that the windows cover."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + count - 1 + length, -1)
    return np.cumsum(edges[:-1]) > 0
