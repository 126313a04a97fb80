"""Removes text that an earlier document also holds, found by prefix doubling over ranked suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventloom.llm.repeats import covered, known_id, numbered, repeated_places, spans
from eventloom.llm.texts import Slices, flat
from eventloom.llm.workers import released

#: Long enough to be rare by chance, short enough that a window has one run in about 15 bytes.
ANCHOR_SHARE = 0.44


def drop_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Cuts every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Suffixes are named by their first bytes and Spark sorts the names (the first rank); those
    alone with their name are unique and leave. The others are ranked anew by the pair of names
    at their start and half a window further on, which names ``length`` bytes. Whole runs of
    neighbouring suffixes settle as one row (see ``repeats``), so the pairs are few.

    Needs ``doc_id`` and ``text``; returns ``doc_id``, ``text`` (what is left, without characters
    cut in half), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, one row per row of
    ``docs``. A null text is empty. Rows with one id never remove text from each other; a null
    id counts as larger than any other.
    """
    half = length // 2

    def pair(slices: Slices, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return slices.of(at, at + half), slices.of(at + half, at + length)

    rows = numbered(docs)
    found = repeated_places(rows, length, max(1, int(length * ANCHOR_SHARE)), False, False, pair)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch["text"])
            kept, removed, count, digest = [], [], [], []
            for i in range(batch.num_rows):
                own = data[offsets[i]:offsets[i + 1]]
                left, gone, pieces = own, 0, 0
                if batch["places"][i].is_valid:
                    at = spans(batch["part"][i].as_py(), batch["places"][i].values.to_numpy())
                    marks = covered(len(own), *at, length)
                    left, gone = own[~marks], int(marks.sum())
                    pieces = int(np.count_nonzero(np.diff(marks, prepend=False) & marks))
                left = left.tobytes()
                kept.append(left.decode("utf-8", "ignore"))
                removed.append(gone)
                count.append(pieces)
                digest.append(hashlib.sha256(left).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(kept, pa.string()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
                 pa.array(count, pa.int64()), pa.array(digest, pa.string())],
                ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())]
                          + [T.StructField(k, T.LongType()) for k in ("n_bytes", "n_removed", "n_spans")]
                          + [T.StructField("kept_sha256", T.StringType())])
    out = rows.join(found, "doc", "left").mapInArrow(released(cut), schema)
    return out.withColumn("doc_id", known_id("doc_id"))
