"""Removes word sequences that started earlier in the corpus, found in prefix-partitioned suffix trees."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventloom.llm.repeats import covered, known_id, numbered, repeated_places, spans
from eventloom.llm.texts import Slices, flat, words
from eventloom.llm.workers import released


def drop_repeated_words(docs: DataFrame, length: int = 20, prefix: int = 8) -> DataFrame:
    """Drops each word covered by ``length`` words that also start earlier, in the corpus order of ids and places.

    Suffixes (word positions) are partitioned and sorted by their first ``prefix`` words, then by
    the words up to ``length``: the paths from the root to the tree's inner nodes at these two
    depths. A node at depth ``length`` with several leaves is a repeat, and every leaf but the
    first goes. A prefix with one leaf needs no deeper subtree. Runs of neighbouring suffixes that
    repeat as a whole settle as one row (see ``repeats``).

    Needs ``doc_id`` and ``text``. Words are split at ASCII white space. Returns ``doc_id``,
    ``text`` (kept words joined by one space), ``n_words``, ``n_removed`` and ``kept_sha256``,
    one row per row of ``docs``. A null text has no words; a null id counts as larger than any other.
    """
    def path(slices: Slices, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return slices.of(at, at + prefix), slices.of(at + prefix, at + length)

    rows = numbered(docs)
    found = repeated_places(rows, length, prefix, True, True, path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat(batch["text"])
            starts, ends, at = words(data, offsets)
            kept, removed = [], []
            whole = data.tobytes()
            for i in range(batch.num_rows):
                first, last = starts[at[i]:at[i + 1]], ends[at[i]:at[i + 1]]
                total = len(first)
                if batch["places"][i].is_valid:
                    place = spans(batch["part"][i].as_py(), batch["places"][i].values.to_numpy())
                    left = ~covered(total, *place, length)
                    first, last = first[left], last[left]
                removed.append(total - len(first))
                kept.append(b" ".join([whole[a:b] for a, b in zip(first.tolist(), last.tolist())]))
            digest = [hashlib.sha256(x).hexdigest() for x in kept]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(at)),
                 pa.array(removed, pa.int64()), pa.array(digest, pa.string())],
                ["doc_id", "text", "n_words", "n_removed", "kept_sha256"])

    out = rows.join(found, "doc", "left").mapInArrow(
        released(cut), "doc_id long, text string, n_words long, n_removed long, kept_sha256 string")
    return out.withColumn("doc_id", known_id("doc_id"))
