"""Vectorised views of Arrow string columns: bytes, words and content hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space separates words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SYMBOLS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]] if len(column) else data[:0], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows holding about ``size`` bytes each, so that work arrays stay in cache."""
    row, last = 0, len(offsets) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(end, last)
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 offsets of the rows in these."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACES[data], out=inside[:-1])
    edge = inside.copy()
    edge[1:] ^= inside[:-1]
    # A word that runs to the end of a row ends there, though the next row starts with a word.
    cut = offsets[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(data))])
    cut = cut[inside[cut] & inside[cut - 1]]
    marks = np.sort(np.concatenate([np.flatnonzero(edge), cut, cut]))
    starts, ends = marks[::2], marks[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Slices:
    """64-bit content hashes of any slices of a symbol sequence, from one prefix sum."""

    def __init__(self, symbols: np.ndarray):
        global _powers
        n = len(symbols)
        self.powers = _powers
        if len(_powers[0]) <= n:
            up, down = np.full(n + n // 4 + 1, _BASE, np.uint64), np.full(n + n // 4 + 1, _INVERSE, np.uint64)
            up[0] = down[0] = 1
            self.powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
            # Those for very long texts would take up the worker's memory for good.
            if n <= 1 << 20:
                _powers = self.powers
        values = _SYMBOLS[symbols] if symbols.dtype == np.uint8 else symbols
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.powers[0][:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.powers[1][starts])

    def every(self, length: int) -> np.ndarray:
        """Of each slice of this length, by its start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.powers[1][:n])
