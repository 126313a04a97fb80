"""Memory of the Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_remembered: dict[str, object] = {}

Emit = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def remember(name: str, make: Callable[[], object]) -> object:
    """What an earlier task of this worker left under ``name``, or else a new one for it and the next tasks."""
    if name not in _remembered:
        _remembered[name] = make()
    return _remembered[name]


def forget(keep: str) -> None:
    for name in set(_remembered) - {keep}:
        del _remembered[name]


def keep_freed_memory() -> None:
    """From now on freed arrays of up to 31 MB make room for the next ones, instead of going back to the system each time.

    Fresh pages for every array can take a third of the time of a loop over arrays of a few MB. The C library
    raises its limits, at most to this size, when a block is freed that lies above them.
    """
    block = np.empty(31 << 20, np.uint8)
    del block


def released(emit: Emit, keep: str = "") -> Emit:
    """The same function for ``mapInArrow``, which hands freed memory back to the system once its task ends.

    Of what earlier tasks remembered, it finds only ``keep``; the rest makes room.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark sends this function by value; the memory is the worker's own only behind functions of this module.
        forget(keep)
        try:
            yield from emit(batches)
        finally:
            pa.default_memory_pool().release_unused()
            # Only some C libraries have this call.
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)
    return run
