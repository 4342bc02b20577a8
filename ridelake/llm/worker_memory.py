"""Memory of Python workers, which Spark keeps for later tasks and steps."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def gives_back_memory(task: Task) -> Task:
    """The same task over record batches, which returns what it has freed to the system when it ends.

    Arrow and the C library keep freed memory for reuse. An idle worker would hold
    it while other steps need it.
    """
    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # only some C libraries have it
            if trim:
                trim(0)

    return run
