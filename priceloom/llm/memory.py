"""Utilities for releasing a Python worker's unused memory to the OS.

Spark reuses workers across tasks. Arrow and NumPy use separate allocators, and both retain freed
memory. Without an explicit release, a worker would hold the peak allocations of earlier stages on
top of those of the current stage.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Release this process's unused memory pages to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release unused memory after its last batch."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper
