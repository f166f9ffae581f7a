"""Memory of long-lived Python workers."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Return memory that is no longer in use to the system.

    A worker that has handled large batches keeps their memory for itself, while
    it waits for tasks of later stages beside other processes of its machine.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
