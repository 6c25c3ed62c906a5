"""Limit the memory footprint of reused Python workers between tasks."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return unused pages held by the Arrow and C library allocators to the OS.

    Neither allocator can reuse the other's pages, and Spark reuses workers for all kinds of tasks.
    Without this, a worker's memory grows to the sum of both allocators' peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
