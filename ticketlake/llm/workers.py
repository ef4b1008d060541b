"""Memory of the Python workers that Spark keeps between tasks."""

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Hand freed memory back to the system, which the C library and Arrow would keep for later.

    Spark reuses a worker for later stages, and several workers share the memory of one executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
