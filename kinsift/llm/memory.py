"""Reduce the memory footprint of Python workers between units of work.

Spark reuses its workers, and an executor keeps several per core. Arrow's memory pool and the C heap
retain freed pages, so each idle worker would otherwise stay at its peak memory usage.
"""

from __future__ import annotations

import ctypes
import inspect
import sys
from collections.abc import Callable
from functools import cache, wraps
from typing import ParamSpec, TypeVar

import pyarrow as pa

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def release_memory() -> None:
    """Return this process's freed memory pages to the operating system."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := _load_malloc_trim():
        malloc_trim(0)


def releasing(step: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Wrap ``step`` to call ``release_memory`` afterwards, preserving its signature for Spark."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        result = step(*args, **kwargs)
        release_memory()
        return result

    wrapper.__signature__ = inspect.signature(step)
    return wrapper


@cache
def _load_malloc_trim() -> Callable[[int], int] | None:
    """Return glibc's ``malloc_trim`` if available; other C libraries release pages on their own."""
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )
