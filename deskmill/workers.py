"""Cache objects that are expensive to load, such as models, for the lifetime of a Python worker."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

import pyarrow as pa

Loaded = TypeVar("Loaded")

# Each task gets a fresh copy of this package, so its globals don't persist. The cache lives in sys.modules, which does.
_WORKER_CACHE_NAME = "_deskmill_worker_shelf"


def release_unused_memory() -> None:
    """Return freed memory held by Arrow and the C allocator to the OS, so idle workers don't retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def once_per_worker(
    slot: str, identity: Hashable, load: Callable[[], Loaded]
) -> Loaded:
    """Return the result of ``load``, cached in this process until ``identity`` changes.

    Each ``slot`` holds one entry. The old entry is evicted before its replacement is loaded, so two large models
    are never in a worker's memory at the same time.
    """
    cache = vars(
        sys.modules.setdefault(_WORKER_CACHE_NAME, ModuleType(_WORKER_CACHE_NAME))
    )
    if slot not in cache or cache[slot][0] != identity:
        if cache.pop(slot, None):
            release_unused_memory()
        cache[slot] = identity, load()
    return cache[slot][1]
