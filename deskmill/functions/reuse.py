"""Memoization for large column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def reusable(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the columns returned by ``build``, keyed by its arguments and the current JVM gateway.

    Every expression node costs a JVM call, which a streaming query would otherwise repeat for each micro-batch.
    """
    cached_build = lru_cache(maxsize=64)(lambda gateway, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext._gateway, *args))
