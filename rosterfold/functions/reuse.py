"""Memoization of large column expressions."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the column expressions a function builds, keyed by SparkContext and arguments.

    Building a wide nested expression takes thousands of JVM calls, which a streaming query would
    otherwise repeat in every micro-batch.
    """

    @lru_cache
    def cached_build(_: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
