"""Discover the available queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterfold.queries import (
    canonical,
    careers,
    deliveries,
    identities,
    merging,
    profiling,
    quality,
    snapshots,
    staging,
    streams,
    syncing,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    deliveries,
    profiling,
    staging,
    merging,
    careers,
    identities,
    quality,
    snapshots,
    syncing,
    canonical,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
