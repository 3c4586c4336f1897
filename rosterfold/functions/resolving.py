"""Conflict resolution rules for merging records from multiple sources.

Rules operate on an *aligned* row, which has one struct column per source, named after the source
and holding its staged record or null. Sources are listed in priority order, and a ``path`` such as
``identity.headline`` identifies a field of the staged record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterfold.functions.nested import non_null, or_empty, struct_of
from rosterfold.functions.ranking import latest_first

# Takes the sources and a field path, and returns the resolved value.
ResolutionRule = Callable[[Sequence[str], str], Column]


def get_source_values(sources: Sequence[str], path: str) -> list[Column]:
    """Return each source's value at ``path``."""
    return [F.col(f"{source}.{path}") for source in sources]


def _coalesce_to_epoch(timestamp: Column) -> Column:
    return F.coalesce(timestamp, F.timestamp_seconds(F.lit(0)))


def resolve_by_priority(sources: Sequence[str], path: str) -> Column:
    """Return the first non-null value in source priority order. Empty strings count as values."""
    return F.coalesce(*get_source_values(sources, path))


def resolve_by_recency(sources: Sequence[str], path: str) -> Column:
    """Resolve a value between two sources by recency.

    Use the primary value, even if null, when its record is at least as recent. Otherwise use the
    secondary value, falling back to the primary if it is null.
    """
    primary, secondary = get_source_values(sources, path)
    primary_ts, secondary_ts = get_source_values(sources, "last_updated")
    is_primary_latest = primary_ts >= _coalesce_to_epoch(secondary_ts)
    return F.when(is_primary_latest, primary).otherwise(F.coalesce(secondary, primary))


def resolve_newest_known(sources: Sequence[str], path: str) -> Column:
    """Return the most recent non-null value, breaking ties by source priority."""
    timestamped_values = zip(
        get_source_values(sources, path), get_source_values(sources, "last_updated")
    )
    ranked_values = (
        F.when(
            value.isNotNull(),
            struct_of(age=latest_first(timestamp), trust=F.lit(priority), value=value),
        )
        for priority, (value, timestamp) in enumerate(timestamped_values)
    )
    return F.array_min(F.array(*ranked_values))["value"]


def latest_timestamp(sources: Sequence[str]) -> Column:
    """Return the latest ``last_updated`` across sources, treating null as the Unix epoch."""
    return F.array_max(
        F.array(*map(_coalesce_to_epoch, get_source_values(sources, "last_updated")))
    )


def concat_lists(sources: Sequence[str], path: str) -> Column:
    """Concatenate the sources' arrays, keeping duplicates."""
    return F.concat(*map(or_empty, get_source_values(sources, path)))


def union_lists(sources: Sequence[str], path: str) -> Column:
    """Return the distinct elements of the sources' arrays, sorted for deterministic hashing."""
    return F.sort_array(F.array_distinct(concat_lists(sources, path)))


def source_systems(sources: Sequence[str]) -> Column:
    """Return the sources that have a record in the aligned row."""
    return non_null(get_source_values(sources, "source_system"))
