"""Helpers for building struct and array columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def struct_of(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*alias_columns(**fields))


def or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def non_null(columns: Iterable[Column]) -> Column:
    """Build an array of the non-null column values, preserving order."""
    return F.array_compact(F.array(*columns))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode into one row per struct, with the struct fields as columns."""
    return F.inline(F.array(*structs))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
