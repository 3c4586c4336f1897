"""Rank expressions for resolving conflicting values. The smallest rank takes precedence.

Ranks are structs so that selection can run as an aggregate: partial aggregation reduces each key to
one candidate per task before the shuffle, regardless of how many rows the key has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST = 2**63 - 1


def greatest_first(number: Column | str) -> Column:
    """Build a descending, nulls-last integer sort key. Avoids negation, which could overflow."""
    return F.coalesce(F.bitwise_not(number), F.lit(LAST))


def latest_first(timestamp: Column | str) -> Column:
    """Build a descending timestamp sort key that treats null as the oldest."""
    return greatest_first(F.unix_micros(timestamp))


def first_non_null_by_rank(column: str, rank: Column) -> Column:
    """Aggregate a column to its non-null value with the smallest rank, keeping the column name."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), rank)).alias(column)
