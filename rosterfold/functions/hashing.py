"""Hashing helpers for stable IDs, content fingerprints and deterministic sampling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys whose MD5 starts with one of these hex digits (3/16 of keys) are held out from training.
_HOLDOUT_DIGITS = ("0", "1", "2")


def hash_id(*columns: Column | str) -> Column:
    """Return the hex MD5 of the columns concatenated without a separator, skipping nulls."""
    return F.md5(F.concat_ws("", *columns))


def content_hash(columns: Iterable[Column | str]) -> Column:
    """Return a SHA-256 hash that matches between rows exactly when all the columns match.

    The columns are serialized to JSON, which distinguishes null, ``''`` and 0 and keeps value
    boundaries unambiguous.
    """
    return F.sha2(F.to_json(F.struct(*columns), {"timeZone": "UTC"}), 256)


def random_sort_key(seed: int, *columns: Column | str) -> Column:
    """Return a pseudo-random sort key that depends only on the seed and the column values."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *columns))


def is_holdout(key: Column | str) -> Column:
    """Return whether a key is in the test split. The split is stable across runs and tables."""
    return F.substring(F.md5(key), 1, 1).isin(*_HOLDOUT_DIGITS)
