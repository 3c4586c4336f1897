"""String cleaning and casting helpers. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace within a name. Non-breaking spaces are considered intentional and are preserved.
_WHITESPACE_CHAR = r"[ \t\n\f\r]"
_OUTER_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_PROFILE_SLUG = r"/in/([^/?# ]*)"


def strip_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _OUTER_WHITESPACE, "")


def clean_name(name: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim, preserving case."""
    return strip_whitespace(F.regexp_replace(name, f"{_WHITESPACE_CHAR}+", " "))


def has_extra_whitespace(name: Column) -> Column:
    """Check whether the name contains consecutive whitespace characters."""
    return name.rlike(f"{_WHITESPACE_CHAR}{{2}}")


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def normalize_join_key(text: Column | str) -> Column:
    """Trim and lowercase a join key. Empty keys become null so that they never match."""
    return F.when(F.trim(text) != "", normalize_text(text))


def to_int64(text: Column) -> Column:
    """Cast optionally signed ASCII digits to bigint. ``500+``, ``12.0`` and overflow yield null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def profile_slug(url: Column | str) -> Column:
    """Extract the lowercased path segment after the first ``/in/`` in a profile URL."""
    return normalize_join_key(F.regexp_extract(url, _PROFILE_SLUG, 1))


def extract_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words. ``&`` counts as a word character, as in ``R&D``."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}&]+"), 0)


def text_pattern(text: Column | str) -> Column:
    """Build a format mask with ``A`` for each word and ``9`` for each digit, e.g. ``A 9999``."""
    return F.regexp_replace(F.regexp_replace(text, r"[\p{L}\p{M}]+", "A"), "[0-9]", "9")
