"""Normalization errors for invalid values, stored with the record instead of being raised."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterfold.functions.nested import struct_of

NULL_VALUE = "NULL_VALUE"
EXTRA_WHITESPACE = "EXTRA_WHITESPACE"
INVALID_INT64 = "INVALID_INT64"
INVALID_TIMESTAMP = "INVALID_TIMESTAMP"
INVALID_JSON = "INVALID_JSON"


def error_if(
    condition: Column, field: str, code: str, raw_value: Column | None = None
) -> Column:
    """Return a ``(field, error, raw_value)`` struct if the condition is true, otherwise null."""
    raw_value = F.lit("") if raw_value is None else raw_value
    return F.when(
        condition, struct_of(field=F.lit(field), error=F.lit(code), raw_value=raw_value)
    )


def null_error(value: Column, field: str) -> Column:
    """Return an error struct if a required value is null."""
    return error_if(value.isNull(), field, NULL_VALUE)


def cast_error(raw_value: Column, cast_value: Column, field: str, code: str) -> Column:
    """Return an error struct if a non-null string failed to cast."""
    return error_if(raw_value.isNotNull() & cast_value.isNull(), field, code, raw_value)
