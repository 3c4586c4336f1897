"""Helpers for inspecting parsed JSON (Spark's ``variant`` type) and serializing values to JSON."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON type names used in reports. An int is a plain integer literal that fits in 64 bits.
NULL = "NoneType"
BOOL = "bool"
INT = "int"
FLOAT = "float"
STR = "str"
LIST = "list"
DICT = "dict"
# Maps Spark scalar types to JSON type names. All other scalar types are floats.
_SCALAR_KINDS = {"STRING": STR, "VOID": NULL, "BIGINT": INT, "BOOLEAN": BOOL}

# These patterns assume the input is valid JSON.
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_TOKEN = r"-?[0-9][0-9.eE+-]*+"


def get_member(value: Column, key: str, as_type: str = "variant") -> Column:
    """Return an object's value for ``key``, or null if it is missing or cannot be cast."""
    return F.try_variant_get(value, f'$["{key}"]', as_type)


def object_as_map(value: Column) -> Column:
    """Cast a JSON object to a map. Returns null for non-objects."""
    return value.try_cast("map<string,variant>")


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for non-arrays."""
    return value.try_cast("array<variant>")


def member_count(value: Column) -> Column:
    """Count an object's keys without copying its values. Returns null for non-objects."""
    return F.array_size(F.map_keys(value.try_cast("map<string,struct<>>")))


def element_count(value: Column) -> Column:
    """Count an array's elements without copying them. Returns null for non-arrays."""
    return F.array_size(value.try_cast("array<struct<>>"))


def is_object(value: Column) -> Column:
    """Check whether the value is an object, without inspecting its contents."""
    return value.try_cast("struct<>").isNotNull()


def is_missing(value: Column) -> Column:
    """Check whether the value is SQL null or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def scalar_text(value: Column) -> Column:
    """Cast a JSON string, number or boolean to a string. Returns null for any other value."""
    return F.when(~F.schema_of_variant(value).endswith(">"), value.cast("string"))


def is_other_than_text(value: Column) -> Column:
    """Check whether the value is neither a string nor JSON null. Returns null for SQL null."""
    return ~F.schema_of_variant(value).isin("STRING", "VOID")


def json_kind(value: Column) -> Column:
    """Return the value's JSON type name, or null for SQL null."""
    type_names = F.create_map(*map(F.lit, chain(*_SCALAR_KINDS.items())))
    return (
        F.when(is_object(value), DICT)
        .when(element_count(value).isNotNull(), LIST)
        .when(
            value.isNotNull(),
            F.coalesce(type_names[F.schema_of_variant(value)], F.lit(FLOAT)),
        )
    )


def to_compact_json(value: Column | str) -> Column:
    """Serialize a struct or array to JSON, keeping null fields and writing timestamps in UTC."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return F.to_json(value, options)


def plain_number(text: Column) -> Column:
    """Convert a Spark-formatted number to its shortest decimal form, e.g. ``1.0E3`` to ``1000``."""
    # The smallest double has 324 decimal places, and adding zero removes the sign of -0.0.
    fixed_point = F.format_string("%.340f", text.try_cast("double") + 0.0)
    trimmed = F.regexp_replace(fixed_point, r"\.?0+\z", "")
    return F.when(text.rlike(r"\A-?[0-9].*(E|\.0\z)"), trimmed).otherwise(text)


def to_normalized_json(value: Column) -> Column:
    """Serialize a variant to compact JSON with sorted keys and plain decimal numbers."""
    tokens = F.regexp_extract_all(
        F.to_json(value), F.lit(f"{STRING_TOKEN}|{NUMBER_TOKEN}|."), 0
    )
    return F.array_join(F.transform(tokens, plain_number), "")
