"""Schema-on-read parsing of a ``json_line`` string column with unreliable value types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from rosterfold.functions import json_values as J
from rosterfold.functions.json_parsing import (
    parse_with_sentinels,
    parse_strictly,
    quote_numbers,
    extract_valid_record,
)
from rosterfold.functions.nested import let, or_empty
from rosterfold.functions.reuse import built_once
from rosterfold.functions.shapes import any_leaf, map_leaves, replace_leaf_types

# Matches strings that ``from_json`` may have coerced from an object, array or reformatted number.
_AMBIGUOUS_TEXT_PATTERN = r'\A(?:[{\["]|-?[0-9]+\.[0-9])'


def compute_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines a projected expression into every filter pushed down through the projection.
    Wrapping the expression in a generator blocks that predicate pushdown.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def explode_with_position(
    df: DataFrame, array_col: Column | str, position_col: str, *keep_cols: str
) -> DataFrame:
    """Explode a struct array into ``keep_cols``, a 1-based ``position_col`` and the struct fields.

    An inner explode would make Catalyst evaluate the array a second time to check if it is empty.
    """
    exploded = df.select(
        *keep_cols, F.posexplode_outer(array_col).alias("_place", "_item")
    )
    return exploded.filter(F.col("_place").isNotNull()).select(
        *keep_cols, (F.col("_place") + 1).alias(position_col), "_item.*"
    )


def parse_documents(df: DataFrame) -> DataFrame:
    """Parse each line into a ``document`` variant, or null unless it is exactly one JSON value."""
    _allow_duplicate_keys(df)
    return compute_once(df, "document", parse_strictly(F.col("json_line")))


def parse_records(df: DataFrame, shape: StructType) -> DataFrame:
    """Parse each line into a ``record`` struct, or null unless it is one object matching ``shape``."""
    _allow_duplicate_keys(df)
    json_line = F.col("json_line")
    parsed = df.withColumn("record", parse_with_sentinels(json_line, shape))
    return parsed.withColumn("record", extract_valid_record(F.col("record"), json_line))


def extract_json_fields(df: DataFrame, shape: StructType) -> DataFrame:
    """Add a column per field of ``shape``, with string leaf values, and an ``is_record`` flag.

    A record is a line that is exactly one JSON object. Non-scalar leaves become null, and numbers
    keep their original formatting. A top-level array field is empty if its value is not an array.
    """
    record = F.col("record")
    parsed = parse_records(df, shape).withColumn("record", _unambiguous_record(shape))
    output_cols = {"is_record": record.isNotNull()}
    for field in shape:
        is_array = isinstance(field.dataType, ArrayType)
        output_cols[field.name] = (
            or_empty(record[field.name]) if is_array else record[field.name]
        )
    return (
        compute_once(parsed, "record", record).withColumns(output_cols).drop("record")
    )


@built_once
def _unambiguous_record(shape: StructType) -> Column:
    """Return the parsed ``record`` if it is unambiguous, as it is for nearly every line.

    Other lines, such as those with a string in place of an array, are reparsed value by value.
    """
    json_line = F.col("json_line")
    record = F.col("record")
    needs_reparse = record.isNull() | any_leaf(
        record, shape, lambda leaf: leaf.rlike(_AMBIGUOUS_TEXT_PATTERN)
    )

    def variant_to_record(document: Column) -> Column:
        variant_struct = document.try_cast(replace_leaf_types(shape, VariantType()))
        string_struct = let(
            variant_struct, lambda struct: map_leaves(struct, shape, J.scalar_text)
        )
        return F.when(J.is_object(document), string_struct)

    document_with_raw_numbers = let(quote_numbers(json_line), parse_strictly)
    return F.when(
        needs_reparse, let(document_with_raw_numbers, variant_to_record)
    ).otherwise(record)


def _allow_duplicate_keys(df: DataFrame) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this per session."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
