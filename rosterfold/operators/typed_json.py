"""Parse JSON lines against a declared schema and reject the lines that do not conform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from rosterfold import schemas
from rosterfold.functions import json_values as J
from rosterfold.functions.json_parsing import UNLIMITED_JSON_OPTIONS
from rosterfold.functions.nested import let
from rosterfold.functions.shapes import any_leaf, filter_leaf_types, replace_leaf_types
from rosterfold.operators.json_fields import compute_once, parse_records

LOADED, BAD, BLANK = "loaded", "bad", "blank"


def parse_typed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add each line's ``status`` and, if it is loaded, its ``record`` with lower-cased field names.

    Unknown keys are ignored and missing keys are null. A non-blank line is bad unless it is a single
    JSON object whose known keys are all null or of the declared type. Timestamps must be ISO 8601
    strings.
    """
    json_line = F.col("json_line")
    record = F.col("record")
    typed_record = record.cast(schemas.lowercase_field_names(schema))
    valid_record = F.when(_has_string_type_mismatch(json_line, schema), None).otherwise(
        typed_record
    )
    status = (
        F.when(record.isNotNull(), LOADED)
        .when(json_line.rlike(r"(?U)\A\s*+\z"), BLANK)
        .otherwise(BAD)
    )
    validated = parse_records(lines, schema).withColumn("record", valid_record)
    return compute_once(validated, "record", record).withColumn("status", status)


def _has_string_type_mismatch(json_line: Column, schema: StructType) -> Column:
    """Return whether any string or timestamp field holds a non-string JSON value.

    Spark rejects all other type mismatches, but would coerce a number to a string or timestamp.
    """
    text_schema = filter_leaf_types(schema, (schemas.TEXT, schemas.INSTANT))
    variants = F.from_json(
        json_line,
        replace_leaf_types(text_schema, VariantType()),
        UNLIMITED_JSON_OPTIONS,
    )
    return let(
        variants, lambda parsed: any_leaf(parsed, text_schema, J.is_other_than_text)
    )
