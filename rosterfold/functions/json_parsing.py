"""Strict JSON parsing using Spark's built-in parsers.

Spark's parsers stop after the first value and ignore trailing content, so a line such as
``{"a": 1} oops`` would be accepted. To detect this, the text is wrapped in sentinels containing its
checksum before parsing. The sentinels are preserved only if the text is exactly one value, and the
input cannot spoof them because it would have to contain its own checksum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterfold.functions.json_values import STRING_TOKEN, array_elements
from rosterfold.functions.nested import let, struct_of

# By default, ``from_json`` treats long strings, long numbers and deep nesting as invalid JSON.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
# By default, it also accepts single quotes, NaN, and timestamps that are not ISO 8601.
_STRICT_OPTIONS = {
    **UNLIMITED_JSON_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
    "timestampFormat": "yyyy-MM-dd['T'HH:mm[:ss[.SSSSSSSSS]][XXX][X]]",
    "enableDateTimeParsingFallback": "false",
    "timeZone": "UTC",
}

# The variant parser's limits are not configurable. Input up to this many bytes cannot exceed them.
_SAFE_PARSE_THRESHOLD = 990
VARIANT_LIMIT_ERROR = "valid JSON has a string, number or nesting beyond the limits of Spark's variant type: "

# Match up to and including the next number outside a string, if it is a complete, valid value.
_NUMBER = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+(?:[,\]}]|\z))"
)
_UP_TO_NUMBER = rf'\G((?:{STRING_TOKEN}|[^"0-9-]++)*+)({_NUMBER})'
# Cheap check for numbers that Spark would reformat: anything other than a plain integer.
_REFORMATTED_NUMBER = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"


def parse_strictly(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    Valid JSON that exceeds the variant limits fails the job instead of being treated as invalid.
    """
    checksum = F.xxhash64(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )
    # Both copies are skipped as unknown fields. Only a single value is valid in both positions.
    validation_json = F.concat(
        F.lit('[{"a":'), text, F.lit('},{"a":['), text, F.lit("]}]")
    )
    is_valid = let(
        _parse_list(validation_json, text, "struct<>"),
        lambda x: F.size(_extract_valid_items(x, text)) == 2,
    )
    is_too_large = (F.octet_length(text) > _SAFE_PARSE_THRESHOLD) & is_valid
    limit_error = F.raise_error(
        F.concat(F.lit(VARIANT_LIMIT_ERROR), F.left(text, F.lit(200)))
    )

    def extract_value(pair: Column) -> Column:
        has_valid_sentinel = (F.size(pair) == 2) & (
            F.get(pair, 1).try_cast("bigint") == checksum
        )
        return F.when(has_valid_sentinel, pair[0]).when(
            pair.isNull() & is_too_large, limit_error
        )

    return let(array_elements(parsed), extract_value)


def _sentinels(text: Column) -> list[Column]:
    return [F.concat(F.lit(prefix), F.xxhash64(text)) for prefix in "<>"]


def _parse_list(array_json: Column, text: Column, item_type: str) -> Column:
    """Parse a JSON array built from ``text``, setting ``problem`` on a schema mismatch.

    The sentinels are keys of an enclosing map, so they cannot collide with keys in the text.
    """
    start_sentinel, end_sentinel = _sentinels(text)
    parts = (
        '{"sealed":{"',
        start_sentinel,
        '":',
        array_json,
        ',"',
        end_sentinel,
        '":[]}}',
    )
    schema = f"sealed map<string,array<{item_type}>>, problem string"
    return F.from_json(F.concat(*map(F.lit, parts)), schema, _STRICT_OPTIONS)


def _extract_valid_items(parsed: Column, text: Column) -> Column:
    """Return the items from ``_parse_list``, or null unless it parsed exactly one valid array."""
    has_valid_sentinels = F.map_keys(parsed["sealed"]) == F.array(*_sentinels(text))
    return F.when(
        parsed["problem"].isNull() & has_valid_sentinels,
        F.get(F.map_values(parsed["sealed"]), 0),
    )


def _wrap_in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def parse_with_sentinels(text: Column, schema: StructType) -> Column:
    """Parse the text with ``schema``, for ``extract_valid_record`` to validate in a later column.

    Faster than ``parse_strictly`` because keys that are not in ``schema`` are skipped.
    """
    fields = ",".join(
        f"`{field.name}`:{field.dataType.simpleString()}" for field in schema
    )
    return _parse_list(_wrap_in_brackets(text), text, f"struct<{fields}>")


def extract_valid_record(parsed: Column, text: Column) -> Column:
    """Extract the struct from the result of ``parse_with_sentinels``.

    Returns null unless the text is exactly one object that matches the schema.
    """
    return let(
        _extract_valid_items(parsed, text),
        lambda items: F.when(F.size(items) == 1, items[0]),
    )


def split_values(text: Column) -> Column:
    """Split a JSON array into its elements, treating any other value as a single element.

    Returns a struct of single-line ``texts`` and an ``all_objects`` flag, or null for invalid JSON.
    Key order is preserved. So is number formatting, because numbers pass through the parser as
    strings tagged with the text's checksum.
    """
    is_array = text.rlike(r"\A\s*+\[")
    array_json = F.when(is_array, text).otherwise(_wrap_in_brackets(text))

    def split(array: Column) -> Column:
        as_objects = _parse_list(array, text, "struct<>")

        def build_result(texts: Column) -> Column:
            all_objects = as_objects["problem"].isNull() & F.forall(texts, F.isnotnull)
            is_valid = texts.isNotNull() & (is_array | (F.size(texts) == 1))
            return F.when(is_valid, struct_of(texts=texts, all_objects=all_objects))

        return let(
            let(
                _parse_list(array, text, "string"),
                lambda x: _extract_valid_items(x, text),
            ),
            build_result,
        )

    def split_preserving_numbers(marker: Column) -> Column:
        def unquote_numbers(line: Column) -> Column:
            without_prefixes = F.replace(line, F.concat(F.lit('"'), marker))
            return F.replace(without_prefixes, F.concat(marker, F.lit('"')))

        quoted_result = let(quote_numbers(array_json, marker), split)
        return let(
            quoted_result,
            lambda x: x.withField("texts", F.transform(x["texts"], unquote_numbers)),
        )

    with_original_numbers = let(
        F.concat(F.lit("#"), F.xxhash64(text), F.lit("#")), split_preserving_numbers
    )
    return F.when(text.rlike(_REFORMATTED_NUMBER), with_original_numbers).otherwise(
        let(array_json, split)
    )


def quote_numbers(text: Column, marker: Column | str = "") -> Column:
    """Convert each JSON number to a string wrapped in ``marker`` to preserve its formatting.

    The result is valid JSON if and only if the input is.
    """
    replacement = F.concat(*map(F.lit, ('$1"', marker, "$2", marker, '"')))
    return F.regexp_replace(text, F.lit(_UP_TO_NUMBER), replacement)
