"""Validate raw data before staging. Each check reads its input once and shuffles only counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from rosterfold import schemas
from rosterfold.functions import errors
from rosterfold.functions import json_values as J
from rosterfold.functions.dates import parse_instant, parse_month
from rosterfold.functions.json_parsing import (
    parse_with_sentinels,
    quote_numbers,
    extract_valid_record,
)
from rosterfold.functions.nested import explode_structs, let, non_null, struct_of
from rosterfold.functions.text import to_int64
from rosterfold.operators.json_fields import (
    compute_once,
    extract_json_fields,
    parse_records,
)
from rosterfold.operators.staging import OPEN_ENDED
from rosterfold.schemas import KEY, MEMBER_NUMBER, SOURCE_1, SOURCE_2, TEXT

# Target type -> (string conversion function, error code for a failed conversion).
_CONVERSIONS = {
    "bigint": (to_int64, errors.INVALID_INT64),
    "timestamp": (parse_instant, errors.INVALID_TIMESTAMP),
}


def _count_missing(source: str, is_missing: Mapping[str, Column]) -> list[Column]:
    return [
        F.lit(source).alias("source"),
        F.count("*").alias("total_rows"),
        *(
            F.count_if(condition).alias(f"missing_{field}")
            for field, condition in is_missing.items()
        ),
    ]


def count_missing_in_source_1() -> list[Column]:
    """Return aggregates that count source 1's raw rows and missing values per critical field."""
    is_missing = {
        KEY: F.isnull("linkedinid"),
        "name": F.isnull("fullname"),
        "last_updated": F.isnull("lastupdated"),
        # A single nested field is null exactly when the array is, and avoids reading the others.
        "experience": F.isnull("experiencelist.companyid"),
    }
    return _count_missing(SOURCE_1, is_missing)


def count_missing_in_source_2() -> list[Column]:
    """Return aggregates that count source 2's raw rows and missing values per critical field.

    The input must have ``json_line`` and its extracted key, ``name`` and ``experience``.
    """
    # Reparse only the few lines with no jobs, to check whether the raw experience value is null.
    json_line = F.col("json_line")
    parsed = parse_with_sentinels(json_line, schemas.record(experience=TEXT))
    experience = let(parsed, lambda result: extract_valid_record(result, json_line))[
        "experience"
    ]
    is_missing = {
        KEY: F.isnull(KEY),
        "name": F.isnull("name"),
        "experience": F.when(F.size("experience") == 0, experience.isNull()),
    }
    return _count_missing(SOURCE_2, is_missing)


def validate_sources(raw_source_1: DataFrame, raw_source_2: DataFrame) -> DataFrame:
    """Count rows and missing critical fields in both sources.

    A malformed line counts as missing every field.
    """
    schema = schemas.record(linkedin_id=TEXT, name=TEXT, experience=schemas.records())
    source_1_counts = raw_source_1.agg(*count_missing_in_source_1())
    source_2_counts = extract_json_fields(raw_source_2, schema).agg(
        *count_missing_in_source_2()
    )
    return source_1_counts.unionByName(source_2_counts, allowMissingColumns=True)


def count_cast_failures(raw_source_2: DataFrame) -> DataFrame:
    """Count the non-null values and staging cast failures for each typed field of source 2."""
    integer_fields = (MEMBER_NUMBER, "connections", "followers")
    schema = schemas.record(
        **dict.fromkeys(integer_fields, TEXT),
        experience=schemas.records(start_date=TEXT, end_date=TEXT),
    )
    checks = {
        name: (F.array(name), lambda text: to_int64(text).isNull())
        for name in integer_fields
    }
    checks["experience[].start_date"] = (
        F.col("experience.start_date"),
        lambda text: parse_month(text).isNull(),
    )
    checks["experience[].end_date"] = (
        F.col("experience.end_date"),
        lambda text: (text != OPEN_ENDED) & parse_month(text).isNull(),
    )

    def count_elements(values: Column) -> Column:
        return F.coalesce(F.sum(F.size(values)), F.lit(0))

    counts = (
        struct_of(
            field=F.lit(field),
            present=count_elements(F.array_compact(values)),
            failed=count_elements(F.filter(F.array_compact(values), fails_cast)),
        )
        for field, (values, fails_cast) in checks.items()
    )
    report = extract_json_fields(raw_source_2, schema).select(explode_structs(counts))
    return report.withColumn("failure_rate", F.try_divide("failed", "present"))


@dataclass(frozen=True)
class CastSpec:
    """A cast from the string ``column`` to a ``bigint`` or ``timestamp`` column called ``name``."""

    column: str
    name: str
    to: str


SOURCE_3_CASTS = (
    CastSpec("member_number", MEMBER_NUMBER, "bigint"),
    CastSpec("network_size", "connections", "bigint"),
    CastSpec("refreshed_at", "last_updated", "timestamp"),
)


def coerce_with_errors(df: DataFrame, casts: Sequence[CastSpec]) -> DataFrame:
    """Add the typed columns and record each failed cast in ``normalization_errors``."""
    typed_cols, error_cols = {}, []
    for cast in casts:
        convert, error_code = _CONVERSIONS[cast.to]
        typed_cols[cast.name] = convert(F.col(cast.column))
        error_cols.append(
            errors.cast_error(
                F.col(cast.column), typed_cols[cast.name], cast.name, error_code
            )
        )
    return df.withColumns({**typed_cols, "normalization_errors": non_null(error_cols)})


def flag_source_1_rejections(raw: DataFrame) -> DataFrame:
    """Add ``rejection`` with the row's validation error, or null if the row is valid."""
    return raw.withColumn("rejection", errors.null_error(F.col("linkedinid"), KEY))


def flag_source_2_rejections(raw: DataFrame) -> DataFrame:
    """Add ``rejection`` with the row's first validation error, or null if the row is valid."""
    member_number = F.col(MEMBER_NUMBER)
    rejection = F.coalesce(
        errors.error_if(~F.col("is_record"), "json_line", errors.INVALID_JSON),
        errors.null_error(F.col(KEY), KEY),
        errors.cast_error(
            member_number, to_int64(member_number), MEMBER_NUMBER, errors.INVALID_INT64
        ),
    )
    parsed = extract_json_fields(
        raw, schemas.record(linkedin_id=TEXT, linkedin_num_id=TEXT)
    )
    return parsed.select(*raw.columns, rejection.alias("rejection"))


def without_number(normalized: DataFrame) -> DataFrame:
    """Return normalized records whose member number is missing or invalid, with the error."""
    raw_number = F.col("raw_number")
    error = F.coalesce(
        errors.null_error(raw_number, MEMBER_NUMBER),
        errors.cast_error(
            raw_number, F.col(MEMBER_NUMBER), MEMBER_NUMBER, errors.INVALID_INT64
        ),
    )
    invalid = normalized.filter(F.col(MEMBER_NUMBER).isNull()).withColumn(
        "problem", error
    )
    return invalid.select("source_system", "row_id", KEY, "problem.*")


@dataclass(frozen=True)
class FeedExpectations:
    """Validation rules for a JSON feed: required keys and the expected JSON type per key."""

    required: Sequence[str]
    kinds: Mapping[str, str]


@dataclass(frozen=True)
class TableExpectations:
    """Validation rules for a table: column types, non-nullable columns and allowed values."""

    types: Mapping[str, str]
    required: Sequence[str]
    allowed: Mapping[str, Sequence[str]]


SOURCE_2_EXPECTATIONS = FeedExpectations(
    required=(KEY, MEMBER_NUMBER, "name"),
    kinds={
        **dict.fromkeys((KEY, "name", "position"), J.STR),
        **dict.fromkeys(("connections", "followers"), J.INT),
        **dict.fromkeys(("experience", "education", "certifications"), J.LIST),
    },
)
FLAT_PROFILE_EXPECTATIONS = TableExpectations(
    types={
        **dict.fromkeys(
            (KEY, "source_system", "full_name", "headline", "about"), "string"
        ),
        "location_display": "string",
        "connections": "bigint",
        "followers": "bigint",
        "last_updated": "timestamp",
    },
    required=(KEY, "last_updated"),
    allowed={"source_system": (SOURCE_1, SOURCE_2)},
)


def _count_violations(
    df: DataFrame, table_name: str, rules: Sequence[tuple[str, str, Column]]
) -> DataFrame:
    counts = (
        struct_of(
            table_name=F.lit(table_name),
            field=F.lit(field),
            rule=F.lit(rule),
            checked=F.count("*"),
            violations=F.count_if(is_violation),
        )
        for field, rule, is_violation in rules
    )
    return df.select(explode_structs(counts))


def check_feed(
    lines: DataFrame, table_name: str, expected: FeedExpectations
) -> DataFrame:
    """Count a JSON feed's violations per field and rule."""
    schema = schemas.record(
        **dict.fromkeys((*expected.required, *expected.kinds), VariantType())
    )
    record = F.col("record")
    quoted_record = F.try_parse_json(quote_numbers(F.col("json_line")))
    records = compute_once(parse_records(lines, schema), "record", record).filter(
        record.isNotNull()
    )

    def has_wrong_type(key: str, expected_type: str) -> Column:
        actual_type = J.json_kind(record[key])
        is_mismatch = ~actual_type.isin(expected_type, J.NULL)
        if expected_type != J.INT:
            return is_mismatch
        # An integer wider than 64 bits can only be distinguished from a float by its raw text.
        is_integer = J.get_member(quoted_record, key, "string").rlike(r"\A-?[0-9]+\z")
        return F.when(actual_type == J.FLOAT, ~is_integer).otherwise(is_mismatch)

    rules = [(key, "required", J.is_missing(record[key])) for key in expected.required]
    rules += [
        (key, "type", has_wrong_type(key, json_type))
        for key, json_type in expected.kinds.items()
    ]
    return _count_violations(records, table_name, rules)


def check_table(
    df: DataFrame, table_name: str, expected: TableExpectations
) -> DataFrame:
    """Count a table's violations per column and rule.

    A column that is missing or has the wrong type is reported as ``missing_column`` or
    ``column_type`` on every row, and its other rules are skipped.
    """
    actual_types = dict(df.dtypes)
    schema_errors = {
        column: "column_type" if column in actual_types else "missing_column"
        for column, expected_type in expected.types.items()
        if actual_types.get(column) != expected_type
    }
    rules = [(column, "required", F.isnull(column)) for column in expected.required]
    rules += [
        (column, "enum", ~F.col(column).isin(*allowed))
        for column, allowed in expected.allowed.items()
    ]
    rules = [rule for rule in rules if rule[0] not in schema_errors]
    rules += [(column, error, F.lit(True)) for column, error in schema_errors.items()]
    return _count_violations(df, table_name, rules)
