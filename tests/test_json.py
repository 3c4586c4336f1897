"""Test strict JSON parsing against Python's parser. All malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rosterfold import schemas
from rosterfold.operators import staging, validation
from rosterfold.operators.deliveries import (
    build_file_log,
    extract_valid_records,
    split_files,
)
from rosterfold.operators.json_fields import extract_json_fields, parse_documents
from rosterfold.operators.typed_json import parse_typed_lines
from rosterfold.schemas import TEXT
from tests.awkward_tables import MALFORMED_JSON
from tests.support import raw_2, rows, table, collect_tuples, utc

SCHEMA = schemas.record(a=TEXT, items=schemas.records(b=TEXT))
INVALID = object()


def parse_strict_json(text, **options):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant, **options)
    except ValueError:
        return INVALID


def parse_with_raw_numbers(text):
    """Parse JSON, representing each number as a tuple of its original characters."""
    return parse_strict_json(text, parse_int=tuple, parse_float=tuple)


def get_string_field(record, key):
    value = record.get(key) if isinstance(record, dict) else None
    if isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


@pytest.fixture(scope="module")
def mangled():
    """Return JSON strings fuzzed with random insertions and deletions, plus fixed edge cases."""
    rng = random.Random(0)
    seeds = [
        '{"a": "x\\"1.50", "items": [{"b": 12.50}, 3, null, {"b": "[y"}], "z": [1e3, {"k": true}]}',
        '{"a": 10, "items": [{"b": false}], "z": "\\u00e9"}',
        '[{"a": "p"}, {"items": {"b": 1}}]',
    ]
    texts = []
    for _ in range(3000):
        characters = list(rng.choice(seeds))
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(characters))
            inserted = rng.choice(["", *'{}[],:"\\ \t1.e'])
            characters[index : index + rng.randint(0, 1)] = inserted
        texts.append("".join(characters))
    injections = [
        '{}],"x":[{}',
        '{}]},"sealed":{"x":[{}',
        "{}]}}",
        '[{}],"x":[]',
        '{"_seal":"x"}',
    ]
    numbers = [
        '[{"a": 1.50, "z": [1e2, 1e400, -0, 12345678901234567890.5]}]',
        '{"a":1.5,2.5:1}',
    ]
    return [
        *texts,
        *MALFORMED_JSON,
        *injections,
        *numbers,
        '{"a": 1, "a": 2.0}',
        '{"A": "x"}',
    ]


def test_document_must_be_exactly_one_json_value(spark, mangled):
    actual_df = parse_documents(raw_2(spark, *mangled)).select(
        "json_line", F.isnull("document")
    )
    assert dict(collect_tuples(actual_df)) == {
        text: parse_strict_json(text) is INVALID for text in mangled
    }


def test_extracted_scalars_preserve_original_text(spark, mangled):
    for row in rows(extract_json_fields(raw_2(spark, *mangled), SCHEMA)):
        value = parse_strict_json(row["json_line"], parse_int=str, parse_float=str)
        items = value.get("items") if isinstance(value, dict) else None
        expected_items = (
            [{"b": get_string_field(item, "b")} for item in items]
            if isinstance(items, list)
            else []
        )
        expected = (
            isinstance(value, dict),
            get_string_field(value, "a"),
            expected_items,
        )
        assert (row["is_record"], row["a"], row["items"]) == expected, row["json_line"]


def test_record_extraction_is_all_or_nothing_per_file(spark, mangled):
    texts = set(mangled)
    files_df = table(
        spark, "source_2_files", *({"file_path": t, "file_text": t} for t in texts)
    )
    loaded_df = build_file_log(split_files(files_df)).dropna(subset="records")
    actual = {text: [] for (text,) in collect_tuples(loaded_df, "file_path")}
    for text, _, line in collect_tuples(
        extract_valid_records(files_df), "file_path", "record_no", "json_line"
    ):
        assert "\n" not in line
        actual[text].append(parse_with_raw_numbers(line))

    parsed = {
        t: value if isinstance(value := parse_with_raw_numbers(t), list) else [value]
        for t in texts
    }
    expected = {
        t: items
        for t, items in parsed.items()
        if all(isinstance(i, dict) for i in items)
    }
    assert actual == expected


def test_long_line_is_not_truncated(spark):
    about = 'He said "1.0". ' * 50_000
    fields_df = extract_json_fields(
        raw_2(spark, {"items": [{"b": about}], "a": 1.0}), SCHEMA
    )
    assert collect_tuples(fields_df, "a", "items.b") == [("1.0", [about])]


@pytest.mark.parametrize(
    "field",
    [
        f'"about": "{"x" * 21_000_000}"',
        f'"z": {"9" * 1200}',
        f'"z": {"[" * 1100}{"]" * 1100}',
    ],
    ids=["long string", "long number", "deep nesting"],
)
def test_oversized_line_is_staged_and_not_marked_invalid(spark, field):
    raw_df = raw_2(spark, f'{{"linkedin_id": "a", {field}}}')
    assert collect_tuples(
        staging.stage_source_2(raw_df, utc(2026, 2, 5)), "linkedin_id"
    ) == [("a",)]
    assert collect_tuples(
        validation.flag_source_2_rejections(raw_df), "rejection.error"
    ) == [(None,)]
    with pytest.raises(PySparkException, match="beyond the limits"):
        parse_documents(raw_df).filter("document IS NULL").count()


def test_typed_lines_reject_type_mismatches(spark):
    statuses = {
        '{"unknown": [1], "linkedinid": 5, "skills": [null], "experienceList": [null]}': "loaded",
        '{"linkedinNumID": -9223372036854775808, "lastUpdated": "2026-01-19"}': "loaded",
        '{"linkedinID": "a", "_seal": 1, "sealed": 2, "problem": 3}': "loaded",
        " \t\r": "blank",
        '{"id": 5}': "bad",
        '{"linkedinNumID": 9223372036854775808}': "bad",
        '{"linkedinNumID": 5.0}': "bad",
        '{"linkedinNumID": "5"}': "bad",
        '{"lastUpdated": 1700000000}': "bad",
        '{"lastUpdated": "2026"}': "bad",
        '{"computed_likelyToExplore": "true"}': "bad",
        '{"skills": "sql"}': "bad",
        '{"locationDetails": []}': "bad",
        '{"experienceList": [{"positionList": [{"startDate": "soon"}]}]}': "bad",
        "[{}]": "bad",
    }
    typed_df = parse_typed_lines(raw_2(spark, *statuses), schemas.SOURCE_1_FEED)
    assert dict(collect_tuples(typed_df, "json_line", "status")) == statuses
    assert collect_tuples(typed_df.select("record.lastupdated").dropna()) == [
        (utc(2026, 1, 19),)
    ]


def test_timestamps_accept_iso_formats_and_default_to_utc(spark):
    times = [
        "02:30",
        "02:30Z",
        "02:30:00.0",
        "04:30+0200",
        "04:30:00+02",
        "01:30:00.000000-01:00",
    ]
    lines_df = raw_2(spark, *({"lastUpdated": f"2025-03-09T{time}"} for time in times))
    actual = collect_tuples(
        parse_typed_lines(lines_df, schemas.SOURCE_1_FEED), "record.lastupdated"
    )
    assert actual == [(utc(2025, 3, 9, 2, 30),)] * len(times)
