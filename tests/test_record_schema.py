"""Test schema validation against a Python reference implementation and on invalid tables."""

import pytest
from pyspark.sql import functions as F

from rosterfold.functions.portfolio import PORTFOLIOS
from rosterfold.operators import record_schema, staging
from rosterfold.plans.build import check_schema
from rosterfold.plans.refresh import merge_people
from rosterfold.queries.canonical import check_canonical_schema
from rosterfold.queries.dataset import RUN_TIME, Dataset
from rosterfold.sources.table import read_stored, store
from tests.support import raw_2, rows, table, collect_tuples


def get_field_values(record, field_path):
    values = [record]
    for segment in field_path.split("."):
        values = [value and value[segment.removesuffix("[]")] for value in values]
        if segment.endswith("[]"):
            values = [item for items in values for item in items or []]
    return values


@pytest.fixture(scope="module")
def people(spark, tmp_path_factory):
    source_1_df = table(
        spark, "raw_source_1", {"linkedinid": "a", "skills": ["x", "y"]}
    )
    source_2_df = raw_2(spark, {"linkedin_id": ""})
    staged_dfs = staging.stage_source_1(source_1_df), staging.stage_source_2(
        source_2_df, RUN_TIME
    )
    return store(merge_people(*staged_dfs, RUN_TIME), tmp_path_factory.mktemp("people"))


def test_violation_counts_match_python_reference(spark, awkward_folder):
    records = rows(Dataset(spark, awkward_folder).canonical())
    report = collect_tuples(check_canonical_schema(spark, awkward_folder))
    assert len({row[:2] for row in report}) == 20 and any(
        row[3] > row[4] > 0 for row in report
    )
    for field, rule, *counts in report:
        allowed = (
            None,
            *(PORTFOLIOS if "portfolio" in field else ("source_1", "source_2")),
        )
        checked = [
            (r["linkedin_id"], value)
            for r in records
            for value in get_field_values(r, field)
        ]
        violating_keys = [
            key
            for key, v in checked
            if (v not in allowed if rule == "enum" else v is None)
        ]
        assert counts == [
            len(checked),
            len(violating_keys),
            len(set(violating_keys)),
        ], (field, rule)


def test_vendor_nulls_are_reported_without_failing_validation(spark, tmp_path, people):
    assert not check_schema(people, tmp_path).failures
    assert collect_tuples(read_stored(spark, f"{tmp_path}/schema_violations")) == [
        ("", "computed_signals", "not_null"),
        ("a", "identity_sources[].last_updated", "not_null"),
    ]


def test_missing_fields_and_wrong_types_are_reported_at_any_depth(tmp_path, people):
    without_source_system = F.transform(
        "identity_sources", lambda entry: entry.dropFields("source_system")
    )
    column_overrides = {
        "identity_sources": without_source_system,
        "location": F.col("location").withField(
            "location_ids", F.array(F.lit("7"), F.lit(None))
        ),
        "skills": F.array_join("skills", ","),
        "provenance": F.col("provenance").withField(
            "source_systems", F.lit(["SOURCE_1"])
        ),
        "checked_0": F.lit("a further column"),
    }
    result = check_schema(
        people.withColumns(column_overrides).drop("identity"), tmp_path
    )
    assert sorted(result.failures) == [
        "enum:provenance.source_systems[]: 2 violations",
        "identity is missing",
        "identity_sources[].source_system is missing",
        "location.location_ids[] is string, not long",
        "required:identity: 2 violations",
        "required:identity_sources[].source_system: 2 violations",
        "skills is string, not array",
    ]
    assert ("location.location_ids[]", "not_null", 4, 2, 2) in collect_tuples(
        result.rows
    )
    assert ("skills[]", "not_null", 0, 0, 0) in collect_tuples(result.rows)


def test_null_key_counts_as_violation_but_not_as_affected_person(people):
    null_key_df = people.withColumn("linkedin_id", F.lit(None).cast("string"))
    counts_df = record_schema.count_violations(
        null_key_df, record_schema.build_field_constraints()
    )
    assert ("linkedin_id", "required", 2, 2, 0) in collect_tuples(counts_df)
