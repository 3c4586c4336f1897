"""Tests for the main build, refresh, release gate and other jobs that write people tables."""

import json

import pytest

from rosterfold.operators import gates, staging, validation
from rosterfold.operators.export import build_serving_documents
from rosterfold.plans import build, curation, refresh
from rosterfold.queries.dataset import RUN_TIME, Dataset
from rosterfold.sources.table import Table
from tests.support import (
    assert_same_rows,
    make_json_rows,
    get_executed_plan,
    raw_2,
    rows,
    table,
    collect_tuples,
    utc,
    write_rows,
)

TABLES = (build.STAGED_1, build.STAGED_2, build.CANONICAL, build.EXPORT)
OPEN_JOB = [{"positionlist": [{"startdate": utc(2025, 2, 5)}]}]
SOURCE_1_ROWS = [
    {"linkedinid": "a", "fullname": "Ada", "experiencelist": OPEN_JOB},
    {"linkedinid": "b"},
]
SOURCE_2_ROWS = [{"linkedin_id": "b", "name": "Old"}] * 2 + [
    {"linkedin_id": "c", "name": "Cy"}
]


@pytest.fixture
def sources(tmp_path):
    return (
        write_rows(tmp_path / "one.parquet", "raw_source_1", SOURCE_1_ROWS),
        write_rows(
            tmp_path / "two.parquet", "raw_source_2", make_json_rows(*SOURCE_2_ROWS)
        ),
    )


def list_existing_tables(spark, output_dir):
    return [name for name in TABLES if Table(spark, f"{output_dir}/{name}").exists()]


def read_table(spark, output_dir, name):
    return Table(spark, f"{output_dir}/{name}").read()


def test_rerun_after_interruption_matches_clean_build(
    spark, tmp_path, sources, stop_after
):
    def run(output_dir):
        return build.build_people_canonical(
            spark, *sources, output_dir, RUN_TIME
        ).rows_or_raise()

    with stop_after(2):
        run(tmp_path / "stopped")
    assert list_existing_tables(spark, tmp_path / "stopped") == [
        build.STAGED_1,
        build.STAGED_2,
    ]
    assert_same_rows(run(tmp_path / "stopped"), run(tmp_path / "clean"))
    for name in TABLES:
        assert_same_rows(
            *(read_table(spark, tmp_path / run, name) for run in ("stopped", "clean"))
        )
    assert_same_rows(
        spark.table(build.EXPORT), read_table(spark, tmp_path / "clean", build.EXPORT)
    )


def test_build_validation_matches_standalone_validation(
    spark, tmp_path, awkward_folder
):
    dataset = Dataset(spark, awkward_folder)
    paths = dataset.path("raw_source_1"), dataset.path("raw_source_2")
    actual = build.build_people_canonical(spark, *paths, tmp_path, RUN_TIME).figures[
        "validation"
    ]
    expected = rows(
        validation.validate_sources(dataset.raw_1(), dataset.raw_2()).orderBy("source")
    )
    assert actual == [
        {name: n for name, n in row.items() if n is not None} for row in expected
    ]


@pytest.mark.parametrize(
    ("fail_fast", "expected"), [(False, [build.STAGED_1]), (True, [])]
)
@pytest.mark.parametrize("exists", [True, False])
def test_build_fails_on_missing_or_empty_source_2(
    spark, tmp_path, sources, exists, fail_fast, expected
):
    source_2_path = tmp_path / "nothing.parquet"
    if exists:
        write_rows(source_2_path, "raw_source_2", [])
    result = build.build_people_canonical(
        spark, sources[0], str(source_2_path), tmp_path, RUN_TIME, fail_fast
    )
    assert [failure.split(":")[0] for failure in result.failures] == ["read source 2"]
    assert list_existing_tables(spark, tmp_path) == expected


def test_refresh_is_atomic_and_idempotent(spark, tmp_path, sources, stop_after):
    build.build_people_canonical(spark, *sources, tmp_path, RUN_TIME)
    updates = [{"linkedin_id": "b", "name": "New"}, {"linkedin_id": "d", "name": "Di"}]
    files_df = table(
        spark, "source_2_files", {"file_path": "f", "file_text": json.dumps(updates)}
    )
    folders_before = [Table(spark, tmp_path / name).folders() for name in TABLES]
    for n_commits in range(4):
        with stop_after(n_commits):
            refresh.refresh_canonical(files_df, tmp_path, RUN_TIME)
        assert [
            Table(spark, tmp_path / name).folders() for name in TABLES
        ] == folders_before
    for _ in range(2):
        refresh.refresh_canonical(files_df, tmp_path, RUN_TIME)

    updated_sources = table(spark, "raw_source_1", *SOURCE_1_ROWS), raw_2(
        spark, SOURCE_2_ROWS[2], *updates
    )
    canonical = Table(spark, tmp_path / build.CANONICAL)
    assert_same_rows(
        canonical.read(), build.build_canonical_from_raw(*updated_sources, RUN_TIME)
    )
    assert_same_rows(
        read_table(spark, tmp_path, build.EXPORT),
        build_serving_documents(canonical.read()),
    )
    staged_df = read_table(spark, tmp_path, build.STAGED_2)
    assert collect_tuples(staged_df, "linkedin_id") == [("b",), ("c",), ("d",)]
    assert "Exchange" not in get_executed_plan(canonical.read())


def test_recomputing_derived_fields_updates_experience_for_current_jobs(
    spark, tmp_path
):
    source_1_df = table(spark, "raw_source_1", SOURCE_1_ROWS[0])
    merged_df = build.build_canonical_from_raw(source_1_df, raw_2(spark), RUN_TIME)
    recomputed_df = build.recompute_derived_fields(
        Table(spark, tmp_path).replace(merged_df), utc(2027, 2, 5)
    )
    assert collect_tuples(recomputed_df, "derived_fields.years_of_experience") == [
        (2.0,)
    ]
    assert_same_rows(
        recomputed_df.drop("derived_fields"), merged_df.drop("derived_fields")
    )


def test_merge_preserves_first_seen_at_and_increments_version_on_change(
    spark, tmp_path
):
    def merge(run_time, *people):
        staged_df = staging.stage_source_1(table(spark, "raw_source_1", *people))
        merged_df = curation.store_merged({"source_1": staged_df}, tmp_path, run_time)
        provenance_df = merged_df.select("linkedin_id", "provenance.*")
        return collect_tuples(
            provenance_df, "linkedin_id", "first_seen_at", "record_version"
        )

    next_run_time = utc(2027, 2, 5)
    people = [SOURCE_1_ROWS[0], SOURCE_1_ROWS[1] | {"about": ""}, {"linkedinid": "c"}]
    merge(RUN_TIME, *SOURCE_1_ROWS)
    for _ in range(2):
        assert merge(next_run_time, *people) == [
            ("a", RUN_TIME, 1),
            ("b", RUN_TIME, 2),
            ("c", next_run_time, 1),
        ]


def test_quality_gate_promotes_only_valid_tables(spark, tmp_path):
    def build_and_promote(*people):
        source_1_df = table(spark, "raw_source_1", *people)
        merged_df = build.build_canonical_from_raw(source_1_df, raw_2(spark), RUN_TIME)
        return build.promote_if_valid(merged_df, tmp_path)

    assert not build_and_promote(SOURCE_1_ROWS[0]).failures
    failed_result = build_and_promote(
        {"linkedinid": "x", "fullname": "", "linkedinfollowers": -1}
    )
    assert failed_result.failures == ["sane_counts: 1 violations"]
    assert collect_tuples(
        read_table(spark, tmp_path, build.RELEASED), "linkedin_id"
    ) == [("a",)]
    assert read_table(spark, tmp_path, build.VERDICTS).filter("NOT passed").count() == 1


def test_quality_gate_promotes_exactly_the_validated_rows(spark, tmp_path):
    nondeterministic_df = spark.range(1).selectExpr(
        "unix_micros(current_timestamp()) AS now"
    )
    rule = gates.GateRule("clock", "max(now)", tolerated_share=float("inf"))
    report_df = build.promote_if_valid(
        nondeterministic_df, tmp_path, [rule]
    ).rows_or_raise()
    assert collect_tuples(
        read_table(spark, tmp_path, build.RELEASED)
    ) == collect_tuples(report_df, "violations")


def test_quality_gate_applies_parsed_rules_to_any_table(spark):
    rules = gates.parse_rules("""
        [mostly_positive]
        violations = "count_if(id < 1)"
        tolerated_share = 0.2

        [nearly_all_small]
        violations = "count_if(id > 7)"
        tolerated_share = 0.2

        [nothing_huge]
        violations = "sum(CASE WHEN id > 99 THEN 1 END)"
        """)
    assert collect_tuples(gates.quality_gate(spark.range(10), rules)) == [
        ("mostly_positive", 10, 1, True),
        ("nearly_all_small", 10, 2, False),
        ("nothing_huge", 10, 0, True),
    ]


def test_valid_and_quarantined_rows_reconcile_with_input(
    spark, tmp_path, awkward_folder
):
    dataset = Dataset(spark, awkward_folder)
    quarantined_rows = rows(
        curation.quarantine_records(dataset.raw_1(), dataset.raw_2(), tmp_path)
    )
    source_columns = (
        ("source_1", "line_no", "about"),
        ("source_2", "row_no", "json_line"),
    )
    for source, id_column, column in source_columns:
        raw_by_id = {
            row[id_column]: row for row in rows(dataset.table(f"raw_{source}"))
        }
        for rejected in (row for row in quarantined_rows if row["source"] == source):
            payload = json.loads(rejected["payload"])
            original = raw_by_id.pop(rejected["row_id"])
            assert (payload.keys(), payload[column]) == (
                original.keys(),
                original[column],
            )
        assert_same_rows(
            read_table(spark, tmp_path, f"valid_{source}"), list(raw_by_id.values())
        )


def test_quarantines_records_with_invalid_member_numbers(spark, tmp_path):
    source_1_df = table(
        spark, "raw_source_1", {"linkedinid": "old", "linkedinnumid": 7}, {"id": "x"}
    )
    renamed_profile = {"linkedin_id": "new", "linkedin_num_id": " 07"}
    source_2_df = raw_2(spark, renamed_profile, {"linkedin_num_id": "n/a"})
    normalized = {
        "source_1": staging.normalize_source_1(
            source_1_df, staging.STAGED_COLUMNS_WITH_NUMBER
        ),
        "source_2": staging.normalize_source_2(
            source_2_df, RUN_TIME, staging.STAGED_COLUMNS_WITH_NUMBER
        ),
    }
    merged_df = curation.store_merged_on_member_number(normalized, tmp_path)
    columns = ("linkedin_num_id", "source_1_slug", "source_2_slug")
    assert collect_tuples(merged_df, *columns) == [(7, "old", "new")]
    quarantined_df = read_table(spark, tmp_path, "without_number")
    assert collect_tuples(quarantined_df, "source_system", "error", "raw_value") == [
        ("source_1", "NULL_VALUE", ""),
        ("source_2", "INVALID_INT64", "n/a"),
    ]


def test_quarantines_contacts_with_missing_keys(spark, tmp_path):
    contacts_df = table(
        spark, "raw_source_3", {"profile_url": "x/in/a"}, {"profile_url": "x/in/"}
    )
    assert collect_tuples(
        curation.store_source_3(contacts_df, tmp_path), "linkedin_id"
    ) == [("a",)]
    assert collect_tuples(
        read_table(spark, tmp_path, "keyless_source_3"), "contact_id"
    ) == [(2,)]


def test_reports_missing_columns_and_type_mismatches(spark):
    updates_df = table(
        spark, "profile_updates", {"linkedin_id": "a", "source_system": "source_9"}
    )
    drifted_df = updates_df.drop("last_updated").withColumn(
        "followers", updates_df.followers.cast("string")
    )
    report_df = validation.check_table(
        drifted_df, "updates", validation.FLAT_PROFILE_EXPECTATIONS
    )
    assert collect_tuples(report_df, "field", "rule", "violations") == [
        ("followers", "column_type", 1),
        ("last_updated", "missing_column", 1),
        ("linkedin_id", "required", 0),
        ("source_system", "enum", 1),
    ]
