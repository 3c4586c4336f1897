"""Test source validation, profiling and reconciliation queries against hand-computed results."""

import json
from datetime import date

from rosterfold.queries import deliveries, identities, merging, quality
from tests.support import make_json_rows, utc

# Key "a" appears twice in each source and "" three times in source 2; some rows have no key.
TABLES_WITH_DUPLICATES = {
    "raw_source_1": [
        {"linkedinid": "a"},
        *({"linkedinid": key, "lastupdated": utc(2025, 1, 1)} for key in ("a", "A")),
        {},
    ],
    "raw_source_2": make_json_rows(
        {"linkedin_id": "a", "name": "Two\t gaps"},
        {"linkedin_id": "a", "name": "One gap"},
        *[{"linkedin_id": ""}] * 3,
        {"name": "No  key"},
        "cut off",
    ),
}


def test_duplicate_keys_reports_join_fanout(answer):
    assert answer(quality.duplicate_keys, **TABLES_WITH_DUPLICATES) == [
        ("", 0, 3, 3),
        ("a", 2, 2, 4),
    ]


def test_counts_layer_rows_without_materializing_layers(answer):
    assert dict(answer(quality.layer_counts, **TABLES_WITH_DUPLICATES)) == {
        "raw_source_1": 4,
        "raw_source_2": 7,
        "stg_source_1": 3,
        "stg_source_2": 5,
        "people_canonical": 8,
    }


def test_errors_are_counted_before_and_after_join_fanout(answer):
    assert answer(quality.error_distribution, **TABLES_WITH_DUPLICATES) == [
        ("full_name", "EXTRA_WHITESPACE", 2, 2, 1),
        ("last_updated", "NULL_VALUE", 2, 2, 1),
        ("linkedin_id", "NULL_VALUE", 3, 0, 0),
    ]


def test_key_overlap_compares_exact_and_normalized_keys(answer):
    source_1_rows = [
        {"linkedinid": "a", "linkedinnumid": 7},
        {"linkedinid": "a"},
        {"linkedinid": ""},
    ]
    source_2_rows = make_json_rows(
        {"linkedin_id": "a", "linkedin_num_id": 7},
        {"linkedin_id": " A", "linkedin_num_id": "07", "name": "", "id": {}},
    )
    assert answer(
        quality.key_overlap, raw_source_1=source_1_rows, raw_source_2=source_2_rows
    ) == [
        ("id", 0, 0, 0, 0),
        ("name", 0, 1, 0, 0),
        ("number", 0, 1, 1, 1),
        ("slug", 1, 1, 1, 2),
        ("slug_folded", 1, 0, 1, 4),
    ]


def test_conflicts_compare_last_rows_and_treat_empty_strings_as_values(answer):
    last_row = {"linkedinid": "a", "fullname": "Ada V", "headline": "", "about": ""}
    source_1_rows = [
        {"linkedinid": "a", "firstname": "Earlier"},
        last_row,
        {"linkedinid": "alone"},
    ]
    source_2_rows = make_json_rows(
        {"linkedin_id": "a", "name": "Ada  V", "position": "Cook", "followers": 0}
    )
    actual = answer(
        quality.source_conflicts, raw_source_1=source_1_rows, raw_source_2=source_2_rows
    )
    assert len(actual) == 9
    assert [row for row in actual if row[1:] != (1, 0, 0, 0, 0)] == [
        ("about", 0, 1, 0, 0, 0),
        ("followers", 0, 0, 1, 0, 0),
        ("full_name", 0, 0, 0, 1, 0),
        ("headline", 0, 0, 0, 0, 1),
    ]


def test_source_contribution_counts_selected_redundant_and_overridden_values(answer):
    actual = answer(
        quality.source_contribution,
        raw_source_1=[{"linkedinid": "a", "headline": "Cook"}],
        raw_source_2=make_json_rows(
            *({"linkedin_id": key, "position": "Cook"} for key in "ab")
        ),
        raw_source_3=[{"profile_url": "x/in/a", "job_line": "Baker"}],
    )
    assert actual == [
        ("headline", "source_1", 1, 1, 0, 0),
        ("headline", "source_2", 2, 1, 0, 1),
        ("headline", "source_3", 1, 0, 1, 0),
    ]


def test_cast_failures_count_only_non_null_scalars(answer):
    jobs = [
        {"start_date": "Present", "end_date": "Present"},
        {
            "start_date": "Mar 2021",
            "end_date": "present",
            "positions": [{"start_date": "x"}],
        },
    ]
    source_2_rows = make_json_rows(
        {"linkedin_num_id": " +7 ", "connections": "500+", "experience": jobs},
        {"linkedin_num_id": 2**63, "connections": "", "followers": []},
    )
    assert answer(quality.count_cast_failures, raw_source_2=source_2_rows) == [
        ("connections", 2, 2, 1.0),
        ("experience[].end_date", 2, 1, 0.5),
        ("experience[].start_date", 2, 1, 0.5),
        ("followers", 0, 0, None),
        ("linkedin_num_id", 2, 1, 0.5),
    ]


def test_failed_casts_are_recorded_in_column_order(answer):
    raw_values = [
        (" -7 ", None, "2026-01-01T01:00:00+02:00"),
        ("1.0", "", "2026-02-30"),
    ]
    contacts = [
        dict(zip(("member_number", "network_size", "refreshed_at"), row))
        for row in raw_values
    ]
    valid_row, invalid_row = answer(quality.coerce_with_errors, raw_source_3=contacts)
    assert valid_row == (1, -7, None, utc(2025, 12, 31, 23), [])
    assert invalid_row[:4] == (2, None, None, None)
    assert [tuple(error.values()) for error in invalid_row[4]] == [
        ("linkedin_num_id", "INVALID_INT64", "1.0"),
        ("connections", "INVALID_INT64", ""),
        ("last_updated", "INVALID_TIMESTAMP", "2026-02-30"),
    ]


def test_contract_checks_required_json_keys_and_types(answer):
    source_2_rows = make_json_rows(
        {
            "linkedin_id": "",
            "linkedin_num_id": {},
            "name": 5,
            "connections": 2**70,
            "_seal": "x",
        },
        '{"linkedin_id": null, "name": "A", "followers": 1e2, "experience": "none"}',
        "[]",
    )
    tables = {
        "raw_source_2": source_2_rows,
        "profile_updates": [],
        "people_snapshots": [],
    }
    actual = answer(quality.check_contract, "field rule checked violations", **tables)
    assert len(actual) == 17
    assert [row for row in actual if row[3]] == [
        ("experience", "type", 2, 1),
        ("followers", "type", 2, 1),
        ("linkedin_id", "required", 2, 1),
        ("linkedin_num_id", "required", 2, 1),
        ("name", "type", 2, 1),
    ]


def test_schema_drift_detects_field_changes_and_ignores_null_types(answer):
    records_by_date = {
        date(2026, 1, 1): [{"gone": None, "n": 1, "quiet": None}, {"n": 2}],
        date(2026, 1, 8): [{"N": "", "n": 1.0, "quiet": True}, {"n": 2}],
    }
    files = [
        {"delivery_date": day, "file_text": json.dumps(records)}
        for day, records in records_by_date.items()
    ]
    columns = "field types previous_types drift filled_rate previous_filled_rate"
    assert answer(deliveries.schema_drift, columns, source_2_files=files) == [
        ("N", ["str"], [], "added", 0.5, 0.0),
        ("gone", [], [], "removed", 0.0, 0.0),
        ("n", ["float", "int"], ["int"], "retyped", 1.0, 1.0),
        ("quiet", ["bool"], [], "none", 0.5, 0.0),
    ]


def test_person_with_changed_key_is_consolidated_per_field(answer):
    source_1_rows = [
        {"linkedinid": "old", "fullname": "Dated", "lastupdated": utc(2020, 1, 1)},
        {
            "linkedinid": "old",
            "linkedinnumid": 7,
            "fullname": "Undated",
            "headline": "",
        },
        {"linkedinid": "", "linkedinnumid": 7, "about": "Keyless"},
    ]
    renamed = {
        "linkedin_id": "new",
        "linkedin_num_id": "7",
        "name": "Scraped",
        "position": "Cook",
    }
    source_2_rows = make_json_rows(
        renamed | {"about": "Earlier"}, renamed | {"about": "Later"}
    )
    assert answer(
        identities.consolidate_identities,
        raw_source_1=source_1_rows,
        raw_source_2=source_2_rows,
    ) == [
        ("new", ["new", "old"], 4, ["source_1", "source_2"], "Dated", "", "Later", None)
    ]


def test_latest_non_null_breaks_ties_by_lowest_source_then_last_update(answer):
    def make_update(day, source, **values):
        updated_at = day and utc(2026, 1, day)
        return {
            "linkedin_id": "a",
            "last_updated": updated_at,
            "source_system": source,
            **values,
        }

    updates = [
        make_update(3, "s3", about=""),
        make_update(2, "s1", headline="Smallest source", connections=1),
        make_update(2, "s1", connections=2),
        make_update(2, "s2", headline="Other source", connections=3, about="Older"),
        make_update(None, "s1", headline="Undated", full_name="Only undated"),
        make_update(9, "s9", followers=1) | {"linkedin_id": None},
    ]
    expected_values = ("a", "Only undated", "Smallest source", "", None, 2, None)
    assert answer(merging.resolve_latest_non_null, profile_updates=updates) == [
        (*expected_values, "s1", utc(2026, 1, 2), utc(2026, 1, 3), ["s1", "s2", "s3"])
    ]


def test_best_match_requires_unique_closest_person(answer):
    names = [
        ("a", "Vail"),
        ("a", "Vale"),
        ("b", "Vole"),
        ("c", "Valley"),
        ("d", "Valerie"),
    ]
    shared_fields = {"firstname": "Ada", "experiencelist": [{"companyname": "Orbit"}]}
    source_1_rows = [
        shared_fields | {"linkedinid": key, "lastname": name} for key, name in names
    ]
    contact = {"given_name": " ADA", "employer": "orbit "}
    contacts = [contact | {"family_name": name} for name in ("Vale", "Vile")]
    assert answer(
        identities.match_keyless_contacts,
        raw_source_1=source_1_rows,
        raw_source_3=contacts,
    ) == [
        (1, "a", 0, True),
        (1, "b", 1, False),
        (1, "c", 2, False),
        (2, "a", 1, False),
        (2, "b", 1, False),
    ]
