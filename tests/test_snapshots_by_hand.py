"""Tests for the snapshot comparison queries against hand-computed results."""

from hashlib import md5

import pytest

from rosterfold.queries import snapshots


def make_snapshot_rows(snapshot_id, keys, **overrides):
    base_row = {
        "snapshot_id": snapshot_id,
        "source_system": "s",
        "full_name": "Name",
        **overrides,
    }
    return [
        base_row | {"linkedin_id": None if key is None else str(key)} for key in keys
    ]


def test_quality_gate_rules_at_their_thresholds(answer):
    input_rows = [
        *make_snapshot_rows("a", [*range(999), None]),
        *make_snapshot_rows("b", range(1089)),
        *make_snapshot_rows("b", range(-11, 0), full_name=None),
        *make_snapshot_rows("c", range(990), full_name=""),
        *make_snapshot_rows("d", [*range(889), 0]),
    ]
    columns = "snapshot_id rule_id observed passed snapshot_passed"
    actual = answer(
        snapshots.snapshot_quality_gate, columns, people_snapshots=input_rows
    )
    assert [row[:3] for row in actual if not row[3]] == [
        ("a", "null_pk_check", 0.001),
        ("b", "name_null_rate", 0.01),
        ("d", "record_count_stability", 890 / 990),
        ("d", "unique_keys", 1.0),
    ]
    assert [row[0] for row in actual if row[4]] == ["c"] * 4


def test_volume_drift_includes_missing_sources_and_allows_exactly_ten_percent(answer):
    input_rows = make_snapshot_rows("a", range(10)) + make_snapshot_rows(
        "b", range(11), source_system="t"
    )
    assert answer(snapshots.volume_drift, people_snapshots=input_rows) == [
        ("a", None, 10, None, None, False),
        ("a", "s", 10, None, None, False),
        ("a", "t", 0, None, None, False),
        ("b", None, 11, 10, 10.0, False),
        ("b", "s", 0, 10, -100.0, True),
        ("b", "t", 11, 0, None, True),
    ]


def test_snapshot_count_is_not_capped(answer):
    input_rows = [
        row for day in range(10_001) for row in make_snapshot_rows(f"{day:05d}", "p")
    ]
    assert (
        answer(snapshots.volume_drift, "flagged", people_snapshots=input_rows)
        == [(False,)] * 20_002
    )
    assert answer(snapshots.person_history, "valid_from snapshots") == [
        ("00000", 10_001)
    ]
    assert answer(snapshots.snapshot_changelog) == []


def test_deletion_profile_uses_previous_segment_and_ignores_segment_changes(answer):
    input_rows = [
        *make_snapshot_rows("a", "pq", country_code="NO"),
        *make_snapshot_rows("a", ["r", "s", None], headline="Sales"),
        *make_snapshot_rows("b", "prsx", country_code="SE"),
    ]
    columns = "dimension segment previous_people loss_rate overall_loss_rate"
    assert answer(snapshots.deletion_profile, columns, people_snapshots=input_rows) == [
        ("company_name", None, 4, 0.25, 0.25),
        ("country_code", None, 2, 0.0, 0.25),
        ("country_code", "NO", 2, 0.5, 0.25),
        ("portfolio", "Other", 2, 0.5, 0.25),
        ("portfolio", "Sales", 2, 0.0, 0.25),
        ("source_system", "s", 4, 0.25, 0.25),
    ]


@pytest.mark.parametrize(
    ("lost_danes", "lost_swedes", "worst", "verdict"),
    [
        (0, 2, "SE", "stable"),
        (3, 7, "SE", "bad_export"),
        (5, 5, "DK", "likely_legitimate"),
    ],
)
def test_triage_flags_bad_export_at_twenty_point_excess_loss_rate(
    answer, lost_danes, lost_swedes, worst, verdict
):
    input_rows = [
        *make_snapshot_rows("a", range(10), country_code="DK"),
        *make_snapshot_rows("a", range(10, 20), country_code="SE"),
        *make_snapshot_rows("b", range(lost_danes, 20 - lost_swedes)),
    ]
    columns = "lost worst_segment verdict"
    actual = answer(
        snapshots.triage_snapshot_drop, columns, people_snapshots=input_rows
    )
    assert actual == [(lost_danes + lost_swedes, worst, verdict)]


def test_samples_twenty_missing_ids_with_lowest_hashes_per_source(answer):
    input_rows = [
        *make_snapshot_rows("a", range(30)),
        *make_snapshot_rows("a", [0], source_system="t"),
        *make_snapshot_rows("b", [1]),
    ]
    expected_ids = sorted(
        map(str, range(2, 30)), key=lambda key: md5(key.encode()).hexdigest()
    )[:20]
    columns = "snapshot_id source_system sample_no linkedin_id lost"
    assert answer(
        snapshots.sample_missing_ids, columns, people_snapshots=input_rows
    ) == [
        *(
            ("b", "s", sample_no, key, 28)
            for sample_no, key in enumerate(expected_ids, 1)
        ),
        ("b", "t", 1, "0", 1),
    ]


def test_snapshot_except_compares_values_ignoring_source_and_duplicates(answer):
    input_rows = [
        *make_snapshot_rows("a", ["same", "changed", None]),
        *make_snapshot_rows("b", ["same", "same"], source_system="t"),
        *make_snapshot_rows("b", ["changed"], about=""),
    ]
    assert answer(
        snapshots.snapshot_except, "side linkedin_id about", people_snapshots=input_rows
    ) == [
        ("added", "changed", ""),
        ("removed", None, None),
        ("removed", "changed", None),
    ]


# "p" changes from null to empty and back, "q" is missing from snapshot 2, and "r" is deleted.
CHURN_SNAPSHOT_ROWS = [
    *make_snapshot_rows("1", "pqr"),
    *make_snapshot_rows("2", "pr"),
    *make_snapshot_rows("3", "pq"),
    *make_snapshot_rows("3", "p", about=""),
    *make_snapshot_rows("4", "pq", source_system="t"),
]


def test_update_or_deletion_closes_validity_interval(answer):
    columns = "linkedin_id valid_from valid_to snapshots about"
    assert answer(
        snapshots.person_history, columns, people_snapshots=CHURN_SNAPSHOT_ROWS
    ) == [
        ("p", "1", "3", 2, None),
        ("p", "3", "4", 1, ""),
        ("p", "4", None, 1, None),
        ("q", "1", "2", 1, None),
        ("q", "3", None, 2, None),
        ("r", "1", "3", 2, None),
    ]


def test_changelog_replay_reconstructs_latest_snapshot(answer):
    columns = "linkedin_id about unchanged_since"
    actual = answer(
        snapshots.replay_changelog, columns, people_snapshots=CHURN_SNAPSHOT_ROWS
    )
    assert actual == [("p", None, "4"), ("q", None, "3")]
