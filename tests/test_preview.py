"""Test the delivery preview against full document builds before and after the delivery."""

import json

import pytest

from rosterfold.operators import staging
from rosterfold.operators.deliveries import extract_valid_records, get_latest_delivery
from rosterfold.operators.deriving import derive_fields
from rosterfold.operators.export import build_serving_documents
from rosterfold.operators.merging import merge_deduplicated
from rosterfold.plans.refresh import preview_delivery
from rosterfold.queries import merging
from rosterfold.queries.dataset import RUN_TIME, Dataset
from tests.support import assert_same_rows, raw_2, rows, table, collect_tuples


def test_preview_classifies_each_change_type(spark):
    source_1_df = table(
        spark, "raw_source_1", {"linkedinid": "trusted", "headline": "Baker"}
    )
    source_2_df = raw_2(
        spark,
        {"linkedin_id": "trusted", "position": "Cook"},
        {"linkedin_id": "moved", "country_code": "XA"},
        {"linkedin_id": "promoted", "position": "Clerk"},
        {"linkedin_id": "untouched"},
    )
    incoming_records = [
        {"linkedin_id": "trusted", "position": "Chef"},
        {"linkedin_id": "moved", "country_code": "XB"},
        {"linkedin_id": "promoted", "position": "Clerk"},
        {"linkedin_id": "promoted", "position": "Founder"},
        {"linkedin_id": "new"},
        {"name": "No Key"},
    ]
    files_df = table(
        spark,
        "source_2_files",
        {"file_path": "f", "file_text": json.dumps(incoming_records)},
    )
    staged_dfs = staging.stage_source_1(source_1_df), staging.stage_source_2(
        source_2_df, RUN_TIME
    )
    assert collect_tuples(preview_delivery(files_df, *staged_dfs, RUN_TIME)) == [
        ("moved", "update", ["location_country_code"], True),
        ("new", "insert", [], False),
        ("promoted", "update", ["headline", "primary_portfolio"], False),
        ("trusted", "unchanged", [], False),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_preview_matches_diff_of_full_builds(spark, awkward_folder):
    dataset = Dataset(spark, awkward_folder)

    def build_documents(source_2_df):
        merged_df = derive_fields(
            merge_deduplicated(dataset.staged_1(), source_2_df, RUN_TIME), RUN_TIME
        )
        documents = rows(build_serving_documents(merged_df).drop("last_modified_at"))
        return {document["doc_id"]: document for document in documents}

    delivery_df = extract_valid_records(get_latest_delivery(dataset.files()))
    lines = (
        line
        for *_, line in collect_tuples(
            delivery_df, "file_path", "record_no", "json_line"
        )
    )
    incoming_df = staging.stage_source_2(raw_2(spark, *lines), RUN_TIME)
    before = build_documents(dataset.staged_2())
    after = build_documents(incoming_df)

    def diff_document(key):
        old, new = before.get(key, after[key]), after[key]
        changed_fields = [
            name for name in new if name != "sync_hash" and new[name] != old[name]
        ]
        return {
            "doc_id": key,
            "action": (
                "insert"
                if key not in before
                else "update" if changed_fields else "unchanged"
            ),
            "changed_fields": changed_fields,
            "missed_by_sync_hash": bool(changed_fields)
            and old["sync_hash"] == new["sync_hash"],
        }

    expected = [
        diff_document(key) for (key,) in set(collect_tuples(incoming_df, "linkedin_id"))
    ]
    assert any(entry["changed_fields"] for entry in expected)
    assert_same_rows(merging.preview_delivery(spark, awkward_folder), expected)
