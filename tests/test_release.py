"""Test that release quality gates, sync and rollback never serve an invalid table."""

import pytest
from pyspark.sql import functions as F

from rosterfold.operators import gates, merging, staging
from rosterfold.operators.export import build_serving_documents
from rosterfold.plans.release import ReleaseManager
from rosterfold.queries import syncing
from rosterfold.sources.document_stores import FolderStore
from tests.support import assert_same_rows, run_sql_file, table, collect_tuples, utc

MONDAY, TUESDAY, WEDNESDAY = (utc(2026, 2, day) for day in (2, 3, 4))


def staged(spark, **names):
    people = ({"linkedinid": key, "fullname": name} for key, name in names.items())
    return {"source_1": staging.stage_source_1(table(spark, "raw_source_1", *people))}


def test_release_is_validated_synced_once_and_can_be_rolled_back(spark, tmp_path):
    manager = ReleaseManager(spark, tmp_path)
    store = FolderStore(f"{tmp_path}/store")

    def get_served_rows():
        columns = (
            "identity.full_name",
            "provenance.record_version",
            "sync_metadata.last_synced_at",
        )
        return collect_tuples(manager.people(), *columns)

    assert not manager.publish(staged(spark, a="Ada", b="Bo"), MONDAY).failures
    assert get_served_rows() == [("Ada", 1, None), ("Bo", 1, None)]
    assert manager.sync(store, MONDAY).figures["written"] == 2
    with pytest.raises(ValueError, match="no earlier release"):
        manager.roll_back(MONDAY)

    rejected = manager.publish(staged(spark, a=None), TUESDAY)
    assert rejected.failures == [
        "name_null_rate: 1 violations",
        "stable_size: 1 violations",
    ]
    assert manager.sync(store, TUESDAY).figures["written"] == 0
    assert get_served_rows() == [("Ada", 1, MONDAY), ("Bo", 1, MONDAY)]

    assert not manager.publish(staged(spark, a="Ada", b="Bob"), TUESDAY).failures
    assert manager.sync(store, TUESDAY).figures["written"] == 1
    assert get_served_rows() == [("Ada", 1, MONDAY), ("Bob", 2, TUESDAY)]

    manager.roll_back(WEDNESDAY)
    assert manager.sync(store, WEDNESDAY).figures["written"] == 1
    assert get_served_rows() == [("Ada", 1, MONDAY), ("Bo", 1, WEDNESDAY)]
    documents_df = build_serving_documents(manager.people())
    assert len(documents_df.columns) == 23
    assert_same_rows(store.read(spark, documents_df.schema), documents_df)
    assert collect_tuples(
        manager.people(), "sync_metadata.sync_hash"
    ) == collect_tuples(documents_df, "sync_hash")


def test_release_uses_zstd_and_shuffles_documents_once(spark, tmp_path, shuffled):
    manager = ReleaseManager(spark, tmp_path)
    manager.publish(staged(spark, a="Ada", b="Bo"), MONDAY).rows_or_raise()
    manager.sync(FolderStore(f"{tmp_path}/store"), MONDAY).rows_or_raise()
    assert (shuffled.count("experience_json"), shuffled.count("json")) == (0, 1)
    for stored_df in (manager.version(0).read(), manager.documents()):
        assert {file.split(".")[-2] for file in stored_df.inputFiles()} == {"zstd"}


def test_quality_gate_flags_malformed_nested_records(spark):
    merged_df = merging.merge_sources(staged(spark, a="Ada"), MONDAY)
    invalid_provenance = F.col("provenance").withField("first_seen_at", F.lit(None))
    rules = gates.record_rules(["another_source"])
    results_df = gates.quality_gate(
        merged_df.withColumn("provenance", invalid_provenance), rules
    )
    assert collect_tuples(results_df.filter("NOT passed"), "rule_id") == [
        ("enum:identity_sources[].source_system",),
        ("enum:provenance.source_systems[]",),
        ("required:provenance.first_seen_at",),
    ]


def test_release_people_serves_and_syncs_every_merged_person(spark, sample_folder):
    released_df = syncing.release_people(spark, sample_folder)
    synced_df = released_df.filter("is_served").dropna(
        subset=["last_synced_at", "sync_hash"]
    )
    merged_rows = run_sql_file(sample_folder, "merge_three_sources")
    expected = [
        {"doc_id": row["linkedin_id"], "full_name": row["full_name"]}
        for row in merged_rows
    ]
    assert_same_rows(synced_df.select("doc_id", "full_name"), expected)
