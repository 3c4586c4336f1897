"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from rosterfold import execution
from rosterfold.queries import careers, merging, quality, snapshots, staging, syncing
from tests.support import get_executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        staging.stage_source_1,
        staging.stage_source_2,
        staging.expand_grouped_positions,
        careers.job_period_anomalies,
        quality.coerce_with_errors,
        snapshots.read_promoted,
    ],
)
def test_narrow_transformations_do_not_shuffle(spark, sample_folder, query):
    assert count_shuffles(get_executed_plan(query(spark, sample_folder))) == 0


@pytest.mark.parametrize(
    "query",
    [
        merging.resolve_latest_non_null,
        careers.dedupe_jobs,
        careers.classify_by_title,
    ],
)
def test_aggregates_shuffle_once_after_partial_aggregation(spark, sample_folder, query):
    plan = get_executed_plan(query(spark, sample_folder))
    assert count_shuffles(plan) == 1
    assert "partial_" in plan


def test_snapshot_comparison_shuffles_once(spark, sample_folder, monkeypatch):
    # The snapshot calendar fits under this broadcast threshold; the snapshot data does not.
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 10_000)
    plan = get_executed_plan(snapshots.snapshot_except(spark, sample_folder))
    assert count_shuffles(plan) == 1
    assert "partial_" in plan


def test_merge_uses_one_join_and_parses_json_once(spark, sample_folder):
    plan = get_executed_plan(merging.merge_canonical(spark, sample_folder))
    from_json_calls = re.findall(r"from_json\(\S*linkedin_id", plan)
    assert (plan.count("Join "), count_shuffles(plan), len(from_json_calls)) == (
        1,
        2,
        1,
    )
    assert "Python" not in plan


def test_provenance_report_prunes_unused_columns(spark, sample_folder):
    plan = get_executed_plan(quality.provenance_distribution(spark, sample_folder))
    assert "experiencelist" not in plan
    assert "md5" not in plan


def test_sync_pushes_down_latest_snapshot_filter(spark, sample_folder):
    assert "EqualTo(snapshot_id," in get_executed_plan(
        syncing.sync_delta(spark, sample_folder)
    )


@pytest.mark.parametrize(
    ("query", "unneeded"),
    [
        (careers.portfolio_by_source_mix, "about"),
        (quality.validate_sources, "positionlist"),
        (merging.merge_by_recency, "experiencelist"),
    ],
)
def test_scans_prune_unused_fields(spark, sample_folder, set_conf, query, unneeded):
    set_conf("spark.sql.maxMetadataStringLength", "10000")
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_executed_plan(query(spark, sample_folder))
    )
    assert read_schemas and not any(unneeded in schema for schema in read_schemas)
