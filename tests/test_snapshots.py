"""Tests for snapshot publishing, rollback and persisted history."""

from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterfold.operators import churn
from rosterfold.plans import records
from rosterfold.plans.publishing import SERVING_VIEW, SnapshotArchive
from rosterfold.queries.dataset import RUN_TIME, Dataset
from tests.awkward_tables import SNAPSHOTS
from tests.support import assert_same_rows, run_sql_file, table, collect_tuples, utc


def snapshots(spark, full_name="Ada", **row_counts):
    rows = (
        {
            "snapshot_id": snapshot_id,
            "linkedin_id": f"p{n}",
            "full_name": full_name,
            "source_system": "s",
        }
        for snapshot_id, num_rows in row_counts.items()
        for n in range(num_rows)
    )
    return table(spark, "people_snapshots", *rows)


def make_snapshot_catalog(spark, snapshot_ids, approved=""):
    entries = (
        {
            "snapshot_id": snapshot_id,
            "snapshot_date": date(2025, 1, 1),
            "approved": snapshot_id in approved,
        }
        for snapshot_id in snapshot_ids
    )
    return table(spark, "snapshot_catalog", *entries)


def get_serving_row_counts(spark):
    return collect_tuples(spark.table(SERVING_VIEW).groupBy("snapshot_id").count())


def test_publish_validates_against_last_promoted_snapshot(spark, tmp_path):
    null_names_df = snapshots(spark, None, e=70)
    snapshots_df = snapshots(spark, a=100, b=70, c=110, d=70, g=63, h=63).union(
        null_names_df
    )
    archive = SnapshotArchive(spark, tmp_path)
    catalog = archive.publish(
        snapshots_df, make_snapshot_catalog(spark, "abcdefgh", approved="de"), RUN_TIME
    )
    columns = (
        "snapshot_id",
        "baseline_id",
        "validation_status",
        "high_delta",
        "retained",
    )
    assert collect_tuples(catalog, *columns) == [
        ("a", None, "promoted", False, False),
        ("b", "a", "pending", False, False),
        ("c", "a", "promoted", False, True),
        ("d", "c", "promoted", True, True),
        ("e", "d", "failed", False, False),
        ("f", "d", "failed", False, False),
        ("g", "d", "promoted", False, True),
        ("h", "g", "promoted", False, True),
    ]
    assert get_serving_row_counts(spark) == [("h", 63)]

    assert [folder.rpartition("/")[2] for folder in archive.expire()] == [
        "snapshot_id=a"
    ]
    archive.store(snapshots_df)
    stored_ids = collect_tuples(archive.snapshots().select("snapshot_id").distinct())
    assert "".join(snapshot_id for (snapshot_id,) in stored_ids) == "bcdegh"


def test_publish_resumes_without_overwriting_and_applies_late_approval(
    spark, tmp_path, stop_after
):
    archive = SnapshotArchive(spark, tmp_path)
    with stop_after(1):
        archive.publish(
            snapshots(spark, a=10, b=5), make_snapshot_catalog(spark, "ab"), RUN_TIME
        )
    archive.publish(
        snapshots(spark, a=99, b=99), make_snapshot_catalog(spark, "ab"), RUN_TIME
    )
    assert get_serving_row_counts(spark) == [("a", 10)]

    approved_at = utc(2026, 3, 1)
    catalog = archive.publish(
        snapshots(spark), make_snapshot_catalog(spark, "ab", approved="b"), approved_at
    )
    assert collect_tuples(catalog, "snapshot_id", "promoted_at") == [
        ("a", RUN_TIME),
        ("b", approved_at),
    ]
    assert get_serving_row_counts(spark) == [("b", 5)]


def test_pending_snapshots_can_be_approved_or_rejected_with_reason(spark, tmp_path):
    archive = SnapshotArchive(spark, tmp_path)
    snapshots_df = snapshots(spark, a=10, b=4, c=5, d=2)
    archive.publish(snapshots_df, make_snapshot_catalog(spark, "abcd"), utc(2026, 1, 1))
    archive.reject("d", "truncated export", utc(2026, 1, 2))
    archive.publish(
        snapshots_df,
        make_snapshot_catalog(spark, "abcd", approved="d"),
        utc(2026, 1, 3),
    )
    assert get_serving_row_counts(spark) == [("a", 10)]

    catalog = archive.approve("c", "erasure requests", utc(2026, 1, 4))
    assert get_serving_row_counts(spark) == [("c", 5)]
    assert collect_tuples(
        catalog, "snapshot_id", "validation_status", "high_delta", "note"
    )[1:] == [
        ("b", "pending", False, None),
        ("c", "promoted", True, "erasure requests"),
        ("d", "rejected", False, "truncated export"),
    ]
    for snapshot_id, expected_error in (
        ("b", "promoted already"),
        ("d", "not waiting"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            archive.approve(snapshot_id, "too late", utc(2026, 1, 5))


def test_rollback_is_metadata_only_and_preserves_time_travel(spark, tmp_path):
    archive = SnapshotArchive(spark, tmp_path)
    archive.publish(
        snapshots(spark, a=10, b=11),
        make_snapshot_catalog(spark, "ab"),
        utc(2026, 1, 1),
    )
    files_before = archive.snapshots().inputFiles()
    archive.roll_back(utc(2026, 2, 1))
    assert get_serving_row_counts(spark) == [("a", 10)]
    assert archive.snapshots().inputFiles() == files_before
    assert archive.serve(utc(2026, 1, 31)).count() == 11
    assert archive.serve(utc(2025, 1, 1)).count() == 0
    with pytest.raises(ValueError, match="go back"):
        archive.roll_back(utc(2026, 2, 2))

    catalog = archive.publish(
        snapshots(spark, c=9), make_snapshot_catalog(spark, "abc"), utc(2026, 3, 1)
    )
    assert collect_tuples(catalog, "snapshot_id", "baseline_id", "serving_id")[-1] == (
        "c",
        "a",
        "c",
    )


def test_incremental_history_matches_full_recompute(spark, tmp_path, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    for latest_id in (
        SNAPSHOTS[0],
        SNAPSHOTS[1],
        SNAPSHOTS[4],
        SNAPSHOTS[5],
        SNAPSHOTS[5],
    ):
        snapshots_df = dataset.snapshots().filter(F.col("snapshot_id") <= latest_id)
        changelog = records.append_changelog(snapshots_df, tmp_path / "log")
        catalog = dataset.table("snapshot_catalog")
        versions = records.carry_forward_versions(snapshots_df, catalog, tmp_path / "v")
    for query_name, actual_df in (
        ("snapshot_changelog", changelog),
        ("carry_forward_versions", versions),
    ):
        expected = run_sql_file(awkward_folder, query_name)
        assert_same_rows(actual_df.select(*expected[0]), expected)


def test_changelog_stores_new_values_and_rejects_snapshot_gaps(spark, tmp_path):
    snapshots_df = snapshots(spark, "Old", a=2).union(snapshots(spark, "New", b=1))
    changelog = records.append_changelog(snapshots_df, tmp_path)
    assert collect_tuples(changelog, "change_type", "full_name") == [
        ("deleted", None),
        ("updated", "New"),
    ]
    with pytest.raises(ValueError, match="ends at b"):
        records.append_changelog(snapshots(spark, c=1), tmp_path)


def test_date_partition_files_are_range_partitioned_by_key(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.md5(F.col("id").cast("string"))
    )
    df = spark.range(3000).select(
        F.col("id").alias("row_id"),
        key.alias("linkedin_id"),
        F.lit(date(2025, 1, 1)).alias("merge_date"),
    )
    records.write_partitioned(df, tmp_path)
    paths = tmp_path.rglob("*.parquet")
    keys_per_file = sorted(
        pq.ParquetFile(path).read()["linkedin_id"].to_pylist() for path in paths
    )
    assert all(keys == sorted(keys) and len(keys) < 600 for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert records.write_partitioned(df, tmp_path).count() == 3000


def test_volume_drift_of_exactly_ten_percent_is_not_flagged(spark):
    drift_df = churn.volume_drift(snapshots(spark, a=100, b=110, c=99, d=89))
    overall_flags = collect_tuples(
        drift_df.filter("source_system IS NULL"), "snapshot_id", "flagged"
    )
    assert [flag for _, flag in overall_flags] == [False, False, False, True]


def test_approx_key_overlap_is_exact_for_small_inputs(spark, awkward_folder):
    actual_df = churn.key_overlap_approx(Dataset(spark, awkward_folder).snapshots())
    assert_same_rows(actual_df, run_sql_file(awkward_folder, "shared_people"))


def test_approx_key_overlap_is_within_tolerance_for_large_inputs(spark):
    def make_snapshot_df(snapshot_id, start, end):
        return spark.range(start, end).selectExpr(
            f"'{snapshot_id}' snapshot_id", "string(id) linkedin_id"
        )

    snapshots_df = make_snapshot_df("a", 0, 400_000).union(
        make_snapshot_df("b", 300_000, 500_000)
    )
    [actual] = collect_tuples(churn.key_overlap_approx(snapshots_df))
    assert actual[2:] == pytest.approx((400_000, 200_000, 500_000, 100_000), rel=0.03)
