"""Tests that streaming output is independent of input order, batching and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterfold.operators.history import get_latest_snapshot_people
from rosterfold.plans.build import CANONICAL, STAGED_2
from rosterfold.queries.dataset import RUN_TIME, Dataset
from rosterfold.sources import keyed
from rosterfold.sources.table import Table
from rosterfold.streaming import source_2, updates
from rosterfold.streaming.runner import read_arrivals
from tests.support import (
    TABLE_SCHEMAS,
    assert_same_rows,
    table,
    collect_tuples,
    utc,
    write_rows,
)

# Job name -> (input table, factory that builds the job from a dataset, output tables).
JOBS = {
    "stage": (
        "raw_source_2",
        lambda dataset: partial(source_2.stage_records, run_time=RUN_TIME),
        [STAGED_2, source_2.QUARANTINE_TABLE],
    ),
    "merge": (
        "raw_source_2",
        lambda dataset: partial(
            source_2.merge_records, dataset.raw_1(), run_time=RUN_TIME
        ),
        [CANONICAL],
    ),
    "upsert": (
        "profile_updates",
        lambda dataset: partial(
            updates.upsert_profiles, get_latest_snapshot_people(dataset.snapshots())
        ),
        [updates.PROFILES, updates.KEYLESS],
    ),
    "pending": (
        "profile_updates",
        lambda dataset: partial(
            updates.track_pending_writes, dataset.table("served_documents")
        ),
        [updates.PENDING, updates.RESOLVED],
    ),
    "log": ("profile_updates", lambda dataset: updates.log_once, [updates.LOG]),
    "monitor": (
        "profile_updates",
        lambda dataset: updates.monitor_feed,
        [updates.METRICS],
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, tmp_path, awkward_folder, stop_after, name
):
    input_table, job_factory, output_tables = JOBS[name]
    dataset = Dataset(spark, awkward_folder)
    job = job_factory(dataset)
    input_dir = tmp_path / "inbox"
    job(
        dataset.stream(input_table), f"{tmp_path}/at once", f"{tmp_path}/first"
    ).awaitTermination()

    def process_available_files():
        stream_df = read_arrivals(spark, str(input_dir), files_per_batch=1)
        job(stream_df, f"{tmp_path}/in parts", f"{tmp_path}/second").awaitTermination()

    input_rows = pq.read_table(dataset.path(input_table)).to_pylist()
    random.Random(0).shuffle(input_rows)
    write_rows(input_dir / "0.parquet", input_table, input_rows[0::3])
    process_available_files()
    # Clear the checkpoint's commit log so that Spark replays the first micro-batch.
    for commit_file in (tmp_path / "second/commits").iterdir():
        commit_file.unlink()
    process_available_files()
    for part in (1, 2):
        write_rows(input_dir / f"{part}.parquet", input_table, input_rows[part::3])
    with stop_after(1):
        process_available_files()
    process_available_files()

    for output_table in output_tables:
        result_dfs = (
            Table(spark, tmp_path / run / output_table).read()
            for run in ("in parts", "at once")
        )
        assert_same_rows(*result_dfs)


def test_streaming_staging_matches_batch_staging(spark, tmp_path, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    query = source_2.stage_records(
        dataset.stream("raw_source_2"), tmp_path, f"{tmp_path}/c", RUN_TIME
    )
    query.awaitTermination()
    assert_same_rows(Table(spark, tmp_path / STAGED_2).read(), dataset.staged_2())
    staged_ids_df = dataset.staged_2().selectExpr("row_id AS row_no")
    rejected_df = dataset.raw_2().join(staged_ids_df, "row_no", "left_anti")
    quarantine_df = Table(spark, tmp_path / source_2.QUARANTINE_TABLE).read()
    assert collect_tuples(quarantine_df, "row_id", "json_line") == collect_tuples(
        rejected_df, "row_no", "json_line"
    )


def test_reverted_document_is_removed_from_pending_writes(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    served_df = table(spark, "served_documents", {"doc_id": "a", "headline": "Nurse"})
    stream_df = read_arrivals(spark, str(input_dir), TABLE_SCHEMAS["profile_updates"])
    query = updates.track_pending_writes(
        served_df, stream_df, tmp_path, f"{tmp_path}/c", "0.1 seconds"
    )

    def update_and_get_pending(day, headline):
        update = {
            "update_id": day,
            "linkedin_id": "a",
            "last_updated": utc(2026, 1, day),
        }
        write_rows(
            tmp_path / "new", "profile_updates", [update | {"headline": headline}]
        )
        (tmp_path / "new").rename(input_dir / f"{day}.parquet")
        query.processAllAvailable()
        return collect_tuples(
            Table(spark, tmp_path / updates.PENDING).read(), "new_values"
        )

    try:
        assert update_and_get_pending(2, "Doctor") == [(["Doctor"],)]
        assert update_and_get_pending(1, "Late and older") == [(["Doctor"],)]
        assert update_and_get_pending(3, "Nurse") == []
    finally:
        query.stop()


def test_small_micro_batch_reads_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 40_000)
    base_row = {"snapshot_id": "s", "source_system": "source_1"}
    rng = random.Random(0)
    input_rows = (
        {"linkedin_id": str(n), "about": rng.randbytes(20).hex()} for n in range(9000)
    )
    people_df = get_latest_snapshot_people(
        table(spark, "people_snapshots", *(base_row | row for row in input_rows))
    )

    def apply_update(update_id, headline):
        update = {
            "linkedin_id": "7",
            "source_system": "source_1",
            "update_id": update_id,
        }
        write_rows(
            tmp_path / f"in/{update_id}",
            "profile_updates",
            [update | {"headline": headline}],
        )
        stream_df = read_arrivals(spark, f"{tmp_path}/in")
        updates.upsert_profiles(
            people_df, stream_df, tmp_path, f"{tmp_path}/c"
        ).awaitTermination()

    apply_update(1, "Nurse")
    profiles = keyed.KeyedTable(spark, tmp_path / updates.PROFILES, "linkedin_id")
    *other_buckets, rewritten_bucket = profiles.folders()
    assert len(other_buckets) >= 7
    # Corrupt the other buckets so that the micro-batch fails if it reads them.
    for file in (
        file for folder in other_buckets for file in Path(folder).glob("part-*")
    ):
        file.write_text("not Parquet")
    apply_update(2, "Doctor")
    updated_df = spark.read.parquet(profiles.folders()[-1])
    assert collect_tuples(
        updated_df.dropna(subset="headline"), "linkedin_id", "headline"
    ) == [("7", "Doctor")]
    assert updated_df.count() == spark.read.parquet(rewritten_bucket).count()
