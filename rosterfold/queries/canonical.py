"""Queries that validate, maintain, sync and release the canonical table as deliveries arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfold.functions.nested import alias_columns
from rosterfold.operators.deliveries import iter_deliveries, get_latest_delivery
from rosterfold.operators.export import build_serving_documents, with_sync_hash
from rosterfold.operators.gates import NAME_NULL_RATE
from rosterfold.operators.sync import UNCHANGED
from rosterfold.plans import build
from rosterfold.plans.canonical_sync import CanonicalSync
from rosterfold.plans.partitioned import MERGE_DATE, PartitionedPeopleTable
from rosterfold.plans.refresh import merge_people, upsert_delivery
from rosterfold.plans.release import ROLLBACK, ReleaseManager, release_deliveries
from rosterfold.queries.dataset import RUN_TIME, Dataset
from rosterfold.schemas import KEY
from rosterfold.session import new_scratch_path
from rosterfold.sources.document_stores import FolderStore
from rosterfold.sources.filesystem import Location
from rosterfold.sources.keyed import KeyedTable
from rosterfold.sources.table import store

_DAY = timedelta(days=1)


def check_canonical_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Count the canonical records' violations of each rule in the published schema."""
    output_dir = new_scratch_path(spark, "schema")
    people = store(
        Dataset(spark, folder).canonical(), f"{output_dir}/{build.CANONICAL}"
    )
    return build.check_schema(people, output_dir).rows_with_warnings()


def maintain_partitioned_canonical(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Apply one delivery per day and return each person's merge date partition and data file.

    Pass the ``path`` of an interrupted run to resume it.
    """
    dataset = Dataset(spark, folder)
    staged_1 = dataset.staged_1()
    people = PartitionedPeopleTable(
        spark, path or new_scratch_path(spark, build.CANONICAL)
    )
    people.start_from(merge_people(staged_1, dataset.staged_2(), RUN_TIME))
    for day_offset, (_, files) in enumerate(iter_deliveries(dataset.files()), 1):
        people.apply_delivery(files, staged_1, RUN_TIME, RUN_TIME + day_offset * _DAY)
    return with_sync_hash(people.read()).select(
        KEY,
        "provenance.first_seen_at",
        "provenance.last_merged_at",
        "provenance.record_version",
        "sync_hash",
        MERGE_DATE,
        F.input_file_name().alias("data_file"),
    )


def sync_canonical_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full sync, apply the latest delivery, and sync again a day later.

    Returns each stored document with the second sync's action and its record's sync metadata.
    """
    dataset = Dataset(spark, folder)
    root = Location(spark, new_scratch_path(spark, "sync")).qualified()
    staged_1 = dataset.staged_1()
    target = FolderStore(f"{root}/store")
    people = KeyedTable(spark, f"{root}/{build.CANONICAL}", KEY)
    sync_job = CanonicalSync(
        people.fill(merge_people(staged_1, dataset.staged_2(), RUN_TIME)), root
    )
    sync_job.run(target, RUN_TIME).rows_or_raise()
    upsert_delivery(get_latest_delivery(dataset.files()), staged_1, people, RUN_TIME)
    changes = (
        sync_job.run(target, RUN_TIME + _DAY).rows_or_raise().select("doc_id", "action")
    )

    documents = target.read(spark, build_serving_documents(people.read()).schema)
    sync_metadata = (
        people.read()
        .select("sync_metadata.*")
        .withColumnRenamed("sync_hash", "recorded_hash")
    )
    joined = documents.join(changes, "doc_id", "left").join(
        sync_metadata, "doc_id", "left"
    )
    report = joined.select(
        *documents.columns, "action", "recorded_hash", "last_synced_at"
    )
    return report.fillna(UNCHANGED, "action")


def release_canonical(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Release a build and each delivery, roll back, and return each step's status and sync counts.

    Pass the ``root`` of an interrupted run to resume it.
    """
    dataset = Dataset(spark, folder)
    root = Location(spark, root or new_scratch_path(spark, "release")).qualified()
    releases = ReleaseManager(spark, root, "sync_hash")
    target = FolderStore(f"{root}/store")
    inputs = dataset.staged_1(), dataset.staged_2(), dataset.files()
    release_deliveries(releases, *inputs, target, RUN_TIME).rows_with_warnings()
    if not releases.has(ROLLBACK):
        releases.roll_back(RUN_TIME, ROLLBACK, if_possible=True)
    if releases.awaits_sync():
        releases.sync(target, RUN_TIME).rows_or_raise()

    null_name_verdict = F.get(
        F.filter("verdicts", lambda verdict: verdict.rule_id == NAME_NULL_RATE), 0
    )
    return releases.log().select(
        *alias_columns(
            step_no=F.col("release_no"),
            delivery_date=F.col("label").try_cast("date"),
            people=F.col("people"),
            null_names=null_name_verdict["violations"],
            status=F.col("status"),
            serving_step=F.col("serving_no"),
        ),
        "synced.*",
    )
