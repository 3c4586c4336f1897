"""Queries that run a streaming job over all available input and return its output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterfold.operators.history import get_latest_snapshot_people
from rosterfold.plans.build import CANONICAL, STAGED_2
from rosterfold.queries.dataset import RUN_TIME, Dataset
from rosterfold.queries.merging import (
    COUNT_AND_SOURCE_COLUMNS,
    NAME_AND_HEADLINE_COLUMNS,
    array_size_as,
)
from rosterfold.schemas import KEY
from rosterfold.session import new_scratch_path
from rosterfold.sources.table import Table
from rosterfold.streaming import source_2, updates


def _run_job(
    spark: SparkSession, job: Callable[..., StreamingQuery]
) -> Callable[[str], DataFrame]:
    """Run a job in a new scratch folder and return a function that reads its tables by name."""
    output_path = new_scratch_path(spark, "stream")
    job(output_path, f"{output_path}/checkpoint").awaitTermination()
    return lambda name: Table(spark, f"{output_path}/{name}").read()


def stream_stage_source_2(spark: SparkSession, folder: str) -> DataFrame:
    """Stage source 2 as a stream and report whether each raw row was staged or quarantined."""
    raw_stream = Dataset(spark, folder).stream("raw_source_2")
    read_table = _run_job(
        spark, partial(source_2.stage_records, raw_stream, run_time=RUN_TIME)
    )
    staged = read_table(STAGED_2).select(
        "row_id",
        F.lit("staged").alias("outcome"),
        KEY,
        *NAME_AND_HEADLINE_COLUMNS,
        "social_metrics.connections",
        array_size_as("experience", "jobs"),
        array_size_as("normalization_errors", "errors"),
    )
    rejected = read_table(source_2.QUARANTINE_TABLE).drop("json_line")
    combined = staged.unionByName(rejected, allowMissingColumns=True)
    return combined.withColumnRenamed("row_id", "row_no")


def stream_merge_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Merge streaming source 2 with static source 1 and return each person's canonical record."""
    dataset = Dataset(spark, folder)
    static_df = dataset.raw_1()
    stream_df = dataset.stream("raw_source_2")
    read_table = _run_job(
        spark, partial(source_2.merge_records, static_df, stream_df, run_time=RUN_TIME)
    )
    return read_table(CANONICAL).select(
        KEY,
        "line_no",
        "row_no",
        *NAME_AND_HEADLINE_COLUMNS,
        "location.country_code",
        *COUNT_AND_SOURCE_COLUMNS,
        array_size_as("experience", "jobs"),
    )


def stream_upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed partial updates into the latest snapshot and return the profiles."""
    dataset = Dataset(spark, folder)
    people = get_latest_snapshot_people(dataset.snapshots())
    update_stream = dataset.stream("profile_updates")
    read_table = _run_job(
        spark, partial(updates.upsert_profiles, people, update_stream)
    )
    return read_table(updates.PROFILES).drop("ranks")


def stream_sync_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Stream partial updates and return pending writes for documents whose content changed."""
    dataset = Dataset(spark, folder)
    served = dataset.table("served_documents")
    update_stream = dataset.stream("profile_updates")
    return _run_job(
        spark, partial(updates.track_pending_writes, served, update_stream)
    )(updates.PENDING)


def stream_dedupe_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream partial updates into a deduplicated log."""
    update_stream = Dataset(spark, folder).stream("profile_updates")
    log = _run_job(spark, partial(updates.log_once, update_stream))(updates.LOG)
    return log.select(
        "update_id", KEY, "source_system", "last_updated", "received_at", "is_late"
    )


def stream_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream partial updates and return daily volume, null key and latency metrics per vendor."""
    update_stream = Dataset(spark, folder).stream("profile_updates")
    return _run_job(spark, partial(updates.monitor_feed, update_stream))(
        updates.METRICS
    )
