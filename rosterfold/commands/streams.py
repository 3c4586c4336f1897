"""Streaming commands. ``every`` sets the trigger interval; without it, they run until caught up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterfold.operators.history import get_latest_snapshot_people
from rosterfold.sources.table import read_stored
from rosterfold.streaming import source_2 as source_2_streams
from rosterfold.streaming import updates as update_streams
from rosterfold.streaming.runner import read_arrivals


def _read_input_stream(spark: SparkSession, folder: str, json_files: bool) -> DataFrame:
    reader = source_2_streams.read_delivered_records if json_files else read_arrivals
    return reader(spark, folder)


def stream_stage(
    spark: SparkSession,
    source_2: str,
    output: str,
    checkpoint: str,
    *,
    run_time: datetime,
    json_files: bool,
    every: str | None = None,
) -> StreamingQuery:
    """Stage source 2 records as they arrive in a directory, as raw Parquet rows or JSON files."""
    raw_df = _read_input_stream(spark, source_2, json_files)
    return source_2_streams.stage_records(raw_df, output, checkpoint, run_time, every)


def stream_merge(
    spark: SparkSession,
    source_1: str,
    source_2: str,
    output: str,
    checkpoint: str,
    *,
    run_time: datetime,
    json_files: bool,
    every: str | None = None,
) -> StreamingQuery:
    """Merge incoming source 2 records (raw Parquet rows or JSON files) into the canonical table."""
    raw_dfs = read_stored(spark, source_1), _read_input_stream(
        spark, source_2, json_files
    )
    return source_2_streams.merge_records(*raw_dfs, output, checkpoint, run_time, every)


def stream_upsert(
    spark: SparkSession,
    snapshots: str,
    updates: str,
    output: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Apply partial updates to the latest snapshot as they arrive."""
    people_df = get_latest_snapshot_people(read_stored(spark, snapshots))
    updates_df = read_arrivals(spark, updates)
    return update_streams.upsert_profiles(
        people_df, updates_df, output, checkpoint, every
    )


def stream_pending(
    spark: SparkSession,
    served: str,
    updates: str,
    output: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Track the served documents changed by partial updates, ignoring no-op updates."""
    documents_df = read_stored(spark, served)
    updates_df = read_arrivals(spark, updates)
    return update_streams.track_pending_writes(
        documents_df, updates_df, output, checkpoint, every
    )


def stream_log(
    spark: SparkSession,
    updates: str,
    output: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Log each partial update exactly once."""
    return update_streams.log_once(
        read_arrivals(spark, updates), output, checkpoint, every
    )


def stream_monitor(
    spark: SparkSession,
    updates: str,
    output: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily metrics for each vendor's partial updates."""
    return update_streams.monitor_feed(
        read_arrivals(spark, updates), output, checkpoint, every
    )
