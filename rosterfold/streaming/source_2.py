"""Streaming jobs for source 2: ingest files, stage raw rows and merge into canonical records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterfold.execution import keys_of, materialized, repartition_if_small
from rosterfold.functions.nested import alias_columns
from rosterfold.operators import merging
from rosterfold.operators.deliveries import (
    EMPTY_FILE_ERROR,
    FAILED,
    extract_valid_records,
)
from rosterfold.operators.deriving import derive_fields
from rosterfold.operators.skew import first_per_group
from rosterfold.operators.staging import (
    STAGED_COLUMNS,
    normalize_source_2,
    stage_source_1,
    stage_source_2,
)
from rosterfold.plans.build import CANONICAL, RAW_2, STAGED_2
from rosterfold.plans.loading import FILE_LOG, write_raw_draft, reconcile_row_counts
from rosterfold.plans.outcome import Outcome
from rosterfold.schemas import KEY, SOURCE_1, SOURCE_2, STAGED_PERSON
from rosterfold.sources.files import list_files, many_small_files, stream_files
from rosterfold.sources.keyed import KeyedTable
from rosterfold.sources.table import Table
from rosterfold.streaming.runner import get_batch_token, start

QUARANTINE_TABLE = "quarantine_source_2"
CURRENT_SOURCE_1_TABLE = "standing_source_1"


def ingest_files(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    loaded_at: datetime,
    files_per_batch: int | None = None,
) -> Outcome:
    """Append the files that arrived since the last run to the raw table, and log each of them.

    Invalid files are logged without stopping the load. A new ``checkpoint`` starts a full reload,
    which overwrites the table. The result has a row for every file in the load so far.
    """
    raw_table = Table(spark, f"{output}/{RAW_2}")
    file_log = Table(spark, f"{output}/{FILE_LOG}")
    listing_df = list_files(spark, folder)
    if listing_df.isEmpty():
        return Outcome(failures=[f"{folder} holds no files"])

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        logged_file_count = file_log.read().count() if batch_id else 0
        records, log_entries = write_raw_draft(
            files_df, raw_table, loaded_at, logged_file_count
        )
        for table, rows in ((raw_table, records), (file_log, log_entries)):
            write = table.replace if batch_id == 0 else table.append
            write(rows, get_batch_token(files_df, batch_id))

    with many_small_files(spark):
        start(
            stream_files(spark, folder, files_per_batch), checkpoint, process_batch
        ).awaitTermination()

    # The stream skips empty files, so any file listed before the run but not logged is empty.
    empty_files_df = listing_df.join(file_log.read(), "file_path", "left_anti").select(
        "file_path",
        *alias_columns(
            status=F.lit(FAILED),
            records=F.lit(None).cast("bigint"),
            error=F.lit(EMPTY_FILE_ERROR),
        ),
    )
    result = reconcile_row_counts(file_log.append(empty_files_df).read(), raw_table)
    return result.fail_if(
        result.figures["failed"], f"{result.figures['failed']} files are bad"
    )


def read_delivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw rows from valid files in a folder, using file modification time as ``loaded_at``.

    That timestamp orders the files. A stream cannot rank them, so each file's row numbers start
    at a hash of its path.
    """
    first_row_no = F.shiftrightunsigned(F.xxhash64("file_path"), 2)
    files_df = stream_files(spark, folder).withColumn("first_row_no", first_row_no)
    return extract_valid_records(files_df).withColumnRenamed("modified_at", "loaded_at")


def stage_records(
    raw: DataFrame,
    output: str,
    checkpoint: str,
    run_time: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream of raw rows to the staging table, quarantining invalid rows."""
    spark = raw.sparkSession
    staging_table, quarantine_table = (
        Table(spark, f"{output}/{name}") for name in (STAGED_2, QUARANTINE_TABLE)
    )
    rejection_reason = F.when(~F.col("is_record"), "invalid_json").when(
        F.isnull(KEY), "no_key"
    )
    validation_columns = {
        "outcome": rejection_reason.otherwise("staged"),
        "json_line": F.when(F.isnull(KEY), F.col("json_line")),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        columns = (*STAGED_COLUMNS, "is_record", "json_line")
        normalized_df = normalize_source_2(
            repartition_if_small(batch_df, "row_no"), run_time, columns
        )
        draft = staging_table.draft(
            normalized_df.withColumns(validation_columns), split_by="outcome"
        )
        rejected_df = staging_table.read(draft).filter(F.col("outcome") != "staged")
        token = get_batch_token(batch_df, batch_id)
        quarantine_table.append(
            rejected_df.select("row_id", "outcome", "json_line"), token
        )
        staging_table.append(draft.part("staged", STAGED_COLUMNS), token)

    return start(raw, checkpoint, process_batch, every)


def merge_records(
    raw_source_1: DataFrame,
    raw: DataFrame,
    output: str,
    checkpoint: str,
    run_time: datetime,
    every: str | None = None,
) -> StreamingQuery:
    """Merge streaming source 2 rows with source 1 to maintain one canonical record per person.

    Each record tracks the source 2 row it was built from and is only replaced by a row loaded
    later. No other state is needed to handle late and replayed rows safely.
    """
    spark = raw.sparkSession
    source_1_table, canonical_table = (
        KeyedTable(spark, f"{output}/{n}", KEY)
        for n in (CURRENT_SOURCE_1_TABLE, CANONICAL)
    )

    def build_canonical_records(aligned_df: DataFrame) -> DataFrame:
        columns = merging.canonical_columns(merging.BOTH_SOURCES, run_time)
        return derive_fields(
            aligned_df.select(*columns, *merging.source_row_ids(), "loaded_at"),
            run_time,
        )

    if not canonical_table.exists():
        latest_source_1_df = first_per_group(
            stage_source_1(raw_source_1), [KEY], [merging.recency_rank()]
        )
        source_1_only_df = merging.nest_by_source(
            source_1_table.fill(latest_source_1_df).read(), SOURCE_1
        ).withColumns(
            {
                SOURCE_2: F.lit(None).cast(STAGED_PERSON),
                "loaded_at": F.lit(None).cast("timestamp"),
            }
        )
        canonical_table.fill(build_canonical_records(source_1_only_df))

    def build_changed_records(incoming_df: DataFrame, keys: DataFrame) -> DataFrame:
        load_order = F.struct("loaded_at", "row_no")
        existing_df = canonical_table.read_keys(keys).select(
            KEY, load_order.alias("held")
        )
        newer_df = incoming_df.join(existing_df, KEY, "left").filter(
            F.isnull("held") | (load_order > F.col("held"))
        )
        source_1_df = merging.nest_by_source(source_1_table.read_keys(keys), SOURCE_1)
        joined_df = newer_df.join(source_1_df, KEY, "left")
        staged_df = normalize_source_2(
            joined_df, run_time, (*STAGED_COLUMNS, "loaded_at", SOURCE_1)
        )
        source_2_struct = F.struct(*STAGED_COLUMNS).alias(SOURCE_2)
        return build_canonical_records(
            staged_df.select(KEY, "loaded_at", SOURCE_1, source_2_struct)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Parse only the key before deduplicating, so that superseded rows are never fully staged.
        columns = (KEY, "row_no", "loaded_at", "json_line")
        keyed_df = stage_source_2(
            repartition_if_small(batch_df, "row_no"), run_time, columns
        )
        latest_df = first_per_group(
            keyed_df, [KEY], [F.desc("loaded_at"), F.desc("row_no")]
        )
        with materialized(latest_df, large_rows=True) as incoming_df, keys_of(
            incoming_df, KEY
        ) as keys:
            canonical_table.upsert(build_changed_records(incoming_df, keys))

    return start(raw, checkpoint, process_batch, every)
