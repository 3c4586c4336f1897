"""Streaming jobs for partial updates, which are delivered at least once and in any order.

Updates are applied however late they arrive, so a watermark could never evict state. State that
grows with the number of people is therefore kept in the output tables, and only the daily metrics
use Spark's state store. A micro-batch reads and rewrites only the affected key buckets or date
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterfold.execution import keys_of, materialized
from rosterfold.functions.dates import utc_date
from rosterfold.operators.skew import first_per_group
from rosterfold.operators.updates import (
    to_ranked_values,
    aggregate_ranked_values,
    ranked_values_to_profiles,
    feed_metrics,
    is_late,
    pending_writes,
    profiles_to_ranked_values,
)
from rosterfold.schemas import KEY, UPDATE_FIELDS
from rosterfold.sources.keyed import KeyedTable
from rosterfold.sources.table import Table
from rosterfold.streaming.runner import get_batch_token, start

PROFILES, KEYLESS = "profiles", "keyless_updates"
RESOLVED = "resolved_updates"
PENDING = "pending_writes"
STANDING = "standing_documents"
LOG, METRICS = "update_log", "feed_metrics"


def _extract_claims(updates: DataFrame, is_new: bool) -> DataFrame:
    return aggregate_ranked_values(to_ranked_values(updates)).withColumn(
        "is_new", F.lit(is_new)
    )


def _merge_claims_into_profiles(
    profiles_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Merge incoming ranked values into the given profiles, creating profiles for new people."""
    existing_df = profiles_to_ranked_values(profiles_df)
    is_new = F.bool_and("is_new").alias("is_new")
    return ranked_values_to_profiles(
        aggregate_ranked_values(existing_df.unionByName(incoming_df), is_new)
    )


def upsert_profiles(
    people: DataFrame,
    updates: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert updates into a table seeded from ``people``, quarantining those with a null key.

    Each value stores the rank of its source update and is only replaced by a better-ranked one.
    """
    spark = updates.sparkSession
    profiles_table = KeyedTable(spark, f"{output}/{PROFILES}", KEY)
    keyless_table = Table(spark, f"{output}/{KEYLESS}")
    if not profiles_table.exists():
        initial_df = people.withColumn("update_id", F.lit(None).cast("bigint"))
        profiles_table.fill(
            ranked_values_to_profiles(_extract_claims(initial_df, is_new=False))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyless_table.append(
            batch_df.filter(F.isnull(KEY)), get_batch_token(batch_df, batch_id)
        )
        with (
            materialized(_extract_claims(batch_df, is_new=True)) as incoming_df,
            keys_of(incoming_df, KEY) as keys,
        ):
            merged_df = _merge_claims_into_profiles(
                profiles_table.read_keys(keys), incoming_df
            )
            profiles_table.replace(profiles_table.draft_upsert(merged_df, keys))

    return start(updates, checkpoint, process_batch, every)


def track_pending_writes(
    served: DataFrame,
    updates: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of pending document writes, removing any whose changes are reverted.

    The first run copies ``served`` into a keyed table so that batches can look up documents by ID.
    """
    spark = updates.sparkSession
    resolved_table = KeyedTable(spark, f"{output}/{RESOLVED}", KEY)
    pending_table, served_table = (
        KeyedTable(spark, f"{output}/{n}", "doc_id") for n in (PENDING, STANDING)
    )
    if not served_table.exists():
        served_table.fill(served.select("doc_id", *UPDATE_FIELDS))
    resolved_table.create_if_missing(
        ranked_values_to_profiles(_extract_claims(updates, is_new=True)).schema
    )
    pending_table.create_if_missing(
        pending_writes(resolved_table.read(), served).schema
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with (
            materialized(_extract_claims(batch_df, is_new=True)) as incoming_df,
            keys_of(incoming_df, KEY) as keys,
            materialized(
                _merge_claims_into_profiles(resolved_table.read_keys(keys), incoming_df)
            ) as merged_df,
        ):
            doc_ids = keys.toDF("doc_id")
            writes_df = pending_writes(merged_df, served_table.read_keys(doc_ids))
            resolved_table.replace(resolved_table.draft_upsert(merged_df, keys))
            pending_table.replace(
                pending_table.draft_upsert(
                    writes_df.filter(F.size("new_values") > 0), doc_ids
                )
            )

    return start(updates, checkpoint, process_batch, every)


def log_once(
    updates: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each update to a log exactly once, with an ``is_late`` flag.

    Duplicates have the same ``received_at`` as the original. The log is partitioned by that date,
    so each batch is deduplicated against only the matching partitions.
    """
    annotated_df = updates.withColumns(
        {"is_late": is_late(), "received_on": utc_date("received_at")}
    )
    update_log = Table(
        updates.sparkSession, f"{output}/{LOG}", partition_by="received_on"
    )
    update_log.create_if_missing(annotated_df.schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_dates = [
            row[0] for row in batch_df.select("received_on").distinct().collect()
        ]
        logged_df = update_log.read(update_log.contents().only(batch_dates))
        deduplicated_df = first_per_group(batch_df, ["update_id"], ["received_at"])
        new_updates_df = deduplicated_df.join(logged_df, "update_id", "left_anti")
        update_log.append(new_updates_df.hint("rebalance", "received_on"))

    return start(annotated_df, checkpoint, process_batch, every)


def monitor_feed(
    updates: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of daily metrics per vendor: volume, missing keys and late rows."""
    metrics_df = feed_metrics(updates)
    metrics_table = Table(
        updates.sparkSession, f"{output}/{METRICS}"
    ).create_if_missing(metrics_df.schema)
    return start(
        metrics_df,
        checkpoint,
        lambda batch_df, _: metrics_table.replace(batch_df),
        every,
        "complete",
    )
