"""Compute the changes to sync to the serving store and split them into batches.

The sync *state* has one row per served document: its ``doc_id``, its ``last_synced_at``, and its
``content_hash``, which is null if the stored content is unknown. Comparing hashes avoids
shuffling the served content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterfold.execution import (
    broadcast_if_small,
    is_broadcastable,
    materialize,
    semi_join,
    get_shuffle_partitions,
)
from rosterfold.functions.hashing import content_hash
from rosterfold.functions.nested import alias_columns
from rosterfold.operators.export import add_sync_hash, export_flat
from rosterfold.operators.history import get_latest_snapshot_people
from rosterfold.schemas import CONTENT_FIELDS, KEY

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"

NUM_SHARDS = 100
BATCH_SIZE = 500

# Each shard is split into this many subshards, whose rows are numbered independently.
_SUBSHARDS_PER_SHARD = 256


def get_latest_documents(snapshots: DataFrame) -> DataFrame:
    """Return the people in the latest snapshot as the documents to serve."""
    return get_latest_snapshot_people(snapshots).select(
        F.col(KEY).alias("doc_id"), *CONTENT_FIELDS
    )


def _with_hash(documents: DataFrame, hash_column: str | None = None) -> DataFrame:
    """Add ``content_hash``, copied from ``hash_column`` if given.

    Otherwise hash all columns except the key and sync timestamps, independent of column order.
    """
    if hash_column:
        return documents.withColumn("content_hash", F.col(hash_column))
    content_cols = sorted(
        {*documents.columns} - {"doc_id", "last_synced_at", "last_modified_at"}
    )
    return documents.withColumn("content_hash", content_hash(content_cols))


def build_sync_state(served: DataFrame) -> DataFrame:
    """Build the sync state from a copy of the serving store."""
    return _with_hash(served).select("doc_id", "content_hash", "last_synced_at")


def compare_with_state(
    documents: DataFrame, state: DataFrame, hash_column: str | None = None
) -> DataFrame:
    """Return one row per document in ``documents`` or ``state``, with its sync ``action``.

    ``documents`` must have one row per ``doc_id``. If ``hash_column`` is given, change detection
    uses only that column.
    """
    desired = _with_hash(documents.drop("last_synced_at"), hash_column)
    served_hash = F.coalesce("content_hash", F.lit("unknown")).alias("served_hash")
    served = state.select("doc_id", served_hash, "last_synced_at")
    action = (
        F.when(F.isnull("served_hash"), INSERT)
        .when(F.isnull("content_hash"), DELETE)
        .when(F.col("content_hash") != F.col("served_hash"), UPDATE)
        .otherwise(UNCHANGED)
    )
    return desired.join(served, "doc_id", "full_outer").select(
        "doc_id",
        action.alias("action"),
        *desired.drop("doc_id").columns,
        "last_synced_at",
    )


def compute_sync_delta(documents: DataFrame, state: DataFrame) -> DataFrame:
    """Return the documents that were never synced or have changed since their last sync."""
    return compare_with_state(documents, state).filter(
        F.col("action").isin(INSERT, UPDATE)
    )


def compute_changeset(
    documents: DataFrame, state: DataFrame, hash_column: str | None = None
) -> DataFrame:
    """Return the inserts, updates and deletes that make the store match ``documents`` exactly.

    Persisted documents with a ``hash_column`` are compared by id and hash only. If the changes are
    small enough to broadcast, their content is then read with a scan and never shuffled. An initial
    sync does not shuffle the content either.
    """
    is_change = F.col("action") != UNCHANGED
    if not hash_column or state.isEmpty():
        return compare_with_state(documents, state, hash_column).filter(is_change)
    compared = compare_with_state(
        documents.select("doc_id", hash_column), state, hash_column
    )
    changes = materialize(compared.filter(is_change).drop(hash_column))
    if not is_broadcastable(changes):
        # The ids alone may still be broadcastable, which keeps unchanged documents out of the shuffle.
        changed_ids = materialize(changes.select("doc_id"))
        documents = (
            semi_join(documents, changed_ids, "doc_id")
            if is_broadcastable(changed_ids)
            else documents
        )
    upserts = documents.drop("last_synced_at").join(
        broadcast_if_small(changes), "doc_id"
    )
    return upserts.unionByName(
        changes.filter(F.col("action") == DELETE), allowMissingColumns=True
    )


def find_unsynced_documents(canonical: DataFrame) -> DataFrame:
    """Return the documents whose ``sync_hash`` differs from the one in their canonical record."""
    sync_metadata = F.col("sync_metadata")
    documents = add_sync_hash(export_flat(canonical, sync_metadata))
    unsynced = documents.filter(
        ~sync_metadata["sync_hash"].eqNullSafe(F.col("sync_hash"))
    )
    sync_cols = {
        "action": F.when(sync_metadata["last_synced_at"].isNull(), INSERT).otherwise(
            UPDATE
        ),
        "last_synced_at": sync_metadata["last_synced_at"],
    }
    return (
        _with_hash(unsynced, "sync_hash").withColumns(sync_cols).drop("sync_metadata")
    )


def _subshard_id(shards: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(shards * _SUBSHARDS_PER_SHARD)).cast(
        "int"
    )


def _subshard_window(subshard_column: str = "part") -> WindowSpec:
    return Window.partitionBy(subshard_column).orderBy("doc_id")


def with_shard(changes: DataFrame, shards: int = NUM_SHARDS) -> DataFrame:
    """Add each change's ``shard``, which depends only on its ``doc_id``."""
    return changes.withColumn("shard", _subshard_id(shards) % shards)


def compute_batch_boundaries(
    changes: DataFrame, shards: int = NUM_SHARDS, size: int = BATCH_SIZE
) -> DataFrame:
    """Return the last id of each batch in each subshard (``part``) of the persisted changes.

    Only ids and hashes are shuffled. To avoid numbering a whole shard in one task, rows are
    numbered per subshard and offset by the row counts of the preceding subshards.
    """
    change_hash = F.xxhash64("doc_id", "action", "content_hash").alias("change")
    subsharded = changes.select(
        "doc_id", _subshard_id(shards).alias("part"), change_hash
    )
    shard = F.col("part") % shards

    subshard_counts = subsharded.groupBy("part").count()
    running_total = F.sum("count").over(Window.partitionBy(shard).orderBy("part"))
    offsets = subshard_counts.select(
        "part", (running_total - F.col("count")).alias("offset")
    )
    id_struct = F.struct("doc_id")
    next_is_duplicate = F.lead(id_struct).over(_subshard_window()).eqNullSafe(id_struct)
    numbered = subsharded.withColumns(
        {"place": F.row_number().over(_subshard_window()), "repeats": next_is_duplicate}
    )
    # Safe to broadcast: the offsets have at most one row per subshard, regardless of data size.
    batched = numbered.join(F.broadcast(offsets), "part").withColumn(
        "batch_no",
        (F.floor((F.col("place") - 1 + F.col("offset")) / size) + 1).cast("int"),
    )

    batch_segments = batched.groupBy("part", "batch_no").agg(
        F.max(F.struct("place", "doc_id", "repeats")).alias("last"),
        F.bit_xor("change").alias("change"),
    )
    batch_hash = F.bit_xor("change").over(Window.partitionBy(shard, "batch_no"))
    token = F.format_string("%03d-%06d-%016x", shard, "batch_no", batch_hash)
    boundaries = F.sort_array(
        F.collect_list(F.struct("batch_no", "token", "last.*"))
    ).alias("cuts")
    return batch_segments.withColumn("token", token).groupBy("part").agg(boundaries)


def with_batches(
    changes: DataFrame, boundaries: DataFrame, shards: int = NUM_SHARDS
) -> DataFrame:
    """Add ``batch_no`` and ``token`` from the persisted result of ``compute_batch_boundaries``.

    Batches are looked up by ``doc_id``. Row numbers are computed only if a boundary falls between
    rows with the same id.
    """
    joined = changes.withColumn("_part", _subshard_id(shards)).join(
        broadcast_if_small(boundaries.toDF("_part", "_cuts")), "_part"
    )
    if boundaries.filter(F.array_contains("cuts.repeats", True)).isEmpty():
        position, end_field = F.col("doc_id"), "doc_id"
    else:
        joined = joined.withColumn(
            "_place", F.row_number().over(_subshard_window("_part"))
        )
        position, end_field = F.col("_place"), "place"
    batch = F.get(
        F.filter(
            "_cuts",
            lambda boundary: position.isNull() | (position <= boundary[end_field]),
        ),
        0,
    )
    return joined.select(
        *changes.columns,
        *alias_columns(batch_no=batch["batch_no"], token=batch["token"]),
    )


def assign_batches(
    changes: DataFrame, shards: int = NUM_SHARDS, size: int = BATCH_SIZE
) -> DataFrame:
    """Add a ``shard``, a ``batch_no`` within it, and a ``token`` that fingerprints the batch.

    All three depend only on the changes, not on their order. The result is sorted by batch within
    each partition, and no batch is split across partitions.
    """
    sharded = materialize(with_shard(changes, shards))
    batch_keys = ["shard", "batch_no"]
    return (
        with_batches(
            sharded,
            materialize(compute_batch_boundaries(sharded, shards, size)),
            shards,
        )
        .repartition(get_shuffle_partitions(changes.sparkSession), *batch_keys)
        .sortWithinPartitions(*batch_keys, "doc_id")
    )
