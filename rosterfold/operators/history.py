"""Change data capture between snapshots, and per-person history across all snapshots.

Within a snapshot, each distinct non-null key is one person, represented by its last loaded row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.functions.dates import timestamp_literal
from rosterfold.functions.hashing import content_hash
from rosterfold.functions.nested import alias_columns, non_null
from rosterfold.operators.export import with_sync_hash
from rosterfold.operators.periods import PeriodCalendar
from rosterfold.operators.skew import first_per_group
from rosterfold.schemas import CONTENT_FIELDS, KEY

# Fields used for change detection. Excludes timestamps and derived fields, which change every run.
_CANONICAL_CONTENT = (
    "identity",
    "location",
    "social_metrics.connections",
    "social_metrics.followers",
    "experience",
    "education",
    "certifications",
    "skills",
    "computed_signals",
)


def dedupe_snapshot_people(snapshots: DataFrame) -> DataFrame:
    """Keep the last loaded row per snapshot and person, dropping null keys."""
    keyed = snapshots.filter(F.col(KEY).isNotNull())
    return first_per_group(keyed, [KEY, "snapshot_id"], [F.desc("row_id")])


def get_latest_snapshot_people(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot's people. Its ID is collected first to prune other snapshots."""
    latest_id = snapshots.agg(F.max("snapshot_id")).first()[0]
    return dedupe_snapshot_people(snapshots.filter(F.col("snapshot_id") == latest_id))


def pair_with_previous_snapshot(
    snapshots: DataFrame, periods: PeriodCalendar, fields: Sequence[str]
) -> DataFrame:
    """Return ``current`` and ``previous`` structs of ``fields`` for each snapshot and person."""
    keyed = snapshots.filter(F.col(KEY).isNotNull())
    return periods.pair(keyed, [KEY], F.struct(*fields), latest=F.col("row_id"))


def snapshot_changelog(
    snapshots: DataFrame, fields: Sequence[str] = CONTENT_FIELDS
) -> DataFrame:
    """Return each snapshot's inserts, updates and deletes, with changed fields and new values."""
    periods = PeriodCalendar(snapshots, "snapshot_id")
    current = F.col("current")
    previous = F.col("previous")
    change_type = (
        F.when(previous.isNull(), "inserted")
        .when(current.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_fields = non_null(
        F.when(~current[f].eqNullSafe(previous[f]), f) for f in fields
    )
    changes = pair_with_previous_snapshot(snapshots, periods, fields).filter(
        ~current.eqNullSafe(previous)
    )
    return changes.select(
        "snapshot_id",
        KEY,
        *alias_columns(
            previous_id=F.col("previous_period"),
            change_type=change_type,
            changed_fields=F.when(change_type == "updated", changed_fields).otherwise(
                F.array()
            ),
        ),
        "current.*",
    )


def replay_changelog(
    base_snapshot: DataFrame,
    changelog: DataFrame,
    fields: Sequence[str] = CONTENT_FIELDS,
) -> DataFrame:
    """Apply the changelog of later snapshots to the people in a base snapshot.

    Each entry holds the full new record, so only the latest entry per person is needed. This can
    restore any expired snapshot from an earlier snapshot and the changelog.
    """
    base_entries = base_snapshot.select(
        KEY, "snapshot_id", F.lit("inserted").alias("change_type"), *fields
    )
    entries = base_entries.unionByName(changelog.select(*base_entries.columns))
    latest_entries = first_per_group(entries, [KEY], [F.desc("snapshot_id")])
    active_entries = latest_entries.filter(F.col("change_type") != "deleted")
    return active_entries.select(
        KEY, *fields, F.col("snapshot_id").alias("unchanged_since")
    )


def snapshot_except(
    snapshots: DataFrame, fields: Sequence[str] = CONTENT_FIELDS
) -> DataFrame:
    """Return the distinct rows each snapshot added or removed, including rows with null keys."""
    pairs = PeriodCalendar(snapshots, "snapshot_id").pair(
        snapshots, [KEY, *fields], F.lit(True)
    )
    side = F.when(F.col("previous").isNull(), "added").when(
        F.col("current").isNull(), "removed"
    )
    return pairs.select("snapshot_id", side.alias("side"), KEY, *fields).dropna(
        subset="side"
    )


def person_history(
    snapshots: DataFrame, fields: Sequence[str] = CONTENT_FIELDS
) -> DataFrame:
    """Build each person's SCD Type 2 history over ``[valid_from, valid_to)`` snapshot intervals.

    A version ends when the person changes or is missing from a snapshot. The input is deduplicated
    first, so the window functions process one row per person and snapshot.
    """
    periods = PeriodCalendar(snapshots, "snapshot_id")
    period_index = F.col("place")
    content = F.col("content")
    people = periods.locate(dedupe_snapshot_people(snapshots)).select(
        KEY,
        "snapshot_id",
        "next_period",
        period_index,
        F.struct(*fields).alias("content"),
    )
    person_window = Window.partitionBy(KEY).orderBy(period_index)
    is_same_version = (F.lag(period_index).over(person_window) == period_index - 1) & (
        F.lag(content).over(person_window).eqNullSafe(content)
    )
    with_version_starts = people.withColumn(
        "since", F.when(is_same_version, None).otherwise(period_index)
    )
    versioned = with_version_starts.withColumn(
        "since", F.max("since").over(person_window)
    )
    validity_aggs = {
        "valid_from": F.min("snapshot_id"),
        "valid_to": F.max_by("next_period", period_index),
        "snapshots": F.count("*").cast("int"),
    }
    intervals = versioned.groupBy(KEY, "since", content).agg(
        *alias_columns(**validity_aggs)
    )
    return intervals.select(KEY, *validity_aggs, "content.*")


def build_new_versions(
    existing_versions: DataFrame | None,
    snapshots: DataFrame,
    fields: Sequence[str] = CONTENT_FIELDS,
) -> DataFrame:
    """Build new version rows for the people in ``snapshots``, which must have ``snapshot_date``.

    ``existing_versions`` must only hold rows from earlier snapshots. A person's stored row is
    treated as their first observation, so any backlog of snapshots is processed in one pass.
    """
    snapshot_date = F.col("snapshot_date")
    hashed = snapshots.withColumn("content_hash", content_hash(fields))
    observations = dedupe_snapshot_people(hashed).select(
        KEY,
        "snapshot_id",
        "content_hash",
        *alias_columns(
            first_seen_on=snapshot_date,
            last_merged_on=snapshot_date,
            last_changed_on=snapshot_date,
            record_version=F.lit(1).cast("bigint"),
            is_new=F.lit(True),
        ),
    )
    if existing_versions is not None:
        observations = observations.unionByName(
            existing_versions.withColumn("is_new", F.lit(False))
        )

    previous_hash = F.lag("content_hash").over(
        Window.partitionBy(KEY).orderBy("snapshot_id")
    )
    observations = observations.withColumn(
        "is_change", ~previous_hash.eqNullSafe(F.col("content_hash"))
    )
    is_change = F.col("is_change")
    latest_versions = observations.groupBy(KEY).agg(
        *alias_columns(
            snapshot_id=F.max("snapshot_id"),
            first_seen_on=F.min_by("first_seen_on", "snapshot_id"),
            last_merged_on=F.max_by("last_merged_on", "snapshot_id"),
            last_changed_on=F.max_by(
                "last_changed_on", F.when(is_change, F.col("snapshot_id"))
            ),
            record_version=F.sum(F.when(is_change, F.col("record_version"))),
            content_hash=F.max_by("content_hash", "snapshot_id"),
            is_new=F.bool_or("is_new"),
        )
    )
    return latest_versions.filter("is_new").drop("is_new")


def carry_provenance(previous: DataFrame, merged: DataFrame) -> DataFrame:
    """Carry provenance forward from the previous canonical records to the newly merged ones.

    Existing people keep their ``first_seen_at``, and a content change increments their version.
    """
    record_hash = content_hash(_CANONICAL_CONTENT)
    existing = (
        previous.withColumn("content", record_hash)
        .groupBy(KEY)
        .agg(
            *alias_columns(
                first_seen_at=F.min("provenance.first_seen_at"),
                record_version=F.max("provenance.record_version"),
                content=F.max("content"),
            )
        )
    )
    next_version = F.col("record_version") + (record_hash != F.col("content")).cast(
        "bigint"
    )
    provenance = (
        F.col("provenance")
        .withField(
            "first_seen_at", F.coalesce("first_seen_at", "provenance.first_seen_at")
        )
        .withField(
            "record_version", F.coalesce(next_version, "provenance.record_version")
        )
    )
    updated = merged.join(existing, KEY, "left").withColumn("provenance", provenance)
    return updated.select(*merged.columns)


def apply_record_updates(
    previous: DataFrame, merged: DataFrame, merged_at: datetime
) -> DataFrame:
    """Prepare records merged at ``merged_at`` for upsert by carrying over their stored metadata.

    Both inputs must have one record per person. Existing people keep their ``first_seen_at`` and
    ``sync_metadata``. Their version increments only if the consumer-facing ``sync_hash`` changes.
    """
    existing_metadata = F.struct("provenance", "sync_metadata", "sync_hash").alias(
        "known"
    )
    existing = with_sync_hash(previous).select(KEY, existing_metadata)
    old_provenance = F.col("known.provenance")
    merge_ts = timestamp_literal(merged_at)
    version_increment = (F.col("sync_hash") != F.col("known.sync_hash")).cast("bigint")
    metadata_cols = {
        "provenance": F.col("provenance")
        .withField(
            "first_seen_at", F.coalesce(old_provenance["first_seen_at"], merge_ts)
        )
        .withField("last_merged_at", merge_ts)
        .withField(
            "record_version",
            F.coalesce(old_provenance["record_version"] + version_increment, F.lit(1)),
        ),
        "sync_metadata": F.coalesce("known.sync_metadata", "sync_metadata"),
    }
    updated = (
        with_sync_hash(merged).join(existing, KEY, "left").withColumns(metadata_cols)
    )
    return updated.select(*merged.columns)
