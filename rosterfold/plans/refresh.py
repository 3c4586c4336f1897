"""Apply a new source 2 delivery to an existing build, or preview its changes.

The refresh is incremental: only people in the delivery are re-merged, and only the parts of each
table that contain them are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import (
    broadcast_if_small,
    materialize,
    semi_join,
    run_concurrently,
)
from rosterfold.operators.deliveries import extract_valid_records, with_row_offsets
from rosterfold.operators.deriving import derive_fields
from rosterfold.operators.export import compare_documents, build_serving_documents
from rosterfold.operators.history import apply_record_updates
from rosterfold.operators.merging import PAIRWISE_POLICY, merge_sources
from rosterfold.operators.skew import first_per_group, lookup_join
from rosterfold.operators.staging import stage_source_2
from rosterfold.plans.build import (
    CANONICAL,
    EXPORT,
    STAGED_1,
    STAGED_2,
    merge_and_derive,
)
from rosterfold.schemas import KEY, SOURCE_1, SOURCE_2
from rosterfold.sources.keyed import KeyedTable
from rosterfold.sources.table import publish_atomically


def refresh_canonical(
    files: DataFrame, output_dir: str, run_time: datetime
) -> DataFrame:
    """Upsert a delivery into the staging, canonical and export tables of a build in ``output_dir``.

    A person's incoming records replace all their existing ones. All tables are committed
    atomically, so an interrupted refresh changes nothing and is safe to rerun.
    Returns the canonical table, with each row's ``action``: inserted, refreshed or kept.
    """
    spark = files.sparkSession
    staged_1, staged_2, canonical, export = (
        KeyedTable(spark, f"{output_dir}/{name}", KEY)
        for name in (STAGED_1, STAGED_2, CANONICAL, EXPORT)
    )
    before = canonical.read()
    incoming = materialize(
        stage_source_2(extract_valid_records(with_row_offsets(files)), run_time)
    )
    affected_keys = materialize(incoming.select(KEY).distinct())
    merged = merge_and_derive(
        _filter_by_keys(affected_keys, staged_1.read()), incoming, run_time
    )

    changes = {staged_2: incoming, canonical: merged}
    if export.exists():
        changes[canonical] = materialize(merged)
        changes[export] = build_serving_documents(changes[canonical])
    upserts = (
        partial(table.draft_upsert, df, affected_keys) for table, df in changes.items()
    )
    actions, *drafts = run_concurrently(
        spark, partial(_classify_upsert_actions, before, affected_keys), *upserts
    )
    publish_atomically(dict(zip(changes, drafts)))
    return lookup_join(canonical.read(), actions, KEY).fillna("kept", "action")


def _filter_by_keys(keys: DataFrame, staged: DataFrame) -> DataFrame:
    return lookup_join(staged, keys, KEY, ["row_id"], how="semi")


def _classify_upsert_actions(before: DataFrame, touched: DataFrame) -> DataFrame:
    existing_keys = lookup_join(before.select(KEY), touched, KEY, how="semi").distinct()
    refreshed = existing_keys.withColumn("action", F.lit("refreshed"))
    return materialize(
        touched.join(refreshed, KEY, "left").fillna("inserted", "action")
    )


def merge_people(
    staged_1: DataFrame, staged_2: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge both sources into one canonical record per person, including derived fields."""
    merged = merge_sources(
        {SOURCE_1: staged_1, SOURCE_2: staged_2}, run_time, PAIRWISE_POLICY
    )
    return derive_fields(merged, run_time)


@dataclass(frozen=True)
class UpsertBatch:
    """The ``records`` to upsert, one per person, and their materialized ``keys``."""

    records: DataFrame
    keys: DataFrame

    def applied_to(self, people: DataFrame) -> DataFrame:
        """Return ``people``, which has one record per person, with this batch upserted."""
        unchanged = people.join(broadcast_if_small(self.keys), KEY, "left_anti")
        return self.records.unionByName(unchanged)


def _get_latest_delivered(delivered: DataFrame, run_time: datetime) -> UpsertBatch:
    staged = stage_source_2(delivered, run_time)
    latest = materialize(
        first_per_group(staged, [KEY], [F.desc("row_id")]), large_rows=True
    )
    return UpsertBatch(latest, materialize(latest.select(KEY)))


def merge_delivered(
    delivered: DataFrame,
    staged_1: DataFrame,
    people: DataFrame,
    run_time: datetime,
    merged_at: datetime | None = None,
) -> UpsertBatch:
    """Build an upsert batch from new source 2 records, for a table with one record per person.

    Each person's latest record is merged with source 1's and applied as an update to their record
    in ``people``. Dates are computed as of ``run_time``, which is also the default ``merged_at``.
    """
    incoming = _get_latest_delivered(delivered, run_time)
    merged = merge_people(
        _filter_by_keys(incoming.keys, staged_1), incoming.records, run_time
    )
    previous = semi_join(people, incoming.keys, KEY)
    updated = apply_record_updates(previous, merged, merged_at or run_time)
    return UpsertBatch(materialize(updated, large_rows=True), incoming.keys)


def upsert_delivery(
    files: DataFrame, staged_1: DataFrame, people: KeyedTable, run_time: datetime
) -> DataFrame:
    """Atomically upsert a delivery's valid files into a table with one record per person."""
    batch = merge_delivered(
        extract_valid_records(with_row_offsets(files)),
        staged_1,
        people.read(),
        run_time,
    )
    return people.replace(people.draft_upsert(batch.records, batch.keys)).read()


def preview_delivery(
    files: DataFrame, staged_1: DataFrame, staged_2: DataFrame, run_time: datetime
) -> DataFrame:
    """Dry-run a delivery: diff each affected person's document without modifying any table.

    Compares one record per person, using the delivery's last record by file and position.
    """
    incoming = _get_latest_delivered(
        extract_valid_records(with_row_offsets(files)), run_time
    )
    matched_1 = materialize(_filter_by_keys(incoming.keys, staged_1))
    before, after = (
        build_serving_documents(merge_people(matched_1, source_2, run_time))
        for source_2 in (_filter_by_keys(incoming.keys, staged_2), incoming.records)
    )
    return compare_documents(before, after)
