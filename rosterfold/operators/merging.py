"""Merge staged sources into canonical records.

A merge has two steps. *Alignment* combines the records for a key into a row with one struct column
per source. *Resolution* selects each field of the canonical record from those structs. Sources are
always listed in priority order.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold import schemas
from rosterfold.functions.dates import timestamp_literal
from rosterfold.functions.hashing import hash_id
from rosterfold.functions.nested import alias_columns, or_empty, struct_of
from rosterfold.functions.ranking import greatest_first, latest_first
from rosterfold.functions.resolving import (
    ResolutionRule,
    concat_lists,
    latest_timestamp,
    resolve_by_priority,
    resolve_by_recency,
    resolve_newest_known,
    source_systems,
    union_lists,
)
from rosterfold.functions.reuse import built_once
from rosterfold.operators.skew import HotKeys, find_hot_keys, salted_full_join
from rosterfold.schemas import KEY, MEMBER_NUMBER, SOURCE_1, SOURCE_2, STAGED_PERSON

BOTH_SOURCES = (SOURCE_1, SOURCE_2)
# Staged columns required by every merge. Reports may prune any of the others.
REQUIRED_COLUMNS = ("row_id", KEY, "source_id", "source_system", "last_updated")


@dataclass(frozen=True)
class MergePolicy:
    """Conflict resolution rules for identity and location fields, and for social metric counts."""

    description: ResolutionRule
    counts: ResolutionRule


# Used by the main build. Requires exactly two sources.
PAIRWISE_POLICY = MergePolicy(resolve_by_priority, resolve_by_recency)
SOURCE_PRIORITY_POLICY = MergePolicy(resolve_by_priority, resolve_newest_known)
RECENCY_POLICY = MergePolicy(resolve_newest_known, resolve_newest_known)


def nest_by_source(staged: DataFrame, source: str) -> DataFrame:
    """Select the join key and the full record as a struct named after its source."""
    return staged.select(KEY, F.struct("*").alias(source))


def align_sources(
    source_1: DataFrame,
    source_2: DataFrame,
    hot_keys: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Full outer join the two sources on the exact key.

    Duplicate keys produce one row per combination of records. If ``hot_keys`` is omitted, hot
    keys are detected from the key columns, which is cheap on materialized tables.
    """
    hot_keys = hot_keys or (find_hot_keys(source_1, KEY), find_hot_keys(source_2, KEY))
    row_ids = (f"{SOURCE_1}.row_id", f"{SOURCE_2}.row_id")
    return salted_full_join(
        nest_by_source(source_1, SOURCE_1),
        nest_by_source(source_2, SOURCE_2),
        KEY,
        row_ids,
        hot_keys,
    )


def recency_rank() -> Column:
    """Build a sort key that ranks records newest first by ``last_updated``, then by load order."""
    return struct_of(age=latest_first("last_updated"), row=greatest_first("row_id"))


def align_top_ranked(
    sources: Mapping[str, DataFrame], key: str, rank: Column
) -> DataFrame:
    """Return one row per key with each source's top-ranked record and a total ``records`` count.

    Uses a single shuffle for any number of sources, with duplicates aggregated map-side.
    """
    tagged_dfs = (
        df.select(
            key, *alias_columns(source=F.lit(name), rank=rank, record=F.struct("*"))
        )
        for name, df in sources.items()
    )
    top_record_cols = (
        F.min_by("record", F.when(F.col("source") == name, F.col("rank"))).alias(name)
        for name in sources
    )
    union_df = reduce(DataFrame.unionByName, tagged_dfs)
    return union_df.groupBy(key).agg(*top_record_cols, F.count("*").alias("records"))


def provenance(sources: Sequence[str], run_time: datetime) -> Column:
    """Build the struct holding a canonical record's source lineage and merge timestamps."""
    return struct_of(
        source_systems=source_systems(sources),
        **{f"{source}_id": F.col(f"{source}.source_id") for source in sources},
        **{
            f"{source}_last_updated": F.col(f"{source}.last_updated")
            for source in sources
        },
        first_seen_at=timestamp_literal(run_time),
        last_merged_at=timestamp_literal(run_time),
        record_version=F.lit(1).cast("bigint"),
    )


@built_once
def _canonical_record(
    sources: tuple[str, ...], run_time: datetime, policy: MergePolicy
) -> dict[str, Column]:
    def resolve_fields(
        rule: ResolutionRule, parent: str, fields: Sequence[str]
    ) -> dict[str, Column]:
        return {field: rule(sources, f"{parent}.{field}") for field in fields}

    location = resolve_fields(policy.description, "location", schemas.LOCATION.names)
    location["location_ids"] = or_empty(
        resolve_by_priority(sources, "location.location_ids")
    )
    counts = resolve_fields(
        policy.counts, "social_metrics", ("connections", "followers")
    )
    null_string = F.lit(None).cast("string")
    return {
        "canonical_id": hash_id(KEY),
        KEY: F.col(KEY),
        "identity": struct_of(
            **resolve_fields(policy.description, "identity", schemas.IDENTITY.names)
        ),
        "identity_sources": concat_lists(sources, "identity_sources"),
        "location": struct_of(**location),
        "social_metrics": struct_of(**counts, metrics_as_of=latest_timestamp(sources)),
        "experience": union_lists(sources, "experience"),
        "education": union_lists(sources, "education"),
        "certifications": concat_lists(sources, "certifications"),
        "skills": F.array_compact(union_lists(sources, "skills")),
        "computed_signals": resolve_by_priority(sources, "computed_signals"),
        "derived_fields": struct_of(
            primary_portfolio=null_string,
            years_of_experience=F.lit(None).cast("double"),
            computation_method=null_string,
        ),
        "provenance": provenance(sources, run_time),
        "sync_metadata": struct_of(
            doc_id=F.col(KEY),
            last_synced_at=F.lit(None).cast("timestamp"),
            sync_hash=null_string,
        ),
        "normalization_errors": concat_lists(sources, "normalization_errors"),
    }


def canonical_columns(
    sources: Sequence[str],
    run_time: datetime,
    policy: MergePolicy = PAIRWISE_POLICY,
    staged: Collection[str] = tuple(STAGED_PERSON.names),
) -> list[Column]:
    """Return the canonical columns for an aligned row. ``derive_fields`` populates derived fields.

    Columns of the staging schema that are missing from ``staged`` are omitted.
    """
    omitted_cols = set(STAGED_PERSON.names) - set(staged)
    record = _canonical_record(tuple(sources), run_time, policy)
    return [
        column.alias(name)
        for name, column in record.items()
        if name not in omitted_cols
    ]


def merge_canonical(
    source_1: DataFrame,
    source_2: DataFrame,
    run_time: datetime,
    hot_keys: tuple[HotKeys, HotKeys] | None = None,
) -> DataFrame:
    """Merge two staged sources into canonical records. Duplicate keys cause join fan-out."""
    columns = canonical_columns(BOTH_SOURCES, run_time, staged=source_1.columns)
    return align_sources(source_1, source_2, hot_keys).select(columns)


def source_row_ids() -> list[Column]:
    """Return both sources' raw row IDs for an aligned row, as ``line_no`` and ``row_no``."""
    return alias_columns(
        line_no=F.col(f"{SOURCE_1}.row_id"), row_no=F.col(f"{SOURCE_2}.row_id")
    )


def merge_deduplicated(
    source_1: DataFrame, source_2: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge each source's latest record per key into canonical records with unique keys."""
    aligned_df = align_top_ranked(
        {SOURCE_1: source_1, SOURCE_2: source_2}, KEY, recency_rank()
    )
    dropped_count = F.col("records") - F.size(source_systems(BOTH_SOURCES))
    return aligned_df.select(
        *canonical_columns(BOTH_SOURCES, run_time),
        *source_row_ids(),
        dropped_count.alias("dropped_records"),
    )


def merge_sources(
    sources: Mapping[str, DataFrame],
    run_time: datetime,
    policy: MergePolicy = SOURCE_PRIORITY_POLICY,
) -> DataFrame:
    """Merge any number of named staged sources into one canonical record per key."""
    staged_cols = next(iter(sources.values())).columns
    aligned_df = align_top_ranked(sources, KEY, recency_rank())
    return aligned_df.select(
        canonical_columns(list(sources), run_time, policy, staged_cols)
    )


def merge_on_member_number(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge normalized sources on the member number, which is stable across slug changes.

    Uses each source's last loaded record per member number. Records without one are dropped.
    """
    keyed_sources = {
        name: df.filter(F.col(MEMBER_NUMBER).isNotNull()).select(
            MEMBER_NUMBER,
            "row_id",
            KEY,
            "identity.full_name",
            "identity.headline",
            "source_system",
        )
        for name, df in sources.items()
    }
    source_names = list(sources)
    return align_top_ranked(
        keyed_sources, MEMBER_NUMBER, greatest_first("row_id")
    ).select(
        MEMBER_NUMBER,
        *alias_columns(
            canonical_id=hash_id(F.col(MEMBER_NUMBER).cast("string")),
            **{f"{name}_slug": F.col(f"{name}.{KEY}") for name in source_names},
            full_name=resolve_by_priority(source_names, "full_name"),
            headline=resolve_by_priority(source_names, "headline"),
            source_systems=source_systems(source_names),
        ),
    )
