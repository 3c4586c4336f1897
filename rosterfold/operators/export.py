"""Build flat documents for the serving store, and hashes for change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import materialize
from rosterfold.functions.hashing import content_hash, hash_id
from rosterfold.functions.json_values import to_compact_json
from rosterfold.functions.nested import alias_columns, non_null
from rosterfold.operators.skew import lookup_join
from rosterfold.schemas import CONTENT_FIELDS, KEY

_LISTS_AS_JSON = ("experience", "education", "certifications")


def export_flat(canonical: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Flatten canonical records from any number of sources, serializing arrays of structs as JSON.

    Any ``passthrough_cols`` are appended to the output.
    """
    provenance_fields = canonical.schema["provenance"].dataType.names
    timestamp_fields = [
        name
        for name in provenance_fields
        if name.endswith(("_last_updated", "last_merged_at"))
    ]
    return canonical.select(
        F.col(KEY).alias("doc_id"),
        KEY,
        "identity.*",
        *alias_columns(
            location_display=F.col("location.display_string"),
            location_country=F.col("location.country"),
            location_country_code=F.col("location.country_code"),
        ),
        "social_metrics.connections",
        "social_metrics.followers",
        "derived_fields.primary_portfolio",
        "derived_fields.years_of_experience",
        *(to_compact_json(name).alias(f"{name}_json") for name in _LISTS_AS_JSON),
        "skills",
        *alias_columns(
            computed_likely_to_explore=F.col("computed_signals.likely_to_explore"),
            computed_potential_to_leave=F.col("computed_signals.potential_to_leave"),
            source_systems=F.col("provenance.source_systems"),
            last_modified_at=F.greatest(
                *(f"provenance.{name}" for name in timestamp_fields)
            ),
        ),
        *passthrough_cols,
    )


def add_sync_hash(documents: DataFrame) -> DataFrame:
    """Add ``sync_hash``, which downstream consumers use to detect changed documents.

    The algorithm is fixed by those consumers. It omits some fields, and counts of 1 and 23 collide
    with 12 and 3; this project's jobs use ``content_hash`` for change detection instead.
    """
    years = F.col("years_of_experience").cast("decimal(20,1)").cast("string")
    connections, followers, years = (
        F.coalesce(text, F.lit("0"))
        for text in (
            F.col("connections").cast("string"),
            F.col("followers").cast("string"),
            F.replace(years, F.lit(".0")),
        )
    )
    sync_hash = hash_id(
        "full_name",
        "headline",
        "about",
        "location_display",
        connections,
        followers,
        "primary_portfolio",
        years,
        *(f"{name}_json" for name in _LISTS_AS_JSON),
        F.array_join("skills", ","),
    )
    return documents.withColumn("sync_hash", sync_hash)


def build_serving_documents(canonical: DataFrame) -> DataFrame:
    """Build one serving document per canonical record."""
    return add_sync_hash(export_flat(canonical))


def with_sync_hash(canonical: DataFrame) -> DataFrame:
    """Return each canonical record with the ``sync_hash`` of its serving document."""
    documents = add_sync_hash(export_flat(canonical, F.struct("*").alias("record")))
    return documents.select("record.*", "sync_hash")


def compare_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``action`` and ``changed_fields`` for each document in ``after``. IDs must be unique.

    ``missed_by_sync_hash`` flags updates that a consumer comparing that hash would not detect.
    """
    ignored_cols = ("doc_id", KEY, "last_modified_at", "sync_hash")
    fields = [name for name in after.columns if name not in ignored_cols]
    previous = before.select("doc_id", F.struct(*fields, "sync_hash").alias("before"))
    old = F.col("before")
    changed_fields = F.col("changed_fields")
    field_diff = non_null(
        F.when(old.isNotNull() & ~old[name].eqNullSafe(F.col(name)), name)
        for name in fields
    )
    is_update = F.size(changed_fields) > 0
    compared = after.join(previous, "doc_id", "left").withColumn(
        "changed_fields", field_diff
    )
    return compared.select(
        "doc_id",
        *alias_columns(
            action=F.when(old.isNull(), "insert")
            .when(is_update, "update")
            .otherwise("unchanged"),
            changed_fields=changed_fields,
            missed_by_sync_hash=is_update & (old["sync_hash"] == F.col("sync_hash")),
        ),
    )


def group_by_content_hash(
    df: DataFrame, fields: Sequence[str] = CONTENT_FIELDS
) -> DataFrame:
    """Return each row's content hash, with the minimum ``row_id`` and row count for that hash.

    The content is read once, and only IDs and hashes are shuffled.
    """
    hashed = materialize(
        df.select("row_id", content_hash(fields).alias("content_hash"))
    )
    groups = hashed.groupBy("content_hash").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("same_content_rows")
    )
    return lookup_join(hashed, groups, "content_hash", ["row_id"]).select(
        "row_id", "content_hash", "first_row_id", "same_content_rows"
    )
