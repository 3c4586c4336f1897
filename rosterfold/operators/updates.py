"""Process partial updates, in which null means "not sent".

Updates are ranked by event time (when the vendor observed the values), then by source, then by id.
Arrival time is ignored, so late and duplicate deliveries produce the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.execution import broadcast_if_small, materialize
from rosterfold.functions.dates import utc_date
from rosterfold.functions.nested import alias_columns, non_null, struct_of
from rosterfold.functions.ranking import greatest_first, latest_first
from rosterfold.operators.gates import NULL_KEY_RATE_THRESHOLD
from rosterfold.operators.skew import HotKeys, find_hot_keys, add_range_salt
from rosterfold.schemas import KEY, UPDATE_FIELDS

LATE_AFTER_HOURS = 24


def _rank() -> Column:
    return struct_of(
        age=latest_first("last_updated"),
        source=F.col("source_system"),
        update=greatest_first("update_id"),
        as_of=F.col("last_updated"),
    )


def to_ranked_values(updates: DataFrame) -> DataFrame:
    """Drop updates with a null key and wrap each non-null field in a ``(rank, value)`` struct."""
    ranked_cols = {
        field: F.when(
            F.col(field).isNotNull(), struct_of(rank=F.col("rank"), value=F.col(field))
        )
        for field in UPDATE_FIELDS
    }
    ranked = updates.filter(F.col(KEY).isNotNull()).withColumn("rank", _rank())
    return ranked.withColumns(ranked_cols).drop("rank")


def aggregate_ranked_values(ranked_values: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each person's top-ranked value per field, latest timestamp and any ``extra_aggs``.

    The output also holds ranked values, so it can be re-aggregated with later ones in any grouping.
    """
    return ranked_values.groupBy(KEY).agg(
        *(F.min(field).alias(field) for field in UPDATE_FIELDS),
        F.max("last_updated").alias("last_updated"),
        *extra_aggs,
    )


def ranked_values_to_profiles(ranked_values: DataFrame) -> DataFrame:
    """Unwrap ranked values into plain columns and move their ranks to the ``ranks`` struct."""
    ranks = struct_of(**{field: F.col(f"{field}.rank") for field in UPDATE_FIELDS})
    return ranked_values.withColumns(
        {"ranks": ranks, **{f: F.col(f"{f}.value") for f in UPDATE_FIELDS}}
    )


def profiles_to_ranked_values(profiles: DataFrame) -> DataFrame:
    """Convert profiles back to ranked values; the inverse of ``ranked_values_to_profiles``."""
    ranked_cols = {
        f: F.when(
            F.col(f).isNotNull(), struct_of(rank=F.col(f"ranks.{f}"), value=F.col(f))
        )
        for f in UPDATE_FIELDS
    }
    return profiles.withColumns(ranked_cols).drop("ranks")


def resolve_latest_non_null(updates: DataFrame) -> DataFrame:
    """Return each person's latest non-null value per field. Newer nulls never overwrite a value."""
    sources = F.sort_array(F.collect_set("source_system")).alias("source_systems")
    return ranked_values_to_profiles(
        aggregate_ranked_values(to_ranked_values(updates), sources)
    ).select(
        KEY,
        *UPDATE_FIELDS,
        F.col("ranks.headline.source").alias("headline_source"),
        F.col("ranks.headline.as_of").alias("headline_as_of"),
        "last_updated",
        "source_systems",
    )


def pending_writes(profiles: DataFrame, served: DataFrame) -> DataFrame:
    """List each resolved profile's non-null fields that differ from its served document, if any."""
    current = served.select("doc_id", F.struct(*UPDATE_FIELDS).alias("served"))
    joined = profiles.withColumnRenamed(KEY, "doc_id").join(current, "doc_id", "left")
    changes = non_null(
        F.when(
            F.col(field).isNotNull()
            & ~F.col(field).eqNullSafe(F.col(f"served.{field}")),
            struct_of(field=F.lit(field), value=F.col(field).cast("string")),
        )
        for field in UPDATE_FIELDS
    )
    return joined.withColumn("changes", changes).select(
        "doc_id",
        *alias_columns(
            action=F.when(F.isnull("served"), "insert").otherwise("update"),
            changed_fields=F.col("changes.field"),
            new_values=F.col("changes.value"),
        ),
    )


def build_field_change_log(
    updates: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per field change, numbered chronologically per person and field.

    To handle skew, a hot key's updates are range-salted into consecutive slices that are processed
    in parallel, then merged using one summary row per slice and field.
    """
    keyed = updates.filter(F.col(KEY).isNotNull())
    hot_keys = find_hot_keys(keyed, KEY) if hot_keys is None else hot_keys
    oldest_first = [F.asc("last_updated"), F.desc("source_system"), F.asc("update_id")]
    changes = _changes_within_slices(
        add_range_salt(keyed, KEY, oldest_first, hot_keys), oldest_first
    )
    if hot_keys:
        changes = _merge_slice_changes(
            changes, changes.filter(F.col(KEY).isin(*hot_keys))
        )
    return changes.select(
        "update_id",
        "field",
        KEY,
        "change_no",
        "old_value",
        "new_value",
        "source_system",
        "last_updated",
    )


def _changes_within_slices(updates: DataFrame, order_by: list[Column]) -> DataFrame:
    """Compute the change log independently for each key and slice."""
    slice_window = Window.partitionBy(KEY, "slice").orderBy(*order_by)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    updates = updates.withColumns(
        {
            f"old_{field}": F.last(field, ignorenulls=True).over(preceding_window)
            for field in UPDATE_FIELDS
        }
    )

    def build_change(field: str) -> Column:
        old, new = F.col(f"old_{field}"), F.col(field)
        is_change = new.isNotNull() & ~new.eqNullSafe(old)
        return struct_of(
            field=F.when(is_change, field),
            change_no=F.count_if(is_change).over(running_window),
            old_value=old.cast("string"),
            new_value=new.cast("string"),
        )

    candidates = updates.withColumn(
        "changes", F.array(*map(build_change, UPDATE_FIELDS))
    )
    return candidates.select(
        "update_id",
        KEY,
        "slice",
        "source_system",
        "last_updated",
        F.inline_outer("changes"),
    ).dropna(subset="field")


def _merge_slice_changes(changes: DataFrame, hot_key_changes: DataFrame) -> DataFrame:
    """Merge per-slice change logs, carrying the last value and change count across slices."""
    group_keys = [KEY, "field", "slice"]
    summaries = hot_key_changes.groupBy(*group_keys).agg(
        *alias_columns(
            opens_with=F.min_by("new_value", "change_no"),
            ends_with=F.max_by("new_value", "change_no"),
            changes=F.count("*"),
        )
    )
    field_window = Window.partitionBy(KEY, "field").orderBy("slice")
    summaries = summaries.withColumn("carried", F.lag("ends_with").over(field_window))
    first_is_unchanged = F.col("opens_with").eqNullSafe(F.col("carried")).cast("int")
    offset = F.sum(F.col("changes") - first_is_unchanged).over(field_window) - F.col(
        "changes"
    )
    slice_offsets = materialize(
        summaries.select(*group_keys, "carried", offset.alias("shift"))
    )

    merged = changes.join(
        broadcast_if_small(slice_offsets), group_keys, "left"
    ).withColumns(
        {
            "old_value": F.coalesce("old_value", "carried"),
            "change_no": F.col("change_no") + F.coalesce("shift", F.lit(0)),
        }
    )
    return merged.filter(~F.col("new_value").eqNullSafe(F.col("old_value")))


def _delay_hours() -> Column:
    return (
        F.unix_micros("received_at") - F.unix_micros("last_updated")
    ) / 3_600_000_000


def is_late() -> Column:
    """Return whether an update took more than a day to arrive, or null if it has no timestamp."""
    return _delay_hours() > LATE_AFTER_HOURS


def feed_metrics(updates: DataFrame) -> DataFrame:
    """Compute volume, null keys and lateness per source and arrival date. Supports streaming."""
    daily_metrics = updates.groupBy(
        "source_system", utc_date("received_at").alias("received_on")
    ).agg(
        *alias_columns(
            row_count=F.count("*"),
            null_keys=F.count_if(F.isnull(KEY)),
            undated=F.count_if(F.isnull("last_updated")),
            late_rows=F.count_if(is_late()),
            max_delay_hours=F.max(_delay_hours()),
        )
    )
    return daily_metrics.withColumn(
        "key_alert", F.col("null_keys") / F.col("row_count") >= NULL_KEY_RATE_THRESHOLD
    )
