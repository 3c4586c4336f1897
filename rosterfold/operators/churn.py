"""Snapshot monitoring: volume drift, data quality checks and churn analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.execution import materialize
from rosterfold.functions.hashing import hash_id
from rosterfold.functions.nested import explode_structs, alias_columns, struct_of
from rosterfold.functions.portfolio import classify_keywords
from rosterfold.operators.gates import (
    CHANGE_TOLERANCE_PERCENT,
    NULL_KEY_RATE_THRESHOLD,
    NULL_NAME_RATE_THRESHOLD,
)
from rosterfold.operators.history import pair_with_previous_snapshot
from rosterfold.operators.periods import PeriodCalendar
from rosterfold.operators.skew import first_per_group, lookup_join, top_per_group
from rosterfold.schemas import KEY

# A drop is a bad export if one segment's excess loss is at least this percentage of the total loss.
CLUSTERED_LOSS_PERCENT = 20

# 2^16 entries: exact up to that many keys, and a standard error of 0.4% beyond.
_KEY_SKETCH_BITS = 16


def is_change_within_tolerance(
    count: Column | int, previous: Column | int
) -> Column | bool:
    """Check whether a count is within tolerance of the previous one, using exact integer arithmetic."""
    change = 100 * (count - previous)
    limit = CHANGE_TOLERANCE_PERCENT * previous
    return (change <= limit) & (-change <= limit)


def snapshot_statistics(snapshots: DataFrame) -> DataFrame:
    """Count rows, null keys, null names and duplicate keys per snapshot."""
    return snapshots.groupBy("snapshot_id").agg(
        *alias_columns(
            row_count=F.count("*"),
            null_keys=F.count_if(F.isnull(KEY)),
            null_names=F.count_if(F.isnull("full_name")),
            repeats=F.count(KEY) - F.count_distinct(KEY),
        )
    )


def snapshot_quality_gate(snapshots: DataFrame) -> DataFrame:
    """Run four checks per snapshot: null keys, row count stability, null names and duplicate keys."""
    previous_row_count = F.lag("row_count").over(Window.orderBy("snapshot_id"))
    statistics = snapshot_statistics(snapshots).withColumn(
        "previous", previous_row_count
    )

    def build_check(
        rule_id: str, severity: str | None, observed: Column, passed: Column
    ) -> Column:
        return struct_of(
            rule_id=F.lit(rule_id),
            severity=F.lit(severity).cast("string"),
            observed=observed.cast("double"),
            passed=passed,
        )

    row_count = F.col("row_count")
    previous = F.col("previous")
    duplicate_count = F.col("repeats")
    null_key_rate = F.col("null_keys") / row_count
    null_name_rate = F.col("null_names") / row_count
    is_stable = previous.isNull() | is_change_within_tolerance(row_count, previous)
    checks = F.array(
        build_check(
            "null_pk_check",
            "CRITICAL",
            null_key_rate,
            null_key_rate < NULL_KEY_RATE_THRESHOLD,
        ),
        build_check("record_count_stability", "HIGH", row_count / previous, is_stable),
        build_check(
            "name_null_rate",
            None,
            null_name_rate,
            null_name_rate < NULL_NAME_RATE_THRESHOLD,
        ),
        build_check("unique_keys", None, duplicate_count, duplicate_count == 0),
    )
    return statistics.withColumn("verdicts", checks).select(
        "snapshot_id",
        F.inline("verdicts"),
        F.array_min("verdicts.passed").alias("snapshot_passed"),
    )


def volume_drift(snapshots: DataFrame) -> DataFrame:
    """Compute each snapshot's row count change per source and overall (null ``source_system``)."""
    grouping_sets = [["snapshot_id", "source_system"], ["snapshot_id"]]
    counts = materialize(
        snapshots.groupingSets(grouping_sets, *grouping_sets[0]).count()
    )
    # Wrap the source in a struct to make the join null-safe.
    counts = counts.select(
        "snapshot_id", F.struct("source_system").alias("series"), "count"
    )
    series = counts.select("series").distinct()
    expected = PeriodCalendar(counts, "snapshot_id").each_from(series, F.lit(0))

    count = F.coalesce("count", F.lit(0))
    previous = F.lag(count).over(Window.partitionBy("series").orderBy("place"))
    return expected.join(counts, ["snapshot_id", "series"], "left").select(
        "snapshot_id",
        "series.source_system",
        *alias_columns(
            row_count=count,
            previous_count=previous,
            pct_change=F.try_divide(100 * (count - previous), previous),
            flagged=previous.isNotNull() & ~is_change_within_tolerance(count, previous),
        ),
    )


def _segment_losses(pairs: DataFrame, dimensions: Mapping[str, Column]) -> DataFrame:
    """Count previous and churned people per snapshot and segment, and join the snapshot totals.

    The row with a null dimension is the rollup for the whole snapshot.
    """
    null_string = F.lit(None).cast("string")
    segments = [
        struct_of(dimension=F.lit(name), segment=expr)
        for name, expr in dimensions.items()
    ]
    memberships = explode_structs(
        [struct_of(dimension=null_string, segment=null_string), *segments]
    )
    counts = materialize(
        pairs.select("*", memberships)
        .groupBy("snapshot_id", "dimension", "segment")
        .agg(
            *alias_columns(
                people=F.count("current"),
                segment_people=F.count("previous"),
                segment_lost=F.count_if(F.isnull("current")),
            )
        )
    )
    totals = counts.filter(F.isnull("dimension")).select(
        "snapshot_id",
        "people",
        *alias_columns(
            previous_people=F.col("segment_people"), lost=F.col("segment_lost")
        ),
    )
    non_empty = counts.filter(
        F.isnull("dimension") | (F.col("segment_people") > 0)
    ).drop("people")
    return lookup_join(
        non_empty, totals, "snapshot_id", ["dimension", "segment"], "inner"
    )


def deletion_profile(snapshots: DataFrame) -> DataFrame:
    """Compute the loss rate by country, source, company and job category, plus the overall rate."""
    columns = ("country_code", "source_system", "company_name")
    pairs = pair_with_previous_snapshot(
        snapshots, PeriodCalendar(snapshots, "snapshot_id"), [*columns, "headline"]
    )
    dimensions = {column: F.col(f"previous.{column}") for column in columns}
    dimensions["portfolio"] = classify_keywords("previous.headline")
    return (
        _segment_losses(pairs, dimensions)
        .dropna(subset="dimension")
        .select(
            "snapshot_id",
            "dimension",
            "segment",
            *alias_columns(
                previous_people=F.col("segment_people"),
                lost=F.col("segment_lost"),
                loss_rate=F.col("segment_lost") / F.col("segment_people"),
                overall_loss_rate=F.col("lost") / F.col("previous_people"),
            ),
        )
    )


def triage_snapshot_drop(snapshots: DataFrame) -> DataFrame:
    """Distinguish a bad export (losses clustered in one source or country) from a uniform decline.

    A segment's excess is its loss beyond its proportional share of the overall loss.
    """
    columns = ("country_code", "source_system")
    periods = PeriodCalendar(snapshots, "snapshot_id")
    pairs = pair_with_previous_snapshot(snapshots, periods, columns)
    losses = _segment_losses(
        pairs, {column: F.col(f"previous.{column}") for column in columns}
    )

    # Scale the excess by previous_people to keep it an integer.
    previous_people, lost = (
        F.col(name).cast("decimal(16,0)") for name in ("previous_people", "lost")
    )
    excess = F.col("segment_lost") * previous_people - F.col("segment_people") * lost
    segments = losses.withColumn("excess", F.when(F.col("segment").isNotNull(), excess))
    worst_segments = first_per_group(
        segments, ["snapshot_id"], [F.desc("excess"), "dimension", "segment"]
    )

    report = (
        periods.calendar.filter("place > 0")
        .join(worst_segments, "snapshot_id", "left")
        .fillna(0, ["people", "previous_people", "lost"])
    )
    verdict = (
        F.when(
            100 * F.col("people") >= (100 - CHANGE_TOLERANCE_PERCENT) * previous_people,
            "stable",
        )
        .when(
            100 * F.col("excess") >= CLUSTERED_LOSS_PERCENT * lost * previous_people,
            "bad_export",
        )
        .otherwise("likely_legitimate")
    )
    has_segment = F.col("segment").isNotNull()
    return report.select(
        "snapshot_id",
        "people",
        "previous_people",
        "lost",
        *alias_columns(
            worst_dimension=F.col("dimension"),
            worst_segment=F.col("segment"),
            segment_people=F.when(has_segment, F.col("segment_people")),
            segment_lost=F.when(has_segment, F.col("segment_lost")),
            verdict=verdict,
        ),
    )


def sample_missing_ids(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """Deterministically sample ``k`` churned people per snapshot and source, with the total churned."""
    detail_cols = ("full_name", "country_code")
    pairs = pair_with_previous_snapshot(
        snapshots,
        PeriodCalendar(snapshots, "snapshot_id"),
        ["source_system", *detail_cols],
    )
    missing = materialize(
        pairs.filter(F.isnull("current")).select("snapshot_id", KEY, "previous.*")
    )
    group_keys = ["snapshot_id", "source_system"]
    sample = top_per_group(missing, group_keys, [hash_id(KEY), KEY], k, "sample_no")
    totals = missing.groupBy(*group_keys).agg(F.count("*").alias("lost"))
    return sample.join(totals, group_keys).select(
        *group_keys, "sample_no", KEY, *detail_cols, "lost"
    )


def key_overlap_approx(snapshots: DataFrame) -> DataFrame:
    """Estimate the key overlap of every pair of snapshots, using one theta sketch per snapshot."""
    # Hash first: theta sketches ignore empty strings, but '' is a valid key.
    hashed = F.when(F.col(KEY).isNotNull(), F.xxhash64(KEY))
    sketches = snapshots.groupBy("snapshot_id").agg(
        F.theta_sketch_agg(hashed, _KEY_SKETCH_BITS)
    )
    sketches = materialize(sketches.toDF("snapshot_id", "keys"))

    periods = PeriodCalendar(sketches, "snapshot_id")
    rename_map = {"snapshot_id": "earlier_id", "keys": "earlier"}
    earlier = (
        periods.locate(sketches)
        .select(*rename_map, "place")
        .withColumnsRenamed(rename_map)
    )
    pairs = (
        periods.each_from(earlier, F.col("place") + 1)
        .withColumnRenamed("snapshot_id", "later_id")
        .join(sketches.toDF("later_id", "later"), "later_id")
    )
    key_sets = {
        "earlier_keys": F.col("earlier"),
        "later_keys": F.col("later"),
        "union_keys": F.theta_union("earlier", "later", _KEY_SKETCH_BITS),
        "shared_keys": F.theta_intersection("earlier", "later"),
    }
    estimates = (
        F.theta_sketch_estimate(sketch).alias(name) for name, sketch in key_sets.items()
    )
    return pairs.select("earlier_id", "later_id", *estimates)
