"""Parse JSON file deliveries into records and detect drift between consecutive deliveries.

``files`` has a row per file, with its ``file_path`` and full ``file_text``. A valid file is one
JSON object or an array of objects. Records stay JSON strings, so type changes cannot fail a load.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.execution import broadcast_if_small, is_broadcastable, materialize
from rosterfold.functions import json_values as J
from rosterfold.functions.json_parsing import split_values
from rosterfold.functions.nested import let, alias_columns, or_empty, struct_of
from rosterfold.operators.json_fields import compute_once, parse_documents
from rosterfold.operators.json_paths import profile_paths
from rosterfold.operators.periods import PeriodCalendar
from rosterfold.operators.skew import add_row_index
from rosterfold.schemas import KEY

LOADED, FAILED = "loaded", "failed"
EMPTY_FILE_ERROR = "the file is empty"

# Exceeds the number of records that fit in 2 GB, Spark's maximum string size.
_ROW_NUMBERS_PER_FILE = 10**9


def _parse_file_contents(text: Column) -> Column:
    """Parse file text into a struct of ``lines`` (one per record) and any validation ``error``."""

    def validate(parsed: Column) -> Column:
        error = (
            F.when(text.rlike(r"\A\s*+\z"), EMPTY_FILE_ERROR)
            .when(~F.is_valid_utf8(text), "the file is not UTF-8")
            .when(parsed.isNull(), "the file is not valid JSON")
            .when(
                ~parsed["all_objects"],
                "the file is neither an object nor an array of objects",
            )
        )
        return struct_of(error=error, lines=parsed["texts"])

    return let(split_values(text), validate)


def split_files(files: DataFrame) -> DataFrame:
    """Explode files into records, replacing ``file_text`` with ``record_no`` and ``json_line``.

    Every row also includes its file's ``records`` count or its ``error``. A file with no records
    produces one row with a null ``record_no``.
    """
    passthrough_cols = [name for name in files.columns if name != "file_text"]
    error = F.col("contents.error")
    lines = F.when(error.isNull(), F.col("contents.lines"))
    validated = compute_once(
        files, "contents", _parse_file_contents(F.col("file_text"))
    ).select(
        *passthrough_cols,
        error,
        *alias_columns(records=F.array_size(lines).cast("bigint"), lines=lines),
    )
    rows = validated.select(
        "*", F.posexplode_outer("lines").alias("record_no", "json_line")
    )
    if "first_row_no" in passthrough_cols:
        rows = rows.withColumn("row_no", F.col("first_row_no") + F.col("record_no"))
    return rows.drop("lines", "first_row_no").withColumn(
        "record_no", F.col("record_no") + 1
    )


def extract_valid_records(files: DataFrame) -> DataFrame:
    """Return the records from valid files."""
    return (
        split_files(files)
        .filter(F.col("record_no").isNotNull())
        .drop("records", "error")
    )


def with_row_offsets(files: DataFrame, file_offset: int = 0) -> DataFrame:
    """Add each file's ``first_row_no``, which ``split_files`` uses to assign ``row_no``.

    Row numbers increase by file path and position in the file, with gaps between files, and start
    after the ranges reserved for ``file_offset`` earlier files. Only the paths are sorted.
    """
    ranks = add_row_index(files.select("file_path").distinct(), "file_path", "rank")
    first_row_no = (F.col("rank") + file_offset) * _ROW_NUMBERS_PER_FILE + 1
    offsets = ranks.select("file_path", first_row_no.alias("first_row_no"))
    # For a large delivery, materialize the offsets so they get their own size estimate.
    offset_lookup = offsets if is_broadcastable(files) else materialize(offsets)
    return files.join(broadcast_if_small(offset_lookup), "file_path")


def build_file_log(split_rows: DataFrame) -> DataFrame:
    """Reduce ``split_files`` output to one row per file, with ``status``, ``records`` and ``error``."""
    status = F.when(F.isnull("error"), LOADED).otherwise(FAILED).alias("status")
    first_rows = split_rows.filter(F.isnull("record_no") | (F.col("record_no") == 1))
    return first_rows.select("file_path", status, "records", "error")


def file_totals() -> list[Column]:
    """Return aggregate expressions for a file log: total ``files``, ``failed`` and ``records``."""
    return alias_columns(
        files=F.count("*"),
        failed=F.count("error"),
        records=F.coalesce(F.sum("records"), F.lit(0)),
    )


def ingest_audit(file_log: DataFrame) -> DataFrame:
    """Join each file log row to the totals for its ``delivery_date``."""
    totals = file_log.groupBy("delivery_date").agg(*file_totals())
    totals = totals.toDF(
        "delivery_date", *(f"delivery_{name}" for name in totals.columns[1:])
    )
    return file_log.join(totals, "delivery_date").select(
        "file_path", "delivery_date", "status", "records", "error", *totals.columns[1:]
    )


def get_latest_delivery(files: DataFrame) -> DataFrame:
    """Return the files with the latest ``delivery_date``."""
    return files.filter(
        F.col("delivery_date") == files.agg(F.max("delivery_date")).first()[0]
    )


def iter_deliveries(files: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each ``delivery_date`` with its files, oldest first."""
    for (delivery_date,) in sorted(
        files.select("delivery_date").dropna().distinct().collect()
    ):
        yield delivery_date, files.filter(F.col("delivery_date") == delivery_date)


def describe_lines(lines: DataFrame) -> DataFrame:
    """Return one row of control totals for JSON lines: lines, distinct keys, fields and null fields."""
    fields = F.map_values(J.object_as_map(F.col("document")))
    key = J.get_member(F.col("document"), KEY)
    return parse_documents(lines).agg(
        *alias_columns(
            line_count=F.count("*"),
            distinct_keys=F.count_distinct(
                F.when(J.json_kind(key) == J.STR, key.cast("string"))
            ),
            field_count=F.coalesce(F.sum(F.array_size(fields)), F.lit(0)),
            null_count=F.coalesce(
                F.sum(
                    F.array_size(
                        F.filter(fields, lambda value: F.is_variant_null(value))
                    )
                ),
                F.lit(0),
            ),
        )
    )


def schema_drift(files: DataFrame) -> DataFrame:
    """Report added, removed and retyped top-level fields per delivery, with each field's fill rate."""
    periods = PeriodCalendar(files, "delivery_date")
    values = profile_paths(
        extract_valid_records(files.select("delivery_date", "file_text")), depth=1
    )
    counts = materialize(
        values.groupBy("delivery_date", F.col("path").alias("field"), "kind").count()
    )
    is_non_null = F.col("kind") != J.NULL
    field_stats = (
        counts.dropna(subset="field")
        .groupBy("delivery_date", "field")
        .agg(
            F.sort_array(F.collect_list(F.when(is_non_null, F.col("kind")))).alias(
                "types"
            ),
            F.sum(F.when(is_non_null, F.col("count"))).alias("filled"),
        )
    )
    record_counts = periods.pair(counts.filter(F.isnull("field")), [], F.col("count"))
    record_counts = record_counts.select("delivery_date", "current", "previous")
    pairs = periods.pair(field_stats, ["field"], F.struct("types", "filled")).join(
        record_counts.toDF("delivery_date", "current_records", "previous_records"),
        "delivery_date",
    )

    def fill_rate(side: str) -> Column:
        return F.coalesce(f"{side}.filled", F.lit(0)) / F.col(f"{side}_records")

    types = or_empty("current.types")
    previous_types = or_empty("previous.types")
    both_typed = (F.size(types) > 0) & (F.size(previous_types) > 0)
    drift = (
        F.when(F.isnull("previous"), "added")
        .when(F.isnull("current"), "removed")
        .when(both_typed & (types != previous_types), "retyped")
        .otherwise("none")
    )
    return pairs.select(
        "delivery_date",
        "field",
        *alias_columns(
            types=types,
            previous_types=previous_types,
            drift=drift,
            filled_rate=fill_rate("current"),
            previous_filled_rate=fill_rate("previous"),
        ),
    )


def file_manifest_drift(files: DataFrame) -> DataFrame:
    """Compare file sizes and modification times with the previous delivery, matching on file name.

    Requires each file's ``size_bytes`` but not its text. Duplicate file names within a delivery
    resolve to the last modified file, with ties broken by the greatest path.
    """
    metadata = F.struct("modified_at", "size_bytes")
    sort_key = F.struct("modified_at", "file_path")
    pairs = PeriodCalendar(files, "delivery_date").pair(
        files, ["file_name"], metadata, sort_key
    )
    size = F.col("current.size_bytes")
    previous_size = F.col("previous.size_bytes")
    modified_at = F.col("current.modified_at")
    previous_modified_at = F.col("previous.modified_at")
    status = (
        F.when(F.isnull("previous"), "added")
        .when(F.isnull("current"), "missing")
        .when(modified_at <= previous_modified_at, "stale")
        .otherwise("renewed")
    )
    return pairs.select(
        "delivery_date",
        "file_name",
        *alias_columns(
            size_bytes=size,
            previous_bytes=previous_size,
            modified_at=modified_at,
            previous_modified_at=previous_modified_at,
            size_change_pct=F.try_divide(100 * (size - previous_size), previous_size),
            status=status,
        ),
    )
