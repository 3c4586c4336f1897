"""Deterministic sampling of a feed, for quick inspection before full profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.functions.hashing import random_sort_key
from rosterfold.operators.deliveries import extract_valid_records
from rosterfold.operators.json_fields import parse_documents
from rosterfold.operators.skew import top_per_group

HEAD_LINES = 10_000


def sample_head(lines_df: DataFrame, n: int = HEAD_LINES) -> DataFrame:
    """Return the valid JSON lines among the first ``n`` lines.

    Only line numbers are sorted. The cutoff is then applied as a filter that can be pushed down.
    """
    max_line_no = (
        lines_df.select("line_no")
        .orderBy("line_no")
        .limit(n)
        .agg(F.max("line_no"))
        .first()[0]
    )
    head_df = parse_documents(lines_df.filter(F.col("line_no") <= F.lit(max_line_no)))
    return head_df.filter(F.col("document").isNotNull()).drop("document")


def sample_two_stage(
    files_df: DataFrame,
    file_count: int = 50,
    records_per_file: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Sample ``file_count`` files, then up to ``records_per_file`` records from each valid file.

    Files are sampled by path alone, so unselected files are never parsed.
    """
    sampled_files = (
        files_df.select("file_path")
        .orderBy(random_sort_key(seed, "file_path"))
        .take(file_count)
    )
    records_df = extract_valid_records(
        files_df.filter(
            F.col("file_path").isin([row.file_path for row in sampled_files])
        )
    )
    order = [random_sort_key(seed, "file_path", F.col("record_no").cast("string"))]
    return top_per_group(
        records_df, ["file_path"], order, records_per_file, "_draw"
    ).drop("_draw")
