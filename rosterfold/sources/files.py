"""Read vendor files as whole files or numbered lines, with paths relative to the input folder.

Following Spark's convention, files whose names start with ``_`` or ``.`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rosterfold.execution import broadcast_if_small, materialize
from rosterfold.functions.nested import alias_columns
from rosterfold.sources.filesystem import Location, input_files, with_fixed_splits

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Cap the micro-batch size so that little work is lost if a job stops while processing a backlog.
_BATCH_BYTES = 256 * 1024**3


def stream_options(files_per_batch: int | None = None) -> dict[str, str | int]:
    """Return file stream options that limit batch size and prevent old files from being skipped."""
    if files_per_batch:
        return {"maxFileAge": "36500d", "maxFilesPerTrigger": files_per_batch}
    return {"maxFileAge": "36500d", "maxBytesPerTrigger": _BATCH_BYTES}


def _relative_path(spark: SparkSession, folder: str, uri_col: str) -> Column:
    encoded_path = F.regexp_replace(uri_col, r"\A[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(
        path, F.lit(len(Location(spark, folder).absolute_path().rstrip("/")) + 2)
    )


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True)


def _select_file_columns(scan_df: DataFrame, folder: str) -> DataFrame:
    return scan_df.select(
        *alias_columns(
            file_path=_relative_path(
                scan_df.sparkSession, folder, "_metadata.file_path"
            ),
            modified_at=F.col("modificationTime"),
            size_bytes=F.col("length"),
            file_text=F.col("content").cast("string"),
        )
    )


def _list_scanned_paths(scan_df: DataFrame, folder: str) -> DataFrame:
    file_path = _relative_path(scan_df.sparkSession, folder, "uri")
    return input_files(scan_df).select(file_path.alias("file_path"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` of every file currently under a folder, including empty files."""
    return _list_scanned_paths(_scan(spark, folder), folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: ``file_path``, ``modified_at``, ``size_bytes`` and ``file_text``.

    Spark's scan skips empty files, so they are added from its listing with a null ``modified_at``.
    """
    scan_df = _scan(spark, folder)
    files_df = _select_file_columns(scan_df, folder)
    empty_files_df = _list_scanned_paths(scan_df, folder).join(
        files_df, "file_path", "left_anti"
    )
    empty_files_df = empty_files_df.withColumns(
        {"size_bytes": F.lit(0), "file_text": F.lit("")}
    )
    return files_df.unionByName(empty_files_df, allowMissingColumns=True)


def with_delivery(files_df: DataFrame) -> DataFrame:
    """Add ``delivery_date`` and ``file_name`` from paths like ``2026-01-29/shard-1.json``."""
    return files_df.withColumns(
        {
            "delivery_date": F.substring_index("file_path", "/", 1).cast("date"),
            "file_name": F.substring_index("file_path", "/", -1),
        }
    )


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure scans to pack files into tasks by size and list them with few tasks.

    By default a task reads at most 32 files, however small, which produces tiny output files.
    """
    cores = spark.sparkContext.defaultParallelism
    overrides = {
        "spark.sql.files.openCostInBytes": "8k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(2 * cores),
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    changed_keys = [
        name for name in overrides if original_conf[name] != overrides[name]
    ]
    try:
        for name in changed_keys:
            spark.conf.set(name, overrides[name])
        yield
    finally:
        for name in changed_keys:
            spark.conf.set(name, original_conf[name])


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the non-empty files under a folder, with the same columns as ``read_files``."""
    options = {**stream_options(files_per_batch), "recursiveFileLookup": True}
    return _select_file_columns(
        spark.readStream.load(folder, "binaryFile", _BINARY_FILE_SCHEMA, **options),
        folder,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``json_line`` of a file or folder with its ``file_path`` and ``file_line`` number.

    ``line_no`` numbers the lines across all files in path order. Large files are read in parallel
    splits whose starting line numbers are unknown, so a first pass counts the lines per split and
    a second offsets each split's row IDs by the number of preceding lines.
    """
    columns = alias_columns(
        file=F.col("_metadata.file_path"),
        split=F.col("_metadata.file_block_start"),
        serial=F.monotonically_increasing_id(),
        # Cast to binary to avoid decoding the line in with_fixed_splits.
        line=F.col("value").cast("binary"),
    )
    scan_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = with_fixed_splits(scan_df.select(*columns))
    splits_df = lines_df.groupBy("file", "split").agg(
        *alias_columns(lines=F.count("*"), first=F.min("serial"))
    )

    def compute_offset(window: WindowSpec) -> Column:
        return F.sum("lines").over(window) - F.col("lines") + 1 - F.col("first")

    offsets_df = splits_df.select(
        "file",
        "split",
        *alias_columns(
            file_path=_relative_path(spark, path, "file"),
            file_line=compute_offset(Window.partitionBy("file").orderBy("split")),
            line_no=compute_offset(
                Window.orderBy(_relative_path(spark, path, "file"), "split")
            ),
        ),
    )
    joined_df = lines_df.join(
        broadcast_if_small(materialize(offsets_df)), ["file", "split"]
    )
    line_numbers = (
        (F.col("serial") + F.col(name)).alias(name) for name in ("file_line", "line_no")
    )
    return joined_df.select(
        "file_path", *line_numbers, F.col("line").cast("string").alias("json_line")
    )
