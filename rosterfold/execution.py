"""Size-aware execution helpers for parallelism, materialization and broadcasting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterfold.session import new_scratch_path
from rosterfold.sources.filesystem import Location, input_bytes, max_split_bytes

# Spark's default lower and upper bounds on input split size.
SMALLEST_SPLIT_BYTES = 4 * 1024**2
LARGEST_SPLIT_BYTES = 128 * 1024**2
# Maximum Parquet input per sort task. Nested records are ten times larger in memory.
SORTED_SPLIT_BYTES = 48 * 1024**2
# Maximum Parquet size to broadcast. The data is several times larger in memory.
BROADCAST_LIMIT_BYTES = 32 * 1024**2
# By default Parquet checks row group size only every 100 rows, too rarely for multi-megabyte rows.
_LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input is small enough that key skew cannot overload a task."""
    return input_bytes(df) <= SMALLEST_SPLIT_BYTES


def repartition_if_small(
    df: DataFrame, row_id: str, large_rows: bool = False
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work such as parsing.

    The shuffle is skipped if the input already has at least one split per two cores. Large rows
    produce large row groups, which cannot be divided into small splits.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = LARGEST_SPLIT_BYTES if large_rows else SMALLEST_SPLIT_BYTES
    if 2 * input_bytes(df) >= num_cores * split_bytes:
        return df
    return df.repartition(num_cores, row_id)


def _write_scratch(
    df: DataFrame, large_rows: bool = False
) -> tuple[DataFrame, Location]:
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "scratch")
    df.write.options(**(_LARGE_ROW_OPTIONS if large_rows else {})).parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path), Location(
        spark, scratch_path
    )


def materialize(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory so it survives executor loss.

    This truncates the lineage and gives Spark accurate size statistics. The files are deleted when
    the application exits.
    """
    materialized_df, scratch_dir = _write_scratch(df, large_rows)
    scratch_dir.remove_on_exit()
    return materialized_df


class IterationMaterializer:
    """Materialize each iteration of a loop, then delete the previous iteration's files."""

    def __init__(self) -> None:
        self._latest: Location | None = None

    def store(self, df: DataFrame) -> DataFrame:
        materialized_df, scratch_dir = _write_scratch(df)
        scratch_dir.remove_on_exit()
        if self._latest:
            self._latest.remove()
        self._latest = scratch_dir
        return materialized_df


@contextmanager
def materialized(df: DataFrame, large_rows: bool = False) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block.

    Intended for streaming jobs, which may run indefinitely and cannot rely on cleanup at shutdown.
    """
    materialized_df, scratch_dir = _write_scratch(df, large_rows)
    try:
        yield materialized_df
    finally:
        scratch_dir.remove()


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each query in this context finishes."""
    return _override_conf(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input split size in this context so tasks can sort without spilling."""
    return _override_conf(
        spark,
        {_MAX_PARTITION_BYTES_CONF: min(max_split_bytes(spark), SORTED_SPLIT_BYTES)},
    )


def single_file_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Read exactly one file split per scan task in this context, even for small files."""
    settings = {
        _MAX_PARTITION_BYTES_CONF: SORTED_SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SORTED_SPLIT_BYTES,
        "spark.sql.files.maxPartitionNum": 2**31 - 1,
    }
    return _override_conf(spark, settings)


def is_broadcastable(stored: DataFrame) -> bool:
    """Return whether a stored table's total file size is within the broadcast limit.

    The size bound also holds for selections and aggregations of the table, but not for joins or
    explodes.
    """
    return input_bytes(stored) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small. Larger tables shuffle as usual."""
    return F.broadcast(stored) if is_broadcastable(stored) else stored


@contextmanager
def keys_of(stored: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield a stored table's key column.

    For a large table, the keys are materialized so their size can be measured separately.
    """
    keys_df = stored.select(key)
    with (
        nullcontext(keys_df) if is_broadcastable(stored) else materialized(keys_df)
    ) as stored_keys_df:
        yield stored_keys_df


def semi_join(rows: DataFrame, stored: DataFrame, *keys: str) -> DataFrame:
    """Left semi join ``rows`` to a stored table, broadcasting it if small to avoid a shuffle.

    Intended for join keys with few duplicates. Use ``skew.lookup_join`` for skewed keys.
    """
    return rows.join(broadcast_if_small(stored.select(*keys)), list(keys), "left_semi")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of metadata rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
