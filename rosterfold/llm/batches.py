"""Helpers for processing text with NumPy inside Spark tasks, in batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterfold.session import ship_package

BATCH_BYTES = 8 * 1024**2
SLICE_BYTES = 4 * 1024**2
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and set a small Arrow batch size unless one is configured.

    Each batch is held both off-heap in the JVM and in Python, and Spark tracks neither copy.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def slice_by_bytes(
    texts: pa.BinaryArray, slice_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Split rows into slices of at most ``slice_bytes`` of text, excluding each slice's last row."""
    _, offsets = unpack_binary(texts)
    _, start_indices = np.unique(offsets[:-1] // slice_bytes, return_index=True)
    return [slice(start, end) for start, end in pairwise([*start_indices, len(texts)])]


def map_text_batches(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, ArrayLike]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows to output columns with ``batch_fn``, passing ``text`` as binary."""
    prepare_workers(texts.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield pa.RecordBatch.from_pydict(
                    batch_fn(batch[row_slice]), arrow_schema
                )
            pa.default_memory_pool().release_unused()

    return texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        process_batches, schema
    )


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat values and row offsets, without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary column. Inverse of ``pack_binary``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
