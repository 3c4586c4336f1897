"""Helpers for streaming incoming files and applying each micro-batch to output tables.

Spark replays the last micro-batch after an interruption, so each job's handler must either be
idempotent or pass the batch's idempotency token to the tables it appends to.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rosterfold.sources.files import stream_options


def read_arrivals(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, or a single file.

    If ``schema`` is omitted, it is inferred from the existing files.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    reader = reader.options(**stream_options(files_per_batch))
    # Spark can only stream a single file through a glob, so wrap the last path segment in braces.
    return reader.parquet(re.sub(r"([^/]+)/*\Z", r"{\1}", path))


def start(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval. If omitted, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def get_batch_token(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch's idempotency token, which is stable on replay but differs per checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}/{batch_id}"
