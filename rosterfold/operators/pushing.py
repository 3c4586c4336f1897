"""Rate-limited batch writes from the executors to a document store."""

from __future__ import annotations

import itertools
import math
import random
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rosterfold import schemas
from rosterfold.execution import get_shuffle_partitions
from rosterfold.functions.json_values import to_compact_json
from rosterfold.session import ship_package
from rosterfold.sources.document_stores import (
    BatchRejected,
    DocumentStore,
    StoreUnavailable,
)

# Per-document write result. A null ``error`` means the write succeeded.
RECEIPT_SCHEMA = schemas.record(
    doc_id=schemas.TEXT, attempts=schemas.INTEGER, error=schemas.TEXT
)
# Error prefixes: UNAVAILABLE means the write is unconfirmed, REJECTED that it definitely failed.
UNAVAILABLE, REJECTED = "unavailable", "rejected"


@dataclass(frozen=True)
class RateLimit:
    """Writes per second across all workers, ramping up 50% per step from ``start`` to ``limit``."""

    start: float = 10_000
    limit: float = 1_000_000
    step_seconds: float = 300

    def rate(self, elapsed_seconds: float) -> float:
        """Return the allowed writes per second after ``elapsed_seconds`` of ramp-up."""
        steps_to_limit = math.ceil(math.log(max(self.limit / self.start, 1), 1.5))
        steps = min(max(elapsed_seconds, 0) // self.step_seconds, steps_to_limit)
        return min(self.start * 1.5**steps, self.limit)


@dataclass(frozen=True)
class PushPolicy:
    """Concurrency, rate limit and retry settings. Defaults to one unthrottled worker per core."""

    workers: int | None = None
    quota: RateLimit | None = None
    attempts: int = 5
    first_backoff_seconds: float = 0.5


class BatchSender:
    """Sends one task's batches, using its ``share`` of the quota."""

    def __init__(
        self, store: DocumentStore, policy: PushPolicy, share: float, started_at: float
    ):
        self._store, self._policy = store, policy
        self._share, self._started_at = share, started_at
        self._free_at = 0.0

    def deliver(self, token: str, documents: list[dict]) -> list[dict]:
        """Write with retries and return receipts. Bisect rejected batches to isolate bad documents."""
        for attempt in range(1, self._policy.attempts + 1):
            self._wait(attempt, len(documents))
            try:
                self._store.write(token, [document["json"] for document in documents])
                error = None
                break
            except StoreUnavailable as exc:
                error = f"{UNAVAILABLE}: {exc}"
            except BatchRejected as exc:
                if midpoint := len(documents) // 2:
                    left_receipts = self.deliver(f"{token}-a", documents[:midpoint])
                    return left_receipts + self.deliver(
                        f"{token}-b", documents[midpoint:]
                    )
                error = f"{REJECTED}: {exc}"
                break
        return [
            {"doc_id": d["doc_id"], "attempts": attempt, "error": error}
            for d in documents
        ]

    def _wait(self, attempt: int, num_writes: int) -> None:
        if attempt > 1:
            # Add jitter so that workers that failed together do not retry at the same time.
            backoff = self._policy.first_backoff_seconds * 2 ** (attempt - 2)
            time.sleep(backoff * random.uniform(0.5, 1))
        if self._policy.quota:
            time.sleep(max(self._free_at - time.time(), 0))
            rate = self._policy.quota.rate(time.time() - self._started_at) * self._share
            self._free_at = time.time() + num_writes / rate


def push_batches(
    changes: DataFrame, store: DocumentStore, policy: PushPolicy, started_at: float
) -> DataFrame:
    """Write the changes in one batch per ``token`` and return a receipt for each document.

    The writes run whenever the result is evaluated, so materialize it once. Task retries are
    idempotent because the store ignores repeated tokens. The rate limit ramps up from
    ``started_at``, in epoch seconds.
    """
    spark = changes.sparkSession
    ship_package(spark)
    num_workers = policy.workers or spark.sparkContext.defaultParallelism
    arrow_schema = to_arrow_schema(RECEIPT_SCHEMA)

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sender = BatchSender(store, policy, 1 / num_workers, started_at)
        documents = (
            document
            for record_batch in record_batches
            for document in record_batch.to_pylist()
        )
        for token, batch in itertools.groupby(
            documents, key=lambda document: document["token"]
        ):
            yield pa.RecordBatch.from_pylist(
                sender.deliver(token, list(batch)), arrow_schema
            )

    json_col = to_compact_json(F.struct(*changes.drop("token").columns)).alias("json")
    # Each worker processes several partitions in sequence to avoid sorting all its rows at once.
    num_partitions = num_workers * math.ceil(
        get_shuffle_partitions(spark) / num_workers
    )
    return (
        changes.select("token", "doc_id", json_col)
        .repartition(num_partitions, "token")
        .sortWithinPartitions("token", "doc_id")
        .coalesce(num_workers)
        .mapInArrow(send_partition, RECEIPT_SCHEMA)
    )
