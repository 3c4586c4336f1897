"""Serving store clients that write document batches from executors."""

from __future__ import annotations

import json
import urllib.error
import urllib.request
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterfold import schemas
from rosterfold.functions.json_values import to_compact_json
from rosterfold.sources.filesystem import Location, resolve_arrow_filesystem


class StoreUnavailable(Exception):
    """The store is throttling or unreachable; the write can be retried."""


class BatchRejected(Exception):
    """The store permanently rejected at least one document and wrote none of the batch."""


class DocumentStore(Protocol):
    """Store client interface for syncs. Instances are pickled and sent to the executors."""

    def write(self, token: str, changes: Sequence[str]) -> None:
        """Apply JSON documents, each with a ``doc_id``, an ``action`` and a ``sync_no``.

        The batch is atomic, and ``token`` is its idempotency key: replaying it has no effect.
        Updates are upserts, and deleting a missing document is a no-op.
        """


@dataclass(frozen=True)
class FolderStore:
    """A shared-folder store with one JSON file per batch. The highest ``sync_no`` wins."""

    folder: str

    def write(self, token: str, changes: Sequence[str]) -> None:
        """Write the batch file atomically, unless it already exists."""
        fs, folder = resolve_arrow_filesystem(self.folder)
        path = f"{folder}/{token}.json"
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        try:
            if fs.get_file_info(path).is_file:
                return
            fs.create_dir(folder)
            with fs.open_output_stream(temp_path) as file:
                file.write("".join(f"{change}\n" for change in changes).encode())
            fs.move(temp_path, path)
        except OSError as error:
            raise StoreUnavailable(str(error)) from error

    def fill(self, documents: DataFrame) -> None:
        """Create the store and seed it with the given documents."""
        documents.select(to_compact_json(F.struct("*"))).write.text(self.folder)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return the latest version of each document, excluding deleted documents."""
        if not Location(spark, self.folder).exists():
            return spark.createDataFrame([], schema)
        metadata_schema = schemas.record(action=schemas.TEXT, sync_no=schemas.INTEGER)
        versions = spark.read.json(
            self.folder, StructType(schema.fields + metadata_schema.fields)
        )
        content = F.struct(*versions.drop("doc_id").columns)
        latest_version = F.max_by(content, F.coalesce("sync_no", F.lit(0))).alias(
            "newest"
        )
        # Select ``doc_id`` from the grouping key so that a join on it avoids a second shuffle.
        current = (
            versions.groupBy("doc_id").agg(latest_version).select("doc_id", "newest.*")
        )
        return current.filter(~F.col("action").eqNullSafe("delete")).select(
            *schema.names
        )


@dataclass(frozen=True)
class HttpStore:
    """A client for a bulk HTTP endpoint that accepts NDJSON and supports ``Idempotency-Key``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def write(self, token: str, changes: Sequence[str]) -> None:
        """POST the batch, classifying failures as transient or permanent by status code."""
        headers = {
            "Content-Type": "application/x-ndjson",
            "Idempotency-Key": json.dumps(token),
            **self.headers,
        }
        body = "".join(f"{change}\n" for change in changes).encode()
        try:
            request = urllib.request.Request(self.url, body, headers)
            urllib.request.urlopen(request, timeout=self.timeout_seconds).close()
        except urllib.error.HTTPError as error:
            if error.code in (400, 413, 422):
                raise BatchRejected(str(error)) from error
            if error.code in (408, 409, 429) or error.code >= 500:
                raise StoreUnavailable(str(error)) from error
            # An invalid URL or credential would fail every batch, so fail the job.
            raise
        except OSError as error:
            raise StoreUnavailable(str(error)) from error
