"""Publish Spark output atomically.

Spark's overwrite mode deletes the old files before the new ones exist. To avoid this, each write
goes to a new folder and is then committed by updating a small pointer file::

    people/data/write=3f2a.../part-*.parquet
    people/current.json

An interrupted job leaves the table unchanged, and readers see a consistent snapshot. Nothing is
ever deleted; ``unused_folders`` lists what a retention policy may remove. A table must have only
one writer at a time: with concurrent writers, the last commit wins.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from posixpath import basename, dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterfold.sources.filesystem import Location

# For frequently rewritten tables. Output is about a third smaller than with the default codec.
HIGH_COMPRESSION_CODEC = "zstd"

_POINTER_FILE = "current.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableManifest:
    """The schema and data folders of a table version. An unpublished manifest is a draft."""

    schema: StructType
    folders: Sequence[str] = ()
    partition_by: str | None = None
    file_format: str = "parquet"
    token: str | None = None

    def partitions(self) -> list[str]:
        """Return each folder's ``partition_by`` value as a string."""
        return [unquote(basename(folder).partition("=")[2]) for folder in self.folders]

    def only(self, values: Collection, keep: bool = True) -> TableManifest:
        """Select the partitions with these values, or exclude them if ``keep`` is false."""
        names = {
            _NULL_PARTITION if value in (None, "") else str(value) for value in values
        }
        folders = [
            f
            for f, name in zip(self.folders, self.partitions())
            if (name in names) == keep
        ]
        return dataclasses.replace(self, folders=folders)

    def part(self, value: str, columns: Sequence[str]) -> TableManifest:
        """Return an unpartitioned manifest for ``columns`` of one partition. No data is copied."""
        schema = StructType([self.schema[name] for name in columns])
        return dataclasses.replace(self.only([value]), schema=schema, partition_by=None)

    def __add__(self, newer: TableManifest) -> TableManifest:
        return dataclasses.replace(newer, folders=[*self.folders, *newer.folders])


class Table:
    """A table at ``path``. Only writers need to specify the partition column, format and codec.

    Writes accept an optional idempotency ``token``. A write whose token matches that of the latest
    commit is skipped, which makes it safe to retry after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self.file_format = file_format
        self.compression = compression

    def exists(self) -> bool:
        return self._published() is not None

    def token(self) -> str | None:
        """Return the idempotency token of the latest commit."""
        return (self._published() or {}).get("token")

    def has_applied(self, token: str | None) -> bool:
        return token is not None and token == self.token()

    def contents(self) -> TableManifest:
        """Return the currently published manifest."""
        if (fields := self._published()) is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return TableManifest(
            **fields | {"schema": StructType.fromJson(fields["schema"])}
        )

    def folders(self) -> list[str]:
        """Return the paths of the table's current data folders."""
        return [f"{self.path}/{folder}" for folder in self.contents().folders]

    def unused_folders(self) -> list[str]:
        """Return data folders not in the current manifest. Do not call this during a write."""
        referenced = {folder.split("/")[1] for folder in self.contents().folders}
        return [
            f"{self.path}/data/{n}"
            for n in self._at("data").subfolders()
            if n not in referenced
        ]

    def read(self, manifest: TableManifest | None = None) -> DataFrame:
        """Return a plain scan of the published table or of a given manifest, such as a draft."""
        manifest = manifest or self.contents()
        if not manifest.folders:
            null_columns = (
                F.lit(None).cast(f.dataType).alias(f.name) for f in manifest.schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.format(manifest.file_format).schema(manifest.schema)
        if manifest.partition_by:
            reader = reader.option("basePath", f"{self.path}/data")
        paths = [f"{self.path}/{folder}" for folder in manifest.folders]
        return reader.load(paths).select(*manifest.schema.names)

    def draft(
        self, rows: DataFrame, split_by: str | None = None, **options
    ) -> TableManifest:
        """Write rows without publishing them, so that a job can validate them first.

        ``split_by`` partitions the output in a single pass, e.g. into valid and invalid rows.
        """
        folder = f"data/write={uuid.uuid4().hex}"
        partition_col = split_by or self.partition_by
        if self.compression:
            options.setdefault("compression", self.compression)
        rows.write.save(
            f"{self.path}/{folder}",
            self.file_format,
            partitionBy=partition_col,
            **options,
        )
        folders = (
            [f"{folder}/{n}" for n in self._at(folder).subfolders()]
            if partition_col
            else [folder]
        )
        return TableManifest(rows.schema, folders, partition_col, self.file_format)

    def create_if_missing(self, schema: StructType) -> Table:
        """Create an empty table if none exists, so that it can be read before any rows arrive."""
        empty_manifest = TableManifest(schema, (), self.partition_by, self.file_format)
        return self if self.exists() else self.replace(empty_manifest)

    def replace(
        self, rows: DataFrame | TableManifest, token: str | None = None
    ) -> Table:
        """Overwrite the table with ``rows``."""
        if not self.has_applied(token):
            self._point(current=_serialize_manifest(self._written(rows), token))
        return self

    def append(
        self, rows: DataFrame | TableManifest, token: str | None = None
    ) -> Table:
        """Append rows to the table, creating it if necessary."""
        if self.exists() and not self.has_applied(token):
            rows = self.contents() + self._written(rows)
        return self.replace(rows, token)

    def replace_partitions(self, rows: DataFrame) -> Table:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
        draft = self.draft(rows)
        if self.exists():
            draft = self.contents().only(draft.partitions(), keep=False) + draft
        return self.replace(draft)

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.path}/{relative_path}")

    def _written(self, rows: DataFrame | TableManifest) -> TableManifest:
        return rows if isinstance(rows, TableManifest) else self.draft(rows)

    def _point(self, **pointer: object) -> None:
        self._at(_POINTER_FILE).write(json.dumps(pointer).encode())

    def _published(self) -> dict | None:
        pointer_file = self._at(_POINTER_FILE)
        pointer = json.loads(pointer_file.read_text()) if pointer_file.exists() else {}
        has_commit_marker = "switch" in pointer and self._at(pointer["switch"]).exists()
        return pointer.get("next" if has_commit_marker else "current")


def _serialize_manifest(manifest: TableManifest, token: str | None = None) -> dict:
    token = manifest.token if token is None else token
    return vars(manifest) | {"schema": manifest.schema.jsonValue(), "token": token}


def publish_atomically(drafts: Mapping[Table, TableManifest]) -> None:
    """Atomically replace several tables that share a parent folder.

    Each pointer records its next manifest, which takes effect once a shared commit marker exists.
    """
    if len({dirname(table.path) for table in drafts}) != 1:
        raise ValueError("tables that are published together must lie in one folder")
    commit_marker = f"../_published/{uuid.uuid4().hex}"
    for table, draft in drafts.items():
        table._point(
            current=table._published(),
            next=_serialize_manifest(draft),
            switch=commit_marker,
        )
    table_names = "".join(f"{basename(table.path)}\n" for table in drafts)
    next(iter(drafts))._at(commit_marker).write(table_names.encode())


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a path that contains either a ``Table`` or plain Parquet."""
    # Also match tables with only a rejected draft, which a plain Parquet read would expose.
    is_table = Location(spark, path).holds(f"{{{_POINTER_FILE},data/write=*}}")
    return Table(spark, path).read() if is_table else spark.read.parquet(path)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return Table(rows.sparkSession, path).replace(rows).read()


def register_tables(spark: SparkSession, folder: str) -> list[str]:
    """Register each table in a folder as a temporary view of the same name and return the names."""
    table_names = []
    for name in Location(spark, folder).subfolders():
        table = Table(spark, f"{folder}/{name}")
        if table.exists():
            table.read().createOrReplaceTempView(f"`{name}`")
            table_names.append(name)
    return table_names
