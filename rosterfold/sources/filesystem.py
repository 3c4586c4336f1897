"""File operations that PySpark does not expose, for any file system that Spark supports.

This is the only module that calls into the JVM directly.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlsplit

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

# Schemes where uploads are atomic but renames are not.
_OBJECT_STORES = ("s3", "s3a", "gs")


class Location:
    """A file or folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._scheme = self._path.toUri().getScheme()
        # Skip local checksum files, which cannot be updated atomically with the data file.
        if self._scheme == "file":
            self._system = self._system.getRawFileSystem()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path (with scheme and host), usable without a session."""
        return self._path.toString()

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._path.toUri().getPath()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders, excluding hidden ones."""
        entries = self._system.listStatus(self._path)
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def holds(self, pattern: str) -> bool:
        """Return whether this is a folder containing an entry that matches a glob pattern."""
        return bool(self._system.globStatus(self._new_path(self._path, pattern)))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, content: bytes) -> None:
        """Atomically create or replace a small file, so readers never see a partial write."""
        if self._scheme in _OBJECT_STORES:
            return self._put(self._path, content)
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.tmp")
        self._put(temp_path, content)
        # HDFS needs the OVERWRITE option to rename over a file, which FileSystem does not expose.
        if not self._system.rename(temp_path, self._path):
            rename_enum = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.Options$Rename"
            )
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileContext")
            context.getFileContext(self._system.getConf()).rename(
                temp_path, self._path, options
            )

    def _put(self, path, content: bytes) -> None:
        stream = self._system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete a temporary folder created by this application."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark a temporary folder created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path)


def input_bytes(df: DataFrame) -> int:
    """Return the input size of ``df`` from plan statistics, which report unknown sizes as huge."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def max_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of input bytes per file scan task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, without copying the list out of the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder), spark
    ).toDF("uri")


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a scan's input splits so they are the same for every action, even if the cluster grows."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def resolve_arrow_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and the path within it, for executors, which have no session.

    A path without a scheme is treated as local, regardless of Spark's default file system.
    """
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    # Hadoop and Arrow use different URI schemes for S3.
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
