"""Snapshot history jobs: the changelog, the version table and a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfold.operators.history import build_new_versions, snapshot_changelog
from rosterfold.operators.skew import lookup_join
from rosterfold.schemas import KEY
from rosterfold.sources.keyed import KeyedTable
from rosterfold.sources.table import Table


def _latest_snapshot_id(snapshots: DataFrame) -> str | None:
    return snapshots.agg(F.max("snapshot_id")).first()[0]


def append_changelog(snapshots: DataFrame, path: str) -> DataFrame:
    """Append the changes, with their new content, from snapshots added since the last run.

    The table's token is the last processed snapshot ID, which must still be in ``snapshots``.
    """
    changelog = Table(snapshots.sparkSession, path)
    if (last_id := changelog.token()) is not None:
        snapshots = snapshots.filter(F.col("snapshot_id") >= last_id)
        if snapshots.filter(F.col("snapshot_id") == last_id).isEmpty():
            raise ValueError(
                f"the changelog ends at {last_id}, which the snapshots do not include"
            )
    return changelog.append(
        snapshot_changelog(snapshots), token=_latest_snapshot_id(snapshots)
    ).read()


def carry_forward_versions(
    snapshots: DataFrame, catalog: DataFrame, path: str
) -> DataFrame:
    """Upsert the snapshots added to the catalog since the last run into the version table.

    The table tracks when each person was first and last seen, and a version that increments on
    each content change. Its token is the ID of the last applied snapshot.
    """
    versions = KeyedTable(snapshots.sparkSession, path, KEY)
    dates = catalog.select("snapshot_id", "snapshot_date")
    pending = lookup_join(snapshots, dates, "snapshot_id", ["row_id"], how="inner")
    if (last_applied_id := versions.token()) is not None:
        pending = pending.filter(F.col("snapshot_id") > last_applied_id)
    latest_id = _latest_snapshot_id(pending)
    if latest_id is not None or not versions.exists():
        existing = versions.read() if versions.exists() else None
        versions.upsert(build_new_versions(existing, pending), token=latest_id)
    return versions.read().withColumn(
        "is_present", F.col("snapshot_id") == versions.token()
    )


def cluster_by_key(df: DataFrame, date_column: str, row_id_column: str) -> DataFrame:
    """Range-partition and sort by date and key, so lookups can skip files using Parquet statistics.

    ``row_id_column`` allows a hot key to be split across partitions.
    """
    return df.repartitionByRange(date_column, KEY, row_id_column).sortWithinPartitions(
        date_column, KEY
    )


def write_partitioned(
    df: DataFrame,
    path: str,
    date_column: str = "merge_date",
    row_id_column: str = "row_id",
) -> DataFrame:
    """Write ``df`` partitioned by date and clustered by key, overwriting only its own partitions."""
    table = Table(df.sparkSession, path, partition_by=date_column)
    return table.replace_partitions(
        cluster_by_key(df, date_column, row_id_column)
    ).read()
