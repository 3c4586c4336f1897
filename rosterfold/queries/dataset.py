"""Access to the input tables and the pipeline stages shared by many queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rosterfold.execution import repartition_if_small
from rosterfold.operators import careers, merging, staging
from rosterfold.operators.deriving import derive_fields
from rosterfold.plans.build import estimate_hot_keys
from rosterfold.schemas import SOURCE_1, SOURCE_2, SOURCE_3
from rosterfold.streaming.runner import read_arrivals

# Fixed as-of timestamp, so that query results do not depend on the system clock.
RUN_TIME = datetime(2026, 2, 5, 12, tzinfo=timezone.utc)


def _resolve_columns(columns: tuple[str, ...]) -> tuple[str, ...]:
    return (
        tuple(dict.fromkeys((*merging.REQUIRED_COLUMNS, *columns)))
        if columns
        else staging.STAGED_COLUMNS
    )


class Dataset:
    """Reader for the tables in ``folder``, each stored as ``<name>.parquet``.

    Person records include all columns by default. Pass ``columns`` to select only those, plus the
    key and lineage columns. This pruning is cheaper because less of source 2's JSON is parsed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, reusing the DataFrame so that its files are listed only once."""
        if name not in self._opened:
            self._opened[name] = self._spark.read.parquet(self.path(name))
        return self._opened[name]

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream."""
        return read_arrivals(self._spark, self.path(name))

    def raw_1(self) -> DataFrame:
        """Return source 1's raw, typed rows."""
        return self.table("raw_source_1")

    def raw_2(self) -> DataFrame:
        """Return source 2's raw JSON lines."""
        return repartition_if_small(self.table("raw_source_2"), "row_no")

    def raw_3(self) -> DataFrame:
        """Return source 3's raw contacts."""
        return self.table("raw_source_3")

    def files(self) -> DataFrame:
        """Return source 2's delivered files, one row per file."""
        return repartition_if_small(
            self.table("source_2_files"), "file_path", large_rows=True
        )

    def snapshots(self) -> DataFrame:
        """Return the rows of all quarterly snapshots."""
        return self.table("people_snapshots")

    def normalized_1(self, *columns: str) -> DataFrame:
        """Return all source 1 rows, normalized to the shared schema."""
        return staging.normalize_source_1(self.raw_1(), _resolve_columns(columns))

    def normalized_2(self, *columns: str) -> DataFrame:
        """Return all source 2 rows, normalized to the shared schema."""
        return staging.normalize_source_2(
            self.raw_2(), RUN_TIME, _resolve_columns(columns)
        )

    def normalized(self, *columns: str) -> DataFrame:
        """Return the union of sources 1 and 2, normalized to the shared schema."""
        return self.normalized_1(*columns).unionByName(self.normalized_2(*columns))

    def staged_1(self, *columns: str) -> DataFrame:
        """Return the normalized source 1 rows with a non-null key."""
        return staging.drop_null_keys(self.normalized_1(*columns))

    def staged_2(self, *columns: str) -> DataFrame:
        """Return the normalized source 2 rows with a non-null key."""
        return staging.drop_null_keys(self.normalized_2(*columns))

    def staged(self, *columns: str) -> DataFrame:
        """Return the normalized rows of sources 1 and 2 with a non-null key."""
        return staging.drop_null_keys(self.normalized(*columns))

    def three_sources(self, *columns: str) -> dict[str, DataFrame]:
        """Return the staged rows of each of the three sources, in order of precedence."""
        staged_3 = staging.stage_source_3(self.raw_3(), _resolve_columns(columns))
        return {
            SOURCE_1: self.staged_1(*columns),
            SOURCE_2: self.staged_2(*columns),
            SOURCE_3: staged_3,
        }

    def jobs(self) -> DataFrame:
        """Return one row per job in sources 1 and 2."""
        return careers.explode_jobs(self.staged("experience"))

    def merged(self, *columns: str) -> DataFrame:
        """Return the canonical records before derived fields are populated."""
        hot_keys = estimate_hot_keys(self.raw_1(), self.raw_2(), RUN_TIME)
        return merging.merge_canonical(
            self.staged_1(*columns), self.staged_2(*columns), RUN_TIME, hot_keys
        )

    def canonical(self) -> DataFrame:
        """Return the canonical records with derived fields populated."""
        return derive_fields(self.merged(), RUN_TIME)
