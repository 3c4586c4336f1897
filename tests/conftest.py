"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from rosterfold.session import get_session
from rosterfold.sources.filesystem import Location
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    get_shuffled_columns,
    treating_inputs_as_large,
    collect_tuples,
    write_rows,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs that finish before the JVM's C2 JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC with daylight saving to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = get_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(spark):
    with treating_inputs_as_large(spark):
        yield


@pytest.fixture
def stop_after(monkeypatch):
    """Inject a failure after the given number of commits to any tables, and expect the job to raise."""

    @contextmanager
    def inject_failure(commits: int):
        original_write = Location.write
        commit_counter = itertools.count()

        def write_or_fail(location, content):
            if (
                not location.absolute_path().endswith(".zip")
                and next(commit_counter) >= commits
            ):
                raise OSError("stopped by the test")
            original_write(location, content)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Location, "write", write_or_fail)
            yield

    return inject_failure


@pytest.fixture
def shuffled(monkeypatch):
    """Record the columns shuffled by the test's writes, listing each column once per shuffle."""
    columns = []

    def track_shuffles(write):
        def wrapper(writer, *args, **kwargs):
            columns.extend(get_shuffled_columns(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, track_shuffles(getattr(DataFrameWriter, name))
        )
    return columns


@pytest.fixture
def answer(spark, tmp_path):
    """Write the given rows as input tables, run a query and return the selected columns as tuples."""

    def run_query(query, columns: str = "", **tables: list[dict]) -> list[tuple]:
        for name, records in tables.items():
            write_rows(tmp_path / f"{name}.parquet", name, records)
        return collect_tuples(query(spark, str(tmp_path)), *columns.split())

    return run_query
