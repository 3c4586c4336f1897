"""Test each SQL-expressible query against its reference SQL on sample and edge-case tables."""

import pytest

from rosterfold.queries import statements
from rosterfold.queries.catalog import discover_queries
from tests.support import (
    assert_same_rows,
    running_ahead,
    run_sql_file,
    treating_inputs_as_large,
)

QUERIES = discover_queries()

# Queries with columns that SQL cannot express: query name -> (reference SQL file, excluded columns).
QUERIES_WITH_PARTIAL_SQL = {
    "add_content_hash": ("equal_content", ["content_hash"]),
    "sample_two_stage": ("drawn_records", ["json_line"]),
    "sync_remote_store": ("pushed_changes", ["shard", "batch_no"]),
    "write_partitioned": ("partition_summary", ["file_count"]),
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if (statements.SQL_FOLDER / f"{name}.sql").exists()
]


class SqlParityBase:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, folder):
        with running_ahead(request, spark, QUERIES, folder) as futures:
            yield futures

    @pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *QUERIES_WITH_PARTIAL_SQL])
    def test_query(self, results, folder, name):
        sql_name, excluded_columns = QUERIES_WITH_PARTIAL_SQL.get(name, (name, []))
        actual = [
            {
                column: value
                for column, value in row.items()
                if column not in excluded_columns
            }
            for row in results.pop(name).result()
        ]
        assert_same_rows(actual, run_sql_file(folder, sql_name))


class TestOnSampleTables(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, sample_folder):
        return sample_folder


class TestOnAwkwardTablesWithAHotKey(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, spark, awkward_folder):
        with treating_inputs_as_large(spark):
            yield awkward_folder
