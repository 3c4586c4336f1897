"""Builders of small inputs, and comparison of results. All people in the tests are made up."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterfold import execution
from rosterfold.queries import statements
from rosterfold.schemas import (
    DATE,
    FLAG,
    INSTANT,
    INTEGER,
    SOURCE_1_FEED,
    TEXT,
    lowercase_field_names,
    record,
)


def _make_text_fields(names: str) -> dict:
    return dict.fromkeys(names.split(), TEXT)


_COUNT_FIELDS = {"connections": INTEGER, "followers": INTEGER}
_CONTENT_FIELDS = (
    _make_text_fields(
        "full_name headline about location_display country_code company_name"
    )
    | _COUNT_FIELDS
)

TABLE_SCHEMAS = {
    "raw_source_1": StructType(
        record(line_no=INTEGER).fields + lowercase_field_names(SOURCE_1_FEED).fields
    ),
    "raw_source_2": record(
        row_no=INTEGER, file_name=TEXT, loaded_at=INSTANT, json_line=TEXT
    ),
    "raw_source_3": record(
        contact_id=INTEGER,
        **_make_text_fields(
            "profile_url member_number given_name family_name job_line summary employer"
        ),
        **_make_text_fields("town country_code network_size refreshed_at"),
    ),
    "source_1_lines": record(line_no=INTEGER, json_line=TEXT),
    "source_2_files": record(
        file_path=TEXT,
        delivery_date=DATE,
        file_name=TEXT,
        modified_at=INSTANT,
        file_text=TEXT,
    ),
    "profile_updates": record(
        update_id=INTEGER,
        **_make_text_fields("linkedin_id source_system"),
        last_updated=INSTANT,
        received_at=INSTANT,
        **_make_text_fields("full_name headline about location_display"),
        **_COUNT_FIELDS,
    ),
    "people_snapshots": record(
        row_id=INTEGER,
        **_make_text_fields("snapshot_id linkedin_id source_system"),
        **_CONTENT_FIELDS,
        last_updated=INSTANT,
    ),
    "snapshot_catalog": record(
        snapshot_id=TEXT,
        snapshot_date=DATE,
        approved=FLAG,
        promoted_at=INSTANT,
        rolled_back_at=INSTANT,
    ),
    "served_documents": record(doc_id=TEXT, **_CONTENT_FIELDS, last_synced_at=INSTANT),
    "portfolio_labels": record(linkedin_id=TEXT, portfolio=TEXT),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(name: str, given: list[dict]) -> pa.Table:
    """Rows of a known table. Missing columns are null, but a leading id counts up from 1."""
    first = TABLE_SCHEMAS[name][0]
    if first.dataType == INTEGER:
        given = [{first.name: number, **row} for number, row in enumerate(given, 1)]
    return pa.Table.from_pylist(given, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name: str, *given: dict) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, list(given)), TABLE_SCHEMAS[name]
    )


def write_rows(path: Path, name: str, given: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, given), path)
    return str(path)


def make_json_rows(*records: dict | str | None) -> list[dict]:
    """A ``json_line`` per record; text and null are taken as they are."""
    return [{"json_line": json.dumps(r) if isinstance(r, dict) else r} for r in records]


def raw_2(spark, *records: dict | str | None) -> DataFrame:
    return table(spark, "raw_source_2", *make_json_rows(*records))


def write_files(folder: Path, texts: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """The columns' values, in a fixed order."""
    selected = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in selected.columns)), key=_nulls_first_key
    )


def _nulls_first_key(values: tuple) -> list:
    return [(value is not None, value) for value in values]


def evaluate_column_function(
    spark, function, inputs: list, kind: str = "string"
) -> list:
    """A column function's result for each input."""
    given = pa.table({"x": inputs}, to_arrow_schema(StructType.fromDDL(f"x {kind}")))
    frame = spark.createDataFrame(given)
    return frame.select(function(frame.x)).toArrow().column(0).to_pylist()


def _normalize_for_comparison(value):
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_for_comparison(item)) for name, item in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_for_comparison, value))
    return float(f"{value:.13g}") if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Both hold the same rows equally often, with the same columns in the same order."""
    got, wanted = (
        Counter(
            map(
                _normalize_for_comparison,
                rows(side) if isinstance(side, DataFrame) else side,
            )
        )
        for side in (actual, expected)
    )
    extra, missing = (
        sorted(map(str, side))[:2] for side in (got - wanted, wanted - got)
    )
    assert not extra and not missing, f"\nunexpected: {extra}\nmissing: {missing}"


def run_sql(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            database.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return database.sql(sql).to_arrow_table().to_pylist()


def run_sql_file(folder: str, name: str) -> list[dict]:
    """The rows that the SQL file of this name gives on a folder of tables."""
    return run_sql(
        folder, statements.load_statement(statements.SQL_FOLDER / f"{name}.sql")
    )


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """The name of each column that passes through a shuffle, once per shuffle."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return re.findall(r"(\w+)#\d+", " ".join(inputs))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def treating_inputs_as_large(spark) -> Iterator[None]:
    """Take the paths meant for large inputs: hot keys are sought, and no table is small."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    with patch.multiple(execution, SMALLEST_SPLIT_BYTES=-1, BROADCAST_LIMIT_BYTES=-1):
        spark.conf.set(setting, "-1")
        try:
            yield
        finally:
            spark.conf.unset(setting)


@contextmanager
def running_ahead(
    request, spark, queries: Mapping[str, Callable], folder: str
) -> Iterator[dict[str, Future]]:
    """The future rows of the queries that a test class is about to ask for by ``name``.

    Small queries mostly wait for planning, so they run several at a time.
    """
    selected = (test for test in request.session.items if test.cls is request.cls)
    names = [test.callspec.params["name"] for test in selected]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            n: pool.submit(lambda query: rows(query(spark, folder)), queries[n])
            for n in names
        }
    finally:
        pool.shutdown(cancel_futures=True)
