"""Commands to query and compact stored tables."""

from __future__ import annotations

import dataclasses
import inspect

from pyspark.sql import DataFrame, SparkSession

from rosterfold.plans.outcome import Outcome
from rosterfold.queries.catalog import discover_queries
from rosterfold.sources.table import Table, register_tables, store


def sql(
    spark: SparkSession, folder: str, statement: str, *, output: str | None = None
) -> DataFrame:
    """Run a Spark SQL statement against the tables in a job output directory."""
    register_tables(spark, folder)
    result_df = spark.sql(statement)
    return store(result_df, output) if output else result_df


def query(
    spark: SparkSession, name: str, folder: str, *, output: str | None = None
) -> Outcome:
    """Run a predefined query on a directory of tables. An unknown name lists available queries."""
    queries = discover_queries()
    if name not in queries:
        descriptions = {
            query_name: inspect.getdoc(fn).split("\n")[0]
            for query_name, fn in queries.items()
        }
        return Outcome(
            figures=descriptions, failures=[f"there is no query called {name}"]
        )
    result_df = queries[name](spark, folder)
    return Outcome(store(result_df, output) if output else result_df)


def compact(spark: SparkSession, table: str) -> Outcome:
    """Compact a table after appends and list the directories that can now be deleted."""
    target_table = Table(spark, table)
    contents = target_table.contents()
    partition_col = contents.partition_by
    partitions = set(contents.partitions())
    if len(contents.folders) > (len(partitions) if partition_col else 1):
        df = target_table.read().hint("rebalance", *filter(None, [partition_col]))
        target_table.replace(
            dataclasses.replace(
                target_table.draft(df, partition_col), token=contents.token
            )
        )
    return Outcome(figures={"unused_folders": target_table.unused_folders()})
