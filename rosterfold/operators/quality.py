"""Data quality checks on merged data: row counts, duplicate keys and normalization errors."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.functions.nested import explode_structs, alias_columns, struct_of
from rosterfold.schemas import KEY, SOURCE_1, SOURCE_2


def count_layer_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each named table."""
    count_dfs = (
        df.agg(*alias_columns(table_name=F.lit(name), row_count=F.count("*")))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, count_dfs)


def count_duplicate_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Return each duplicate key with its row ``count``."""
    return df.groupBy(key).count().filter(F.col("count") > 1)


def _source_combination() -> Column:
    return F.array_join("provenance.source_systems", ",")


def provenance_distribution(canonical_df: DataFrame) -> DataFrame:
    """Count canonical records by combination of sources."""
    return canonical_df.groupBy(_source_combination().alias("sources")).agg(
        F.count("*").alias("records")
    )


def error_count_histogram(canonical_df: DataFrame) -> DataFrame:
    """Count canonical records by number of normalization errors."""
    error_count = F.size("normalization_errors").alias("error_count")
    return canonical_df.groupBy(error_count).agg(F.count("*").alias("records"))


def verify_build(tables: Mapping[str, DataFrame], canonical_df: DataFrame) -> DataFrame:
    """Report row, duplicate key, source and error counts as ``check_name``, ``item`` and ``n``."""
    checks = {
        "row_count": count_layer_rows(tables),
        "duplicates": count_duplicate_keys(canonical_df).agg(F.lit(KEY), F.count("*")),
    }
    group_exprs = {
        "sources": _source_combination(),
        "errors": F.size("normalization_errors").cast("string"),
    }
    check_items = explode_structs(
        struct_of(check_name=F.lit(name), item=expr)
        for name, expr in group_exprs.items()
    )
    distributions_df = (
        canonical_df.select(check_items)
        .groupBy("check_name", "item")
        .agg(F.count("*").alias("n"))
    )
    check_dfs = (
        counts_df.toDF("item", "n").select(
            *alias_columns(check_name=F.lit(name), item=F.col("item").cast("string")),
            "n",
        )
        for name, counts_df in checks.items()
    )
    return reduce(DataFrame.unionByName, [*check_dfs, distributions_df])


def _at_least_one(count: Column | str) -> Column:
    return F.greatest(count, F.lit(1))


def _count_rows_per_key(df: DataFrame) -> DataFrame:
    """Count each key's rows per source and the ``canonical_rows`` a merge would produce."""
    counts_df = df.groupBy(KEY).agg(
        *(
            F.count_if(F.col("source_system") == s).alias(f"{s}_rows")
            for s in (SOURCE_1, SOURCE_2)
        )
    )
    merged_count = _at_least_one("source_1_rows") * _at_least_one("source_2_rows")
    return counts_df.withColumn("canonical_rows", merged_count)


def find_fanout_keys(staged_df: DataFrame) -> DataFrame:
    """Find keys that would fan out in a merge of both staged sources, without running it."""
    return _count_rows_per_key(staged_df).filter(F.col("canonical_rows") > 1)


def expected_layer_counts(normalized_df: DataFrame) -> DataFrame:
    """Predict the ``count_layer_rows`` result for a build of both sources, without running it.

    This shows in advance whether duplicate keys will cause a row explosion in the canonical table.
    """
    has_key = F.col(KEY).isNotNull()
    row_counts = {
        **{f"raw_{s}": F.col(f"{s}_rows") for s in (SOURCE_1, SOURCE_2)},
        **{
            f"stg_{s}": F.when(has_key, F.col(f"{s}_rows"))
            for s in (SOURCE_1, SOURCE_2)
        },
        "people_canonical": F.when(has_key, F.col("canonical_rows")),
    }
    totals = (
        struct_of(table_name=F.lit(name), row_count=F.coalesce(F.sum(count), F.lit(0)))
        for name, count in row_counts.items()
    )
    return _count_rows_per_key(normalized_df).select(explode_structs(totals))


def filter_by_error(
    canonical_df: DataFrame, error_code: str | None = None
) -> DataFrame:
    """Return canonical records with any error or, given ``error_code``, one row per matching error."""
    if error_code is None:
        return canonical_df.filter(F.size("normalization_errors") > 0)
    matching_errors = F.filter(
        "normalization_errors", lambda entry: entry["error"] == error_code
    )
    error_count = F.size("normalization_errors").alias("row_errors")
    return canonical_df.select(
        KEY, "identity.full_name", F.inline(matching_errors), error_count
    )


def error_distribution(normalized_df: DataFrame) -> DataFrame:
    """Count tagged raw rows, post-merge occurrences and affected people per field and error.

    ``normalized_df`` holds both sources, including rows with null keys. A merge repeats a record
    once per match in the other source, so counting matches gives the same totals without merging.
    """
    error_tags = F.transform(
        "normalization_errors", lambda entry: entry.dropFields("raw_value")
    )
    counts_df = normalized_df.groupBy(
        KEY, "source_system", error_tags.alias("tags")
    ).count()
    row_count = F.col("count")
    key_window = Window.partitionBy(KEY)
    in_source_1 = F.col("source_system") == SOURCE_1
    match_count = F.when(
        in_source_1, F.sum(F.when(~in_source_1, row_count)).over(key_window)
    ).otherwise(F.sum(F.when(in_source_1, row_count)).over(key_window))
    merged_count = F.when(F.col(KEY).isNull(), 0).otherwise(
        row_count * _at_least_one(match_count)
    )
    errors_df = counts_df.withColumn("merged", merged_count).select(
        KEY, row_count, "merged", F.inline_outer("tags")
    )
    totals = alias_columns(
        tagged_rows=F.sum(row_count),
        occurrences=F.sum("merged"),
        people=F.count_distinct(KEY),
    )
    return (
        errors_df.filter(F.col("error").isNotNull())
        .groupBy("field", "error")
        .agg(*totals)
    )
