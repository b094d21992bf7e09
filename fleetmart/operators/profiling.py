"""Data profiling: row and null counts across multiple tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count and null count for every column of each table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(
            f"('{name}', '{column}', '{data_type}', count(*), count(*) - count(`{column}`))"
            for column, data_type in df.dtypes
        )
        return df.selectExpr(f"inline(array({stats_sql}))")

    profiles = union_all(profile_table(name, df) for name, df in tables.items())
    return profiles.toDF(
        "table_name", "column_name", "data_type", "row_count", "null_count"
    )
