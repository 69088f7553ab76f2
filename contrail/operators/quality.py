"""Data-quality checks and grouped totals. Checks return DataFrames and never block a build."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """One row: for each output name, the number of rows where the mapped column is NULL.

    An empty input gives one row of zeros.
    """
    return df.agg(*[F.count_if(F.col(src).isNull()).alias(name) for name, src in columns.items()])


def duplicate_keys(df: DataFrame, keys: Iterable[str], count_name: str = "count") -> DataFrame:
    """Key values held by more than one row, with their row count; NULL is a key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def time_bounds(df: DataFrame, column: str, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """One row with the earliest and latest value of ``column``."""
    return df.agg(F.min(column).alias(start), F.max(column).alias(end))


def group_totals(
    df: DataFrame,
    keys: Iterable[Column | str],
    measures: Mapping[str, Column],
    count_name: str = "TOTAL_FLIGHTS",
) -> DataFrame:
    """Row count and named aggregates of every group; a sum of NULLs only is NULL."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), *[expr.alias(name) for name, expr in measures.items()])
