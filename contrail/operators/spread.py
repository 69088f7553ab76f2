"""Partitions whose number follows the table, so that a task's memory does not grow with it."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_A_PARTITION = 250_000


def partitions_for(rows: DataFrame, size: int = ROWS_A_PARTITION) -> int:
    """How many partitions hold about ``size`` of ``rows`` each; one for every core at least."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // size)


def spread(rows: DataFrame, *keys: str, size: int = ROWS_A_PARTITION) -> DataFrame:
    """``rows`` dealt into partitions of about ``size`` rows, equal ``keys`` together; evenly
    without keys. Grouping by the keys, or by more columns, then needs no further shuffle."""
    return rows.repartition(partitions_for(rows, size), *keys)
