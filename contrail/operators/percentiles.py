"""Exact nearest-rank percentiles that stay cheap when one group is huge.

Values are first counted per (group, value): a group holding a third of all rows shrinks to
one row per distinct value (a few thousand minutes of delay) before anything is sorted. A
window over those compact rows then accumulates counts, and the p-th percentile is the
smallest value whose cumulative count reaches ``ceil(p * n)``, computed in integers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, tuple[int, int]],
    count_name: str = "N",
    max_name: str | None = None,
) -> DataFrame:
    """One row per group of ``keys`` with the exact nearest-rank percentiles of ``value``.

    ``percents`` maps an output name to a fraction ``(numerator, denominator)``; the result
    is the value at 1-based position ``ceil(numerator * n / denominator)`` of the sorted
    non-NULL values. Groups with no non-NULL value are absent.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    group = Window.partitionBy(*keys)
    ordered = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumns(
        {"_cum": F.sum("_cnt").over(ordered), "_n": F.sum("_cnt").over(group)}
    )
    aggs = [F.first("_n").alias(count_name)]
    for name, (num, den) in percents.items():
        target = F.floor((F.col("_n") * num + (den - 1)) / den)
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    if max_name:
        aggs.append(F.max(value).alias(max_name))
    return ranked.groupBy(*keys).agg(*aggs)
