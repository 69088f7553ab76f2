"""Places in a global order, found without sorting a group in one task.

Rows are dealt into ranges of nearly equal size and sorted there. A row's number is the number of
rows in earlier ranges plus its place in its own. The row before or after another one is then an
equality join on the number, however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

_PLACE_BITS = 33  # monotonically_increasing_id holds the partition above, the place in it below


def numbered_in_order(rows: DataFrame, *order: Column | str, name: str = "number") -> DataFrame:
    """``rows``, stored, with ``name``: 0, 1, 2 and so on in ascending order of ``order``."""
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn("_range", F.shiftright("_at", _PLACE_BITS))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1)
    return ranged.join(sizes, "_range").withColumn(name, number).drop("_at", "_range", "_before")
