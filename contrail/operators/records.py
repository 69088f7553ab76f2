"""A small Python function applied to each row, in Arrow batches.

Meant for rows that already hold a whole bounded series, such as the days of a year on which a
route was flown, where the next step depends on the one before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def expand_rows(rows: DataFrame, function: Callable[[list], Iterable[tuple]], keys: list[str], series: str, added: str) -> DataFrame:
    """For every row, ``keys`` beside each tuple that ``function`` makes of the column ``series``.
    ``added`` declares the columns of these tuples."""
    declared = StructType([rows.schema[k] for k in keys] + StructType.fromDDL(added).fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(declared)
        for batch in batches:
            made, at = [], []
            for n, values in enumerate(batch[series].to_pylist()):
                new = list(function(values))
                made += new
                at += [n] * len(new)
            if made:
                kept = [batch[k].take(pa.array(at)) for k in keys]
                columns = [pa.array(values, field.type) for values, field in zip(zip(*made), list(schema)[len(keys) :])]
                yield pa.RecordBatch.from_arrays([*kept, *columns], schema=schema)

    return rows.select(*keys, series).mapInArrow(apply, declared)
