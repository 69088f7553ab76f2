"""Bounded samples of labelled texts, on which classifiers are fitted on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Longest text that a model is fitted on.
LONGEST_BYTES = 1 << 20


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves remainder ``fold``; ids are spread evenly."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == fold


def labelled_sample(
    docs: DataFrame, labels: DataFrame, per_label: int, id_col: str = "doc_id", text_col: str = "text", longest: int = LONGEST_BYTES
) -> pa.Table:
    """``text``, ``label``: up to ``per_label`` texts of each label, each text once. Texts of more than
    ``longest`` bytes are left out, which bounds the whole sample.

    ``labels`` has ``id_col`` and ``label``. The choice follows a hash of the id, so it is the
    same in every run. Rows without a text or a label are left out.
    """
    labels = labels.where(F.col("label").isNotNull())
    place = F.xxhash64(id_col)
    # Classes are few. Each is thinned to about twice the rows wanted before they are ranked.
    sizes = labels.groupBy("label").count().collect()
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["label"], 2.0 * (per_label + 50) / r["count"]))) if sizes else None
    if share is not None:
        labels = labels.where((place / 2.0**63 + 1) / 2 < F.element_at(share, F.col("label")))
    by_hash = Window.partitionBy("label").orderBy(place, F.col(id_col))
    chosen = labels.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_label)
    texts = docs.select(id_col, F.col(text_col).alias("text")).where(F.octet_length("text") <= longest)
    found = texts.join(F.broadcast(chosen.select(id_col, "label")), id_col).select("text", "label", F.xxhash64(id_col).alias("place"))
    table = found.toArrow().sort_by([("place", "ascending"), ("text", "ascending")]).drop_columns(["place"])
    return table.group_by("text", use_threads=False).aggregate([("label", "first")]).rename_columns(["text", "label"])
