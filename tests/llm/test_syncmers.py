"""Anchors of long texts keep their places."""

import numpy as np
from pyspark.sql import functions as F

from contrail.llm.syncmers import anchors, likeness, matches, written


def test_shared_passage_of_long_texts_is_placed(spark):
    random = np.random.default_rng(5)
    left, right, shared = ([f"w{n}" for n in random.integers(0, 10**9, size)] for size in (6000, 5000, 200))
    texts = [(" ".join(left[:4000] + shared + left[4000:]), " ".join(right[:1000] + shared + right[1000:]))]
    placed = spark.createDataFrame(texts, "a string, b string").select(anchors(F.col("a")).alias("a"), anchors(F.col("b")).alias("b"))
    row = placed.select("a", "b", written(F.col("a")).alias("text"), matches(F.col("a"), F.col("b")).alias("both"), likeness(F.col("a"), F.col("b")).alias("near")).first()
    assert len(row.both) > 60 and all(m.word - 4000 == m.other - 1000 for m in row.both)
    assert row.both[0].word < 4010 and row.both[-1].word > 4180
    assert [int(x) if x else None for x in row.text.split(",")] == row.a
    known = [{x for x in side if x is not None} for side in (row.a, row.b)]
    assert row.near == 2 * len(known[0] & known[1]) / (len(known[0]) + len(known[1])) > 0


def test_texts_without_anchors_are_alike(spark):
    row = spark.createDataFrame([("", " ")], "a string, b string").select(
        likeness(anchors(F.col("a")), anchors(F.col("b"))).alias("near"), matches(anchors(F.col("a")), anchors(F.col("b"))).alias("both")
    ).first()
    assert row.near == 1 and row.both == []
