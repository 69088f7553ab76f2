"""Mined negatives against a plain search over all pairs."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.llm import hard_negatives
from contrail.llm.hard_negatives import mine_hard_negatives

SHAPE = "vec_id long, embedding array<float>, label int"


def invented_vectors(count):
    draw = random.Random(4)
    common = [0.5, 0.25, -0.125]
    rows = [(n, common if n % 3 == 0 else [draw.randrange(-64, 128) / 128 for _ in range(3)], draw.randrange(3)) for n in range(count)]
    odd = [[None, 0.5, 0.5], [math.nan, 0.5, 0.5], [math.inf, 0.5, 0.5], None, [0.5], []]
    return rows + [(count + n, v, 1) for n, v in enumerate(odd)] + [(count + 10, common, None), (None, common, 1)]


def plain_search(rows):
    known = {n: ([math.floor(256 * x) for x in v], label) for n, v, label in rows if None not in (n, v, label) and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (vector, label) in known.items():
        if a % 5:
            continue
        scores = sorted((-sum(map(int.__mul__, vector, v)), n) for n, (v, _) in known.items() if n != a)
        mates = [(-s, n) for s, n in scores if known[n][1] == label][:5]
        for score, mate in mates:
            hard = [(-s, n) for s, n in scores if known[n][1] != label and 50 * score <= -100 * s <= 95 * score][:3]
            found |= {(a, mate, rank, n, score, s) for rank, (s, n) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("anchor_bytes", [hard_negatives.ANCHOR_BYTES, 200])
def test_negatives_match_all_pairs(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", anchor_bytes)
    rows = invented_vectors(150)
    frame = spark.createDataFrame(rows, SHAPE).withColumns({"id": F.lit("x"), "vector": F.lit(1), "minus": F.lit(None)}).repartition(5)
    got = mine_hard_negatives(frame, lambda n: n % 5 == 0)
    expected = plain_search(rows)
    assert len(expected) > 50 and sorted(map(tuple, got.collect())) == sorted(expected)


def test_tables_without_answers(spark):
    empty = spark.createDataFrame([], SHAPE)
    alone = spark.createDataFrame([(0, [1.0], 1), (0, [1.0], 1), (1, [0.5], 2)], SHAPE)
    for frame in (empty, alone):
        assert mine_hard_negatives(frame, lambda n: n % 5 == 0).count() == 0


def test_a_repeated_row_counts_again(spark):
    frame = spark.createDataFrame([(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.75], 2), (2, [0.75], 2)], SHAPE)
    got = sorted((r.positive_id, r["rank"], r.negative_id) for r in mine_hard_negatives(frame, lambda n: n == 0).collect())
    assert got == [(1, 1, 2), (1, 2, 2)]
