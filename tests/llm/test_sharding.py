"""Balanced shards of linked documents: exact sizes, and groups that stay together."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm.sharding import allowed_moves, balanced_shards


def place(spark, hubs, shards=8):
    """Rows with these hubs in their shards, after a check of sizes and slots."""
    frame = spark.createDataFrame([(n, h) for n, h in enumerate(hubs)], "doc_id long, hubs array<long>")
    frame = frame.withColumns({"row": F.lit("x"), "turn": F.lit(None), "number": F.lit(1)}).repartition(3).checkpoint()
    rows = balanced_shards(frame, F.col("hubs"), shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(hubs)))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    return {r.doc_id: r.shard for r in rows}


def spread(placed, groups):
    """Number of shards that hold the documents of each group."""
    shards = defaultdict(set)
    for n, group in enumerate(groups):
        shards[group].add(placed[n])
    return {group: len(s) for group, s in shards.items()}


def test_groups_stay_together_beside_documents_without_links(spark):
    draw = random.Random(1)
    groups = [draw.randrange(300) for _ in range(1500)] + list(range(1000, 2503))
    placed = place(spark, [[g] for g in groups])
    assert set(spread(placed, groups).values()) == {1}


def test_a_group_of_a_third_takes_few_shards(spark):
    groups = [0] * 1000 + [1 + n // 2 for n in range(1000)] + list(range(2000, 3000))
    found = spread(place(spark, [[g] for g in groups]), groups)
    assert found.pop(0) <= 4 and set(found.values()) == {1}


def test_pairs_stay_together_without_any_free_room(spark):
    groups = [0] * 1000 + [1 + n // 2 for n in range(2000)]
    placed = place(spark, [[g] for g in groups])
    found = spread(placed, groups)
    del found[0]
    assert Counter(found.values())[1] > 0.95 * len(found)
    assert max(Counter(placed[n] for n in range(1000)).values()) > 300


def test_chains_of_links_are_cut_less_than_by_chance(spark):
    # Forty chains of documents, each linked to the one before and the one after.
    hubs = [[n, n + 1] if n % 50 < 49 else [n] for n in range(2000)]
    placed = place(spark, hubs)
    cut = sum(placed[n] != placed[n - 1] for n in range(1, 2000) if n % 50)
    assert cut < 0.45 * 1960


@pytest.mark.parametrize("hubs", [[], [None], [[], None, [None], [1], [1]], [[7]] * 9, [[n] for n in range(20)]])
def test_odd_tables(spark, hubs):
    place(spark, hubs, 3)


def test_moves_respect_quotas():
    draw = np.random.default_rng(2)
    for _ in range(300):
        held = draw.integers(0, 50, 5)
        wishes = np.array([draw.multinomial(draw.integers(0, h + 1), [0.2] * 5) for h in held])
        np.fill_diagonal(wishes, 0)
        quota = draw.integers(0, 60, 5)
        moves = allowed_moves(held, wishes, quota)
        after = held - moves.sum(axis=1) + moves.sum(axis=0)
        assert (moves <= wishes).all() and (moves >= 0).all() and (after <= np.maximum(held, quota)).all()
        if (held + wishes.sum(axis=0) <= quota).all():
            assert (moves == wishes).all()
