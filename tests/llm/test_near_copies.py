"""SimHash groups, decontamination and fingerprints against plain versions."""

import re

import numpy as np
import xxhash

from contrail.llm.decontamination import find_contamination, is_contaminated
from contrail.llm.simhash_dedup import CELL, close_pairs, fingerprint_links, near_duplicate_groups
from contrail.llm.syncmers import anchors, likeness, with_next
from contrail.operators.graph import connected_components
from pyspark.sql import functions as F


def invented_words(seed, count):
    return [f"t{n}" for n in np.random.default_rng(seed).integers(0, 4000, count)]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    base = invented_words(1, 300)
    texts = [" ".join(base), " ".join(base[:299]), " ".join(base[:298]), "Ä b C", "ä b c", "Ä B c", "", None, " \n", "one", "ONE", " ".join(invented_words(2, 90))]
    frame = spark.createDataFrame(list(enumerate(texts, 5)), "doc_id long, text string").withColumn("fingerprint", F.lit("x"))
    prints = [plain_fingerprint(t) for t in texts]
    groups = list(range(len(texts)))
    for _ in texts:
        groups = [min(groups[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(frame).collect()}
    assert got == {i + 5: (prints[i], groups[i] + 5) for i in range(len(texts))}
    assert near_duplicate_groups(frame.limit(0)).count() == 0


def test_close_pairs_are_all_found():
    values = np.random.default_rng(3).integers(0, 2**64, 200, np.uint64)
    values[100:150] = values[:50] ^ np.uint64(0b1011 | 1 << 63)
    values[150:] = values[:50] ^ np.uint64(0b11111)
    left, right = close_pairs(values, 4)
    distance = np.bitwise_count(values[:, None] ^ values[None])
    expected = {(i, j) for i, j in zip(*np.nonzero(distance <= 4)) if i < j}
    assert set(zip(left, right)) == expected and len(left) == len(expected)


def test_a_cell_too_large_for_a_task_loses_no_link(spark):
    random = np.random.default_rng(4)
    centre = int(random.integers(0, 2**62))
    # All values are within three bits of one centre, so they crowd into the same cells.
    near = {centre ^ sum(1 << int(b) for b in random.integers(0, 62, 3)) for _ in range(3 * CELL)}
    frame = spark.createDataFrame([(v,) for v in near], "fingerprint long")
    groups = connected_components(frame.select(F.col("fingerprint").alias("node")), fingerprint_links(frame))
    values = np.array(sorted(near), np.uint64)
    label = np.arange(len(values))
    adjacent = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    while True:
        new = np.where(adjacent, label, len(values)).min(axis=1)
        if (new == label).all():
            break
        label = new
    assert {r.node: r.component for r in groups.collect()} == {int(v): int(values[k]) for v, k in zip(values, label)}


def test_contamination_matches_a_plain_search(spark):
    item, short = invented_words(5, 40), ["Alpha", "beta9"]
    items = [("a", " ".join(item)), ("b", "; ".join(short)), ("a", " ".join(item)), ("c", None), (None, "t1"), ("d", "")]
    texts = [
        " ".join(["x"] * 9 + item[3:30] + ["y"] * 5),
        " ".join(item[3:15] + ["q"] + item[:12]),
        "alpha BETA9 and alpha",
        "-".join(item).upper(),
        " ".join(["far"] * 900 + item[:13]),
        "",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("hash", F.lit(1))
    found = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.bad) for r in found.withColumn("bad", is_contaminated()).collect()}
    assert got == {
        0: (41, 27, ["a"], True),
        1: (25, 0, [], False),
        2: (4, 2, ["b"], True),
        3: (40, 40, ["a"], True),
        4: (913, 13, ["a"], False),
        5: (0, 0, [], False),
        6: (0, 0, [], False),
    }


def test_fingerprints_follow_content(spark):
    words = invented_words(6, 400)
    rows = [(1, " ".join(words), " ".join(words[:200] + invented_words(7, 200))), (2, " ".join(words), " \n".join(words)), (3, "a b", "a c"), (4, "", " "), (5, "", "a")]
    frame = spark.createDataFrame(rows, "id long, a string, b string")
    got = {r.id: r.near for r in frame.select("id", likeness(anchors(F.col("a")), anchors(F.col("b"))).alias("near")).collect()}
    assert 0.3 < got.pop(1) < 0.7
    assert got == {2: 1.0, 3: 0.0, 4: 1.0, 5: 0.0}


def test_each_row_meets_the_next_one(spark):
    ids = [*range(-5, 40), 1000, 2**60, 2**60 + 1, None]
    frame = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.next_text for r in with_next(frame, "doc_id", ["text"]).collect()}
    assert got == {i: str(j) for i, j in zip(ids[:-1], ids[1:-1] + ids[:1])}
    assert [r.next_text for r in with_next(frame.where("doc_id = 7"), "doc_id", ["text"]).collect()] == ["7"]
    assert with_next(frame.limit(0), "doc_id", ["text"]).count() == 0
