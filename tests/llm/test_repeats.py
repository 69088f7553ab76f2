"""Passage and suffix dedup against a plain search over invented texts."""

import re

import numpy as np
import pytest

from contrail.llm.passage_dedup import drop_repeated_passages
from contrail.llm.repeated_windows import Windows, _pack_slice, later_ranges
from contrail.llm.suffix_dedup import _string_labels, drop_repeated_strings, suffix_array

SCHEMA = "doc_id long, text string, ranges string, n_words string"


def invented_texts(seed):
    random = np.random.default_rng(seed)
    words = [f"w{n}é" if n % 7 == 0 else f"word{n}" for n in range(300)]
    passage = " ".join(random.choice(words, 40))
    texts = [" ".join(random.choice(words, n)) for n in (60, 200, 5, 45)]
    texts += [f"{texts[0]}\n{passage}", f"{passage}\t{passage} end", texts[1], texts[1][:400], "!" * 500, "a " * 90, "", "  \n", None]
    return list(enumerate(texts, start=3))


def repeats(units, length, seen):
    gone = [False] * len(units)
    for start in range(len(units) - length + 1):
        window = tuple(units[start : start + length])
        if window in seen:
            gone[start : start + length] = [True] * length
        seen.add(window)
    return gone


@pytest.fixture(scope="module")
def table(spark):
    # Columns named like results and inner columns must not disturb.
    return spark.createDataFrame([(i, t, "r", "n") for i, t in invented_texts(1)], SCHEMA).repartition(3)


def test_passages_match_a_plain_search(table):
    got = {r.doc_id: r for r in drop_repeated_passages(table, window=8).collect()}
    seen = set()
    for doc_id, text in invented_texts(1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = repeats(words, 8, seen)
        row = got.pop(doc_id)
        assert (row.n_words, row.n_removed, row.ranges) == (len(words), sum(gone), "r")
        assert (row.text or "").split() == [w for w, g in zip(words, gone) if not g]
        assert (row.text is None) == (text is None)
        if not any(gone):
            assert row.text == text
    assert not got


def test_strings_match_a_plain_search(table):
    got = {r.doc_id: r for r in drop_repeated_strings(table, length=30).collect()}
    seen = set()
    for doc_id, text in invented_texts(1):
        data = (text or "").encode()
        gone = repeats(data, 30, seen)
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        row = got.pop(doc_id)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), spans)
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)
    assert not got


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"x{n}" for n in range(30))
    rows = [(1, text), (1, text), (None, text), (2, text)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(frame, window=8).collect())
    assert kept == [(0, 0), (1, 0), (1, 0), (2, 30)]
    mixed = spark.createDataFrame([(1, text), (2, text), (2, "short"), (3, "y " * 7)], "doc_id long, text string").coalesce(1)
    assert sorted(r.text for r in drop_repeated_passages(mixed, window=8).collect() if r.doc_id != 2) == [text, "y " * 7]
    assert {r.doc_id: r.n_removed for r in drop_repeated_strings(mixed, 20).collect()}[3] == 0
    assert drop_repeated_passages(frame.limit(0)).count() == 0
    assert drop_repeated_strings(frame.limit(0)).count() == 0


def test_a_large_bucket_is_compared_in_small_parts():
    random = np.random.default_rng(3)
    texts = [random.integers(97, 123, 4000).astype(np.uint8) for _ in range(4)]
    packed = []
    for n in range(8):
        rows = _pack_slice(Windows(length=30, gram=8, words=False), 1, np.array([n]), texts[n % 4], np.array([0, 4000]))
        packed += [(runs, strings) for _, runs, strings, _ in rows if runs]
    sizes = []

    def label(runs):
        sizes.append(len(runs.data))
        return _string_labels(30)(runs)

    def windows(limit):
        return sorted((doc, at) for found in later_ranges(packed, label, limit) for doc, start, count in found for at in range(start, start + count))

    whole = windows(1 << 40)
    assert whole == [(doc, at) for doc in range(4, 8) for at in range(3971)]
    total = sizes.pop()
    assert windows(total // 10) == whole and max(sizes) < total / 4


@pytest.mark.parametrize("codes", [1, 2, 5, 200])
@pytest.mark.parametrize("length", [0, 1, 2, 50, 3000])
def test_suffix_array_is_sorted(codes, length):
    text = np.append(np.random.default_rng(length).integers(1, codes + 1, length), 0)
    plain = text.tolist()
    assert suffix_array(text).tolist() == sorted(range(length + 1), key=lambda i: plain[i:])
