"""Suffix-array dedup: remove every byte that lies in a string which also starts earlier.

Documents are cut into packed runs of fixed-length strings that share an inner gram, so equal
strings meet in one bucket. A bucket's differing runs form one shard text. Its suffix array
comes from induced sorting: suffixes are classified as smaller or larger than their successor,
the leftmost-smaller substrings are sorted and named, the sequence of names is sorted the same
way, and one scan up and one scan down place all other suffixes. The scans take a whole run of
placed suffixes at a time. Neighbours in suffix order that share a prefix of full length, which
is tested in text order, are equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.repeated_windows import Runs, Windows, covered_units, repeated_windows
from contrail.llm.text_arrays import BYTE_CODES, RangeHash, expand, mixed, slices
from contrail.sources.tables import read_input

STRING_BYTES = 100
GRAM_BYTES = 16
#: The scans take one step for each distinct code; beyond so many, doubling is faster.
MOST_CODES_SCANNED = 2048


def _place(array: np.ndarray, codes: np.ndarray, before: np.ndarray, pointer: np.ndarray, step: int) -> None:
    """Put suffixes, in scan order, at the free end of the bucket of their first code."""
    if not len(before):
        return
    before = before[np.argsort(codes[before], kind="stable")]
    first = codes[before]
    heads = np.flatnonzero(np.diff(first, prepend=-1))
    counts = np.diff(np.append(heads, len(first)))
    ranks = np.arange(len(first)) - np.repeat(heads, counts)
    array[pointer[first] + step * ranks - (step < 0)] = before
    pointer[first[heads]] += step * counts


def _induce(codes: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffix array that follows from the order ``seeds`` of leftmost-smaller suffixes."""
    sizes = np.bincount(codes)
    ends = np.cumsum(sizes)
    starts, head, tail = ends - sizes, ends - sizes, ends.copy()
    array = np.full(len(codes), -1)
    by_code = seeds[np.argsort(codes[seeds], kind="stable")]
    bounds = np.searchsorted(codes[by_code], np.arange(len(sizes) + 1))

    def larger_before(found: np.ndarray) -> np.ndarray:
        before = found[found > 0] - 1
        return before[~smaller[before]]

    def smaller_before(found: np.ndarray) -> np.ndarray:
        before = found[found > 0] - 1
        return before[smaller[before]]

    present = np.flatnonzero(sizes)
    for code in present:
        done = starts[code]
        while done < head[code]:
            fresh = array[done : head[code]]
            done = head[code]
            _place(array, codes, larger_before(fresh), head, 1)
        _place(array, codes, larger_before(by_code[bounds[code] : bounds[code + 1]]), head, 1)
    for code in present[::-1]:
        done = ends[code]
        while done > tail[code]:
            fresh = array[tail[code] : done][::-1]
            done = tail[code]
            _place(array, codes, smaller_before(fresh), tail, -1)
        _place(array, codes, smaller_before(array[starts[code] : head[code]][::-1]), tail, -1)
    array[0] = len(codes) - 1
    return array


def _doubled(names: np.ndarray, depth: int) -> np.ndarray:
    """The suffix array by doubling the compared length until all suffixes differ, or until
    it is ``depth``."""
    rank, length = names, 1
    while True:
        following = np.zeros_like(rank)
        following[:-length] = rank[length:] + 1
        both = rank * (len(rank) + 1) + following
        order = np.argsort(both)
        differs = np.diff(both[order]) != 0
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(differs)])
        length *= 2
        if differs.all() or length >= min(depth, len(rank)):
            return order


def suffix_array(codes: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in ascending order. ``codes`` are whole numbers whose
    last, and only the last, is zero. With ``depth``, suffixes that share so many codes may
    stand in any order among themselves."""
    depth = depth or len(codes)
    if len(codes) < 3:
        return np.arange(len(codes))[::-1]
    rises = np.sign(np.diff(codes))
    differing = np.flatnonzero(rises)
    smaller = np.append(rises[differing[np.searchsorted(differing, np.arange(len(rises)))]] > 0, True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    number = np.full(len(codes), -1)
    number[leftmost] = np.arange(len(leftmost))

    order = number[_induce(codes, smaller, leftmost)]
    order = order[order >= 0]
    ends = np.append(leftmost[1:] + 1, len(codes))
    content = RangeHash(mixed(codes.astype(np.uint64) + np.uint64(1))).of(leftmost, ends)[order]
    names = np.empty(len(order), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(content[1:] != content[:-1])])
    distinct = names.max() + 1
    if distinct < len(names):
        order = suffix_array(names, depth) if distinct <= MOST_CODES_SCANNED else _doubled(names, depth)
    return _induce(codes, smaller, leftmost[order])


def _share_prefix(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from ``left`` equal those from ``right``."""
    step = min(8, length)
    kind = {8: "<u8"}.get(step, "u1")
    words = np.ndarray((len(data) - step + 1,), kind, np.ascontiguousarray(data), strides=(1,))
    alive = np.arange(len(left))
    for at in [*range(0, length - step, step), length - step] if step == 8 else range(length):
        alive = alive[words[left[alive] + at] == words[right[alive] + at]]
    equal = np.zeros(len(left), bool)
    equal[alive] = True
    return equal


def _string_labels(length: int):
    def label(runs: Runs) -> np.ndarray:
        low = np.cumsum(runs.size) - runs.size
        place = np.cumsum(runs.count) - runs.count
        content = RangeHash(BYTE_CODES[runs.data]).of(low, low + runs.size)
        _, chosen, group = np.unique(content, return_index=True, return_inverse=True)
        labels = np.arange(int(runs.count.sum()))
        _, grams, texts = np.unique(runs.gram[chosen], return_inverse=True, return_counts=True)
        differing = chosen[texts[grams] > 1]
        if len(differing):
            size = runs.size[differing] + 1
            ends = np.cumsum(size)
            codes = np.empty(int(ends[-1]) + 1, np.int64)
            codes[expand(ends - size, size - 1)] = runs.data[expand(low[differing], size - 1)].astype(np.int64) + 2
            codes[ends - 1], codes[-1] = 1, 0
            at = expand(ends - size, runs.count[differing])
            window = np.full(len(codes), -1)
            window[at] = np.arange(len(at))
            order = window[suffix_array(codes, length)]
            order = order[order >= 0]
            previous = np.empty(len(at), np.int64)
            previous[order] = np.append(order[:1], order[:-1])
            raw = np.maximum(codes - 2, 0).astype(np.uint8)
            equal = _share_prefix(raw, at, at[previous], length)[order]
            equal[0] = False
            leader = order[np.flatnonzero(~equal)[np.cumsum(~equal) - 1]]
            own = expand(place[differing], runs.count[differing])
            labels[own[order]] = own[leader]
        return labels[expand(place[chosen][group], runs.count)]

    return label


def drop_repeated_strings(
    docs: DataFrame, length: int = STRING_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``kept``, ``n_bytes``, ``n_removed``, ``n_spans`` for every row of ``docs``.

    A byte of the UTF-8 text goes if a string of ``length`` bytes covers it that also starts
    earlier: in a document of smaller id, or earlier in the same one. Strings never cross
    documents and are judged on the text as given. ``kept`` is binary, since a cut may fall
    inside a character; ``n_spans`` counts the maximal runs removed.

    A null or empty text gives zero bytes. Rows without an id are neither cut nor compared.
    Rows that repeat an id count as one document, so their texts should be the same. Other
    columns are not read, so their names do not matter.
    """
    kind = Windows(length=length, gram=min(GRAM_BYTES, length), words=False)
    ranges = repeated_windows(docs, kind, _string_labels(length), id_col, text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column(1)):
                gone = covered_units(batch.column(2).slice(low, high - low), offsets, length)
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                inner = offsets[offsets < len(data)]
                opens[inner] = gone[inner]
                removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, opens))
                size = np.diff(offsets)
                kept = data[~gone].tobytes()
                ends = np.concatenate([[0], np.cumsum(size - removed)])
                pieces = pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pieces, *map(pa.array, (size, removed, spans))],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    return texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(cut, schema)


def suffix_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, how many repeated strings covered, and a digest of the rest."""
    return drop_repeated_strings(read_input(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
