"""Find windows of a corpus that also start earlier, by shuffling packed runs of windows.

A window is a fixed number of consecutive units (words or bytes) of one document. Equal
windows have the same smallest inner gram, so a window travels to the bucket of that gram,
and consecutive windows that share it travel together as one packed string. Of equal strings
in a slice of documents only the earliest travels: the windows of the others are known to be
repeats. So a passage that a third of all documents hold reaches its bucket once for each
slice, not once for each document. The buckets' strings are compressed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.text_arrays import BYTE_CODES, NOT_SPACE, RangeHash, expand, find_words, leftmost_minimum, slices

BUCKETS_PER_PARTITION = 4
#: Text whose equal strings are found before the shuffle.
PACKED_BYTES = 2 << 20
#: Text of a bucket that is compared at a time; sorting it takes many times its size.
COMPARED_BYTES = 8 << 20
_ZSTD = pa.Codec("zstd", compression_level=3)


@dataclass(frozen=True)
class Windows:
    """``length`` units a window; ``gram`` units in the inner grams that choose its bucket."""

    length: int
    gram: int
    words: bool

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unit codes, their byte ranges, and the number of each text's first unit."""
        if not self.words:
            start = np.arange(len(data))
            return BYTE_CODES[data], start, start + 1, offsets
        start, end, first = find_words(data, offsets, NOT_SPACE)
        return RangeHash(BYTE_CODES[data]).of(start, end), start, end, first


@dataclass
class Runs:
    """Packed strings: document, first window, number of windows, number of bytes, and the
    some bits of the hash of the gram that the windows share."""

    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    size: np.ndarray
    gram: np.ndarray
    data: np.ndarray


def _packed(numbers: np.ndarray | bytes) -> bytes:
    raw = numbers if isinstance(numbers, bytes) else np.ascontiguousarray(numbers).tobytes()
    return len(raw).to_bytes(8, "little") + _ZSTD.compress(raw, asbytes=True)


def _size(blob: bytes) -> int:
    return int.from_bytes(blob[:8], "little")


def _unpacked(blob: bytes) -> bytes:
    return _ZSTD.decompress(blob[8:], _size(blob), asbytes=True)


def _joined(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Rows of (doc, start, count) with adjoining ranges of a document made one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + count)[order]
    opens = np.ones(len(doc), bool)
    opens[1:] = (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
    heads = np.flatnonzero(opens)
    ends = np.maximum.reduceat(end, heads) if len(heads) else end
    return np.stack([doc[heads], start[heads], ends - start[heads]], axis=1)


def _pack_slice(kind: Windows, buckets: int, ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """Rows (bucket, runs, strings, repeats) of one slice whose ids ascend."""
    units, begins, ends, first = kind.units(data, offsets)
    windows = len(units) - kind.length + 1
    if windows < 1:
        return
    hashes = RangeHash(units)
    grams = hashes.every(kind.gram)
    at = leftmost_minimum(grams, kind.length - kind.gram + 1)
    text = np.repeat(np.arange(len(ids)), np.diff(first))
    inside = np.arange(windows) + kind.length <= first[1:][text[:windows]]
    same = inside[1:] & inside[:-1] & (at[1:] == at[:-1])
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~same
    closes[:-1] &= ~same
    start = np.flatnonzero(opens)
    if not len(start):
        return
    count = np.flatnonzero(closes) + 1 - start
    _, earliest, group = np.unique(hashes.of(start, start + count + kind.length - 1), return_index=True, return_inverse=True)
    doc, within = ids[text[start]], start - first[text[start]]
    leader = earliest[group]
    later = (doc != doc[leader]) | (within != within[leader])
    repeats = _joined(doc[later], within[later], count[later])

    kept = np.sort(earliest)
    bucket = (grams[at[start[kept]]] % np.uint64(buckets)).astype(np.int64)
    kept = kept[order := np.argsort(bucket, kind="stable")]
    bucket = bucket[order]
    low = begins[start[kept]]
    size = ends[start[kept] + count[kept] + kind.length - 2] - low
    shared = (grams[at[start[kept]]] >> np.uint64(16) & np.uint64(0xFFFFFF)).astype(np.int64)
    # A run of bytes is as long as its windows say, so only the difference is stored.
    runs = np.stack([doc[kept], within[kept], count[kept], size - count[kept], shared], axis=1)
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(bucket)]):
        strings = data[expand(low[a:b], size[a:b])]
        yield int(bucket[a]), _packed(runs[a:b].T), _packed(strings), None
    if len(repeats):
        yield int(ids[0]) % buckets, None, None, _packed(repeats)


def _read_runs(packed: list[tuple[bytes, bytes]], part: int, parts: int) -> Runs:
    """The packed strings of one part of the grams whose gram another one has; the rest hold no
    repeated window."""
    numbers, low, owner = [], [], []
    for place, (blob, _) in enumerate(packed):
        runs = np.frombuffer(_unpacked(blob), np.int64).reshape(5, -1)
        size = runs[2] + runs[3]
        chosen = runs[4] % parts == part
        numbers.append(np.concatenate([runs[:3, chosen], size[None, chosen], runs[4:, chosen]]))
        low.append((np.cumsum(size) - size)[chosen])
        owner.append(np.full(len(low[-1]), place))
    runs, low, owner = np.concatenate(numbers, axis=1), np.concatenate(low), np.concatenate(owner)
    _, group, times = np.unique(runs[4], return_inverse=True, return_counts=True)
    chosen = times[group] > 1
    runs, low = runs[:, chosen], low[chosen]
    bounds = np.searchsorted(owner[chosen], np.arange(len(packed) + 1))
    data = [np.zeros(0, np.uint8)]
    for (_, blob), a, b in zip(packed, bounds, bounds[1:]):
        if a < b:
            data.append(np.frombuffer(_unpacked(blob), np.uint8)[expand(low[a:b], runs[3, a:b])])
    return Runs(*runs, np.concatenate(data))


def _later_windows(runs: Runs, labels: np.ndarray) -> np.ndarray:
    """Ranges (doc, start, count) of windows whose label an earlier window has."""
    order = np.lexsort((runs.start, runs.doc))
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(runs.count[order]) - runs.count[order]
    rank = expand(place, runs.count)
    doc, start = np.repeat(runs.doc, runs.count), expand(runs.start, runs.count)
    by = np.lexsort((rank, labels))
    heads = np.ones(len(by), bool)
    heads[1:] = labels[by][1:] != labels[by][:-1]
    leader = by[np.flatnonzero(heads)[np.cumsum(heads) - 1]]
    later = by[(doc[by] != doc[leader]) | (start[by] != start[leader])]
    return _joined(doc[later], start[later], np.ones(len(later), np.int64))


def later_ranges(packed: list[tuple[bytes, bytes]], label: Callable[[Runs], np.ndarray], limit: int = COMPARED_BYTES) -> Iterator[np.ndarray]:
    """Ranges (doc, start, count) of a bucket's windows that an earlier one equals, from its packed
    runs and strings. Equal windows share a gram, so about ``limit`` bytes are compared at a time,
    however much text the bucket holds."""
    parts = 1 + sum(_size(strings) for _, strings in packed) // limit
    for part in range(parts):
        runs = _read_runs(packed, part, parts)
        if len(runs.doc):
            yield _later_windows(runs, label(runs))


def repeated_windows(
    docs: DataFrame,
    kind: Windows,
    label: Callable[[Runs], np.ndarray],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``ranges``: for each document with repeats, an array of (start, count) of
    its windows that also start in a document of smaller id, or earlier in the same one.

    ``label`` gives the windows of a bucket's packed strings numbers, equal for equal
    windows. Rows without an id are left out.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed_schema = "bucket int, runs binary, strings binary, repeats binary"
    packed_arrow = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in ("runs", "strings", "repeats"))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            batch = batch.take(pa.array(order))
            ids = batch.column(0).to_numpy()
            for low, high, data, offsets in slices(batch.column(1), PACKED_BYTES):
                rows = list(_pack_slice(kind, buckets, ids[low:high], data, offsets))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*rows), packed_arrow.types)], schema=packed_arrow
                    )

    def compare(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(_unpacked(x), np.int64).reshape(-1, 3) for x in table["repeats"].to_pylist() if x]
        packed = [(runs, strings) for runs, strings in zip(table["runs"].to_pylist(), table["strings"].to_pylist()) if runs]
        if packed:
            found.extend(later_ranges(packed, label))
        doc, start, count = np.concatenate([np.zeros((0, 3), np.int64), *found]).T
        return pa.table({"doc_id": doc, "start": start, "count": count})

    return (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        .where("doc_id is not null and text is not null")
        .mapInArrow(pack, packed_schema)
        .groupBy("bucket")
        .applyInArrow(compare, "doc_id long, start long, count long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "count")).alias("ranges"))
    )


def covered_units(ranges: pa.Array, first: np.ndarray, length: int) -> np.ndarray:
    """Whether each unit of a slice lies in a repeated window; ``ranges`` has a list of
    (start, count) or null for each text. What lies beyond a text's end is left out."""
    depth = np.zeros(int(first[-1]) + 1, np.int64)
    lists = ranges.fill_null([]) if ranges.null_count else ranges
    sizes = np.diff(lists.offsets.to_numpy())
    spans = lists.flatten()
    if len(spans):
        text_end = np.repeat(first[1:], sizes)
        start = np.minimum(spans.field("start").to_numpy() + np.repeat(first[:-1], sizes), text_end)
        end = np.minimum(start + spans.field("count").to_numpy() + length - 1, text_end)
        np.add.at(depth, start, 1)
        np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0
