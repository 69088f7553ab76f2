"""Numpy views of Arrow text columns: words, hashes of ranges, and sliding minima.

Every function works on a slice of a column at once, so that no Python code runs per word.
A slice is a byte array plus the offsets at which its texts begin; a missing text is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

BYTES = np.arange(256)
NOT_SPACE = ~((BYTES == 0x20) | ((BYTES >= 0x09) & (BYTES <= 0x0D)))
LOWER = np.where((BYTES >= 0x41) & (BYTES <= 0x5A), BYTES + 32, BYTES).astype(np.uint8)

_INDEX_BITS = np.uint64((1 << 28) - 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_CODES = mixed(mixed((BYTES + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd base modulo 2**64, and of its inverse."""
    if len(_powers["up"]) <= n:
        base = 0x2545F4914F6CDD1D
        size = max(n + 1, SLICE_BYTES + 1)
        for name, factor in (("up", base), ("down", pow(base, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class RangeHash:
    """Hashes of any range of a sequence, equal for equal content wherever it stands."""

    def __init__(self, units: np.ndarray):
        up, self.down = _power_tables(len(units))
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * up[: len(units)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each range of ``length`` units; empty if there are fewer units."""
        count = max(len(self.sums) - length, 0)
        return mixed((self.sums[length:] - self.sums[:count]) * self.down[:count])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows that hold about ``limit``
    bytes; a longer text is a slice of its own."""
    if not len(column):
        return
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        high = min(high, len(column))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, first)``: the byte range of every maximal run of bytes that ``in_word``
    allows, and the number of the first word of each text (one entry more than texts)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    start = np.flatnonzero(opens)
    return start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets)


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive values, the index of the smallest, the first of equals."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    best = (values & ~_INDEX_BITS) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if size < width:
        best = np.minimum(best[: size - width], best[width - size :])
    return (best & _INDEX_BITS).astype(np.int64)


def expand(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start``, one range after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def text_of(values: list[bytes | None]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string())
