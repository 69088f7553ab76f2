"""Benchmark decontamination: find documents that hold passages of test items.

Texts are winnowed: of the word grams in each window, the one with the smallest hash becomes a
fingerprint, so any shared window has a shared fingerprint. Documents and items join on it, and
each hit is extended word by word to the whole shared run. Before the join, a bit table of the
items' fingerprints, of one fixed size for any benchmark, drops document fingerprints that no
item has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text_arrays import BYTE_CODES, BYTES, LOWER, RangeHash, find_words, leftmost_minimum, mixed, slices
from contrail.session import checkpoint_root
from contrail.sources.tables import read_input

WINDOW_WORDS = 13
GRAM_WORDS = 5
MOST_BROADCAST_FINGERPRINTS = 100_000
FILTER_BITS = 24

#: ASCII letters and digits and all characters beyond ASCII, once the text is in lower case.
ALPHANUMERIC = ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A)) | (BYTES >= 0x80)

_FIELDS = "row_id string, n_words long, hash long, at long, needed long, around array<long>"
_ARROW = pa.schema(
    [("row_id", pa.string()), *((n, pa.int64()) for n in ("n_words", "hash", "at", "needed")), ("around", pa.list_(pa.int64()))]
)


class _Winnower:
    """Fingerprints of texts, each with the words that a window holding it can reach.

    An item of fewer words than a window is one fingerprint. In documents, every gram of such
    a length is a fingerprint as well.
    """

    def __init__(self, window: int, gram: int):
        self.window, self.gram, self.reach = window, gram, window - gram

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = LOWER[data]
        start, end, first = find_words(data, offsets, ALPHANUMERIC)
        return RangeHash(BYTE_CODES[data]).of(start, end), first

    def winnowed(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        at = leftmost_minimum(RangeHash(hashes).every(self.gram), self.reach + 1)
        text_end = np.repeat(first[1:], np.diff(first))[: len(at)]
        return np.unique(at[np.arange(len(at)) + self.window <= text_end])

    def keys(self, hashes: np.ndarray, at: np.ndarray, length: int, whole: bool) -> np.ndarray:
        return mixed(RangeHash(hashes).of(at, at + length) + np.uint64(length if whole else 0))

    def around(self, hashes: np.ndarray, first: np.ndarray, at: np.ndarray, whole: int, blank: int) -> np.ndarray:
        """The words from ``reach`` before ``at`` to a window's length after it; beyond the
        text, or beyond a whole short item, ``blank``."""
        text = np.searchsorted(first, at, "right") - 1
        places = at[:, None] + np.arange(-self.reach, self.window)
        low = at if whole else first[text]
        high = at + whole if whole else first[text + 1]
        inside = (places >= low[:, None]) & (places < high[:, None])
        return np.where(inside, hashes[np.clip(places, 0, len(hashes) - 1)].view(np.int64), blank)


def _batch(ids: pa.Array, n_words, keys, at, needed, around: np.ndarray | None) -> pa.RecordBatch:
    n = len(ids)
    if around is None:
        lists = pa.nulls(n, pa.list_(pa.int64()))
    else:
        lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * around.shape[1], around.ravel())
    numbers = [pa.nulls(n, pa.int64()) if x is None else pa.array(x, pa.int64()) for x in (n_words, keys.view(np.int64), at, needed)]
    return pa.RecordBatch.from_arrays([ids, *numbers, lists], schema=_ARROW)


def _item_prints(winnower: _Winnower):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column(1)):
                hashes, first = winnower.words(data, offsets)
                ids, size = batch.column(0).slice(low, high - low), np.diff(first)
                found = [(winnower.winnowed(hashes, first), 0)]
                found += [(first[:-1][size == n], n) for n in range(1, winnower.window)]
                for at, whole in found:
                    if len(at):
                        text = np.searchsorted(first, at, "right") - 1
                        keys = winnower.keys(hashes, at, whole or winnower.gram, whole > 0)
                        needed = np.full(len(at), whole or winnower.window)
                        yield _batch(ids.take(pa.array(text)), None, keys, at, needed, winnower.around(hashes, first, at, whole, 0))

    return run


def _document_prints(winnower: _Winnower, short: list[int], bits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column(1)):
                hashes, first = winnower.words(data, offsets)
                ids, size = batch.column(0).slice(low, high - low), np.diff(first)
                # A row for each document; its key only spreads such rows evenly.
                yield _batch(ids, size, mixed(offsets[:-1].astype(np.uint64) + hashes[:1].sum()), None, None, None)
                starts, text_end = np.arange(len(hashes)), np.repeat(first[1:], size)
                found = [(winnower.winnowed(hashes, first), 0)]
                found += [(starts[starts + n <= text_end], n) for n in short]
                for at, whole in found:
                    keys = winnower.keys(hashes, at, whole or winnower.gram, whole > 0)
                    slot = keys >> np.uint64(64 - FILTER_BITS)
                    there = (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
                    at, keys = at[there], keys[there]
                    if len(at):
                        text = np.searchsorted(first, at, "right") - 1
                        yield _batch(ids.take(pa.array(text)), None, keys, at, None, winnower.around(hashes, first, at, whole, 1))

    return run


def _shared_runs(joined: DataFrame, reach: int, window: int) -> DataFrame:
    """Turn joined fingerprints into shared runs of words, where these are long enough."""
    equal = F.zip_with("around", "item_around", lambda a, b: F.when(a == b, "1").otherwise("0"))
    marked = joined.withColumn("equal", F.array_join(equal, ""))
    before = F.length(F.regexp_extract(F.substring("equal", 1, reach), "1*$", 0))
    after = F.length(F.regexp_extract(F.substring("equal", reach + 1, window), "^1*", 0))
    runs = marked.select("row_id", "n_words", "item_id", "at", "needed", before.alias("before"), after.alias("after"))
    hit = F.col("before") + F.col("after") >= F.col("needed")
    return runs.select(
        "row_id",
        "n_words",
        F.when(hit, F.col("item_id")).alias("item_id"),
        F.when(hit, F.sequence(F.col("at") - F.col("before"), F.col("at") + F.col("after") - 1)).alias("places"),
    )


def _bit_table(prints: DataFrame) -> np.ndarray:
    """One bit for each possible value of the fingerprints' leading bits."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    words = prints.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")
    ).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_words``, ``n_hit``, ``items``: one row for each document id.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, in lower case.
    A window is ``window`` consecutive words of an item, or all words of a shorter one. A
    document's word is hit if it lies in an occurrence of any window; ``items`` are the sorted
    ids, as text, of items with an occurring window.

    A null or empty text has no words and no hits; an item without words never occurs. Rows
    without an id are left out, repeated items count once, and rows that repeat a document id
    count as one document. Other columns are not read, so their names do not matter.
    """
    winnower = _Winnower(window, min(GRAM_WORDS, window))
    items = benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col).cast("string")).dropna().distinct()
    prints = items.mapInArrow(_item_prints(winnower), _FIELDS).select(
        F.col("row_id").alias("item_id"), "hash", "needed", F.col("around").alias("item_around")
    )
    checkpoint_root(docs.sparkSession)
    prints = prints.checkpoint()
    sizes = prints.groupBy("needed").count().collect()
    short = [r["needed"] for r in sizes if r["needed"] < window]
    texts = docs.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).where(F.col(id_col).isNotNull())
    found = texts.mapInArrow(_document_prints(winnower, short, _bit_table(prints)), _FIELDS).drop("needed")
    if sum(r["count"] for r in sizes) <= MOST_BROADCAST_FINGERPRINTS:
        prints = F.broadcast(prints)
    runs = _shared_runs(found.join(prints, "hash", "left"), winnower.reach, window)
    per_document = runs.groupBy("row_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set("places").alias("hits"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    return per_document.select(
        F.col("row_id").cast(docs.schema[id_col].dataType).alias(id_col),
        "n_words",
        F.size(F.array_distinct(F.flatten("hits"))).cast("long").alias("n_hit"),
        "items",
    )


def is_contaminated() -> Column:
    """At least a twentieth of the document's words are hit, and at least one."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def decontamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those that benchmark items hold too, and the items."""
    found = find_contamination(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
