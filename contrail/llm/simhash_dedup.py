"""SimHash near-dedup: link documents whose 64-bit fingerprints differ in few bits.

Fingerprints are cut into blocks. With one block more than bits may differ, two linked
fingerprints agree in at least one block; with more blocks, in several. Each choice of blocks
deals the fingerprints into cells, and a cell's fingerprints are compared with their bits
stored vertically: bit planes hold one bit of 64 fingerprints a word, carry-save counters
update 64 distances at once, and words of which all distances exceed the limit are
abandoned. A cell passes on one link to the smallest member of each group that it finds, not all
pairs, and connected components join the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text_arrays import LOWER, NOT_SPACE, expand, find_words, slices
from contrail.operators.graph import connected_components
from contrail.session import checkpoint_root
from contrail.sources.tables import read_input

SHINGLE_WORDS = 4
MOST_BITS = 4
BITS = 64
CELL = 1024
PLANES_BETWEEN_CHECKS = 8
_ALL = np.uint64(2**64 - 1)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits as a long).

    Text is lower-cased in A-Z and split at ASCII white space; every ``shingle`` consecutive
    words, repeats included, are joined by a space and hashed. A bit is set if more than half
    of the hashes have it. A text of fewer words is one shingle; one without words gives zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in slices(batch.column(1)):
                start, end, first = find_words(data, offsets, NOT_SPACE)
                size = end - start + 1
                spaced = LOWER[np.append(data, 0x20)][expand(start, size)]
                stop = np.cumsum(size) - 1
                spaced[stop] = 0x20
                words = np.diff(first)
                counts = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
                begin = expand(first[:-1], counts)
                final = np.minimum(begin + shingle, np.repeat(first[1:], counts)) - 1
                text, digest = spaced.tobytes(), xxhash.xxh64_intdigest
                ranges = zip((stop - size + 1)[begin].tolist(), stop[final].tolist())
                hashes = np.fromiter((digest(text[a:b], 42) for a, b in ranges), np.uint64, len(begin))
                result = np.zeros(high - low, np.uint64)
                filled = np.flatnonzero(counts)
                if len(filled):
                    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    totals = np.add.reduceat(bits, (np.cumsum(counts) - counts)[filled], axis=0, dtype=np.int32)
                    majority = totals * 2 > counts[filled, None]
                    result[filled] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(result.view(np.int64))], names=["doc_id", "fingerprint"]
                )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.where("doc_id is not null").mapInArrow(run, "doc_id long, fingerprint long")


def close_pairs(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (smaller first) of 64-bit values that differ in at most ``most`` bits."""
    words = -(-len(values) // 64)
    padded = np.zeros(words * 64, np.uint64)
    padded[: len(values)] = values
    planes = [np.packbits((padded >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little").view(np.uint64) for b in range(BITS)]
    row = np.repeat(np.arange(len(values)), words - np.arange(len(values)) // 64)
    word = expand(np.arange(len(values)) // 64, words - np.arange(len(values)) // 64)
    depth = most.bit_length()
    # Counters start so high that they overflow just when a distance exceeds the limit.
    offset = (1 << depth) - 1 - most
    counters = [np.full(len(row), _ALL if offset >> i & 1 else 0, np.uint64) for i in range(depth)]
    beyond = np.zeros(len(row), np.uint64)
    own = values[row]
    for bit in range(BITS):
        carry = planes[bit][word] ^ (np.uint64(0) - ((own >> np.uint64(bit)) & np.uint64(1)))
        for i in range(depth):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        beyond |= carry
        if bit % PLANES_BETWEEN_CHECKS == PLANES_BETWEEN_CHECKS - 1:
            alive = np.flatnonzero(beyond != _ALL)
            row, word, own, beyond = row[alive], word[alive], own[alive], beyond[alive]
            counters = [x[alive] for x in counters]
    lanes = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    hit, lane = np.nonzero(lanes)
    left, right = row[hit], word[hit] * 64 + lane
    real = (right > left) & (right < len(values))
    return left[real], right[real]


def _groups(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` members, the smallest one that links lead to."""
    label = np.arange(size)
    while True:
        before = label.copy()
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
        label = label[label]
        if (label == before).all():
            return label


def _cell_keys(fingerprint: Column, most: int, distinct: int) -> Column:
    """An array of (choice of blocks, leading bits of those blocks), one for each choice.

    Blocks are added until the chosen ones have bits enough for cells of about ``CELL``.
    """
    needed = max(1, (distinct // CELL).bit_length())
    chosen = next(n for n in range(1, BITS) if n * (BITS // (n + most)) >= needed or n + most >= 16)
    width = BITS // (chosen + most)
    keys = []
    for choice, blocks in enumerate(combinations(range(chosen + most), chosen)):
        key = F.lit(0).cast("long")
        for block in blocks:
            bits = F.shiftrightunsigned(fingerprint, block * width).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            key = F.shiftleft(key, width).bitwiseOR(bits)
        keys.append(F.struct(F.lit(choice).alias("choice"), F.shiftright(key, max(0, chosen * width - needed)).alias("key")))
    return F.array(*keys)


def fingerprint_links(distinct: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """``src``, ``dst``: links that connect all fingerprints (column ``fingerprint``, each
    once) which chains of pairs with at most ``most`` differing bits connect.

    A cell of more than twice the usual size is split into chunks, and every two chunks meet
    in a task of their own.
    """
    keyed = distinct.select("fingerprint", F.explode(_cell_keys(F.col("fingerprint"), most, distinct.count())).alias("cell")).select("fingerprint", "cell.*")
    large = keyed.groupBy("choice", "key").count().where(F.col("count") > 2 * CELL)
    chunks = F.coalesce(F.ceil(F.col("count") / CELL), F.lit(1))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))
    dealt = (
        keyed.join(large, ["choice", "key"], "left")
        .withColumn("chunks", chunks)
        .withColumn("chunk", F.pmod(F.xxhash64("fingerprint"), "chunks"))
        .withColumn("other", other)
        .select("fingerprint", "choice", "key", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"))
    )

    def compare(table: pa.Table) -> pa.Table:
        values = np.sort(table["fingerprint"].to_numpy())
        left, right = close_pairs(values.view(np.uint64), most)
        label = _groups(len(values), left, right)
        linked = np.flatnonzero(label != np.arange(len(values)))
        return pa.table({"src": values[linked], "dst": values[label[linked]]})

    return dealt.groupBy("choice", "key", "low", "high").applyInArrow(compare, "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id``: the smallest id that links lead to.

    Two documents are linked if their fingerprints differ in at most ``most`` bits. Null, empty
    and blank texts all have fingerprint zero, and are linked like any others. Rows without an
    id are left out; a repeated row stays as often as it comes. Other columns are not read,
    so their names do not matter.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    links = fingerprint_links(firsts.select("fingerprint"), most)
    groups = connected_components(firsts.select(F.col("fingerprint").alias("node")), links)
    named = groups.join(firsts, groups.node == firsts.fingerprint).select("fingerprint", "component", "first")
    # Stored, so that a join may split a component of very many fingerprints.
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    return prints.join(named.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash as hexadecimal digits and the group of near copies it is in."""
    groups = near_duplicate_groups(read_input(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
