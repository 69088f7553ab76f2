"""Best-fit packing: fill training sequences of fixed length with whole documents.

Bins are kept in order of their free room. Each carries bitmaps of the sources and duplicate
clusters that it holds, and a document goes to the tightest bin that has room and no conflict:
the search starts at the first bin with room enough and moves on until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.simhash_dedup import near_duplicate_groups
from contrail.sources.tables import read_input

CAPACITY_WORDS = 2048
PER_SOURCE = 2
#: How much more of a source a bin may hold than if it were spread evenly.
SOURCE_SLACK = 1.5
SHARD_PIECES = 8192


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> tuple[list[int], list[int]]:
    """The bin and the offset in it of each piece; longer pieces are placed first.

    A bin takes at most one piece of a cluster and ``per_source`` pieces of a source, for which
    it has as many source bitmaps. ``sources`` and ``clusters`` are small whole numbers.
    """
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], clusters[i], i))
    by_room: list[tuple[int, int]] = []
    held_clusters: list[int] = []
    held_sources: list[list[int]] = []
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in order:
        length, cluster, source = lengths[i], 1 << clusters[i], 1 << sources[i]
        for at in range(bisect_left(by_room, (length, -1)), len(by_room)):
            room, chosen = by_room[at]
            if not held_clusters[chosen] & cluster and not all(held & source for held in held_sources[chosen]):
                del by_room[at]
                break
        else:
            room, chosen = capacity, len(held_clusters)
            held_clusters.append(0)
            held_sources.append([0] * per_source)
        held_clusters[chosen] |= cluster
        free = next(n for n, held in enumerate(held_sources[chosen]) if not held & source)
        held_sources[chosen][free] |= source
        bins[i], offsets[i] = chosen, capacity - room
        insort(by_room, (room - length, chosen))
    return bins, offsets


def pack_documents(
    docs: DataFrame,
    length: Column,
    cluster: Column,
    capacity: int = CAPACITY_WORDS,
    per_source: int = PER_SOURCE,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``id_col``, ``piece``, ``bin_id``, ``bin_offset``, ``length``: where each document goes.

    A document longer than a bin is cut into pieces that each fill one, and a rest. Rests and
    shorter documents are dealt by a hash into shards of about ``SHARD_PIECES``, so no shard
    grows with the corpus, and each shard packs its own bins. No bin holds two documents of one
    ``cluster`` or more than ``per_source`` of one source; a source that has more than its bins
    could then take may come half as often again as if it were spread evenly.

    A null length counts as zero, and an empty document takes no room but still has a bin. Null
    sources are one source; a null cluster conflicts with nothing. Repeated rows are packed as
    often as they come. Other columns are not read, so their names do not matter.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(length.cast("long"), F.lit(0)).alias("words"), cluster.alias("cluster"))
    pieces = known.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("words") / capacity) - 1, F.lit(0)))))
    pieces = pieces.withColumn("length", F.least(F.col("words") - F.col("piece") * capacity, F.lit(capacity)))
    shards = docs.count() // SHARD_PIECES + 1
    sharded = pieces.select("id", "source", "cluster", "piece", "length", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)).alias("shard"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("piece", "ascending")])
        sources = table["source"].combine_chunks().dictionary_encode("encode").indices.to_pylist()
        cluster = table["cluster"].combine_chunks()
        numbers = cluster.dictionary_encode("encode").indices.to_numpy()
        if cluster.null_count:
            missing = cluster.is_null().to_numpy(False)
            numbers = np.where(missing, numbers.max() + 1 + np.cumsum(missing), numbers)
        lengths = table["length"].to_pylist()
        fewest = sum(lengths) / capacity + 1
        limit = max(per_source, ceil(SOURCE_SLACK * max(Counter(sources).values()) / fewest))
        bins, offsets = best_fit(lengths, sources, numbers.tolist(), capacity, limit)
        names = pa.array(np.array(bins, np.int64) * shards + table["shard"].to_numpy())
        return pa.table([table["id"], table["piece"], names, pa.array(offsets, pa.int64()), table["length"]], names=["id", "piece", "bin_id", "bin_offset", "length"])

    kind = docs.schema[id_col].dataType.simpleString()
    packed = sharded.groupBy("shard").applyInArrow(pack, f"id {kind}, piece long, bin_id long, bin_offset long, length long")
    return packed.withColumnRenamed("id", id_col)


def same_text(text_col: str = "text") -> Column:
    """A cluster for each text; null and empty ones are in none, since they fill no room."""
    return F.when(F.length(text_col) > 0, F.xxhash64(text_col))


def word_count(text_col: str = "text") -> Column:
    return F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+"))


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every document; near copies never share one."""
    docs = read_input(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    sized = docs.select("doc_id", "source", word_count().alias("words")).join(groups, "doc_id")
    return pack_documents(sized, F.col("words"), F.when(F.col("words") > 0, F.col("component_id")))
