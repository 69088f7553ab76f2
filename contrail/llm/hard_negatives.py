"""Hard negatives for contrastive training: rows of another label that score nearly as well as an
anchor's best rows of its own label.

Pair scores travel under the key (anchor, descending score, id) and are sorted within their partition.
One pass then sees each anchor's rows from the best on: a row of the same label opens a window of
scores, and rows of other labels are given out for the windows that they fall into. Nothing of an
anchor is held but its open windows.

Anchors are scored against all rows in blocks that fit a task, and a task only passes on what can be
among the answers: its best rows of the same label, then its best rows in each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import scratch_path

POSITIVES = 5
NEGATIVES = 3
#: A negative scores from 50 to 95 percent of the positive.
WINDOW_PERCENT = (50, 95)
SCALE = 256
#: Anchors of one pass over the rows, and scores that a task holds at once.
ANCHOR_BYTES = 8 << 20
SCORES_AT_ONCE = 1 << 21
ROWS_AT_ONCE = 1 << 14
#: Scores beyond this cannot be summed exactly in doubles beside a place in their block.
LARGEST_SCORE = 1 << 48
NONE = np.iinfo(np.int64).min


def usable(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id``, ``label``, ``vector`` of the rows that have all three, with finite numbers only."""
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite
    return rows.where(whole).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))


def _matrix(vectors: pa.Array, size: int, scale: float) -> np.ndarray:
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), size) * scale)


def best_places(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, column)`` of the highest ``count`` allowed scores of each row, the first of equals."""
    width = scores.shape[1]
    keys = np.where(allowed, scores * width + np.arange(width - 1, -1, -1), NONE)
    if width > count:
        keys = np.partition(keys, width - count, axis=1)[:, width - count :]
    row, at = np.nonzero(keys != NONE)
    return row, width - 1 - keys[row, at] % width


def window_limits(positives: pa.Table, anchors: np.ndarray, count: int, percent: tuple[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Lowest and highest score of every anchor's first window, second window and so on. A missing
    window takes no score."""
    table = positives.sort_by([("anchor_id", "ascending"), ("minus", "ascending")])
    ids, scores = table["anchor_id"].to_numpy(), -table["minus"].to_numpy()
    place = np.arange(len(ids)) - np.searchsorted(ids, ids)
    low, high = np.ones((count, len(anchors)), np.int64), np.zeros((count, len(anchors)), np.int64)
    at = place, np.searchsorted(anchors, ids)
    low[at], high[at] = -(-percent[0] * scores // 100), percent[1] * scores // 100
    return list(zip(low, high))


class Anchors:
    """A block of anchors, with the score limits of the windows once their positives are known."""

    def __init__(self, table: pa.Table, size: int, scale: float):
        table = table.combine_chunks()
        self.ids = table["id"].to_numpy()
        self.labels = table["label"].to_numpy()
        self.vectors = _matrix(table["vector"].combine_chunks(), size, scale)
        self.size, self.scale, self.windows = size, scale, []

    def scored(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(ids, scores, same label)`` of some rows at a time, in ascending order of id."""
        batch = batch.sort_by("id")
        step = min(ROWS_AT_ONCE, SCORES_AT_ONCE // max(1, len(self.ids)) + 1)
        for low in range(0, len(batch), step):
            part = batch.slice(low, step)
            vectors = _matrix(part["vector"], self.size, self.scale)
            if np.abs(self.vectors).max(initial=0) * np.abs(vectors).max(initial=0) * self.size >= LARGEST_SCORE:
                raise ValueError("these vectors have components too large for exact scores")
            yield part["id"].to_numpy(), (self.vectors @ vectors.T).astype(np.int64), self.labels[:, None] == part["label"].to_numpy()

    def _pairs(self, found: list[tuple]) -> pa.RecordBatch:
        # A row that several windows take is passed on once; its number in the task tells it from its copies.
        anchor, score, other, _ = np.unique(np.concatenate([np.stack(x) for x in found], axis=1), axis=1)
        return pa.record_batch([pa.array(self.ids[anchor]), pa.array(score), pa.array(other)], names=["anchor_id", "score", "id"])

    def positives(self, count: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best ``count`` other rows of the same label that this task has, for each anchor."""
        best, seen = None, 0
        for batch in batches:
            for ids, scores, same in self.scored(batch):
                row, column = best_places(scores, same & (ids != self.ids[:, None]), count)
                best = _merged(best, (row, scores[row, column], ids[column], column + seen), count)
                seen += len(ids)
        if best:
            yield self._pairs([best])

    def negatives(self, count: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best ``count`` rows of other labels that this task has, for each anchor and window."""
        best, seen = [None] * len(self.windows), 0
        for batch in batches:
            for ids, scores, same in self.scored(batch):
                for n, (low, high) in enumerate(self.windows):
                    row, column = best_places(scores, ~same & (scores >= low[:, None]) & (scores <= high[:, None]), count)
                    best[n] = _merged(best[n], (row, scores[row, column], ids[column], column + seen), count)
                seen += len(ids)
        found = [x for x in best if x]
        if found:
            yield self._pairs(found)


def _merged(old: tuple | None, new: tuple, count: int) -> tuple:
    """The best ``count`` of both for each anchor: higher scores first, then smaller ids."""
    both = new if old is None else tuple(np.concatenate(x) for x in zip(old, new))
    row, score, other, _ = both
    order = np.lexsort((other, -score, row))
    place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    return tuple(x[order[place < count]] for x in both)


def negatives_in_windows(rows: Iterable[tuple[tuple[int, int, int, int], None]], count: int, percent: tuple[int, int]) -> Iterator[tuple]:
    """``(anchor, positive, rank, negative, positive score, negative score)`` from keys ``(anchor,
    minus score, 0 for a positive or 1, id)`` in order."""
    current, windows = None, []
    for (anchor, minus, kind, other), _ in rows:
        if anchor != current:
            current, windows = anchor, []
        if not kind:
            windows.append([other, -minus, 0])
            continue
        for window in windows:
            positive, score, rank = window
            if rank < count and percent[0] * score <= -100 * minus <= percent[1] * score:
                window[2] += 1
                yield anchor, positive, rank + 1, other, score, -minus


def _positives(anchors: Broadcast, count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return anchors.value.positives(count, batches)


def _negatives(anchors: Broadcast, count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return anchors.value.negatives(count, batches)


def _partition_of(key: tuple[int, int, int, int]) -> int:
    return key[0] * 0x9E3779B97F4A7C15 % (1 << 64) >> 33


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Callable[[Column], Column],
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = WINDOW_PERCENT,
    scale: float = SCALE,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Scores are inner products of vectors whose components become whole numbers, ``floor(scale * x)``.
    For each row whose id ``is_anchor`` accepts, the best ``positives`` other rows of its label are
    its positives. For each of them the best ``negatives`` rows of other labels follow whose score lies within
    ``percent`` of the positive's; higher scores come first, then smaller ids.

    Rows without id, label or vector, with a component that is null or not finite, or with a
    shorter vector than the longest take no part. A repeated row counts as often as it comes, but
    never beside an anchor of its id, and a repeated anchor is one anchor. Other columns are not read.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "hard-negatives")
    known = usable(rows, id_col, label_col, vector_col)
    chosen = is_anchor(F.col("id"))
    facts = known.agg(F.max(F.size("vector")).alias("size"), F.count_if(chosen).alias("anchors")).first()
    size = facts["size"] or 0
    known = known.where(F.size("vector") == size)
    blocks = facts["anchors"] * size * 8 // ANCHOR_BYTES + 1
    kind = "anchor_id long, score long, id long"
    for block in range(blocks):
        members = known.where(chosen & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
        anchors = Anchors(members.select("id", "row.*").orderBy("id").toArrow(), size, scale)
        sent = spark.sparkContext.broadcast(anchors)
        found = known.mapInArrow(partial(_positives, sent, positives), kind)
        order = Window.partitionBy("anchor_id").orderBy("minus", "id")
        best = found.select("anchor_id", (-F.col("score")).alias("minus"), "id").withColumn("place", F.row_number().over(order))
        best.where(F.col("place") <= positives).drop("place").write.parquet(f"{path}/block={block}/kind=0")
        sent.unpersist()
        anchors.windows = window_limits(spark.read.parquet(f"{path}/block={block}/kind=0").toArrow(), anchors.ids, positives, percent)
        sent = spark.sparkContext.broadcast(anchors)
        found = known.mapInArrow(partial(_negatives, sent, negatives), kind)
        found.select("anchor_id", (-F.col("score")).alias("minus"), "id").write.parquet(f"{path}/block={block}/kind=1")
        sent.unpersist()
    keys = spark.read.parquet(path).rdd.map(lambda r: ((r.anchor_id, r.minus, r.kind, r.id), None))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mined = keys.repartitionAndSortWithinPartitions(parts, _partition_of).mapPartitions(partial(negatives_in_windows, count=negatives, percent=percent))
    return spark.createDataFrame(mined, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
