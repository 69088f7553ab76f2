"""Shards of equal size that keep linked documents together, by balanced label propagation.

Every document begins in a shard at random. In each round, linked documents look at the shards of
their neighbours and ask to move to where most of them are. Per pair of shards, as many may move
as the quotas allow: a shard takes newcomers into its free room and into places that leavers give up.
Documents without links take no part until the end, when they fill what room is left, so that the
shards' counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root
from contrail.sources.tables import read_input

SHARDS = 8
#: Rounds end when fewer than this share of linked documents move, or at the latest after so many.
STILL = 0.002
ROUNDS = 24
#: Rows that are numbered together in one task.
NUMBERED_TOGETHER = 10_000


def allowed_moves(held: np.ndarray, wishes: np.ndarray, quota: np.ndarray) -> np.ndarray:
    """How many of the ``wishes`` (from shard, to shard) come true so that no shard holds more than
    its ``quota`` afterwards, or than before if it held more already."""
    moves = wishes.astype(np.int64).copy()
    limit = np.maximum(held, quota)
    while True:
        over = held - moves.sum(axis=1) + moves.sum(axis=0) - limit
        full = np.flatnonzero(over > 0)
        if not len(full):
            return moves
        for shard in full:
            comers = moves[:, shard]
            moves[:, shard] = comers * (comers.sum() - over[shard]) // comers.sum()


def numbered(rows: DataFrame, count: int, *groups: str) -> DataFrame:
    """Adds ``number``: 0, 1, 2 and so on within the rows of equal ``groups``, in order of ``turn``
    and then by chance. ``row`` tells rows apart, and ``turn`` has few values. No task orders more
    than a part of a group: parts are counted first, and each goes on where the one before ends.
    """
    keys = [*groups, "turn", "part"]
    parted = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(count // NUMBERED_TOGETHER + 1)))
    sizes = parted.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy(*groups).orderBy("turn", "part")) - F.col("size")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("row"))
    return parted.withColumn("place", place).join(sizes.withColumn("before", before).drop("size"), keys).withColumn("number", F.col("before") + F.col("place") - 1).drop("part", "place", "before")


def _pick(at: Column, values: list) -> Column:
    return F.get(F.array(*map(F.lit, values)), at)


def propagate(linked: DataFrame, shards: int, quota: np.ndarray) -> DataFrame:
    """``row``, ``shard``, ``turn`` of rows with their ``hubs``, an array of keys that neighbours share.

    A hub counts its rows in each shard before it answers them, so the work grows with the links
    and not with the pairs of neighbours.
    """
    checkpoint_root(linked.sparkSession)
    state = linked.withColumns({"shard": F.pmod(F.xxhash64("row", F.lit("first")), F.lit(shards)).cast("int"), "turn": F.lit(0)}).checkpoint()
    crowded = full = np.zeros(shards, bool)
    rounds = 0
    held = np.zeros(shards, np.int64)
    for shard, n in state.groupBy("shard").count().collect():
        held[shard] = n
    while rounds < ROUNDS and held.sum():
        rounds += 1
        links = state.select("row", "shard", F.explode("hubs").alias("hub"))
        # Stored, so that a join may split a hub that very many rows share.
        votes = links.groupBy("hub").agg(*(F.count_if(F.col("shard") == s).alias(f"in_{s}") for s in range(shards))).checkpoint()
        # Neighbours agree on a shard if it has most of them; of equal ones, on the same by chance.
        answers = links.join(votes, "hub").groupBy("row").agg(
            F.first("shard").alias("shard"),
            F.count(F.lit(1)).alias("hubs"),
            *(F.sum(F.col(f"in_{s}") + F.pmod(F.xxhash64("hub", F.lit(s)), F.lit(1000)) / 4000).alias(f"in_{s}") for s in range(shards)),
        )
        # A row counts itself once, however many hubs it has. Groups that would fit elsewhere leave a
        # crowded shard, which makes room for a larger one; a full shard takes no one.
        own = [F.when(F.col("shard") == s, F.col("hubs") - 1).otherwise(0) for s in range(shards)]
        worth = [F.col(f"in_{s}") - own[s] - (float(quota[s]) / 8 if crowded[s] else 0.0) for s in range(shards)]
        offers = [F.when(F.lit(not full[s]) | (F.col("shard") == s), F.struct(worth[s].alias("worth"), F.lit(s).alias("to"))) for s in range(shards)]
        wanted = answers.select("row", "shard", F.greatest(*offers)["to"].alias("to"), F.floor(F.log2(sum(F.col(f"in_{s}") for s in range(shards)) + 1)).cast("int").alias("turn"))
        wanted = wanted.checkpoint()
        wishes = np.zeros((shards, shards), np.int64)
        for shard, to, n in wanted.where("shard != to").groupBy("shard", "to").count().collect():
            wishes[shard, to] = n
        moves = allowed_moves(held, wishes, quota)
        came, asked = moves.sum(axis=0), wishes.sum(axis=0)
        filled = ~full & crowded & (came * 10 < asked)
        refused = filled | ~crowded & (came * 2 < asked)
        full, crowded = full | filled, crowded | refused
        share = (moves / np.maximum(wishes, 1)).ravel().tolist()
        lucky = F.pmod(F.xxhash64("row", F.lit(rounds)), F.lit(1 << 30)) < _pick(F.col("shard") * shards + F.col("to"), share) * (1 << 30)
        moved = wanted.select("row", F.when(lucky, F.col("to")).otherwise(F.col("shard")).alias("shard"), "turn")
        state = state.select("row", "hubs").join(moved, "row").checkpoint()
        held[:] = 0
        for shard, n in state.groupBy("shard").count().collect():
            held[shard] = n
        if moves.sum() <= STILL * held.sum() and not refused.any():
            break
    return state.select("row", "shard", "turn")


def balanced_shards(docs: DataFrame, hubs: Column, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` from 0 to ``shards - 1`` and ``slot``, the place in it from 0 on. The
    numbers of rows in two shards differ by one at most.

    ``hubs`` is an array of 64-bit keys; rows that share one are neighbours. A group of neighbours
    stays in one shard if there is room for it, and larger ones are spread over few. A null or empty array, or keys
    that no other row has, leave a row without links. Every row counts by itself, repeated ones too.
    ``docs`` must be a stored table, since its rows are numbered in reading order; it may have
    any columns but ``shard``, ``slot`` and ``_row``.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    keys = rows.select(F.col("_row").alias("row"), F.array_distinct(F.array_compact(F.coalesce(hubs, F.array().cast("array<long>")))).alias("hubs")).checkpoint()
    count = keys.count()
    quota = np.array([count // shards + (s < count % shards) for s in range(shards)], np.int64)
    links = keys.select("row", F.explode("hubs").alias("hub"))
    shared = links.groupBy("hub").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hub").checkpoint()
    linked = links.join(shared, "hub").groupBy("row").agg(F.collect_set("hub").alias("hubs"))
    placed = propagate(linked, shards, quota).checkpoint()
    # What a shard holds beyond its quota goes back, from the largest groups first, to fill room with the unlinked rows.
    placed = numbered(placed, count, "shard")
    kept = placed.where(F.col("number") < _pick(F.col("shard"), quota.tolist())).select("row", "shard", F.col("number").alias("slot")).checkpoint()
    taken = np.zeros(shards, np.int64)
    for shard, n in kept.groupBy("shard").count().collect():
        taken[shard] = n
    until = np.cumsum(quota - taken)
    rest = numbered(keys.select("row", F.lit(0).alias("turn")).join(kept, "row", "left_anti"), count)
    shard = F.size(F.filter(F.array(*map(F.lit, until.tolist())), lambda end: end <= F.col("number")))
    first = _pick(F.col("shard"), (until - quota).tolist())
    filled = rest.withColumn("shard", shard).select("row", "shard", (F.col("number") - first).alias("slot"))
    return rows.join(kept.unionByName(filled).withColumnRenamed("row", "_row"), "_row").drop("_row")


def sharding_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard for every document; documents of equal text are neighbours."""
    text = F.coalesce("text", F.lit(""))
    docs = read_input(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hub"))
    checkpoint_root(spark)
    placed = balanced_shards(docs.checkpoint(), F.array("hub"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
