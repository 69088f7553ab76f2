"""Graph algorithms on DataFrames of nodes and weighted edges.

Flights are first aggregated into one edge per airport pair, so every iteration below works
on the route network (bounded by the number of airports), not on the flights. Each
algorithm iterates with joins and aggregations; every few rounds the working table is
checkpointed to the shared checkpoint folder, which cuts the growing lineage and lets a job
resume from stored state when an executor is lost.

Node tables have a ``node`` column; edge tables ``src``, ``dst`` and, where used, ``weight``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

CHECKPOINT_EVERY = 5


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops removed, one row per ordered pair."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node id of its connected component, ignoring
    edge direction.

    Alternating star contraction: a round first hangs every larger neighbour of a node, then
    the node and its smaller neighbours, under the smallest neighbour. The number of
    rounds grows with the logarithm of a component's size, not with its diameter. It ends
    when a round changes no edge; then every edge leads to its component's smallest node.
    """
    stars = _checkpointed(edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = _edge_digest(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        larger = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        larger = larger.where("src != dst").distinct()
        least = larger.groupBy("src").agg(F.min("dst").alias("least"))
        smaller = larger.join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        own = least.select("src", F.col("least").alias("dst"))
        stars = _checkpointed(smaller.where("src != dst").unionByName(own).distinct())
        before, state = state, _edge_digest(stars)
        if state == before:
            break
    roots = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.select("node").join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _edge_digest(edges: DataFrame) -> tuple:
    """Number and content of the edges, whatever their order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def bfs_hops(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``hops``: fewest directed edges from any node of ``sources`` (column
    ``node``); unreachable nodes are absent."""
    links = _checkpointed(edges.select("src", "dst").distinct())
    visited = _checkpointed(sources.select("node", F.lit(0).alias("hops")))
    frontier = visited
    hops = 0
    while True:
        hops += 1
        reached = (
            frontier.join(links, frontier.node == links.src)
            .select(links.dst.alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
            .select("node", F.lit(hops).alias("hops"))
        )
        reached = _checkpointed(reached)
        if reached.limit(1).count() == 0:
            return visited
        visited = _checkpointed(visited.unionByName(reached))
        frontier = reached


def shortest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``distance``, ``legs``: least total ``weight`` of a directed path from a
    source, and the fewest edges among paths of that weight (Bellman-Ford rounds). Weights
    must not be negative."""
    links = _checkpointed(edges.groupBy("src", "dst").agg(F.min("weight").alias("weight")))
    best = _checkpointed(
        sources.select("node", F.lit(0).cast("long").alias("distance"), F.lit(0).alias("legs"))
    )
    while True:
        relaxed = best.join(links, best.node == links.src).select(
            links.dst.alias("node"),
            (best.distance + links.weight).cast("long").alias("distance"),
            (best.legs + 1).alias("legs"),
        )
        merged = (
            best.unionByName(relaxed)
            .groupBy("node")
            .agg(F.min(F.struct("distance", "legs")).alias("_b"))
            .select("node", "_b.distance", "_b.legs")
        )
        merged = _checkpointed(merged)
        changed = merged.join(best, ["node", "distance", "legs"], "left_anti")
        if changed.limit(1).count() == 0:
            return merged
        best = merged


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """``node``, ``pagerank``: the PageRank fixed point on a weighted directed graph.

    Each node passes its rank along out-edges in proportion to their weight; the rank of
    nodes without out-weight is spread evenly over all nodes. Self-loops carry no weight.
    Iterates until the total absolute change falls below ``tolerance``. Each round shrinks the
    change by ``damping`` at least, which bounds the rounds; it is an error to need more.
    """
    nodes = _checkpointed(nodes.select("node"))
    edges = _checkpointed(edges.select("src", "dst", "weight"))
    n = nodes.count()
    links = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out = links.groupBy("src").agg(F.sum("weight").alias("_out"))
    share = _checkpointed(
        links.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_share"))
    )
    has_out = _checkpointed(out.select(F.col("src").alias("node"), F.lit(True).alias("_has_out")))
    ranks = _checkpointed(nodes.select("node", F.lit(1.0 / n).alias("pagerank")))
    base = (1.0 - damping) / n
    rounds = math.ceil(math.log(tolerance / 2) / math.log(damping)) + 2 * CHECKPOINT_EVERY
    for round_no in range(1, rounds + 1):
        dangling = (
            ranks.join(has_out, "node", "left")
            .where(F.col("_has_out").isNull())
            .agg(F.coalesce(F.sum("pagerank"), F.lit(0.0)).alias("_dangling"))
            .withColumn("_k", F.lit(1))
        )
        inflow = (
            ranks.join(share, ranks.node == share.src)
            .groupBy(share.dst.alias("node"))
            .agg(F.sum(F.col("pagerank") * F.col("_share")).alias("_in"))
        )
        updated = (
            nodes.select("node")
            .join(inflow, "node", "left")
            .withColumn("_k", F.lit(1))
            .join(F.broadcast(dangling), "_k")
            .select(
                "node",
                (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.col("_dangling") / n)).alias("pagerank"),
            )
        )
        updated = _checkpointed(updated)
        if round_no % CHECKPOINT_EVERY == 0 or round_no < 3:
            delta = (
                updated.join(ranks.withColumnRenamed("pagerank", "_old"), "node")
                .agg(F.sum(F.abs(F.col("pagerank") - F.col("_old"))).alias("d"))
                .first()["d"]
            )
            if delta is not None and delta < tolerance:
                return updated
        ranks = updated
    raise RuntimeError("PageRank did not converge; the tolerance is below the rounding error")


def rank_desc(df: DataFrame, value: str, name: str = "RANK") -> DataFrame:
    """Adds ``name``: 1 plus the number of rows with a strictly higher ``value``.

    A single ordered window over the whole table; callers use it on per-node results,
    whose size is bounded by the number of airports.
    """
    return df.withColumn(name, F.rank().over(Window.orderBy(F.col(value).desc())).cast("int"))


def modularity_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``label``: groups that trade more weight among themselves than chance gives.

    Every node starts alone. In each round a group picks the neighbour with which a merger
    raises modularity most, and joins it if that one has more weight and stays put itself. So
    each round leaves fewer groups, and the search ends when no merger would raise modularity.
    Ties go to the smaller label. Direction and self-loops are ignored.
    """
    outer = edges.where(F.col("src") != F.col("dst"))
    links = outer.select(F.col("src").alias("own"), F.col("dst").alias("other"), "weight")
    links = links.unionByName(links.select(F.col("other").alias("own"), F.col("own").alias("other"), "weight"))
    links = _checkpointed(links.groupBy("own", "other").agg(F.sum("weight").cast("double").alias("weight")))
    sizes = _checkpointed(links.groupBy("own").agg(F.sum("weight").alias("size")))
    labels = _checkpointed(nodes.select("node", F.col("node").alias("label")).distinct())
    total = links.agg(F.sum("weight")).first()[0]
    while total:
        rated = links.join(sizes, "own").join(sizes.select(F.col("own").alias("other"), F.col("size").alias("other_size")), "other")
        rated = rated.withColumn("gain", F.col("weight") - F.col("size") * F.col("other_size") / total)
        best = rated.where(F.col("gain") > 1e-9 * total).groupBy("own").agg(
            F.min(F.struct(-F.col("gain"), F.col("other"), F.col("size"), F.col("other_size"))).alias("pick")
        )
        smaller = (F.col("pick.size") < F.col("pick.other_size")) | (
            (F.col("pick.size") == F.col("pick.other_size")) & (F.col("own") > F.col("pick.other"))
        )
        moves = _checkpointed(best.where(smaller).select(F.col("own").alias("gone"), F.col("pick.other").alias("into")))
        moves = _checkpointed(moves.join(moves.select(F.col("gone").alias("into")), "into", "left_anti"))
        if moves.limit(1).count() == 0:
            break

        def moved(table: DataFrame, column: str) -> DataFrame:
            joined = table.join(moves.withColumnRenamed("gone", column), column, "left")
            return joined.withColumn(column, F.coalesce("into", column)).drop("into")

        labels = _checkpointed(moved(labels, "label"))
        sizes = _checkpointed(moved(sizes, "own").groupBy("own").agg(F.sum("size").alias("size")))
        links = moved(moved(links, "own"), "other").where("own != other")
        links = _checkpointed(links.groupBy("own", "other").agg(F.sum("weight").alias("weight")))
    return labels.select("node", "label")
