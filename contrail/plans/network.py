"""The route network: reachability, hops and distances from the hub, airport importance and
communities.

Operated flights (CANCELLED not 1) of the silver fact are aggregated into one weighted edge
per directed airport pair before any graph algorithm runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.graph import (
    bfs_hops,
    connected_components,
    modularity_communities,
    pagerank,
    rank_desc,
    shortest_paths,
)
from contrail.plans.silver import silver_from_folder


def operated(silver: DataFrame) -> DataFrame:
    return silver.where(~F.coalesce(F.col("CANCELLED") == 1, F.lit(False)))


def route_edges(silver: DataFrame) -> DataFrame:
    """One edge per directed route flown: ``src``, ``dst``, ``weight`` (flights) and
    ``miles`` (smallest recorded distance, NULL if none)."""
    return (
        operated(silver)
        .groupBy(F.col("ORIGIN_AIRPORT").alias("src"), F.col("DESTINATION_AIRPORT").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"), F.min("DISTANCE").alias("miles"))
    )


def route_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()


def busiest_origin(silver: DataFrame) -> DataFrame:
    """One row: the origin with the most operated flights, the smallest code on a tie."""
    counts = operated(silver).groupBy(F.col("ORIGIN_AIRPORT").alias("node")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("node")).limit(1).select("node")


def airport_reachability(silver: DataFrame) -> DataFrame:
    """Connected parts of the undirected route network, named by their smallest code."""
    edges = route_edges(silver)
    components = connected_components(route_nodes(edges), edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("COMPONENT_SIZE"))
    return components.join(sizes, "component").select(
        F.col("node").alias("AIRPORT"), F.col("component").alias("COMPONENT"), "COMPONENT_SIZE"
    )


def min_hops_from_hub(silver: DataFrame) -> DataFrame:
    """Fewest directed legs from the busiest origin to every reachable airport."""
    source = busiest_origin(silver)
    hops = bfs_hops(source, route_edges(silver))
    return hops.join(
        F.broadcast(source.select(F.col("node").alias("SOURCE"), F.lit(1).alias("_k"))),
        F.lit(1) == F.col("_k"),
    ).select("SOURCE", F.col("node").alias("AIRPORT"), F.col("hops").cast("int").alias("HOPS"))


def shortest_route_distance(silver: DataFrame) -> DataFrame:
    """Least total recorded miles from the busiest origin to every reachable airport."""
    source = busiest_origin(silver)
    edges = route_edges(silver).where(F.col("miles").isNotNull()).select("src", "dst", F.col("miles").alias("weight"))
    best = shortest_paths(source, edges)
    return best.join(
        F.broadcast(source.select(F.col("node").alias("SOURCE"), F.lit(1).alias("_k"))),
        F.lit(1) == F.col("_k"),
    ).select("SOURCE", F.col("node").alias("AIRPORT"), F.col("distance").alias("MILES"), F.col("legs").cast("int").alias("LEGS"))


def airport_pagerank(silver: DataFrame) -> DataFrame:
    """PageRank of airports in the directed network weighted by flight counts."""
    edges = route_edges(silver)
    ranks = pagerank(route_nodes(edges), edges)
    return rank_desc(ranks.select(F.col("node").alias("AIRPORT"), F.col("pagerank").alias("PAGERANK")), "PAGERANK")


def airport_communities(silver: DataFrame) -> DataFrame:
    """Communities of airports that exchange most of their traffic among themselves.

    Groups merge while that raises modularity; each community is named by its
    smallest airport code. INTERNAL_SHARE is the share of the airport's flights (both
    directions) that stay inside its community.
    """
    edges = route_edges(silver)
    labels = modularity_communities(route_nodes(edges), edges)
    named = labels.groupBy("label").agg(F.min("node").alias("COMMUNITY"), F.count(F.lit(1)).alias("COMMUNITY_SIZE"))
    members = labels.join(named, "label").select(F.col("node").alias("AIRPORT"), "COMMUNITY", "COMMUNITY_SIZE")
    src = members.select(F.col("AIRPORT").alias("src"), F.col("COMMUNITY").alias("_cs"))
    dst = members.select(F.col("AIRPORT").alias("dst"), F.col("COMMUNITY").alias("_cd"))
    tagged = edges.where(F.col("src") != F.col("dst")).join(src, "src").join(dst, "dst")
    both = tagged.select(F.col("src").alias("AIRPORT"), "weight", (F.col("_cs") == F.col("_cd")).alias("_in")).unionByName(
        tagged.select(F.col("dst").alias("AIRPORT"), "weight", (F.col("_cs") == F.col("_cd")).alias("_in"))
    )
    share = both.groupBy("AIRPORT").agg(
        (F.sum(F.when(F.col("_in"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("INTERNAL_SHARE")
    )
    return members.join(share, "AIRPORT", "left").select(
        "AIRPORT", "COMMUNITY", "COMMUNITY_SIZE", F.round("INTERNAL_SHARE", 4).alias("INTERNAL_SHARE")
    )


def airport_reachability_query(spark, data_dir):
    return airport_reachability(silver_from_folder(spark, data_dir))


def min_hops_from_hub_query(spark, data_dir):
    return min_hops_from_hub(silver_from_folder(spark, data_dir))


def shortest_route_distance_query(spark, data_dir):
    return shortest_route_distance(silver_from_folder(spark, data_dir))


def airport_pagerank_query(spark, data_dir):
    return airport_pagerank(silver_from_folder(spark, data_dir))


def airport_communities_query(spark, data_dir):
    return airport_communities(silver_from_folder(spark, data_dir))
