"""Graph operators against plain-Python versions on a small invented network."""

import heapq
from collections import defaultdict, deque

from contrail.operators.graph import bfs_hops, connected_components, modularity_communities, pagerank, shortest_paths

EDGES = [("A", "B", 3), ("B", "C", 4), ("A", "C", 9), ("C", "D", 1), ("D", "A", 2), ("E", "F", 1), ("G", "G", 5),
         ("B", "D", 5), ("H", "A", 1)]
NODES = sorted({n for e in EDGES for n in e[:2]})


def frames(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "node string")
    edges = spark.createDataFrame(EDGES, "src string, dst string, weight long")
    return nodes, edges


def test_components(spark):
    nodes, edges = frames(spark)
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "H": "A", "E": "E", "F": "E", "G": "G"}


def test_hops_and_shortest_paths(spark):
    nodes, edges = frames(spark)
    source = spark.createDataFrame([("A",)], "node string")
    adj = defaultdict(list)
    for s, d, w in EDGES:
        adj[s].append((d, w))
    hops = {"A": 0}
    queue = deque(["A"])
    while queue:
        u = queue.popleft()
        for v, _ in adj[u]:
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    assert {r.node: r.hops for r in bfs_hops(source, edges).collect()} == hops
    best = {"A": (0, 0)}
    heap = [(0, 0, "A")]
    while heap:
        dist, legs, u = heapq.heappop(heap)
        if best.get(u) != (dist, legs):
            continue
        for v, w in adj[u]:
            cand = (dist + w, legs + 1)
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, (*cand, v))
    got = {r.node: (r.distance, r.legs) for r in shortest_paths(source, edges).collect()}
    assert got == best


def test_pagerank_fixed_point(spark):
    nodes, edges = frames(spark)
    got = {r.node: r.pagerank for r in pagerank(nodes, edges).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    out = defaultdict(float)
    for s, d, w in EDGES:
        if s != d:
            out[s] += w
    n = len(NODES)
    dangling = sum(got[x] for x in NODES if out[x] == 0)
    for b in NODES:
        inflow = sum(got[s] * w / out[s] for s, d, w in EDGES if d == b and s != d)
        assert abs(got[b] - (0.15 / n + 0.85 * (inflow + dangling / n))) < 1e-9


def test_two_dense_groups_with_a_thin_link_are_two_communities(spark):
    edges = [(a, b, 10) for group in ("abcd", "wxyz") for a in group for b in group if a < b] + [("d", "w", 1)]
    nodes = spark.createDataFrame([(c,) for c in "abcdwxyz"], "node string")
    labels = modularity_communities(nodes, spark.createDataFrame(edges, "src string, dst string, weight long")).collect()
    groups = {}
    for row in labels:
        groups.setdefault(row.label, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list("abcd"), list("wxyz")]


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(120).toDF("node")
    edges = spark.range(119).selectExpr("id AS src", "id + 1 AS dst")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {0}
