"""Graph loops agree with plain Python searches on small graphs."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from tributary.operators import graph


def _graph(seed: int, n: int = 40, m: int = 70):
    # Random graphs made up for the tests.
    rnd = random.Random(seed)
    edges = [(rnd.randint(1, n), rnd.randint(1, n), rnd.randint(1, 9)) for _ in range(m)]
    edges += edges[:5]  # parallel edges
    edges.append((7, 7, 3))  # self-loop
    ids = list(range(1, n + 6))  # a few isolated vertices
    return ids, edges


def _frames(spark, ids, edges):
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(edges, "src long, dst long, weight int")
    return v, e


def components_py(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for s, d, _ in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    return sorted((i, min(g)) for g in groups.values() for i in g)


def dijkstra(ids, edges, source):
    adj = defaultdict(list)
    for s, d, w in edges:
        adj[s].append((d, w))
    dist = {source: 0}
    heap = [(0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist.get(u, float("inf")):
            continue
        for v, w in adj[u]:
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return sorted((i, dist.get(i)) for i in ids)


def longest_py(ids, edges):
    preds = defaultdict(set)
    for s, d, _ in edges:
        if s < d:
            preds[d].add(s)
    best = {}
    for v in sorted(ids):  # src < dst, so ascending ids are a topological order
        cands = [(best[u][0] + 1, best[u][1]) for u in preds[v]]
        if cands:
            h = max(c[0] for c in cands)
            best[v] = (h, min(c[1] for c in cands if c[0] == h))
        else:
            best[v] = (0, v)
    return sorted((v, h, o) for v, (h, o) in best.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    ids, edges = _graph(seed)
    v, e = _frames(spark, ids, edges)
    got = sorted(tuple(r) for r in graph.connected_components(v, e).collect())
    assert got == components_py(ids, edges)


@pytest.mark.parametrize("seed", [3, 4])
def test_shortest_paths(spark, seed):
    ids, edges = _graph(seed)
    v, e = _frames(spark, ids, edges)
    got = sorted(tuple(r) for r in graph.shortest_paths(v, e, 1).collect())
    assert got == dijkstra(ids, edges, 1)


@pytest.mark.parametrize("seed", [5, 6])
def test_longest_paths(spark, seed):
    ids, edges = _graph(seed, m=120)
    v, e = _frames(spark, ids, edges)
    dag = e.where("src < dst")
    got = sorted(tuple(r) for r in graph.longest_paths(v, dag).collect())
    assert got == longest_py(ids, edges)


def test_degrees_count_self_loops_both_ways(spark):
    e = spark.createDataFrame([(2, 1, 1), (2, 4, 1), (3, 2, 1), (3, 6, 1), (4, 1, 1), (5, 2, 1), (5, 3, 1),
                               (5, 6, 1), (7, 7, 1)], "src long, dst long, weight int")
    d = {r["id"]: (r["in_degree"], r["out_degree"], r["degree"]) for r in graph.degrees(e).collect()}
    assert d[7] == (1, 1, 2)
    balanced = sorted(i for i, (a, b, _) in d.items() if a == b)
    assert balanced == [2, 4, 7]
