"""Iterative graph algorithms against brute-force versions on the driver.

The brute-force versions run in plain Python on small edge lists: power
iteration for PageRank, union-find for components and a queue for
breadth-first hops.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest

from ledgerlens.config import CASINO_PREFIXES
from ledgerlens.operators import graph
from ledgerlens.operators.joins import Outgoing
from ledgerlens.sources.ledger import read_transfers


def _pagerank(edges, damping=0.85):
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.zeros(n)
        for s, d in edges:
            nxt[idx[d]] += r[idx[s]] / out[idx[s]]
        dangling = r[out == 0].sum()
        nxt = (1 - damping) / n + damping * (nxt + dangling / n)
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    return {node: r[idx[node]] for node in nodes}


def _components(edges, nodes):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {v: find(v) for v in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {v: (c, sizes[c]) for v, c in comp.items()}


def _hops(edges, sources):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    dist = {s: 0 for s in sources}
    q = deque(sources)
    while q:
        u = q.popleft()
        for w in adj.get(u, ()):
            if w not in dist:
                dist[w] = dist[u] + 1
                q.append(w)
    return dist


@pytest.fixture(scope="module")
def edges(spark, sf001):
    return graph.graph_edges(read_transfers(spark, sf001))


def test_pagerank_matches_power_iteration(edges):
    pairs = [(r["src"], r["dst"]) for r in edges.collect()]
    expected = _pagerank(pairs)
    got = {r["id"]: r["rank"] for r in graph.pagerank(edges).collect()}
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)
    for node, rank in expected.items():
        assert got[node] == pytest.approx(rank, rel=1e-3)


def test_pagerank_small_graph_with_loops_and_dangling(spark):
    # Every source counts as hot here, so the salted join path is exercised.
    rows = [("a", "b", 1), ("a", "b", None), ("b", "c", 5), ("c", "a", 2), ("c", "c", 1),
            ("d", "a", 3), ("a", "e", 1)]
    e = spark.createDataFrame(rows, "src string, dst string, relationship long")
    expected = _pagerank([(s, d) for s, d, _ in rows])
    got = {r["id"]: r["rank"] for r in graph.pagerank(e).collect()}
    for node, rank in expected.items():
        assert got[node] == pytest.approx(rank, rel=1e-4)


def test_pagerank_sends_only_ranks_that_still_change(spark, tmp_path, monkeypatch):
    # Two addresses pay each other for many rounds; the 200 that pay one of them are settled at once.
    monkeypatch.setattr(graph, "shared_dir", lambda spark, purpose: str(tmp_path / purpose))
    rows = [("a", "b", 1), ("b", "a", 1), ("b", "c", 1)] + [(f"p{i}", "a", 1) for i in range(200)]
    expected = _pagerank([(s, d) for s, d, _ in rows])
    got = {r["id"]: r["rank"] for r in
           graph.pagerank(spark.createDataFrame(rows, "src string, dst string, relationship long")).collect()}
    assert got == pytest.approx(expected, rel=5e-4)
    rounds = [spark.read.parquet(str(p)).count() for p in (tmp_path / "pagerank").glob("round-*")]
    assert len(rounds) > 5
    assert max(rounds) <= 3


def test_components_match_union_find(edges):
    large = graph.filter_edges(edges)
    pairs = [(r["src"], r["dst"]) for r in large.collect()]
    nodes = {x for p in pairs for x in p}
    expected = _components(pairs, nodes)
    got = {r["id"]: (r["component"], r["size"]) for r in
           graph.connected_components(large, graph.graph_vertices(large)).collect()}
    assert got == expected


def test_components_long_chain_and_star(spark):
    # The hub and chain nodes count as hot here, so the broadcast join path is exercised.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("hub", f"leaf{i}") for i in range(20)] + [("leaf3", "leaf3")]
    rows = [(a, b, 1) for a, b in chain[::-1] + star]
    e = spark.createDataFrame(rows, "src string, dst string, relationship long")
    nodes = {x for a, b, _ in rows for x in (a, b)}
    expected = _components([(a, b) for a, b, _ in rows], nodes)
    got = {r["id"]: (r["component"], r["size"]) for r in graph.connected_components(e).collect()}
    assert got == expected
    assert got["n000"] == ("n000", 61)


def test_hop_distance_matches_bfs(edges):
    pairs = [(r["src"], r["dst"]) for r in edges.collect()]
    nodes = {x for p in pairs for x in p}
    sources = [v for v in nodes if v.lower().startswith(CASINO_PREFIXES)]
    expected = _hops(pairs, sources)
    got = {r["id"]: r["hops"] for r in graph.casino_hop_distance(edges).collect()}
    assert got == expected


def test_components_are_found_on_numbers(spark):
    links = spark.createDataFrame([("c", "a"), ("c", "b"), ("e", "d")], "hi string, lo string")
    pairs, names = graph._numbered(links)
    assert dict(pairs.dtypes) == {"hi": "bigint", "lo": "bigint"}
    ids = {r["number"]: r["id"] for r in names.collect()}
    assert sorted(ids.values()) == ["a", "b", "c", "d", "e"]
    assert {frozenset((ids[r["hi"]], ids[r["lo"]])) for r in pairs.collect()} == {
        frozenset("ca"), frozenset("cb"), frozenset("ed")}


def test_following_links_does_not_deal_them_out_again(spark):
    rows = [(f"s{i}", f"d{i % 7}") for i in range(2000)] + [("hot", f"d{i}") for i in range(50)]
    links = Outgoing(spark.createDataFrame(rows, "src string, dst string"))
    reached = spark.createDataFrame([("hot", 1), ("s3", 2), ("none", 3)], "src string, hops int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = links.follow(reached)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        links.close()
    assert got == sorted([("hot", f"d{i}", 1) for i in range(50)] + [("s3", "d3", 2)])
    # Only ``reached`` is shuffled; what stands below a cached table was done before.
    own = [line for line in plan.split("InMemoryRelation")[0].splitlines() if "Exchange hashpartitioning" in line]
    assert len(own) <= 1
