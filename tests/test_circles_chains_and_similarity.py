"""Circular groups, similar payers, one-time chains and screening against brute-force versions.

All addresses, transfers and tags here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from ledgerlens.operators import circles, similarity, tags, timeline

EDGES = "src string, dst string"
TRANSFERS = "transaction_id string, pay_address string, receipt_address string"
BLOCKS = "transaction_id string, block_height long, block_position long, block_time timestamp"
TAGS = "tag_id long, address string, label string, tagged_at timestamp"


def reachable(edges) -> dict[str, set[str]]:
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    out = {}
    for start in {v for pair in edges for v in pair}:
        seen, waiting = {start}, [start]
        while waiting:
            new = after[waiting.pop()] - seen
            seen |= new
            waiting += new
        out[start] = seen
    return out


def random_graph(seed: int) -> list[tuple[str, str]]:
    """Sparse and dense parts, linked one way."""
    rng = random.Random(seed)
    edges = [(f"s{rng.randint(0, 60)}", f"s{rng.randint(0, 60)}") for _ in range(75)]
    edges += [(f"d{g}{rng.randint(0, 7)}", f"d{g}{rng.randint(0, 7)}") for g in range(3) for _ in range(30)]
    return edges + [("d00", "d11"), ("d12", "d23"), ("s1", "d01"), ("d25", "s2"), ("loop", "loop")] + edges[:9]


CIRCLE_WITH_TAIL = [(f"c{i}", f"c{(i + 1) % 8}") for i in range(8)] + [("c5", "x0"), ("x0", "x1"), ("x1", "x2")]


@pytest.mark.parametrize("edges", [random_graph(1), CIRCLE_WITH_TAIL, [("a", "b"), ("b", "a"), ("b", "c")]],
                         ids=["random", "circle", "pair"])
def test_circular_groups(spark, edges):
    seen = reachable(edges)
    want = set()
    for v, after in seen.items():
        group = {u for u in after if v in seen[u]}
        want.add((v, min(group), len(group)))
    found = [tuple(r) for r in circles.circular_groups(spark.createDataFrame(edges, EDGES)).collect()]
    assert set(found) == want and len(found) == len(want)


def test_similar_payers(spark):
    """A third of all payers share the same busy receivers; sizes lie around the switch between both ways to meet."""
    rng = random.Random(3)
    paid = {f"p{i}": set(rng.sample([f"r{j}" for j in range(12)], rng.randint(1, 7))) for i in range(60)}
    paid |= {f"busy{i}": {"hot1", "hot2", f"own{i}"} for i in range(30)}
    for i, n in enumerate([15, 16, 17, 18, 31, 32, 33, 34, 60]):
        paid[f"many{i}"] = {f"m{j}" for j in range(n)}
    paid["a"], paid["b"] = {"a", "x", "y", "z"}, {"x", "y", "z", "w", "v"}
    rows = [(p, r) for p, own in paid.items() for r in own]
    want = {(a, b, len(paid[a] & paid[b]), len(paid[a] & paid[b]) / len(paid[a] | paid[b]))
            for a, b in combinations(sorted(paid), 2)
            if min(len(paid[a]), len(paid[b])) >= 3 and 2 * len(paid[a] & paid[b]) >= len(paid[a] | paid[b])}
    found = [tuple(r) for r in similarity.similar_payers(spark.createDataFrame(rows + rows[:50], EDGES)).collect()]
    assert set(found) == want and len(found) == len(want) > 400


def test_peel_chains(spark):
    """A long chain with a fan of one-time addresses at its start, and links that don't count."""
    rows = [("t000", "start", "a0")] + [(f"t{i + 1:03}", f"a{i}", f"a{i + 1}") for i in range(70)]
    rows += [("t000", "start", f"f{i}") for i in range(50)] + [(f"u{i:02}", f"f{i}", "shop") for i in range(50)]
    blocks = {t: (i, 0) for i, t in enumerate(sorted({r[0] for r in rows}))}
    # Paid twice, pays twice, pays together with others, newly mined coin beside it, paid later.
    rows += [("t000", "start", "twice"), ("t001", "a0", "twice"), ("v1", "twice", "x")]
    rows += [("t000", "start", "spends"), ("v2", "spends", "x"), ("v3", "spends", "x")]
    rows += [("t000", "start", "joint"), ("v4", "joint", "x"), ("v4", "other", "x")]
    rows += [("t000", "start", "mint"), ("v5", "mint", "x"), ("v5", None, "x")]
    rows += [("v6", "late", "x"), ("v7", "shop", "late"), ("none", "a3", "x")]
    blocks |= {f"v{i}": (500, i) for i in range(1, 8)}
    want = {(f"t{i:03}", "t000", i) for i in range(2, 71)} | {("t001", "t000", 1)} | {(f"u{i:02}", "t000", 1) for i in range(50)}
    found = timeline.peel_chains(spark.createDataFrame(rows + rows[:20], TRANSFERS),
                                 spark.createDataFrame([(t, *at, None) for t, at in blocks.items()], BLOCKS))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_screening(spark):
    rng = random.Random(5)
    start = dt.datetime(2018, 8, 1)
    times = {f"t{i}": start + dt.timedelta(minutes=10 * rng.randint(0, 300)) for i in range(120)}
    names = ["hot"] * 10 + [None, "null"] + [f"a{i}" for i in range(12)]
    rows = [(t, rng.choice(names), rng.choice(names)) for t in [*times, "no block"] for _ in range(2)]
    labels = {"Casino ": "casino", "pool": "mining_pool", "exchange": "exchange", "what": None}
    known = [(i, rng.choice(names[8:]), rng.choice(list(labels)), start + dt.timedelta(minutes=10 * rng.randint(-99, 400)))
             for i in range(150)]
    known += [(900, "undated", "pool", None), (901, "a1", "pool", None), (902, "a2", "what", start)]
    rows.append(("t1", "undated", "a1"))
    want = set()
    for t, *parties in rows:
        for a in parties:
            own = [(at or dt.datetime.min, i, labels[label]) for i, b, label, at in known if a and a == b and labels[label]]
            if own and t in times:
                then = [x for x in own if dt.datetime.min < x[0] <= times[t]]
                want.add((t, a, max(then)[2] if then else None, max(own)[2]))
    found = tags.screen_counterparties(
        spark.createDataFrame(rows, TRANSFERS), spark.createDataFrame([(t, 1, 1, at) for t, at in times.items()], BLOCKS),
        spark.createDataFrame(known, TAGS)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 100


def test_empty_tables(spark):
    edges, t = spark.createDataFrame([], EDGES), spark.createDataFrame([], TRANSFERS)
    blocks, known = spark.createDataFrame([], BLOCKS), spark.createDataFrame([], TAGS)
    for found in (circles.circular_groups(edges), similarity.similar_payers(edges), timeline.peel_chains(t, blocks),
                  tags.screen_counterparties(t, blocks, known)):
        assert found.count() == 0


def test_similar_payers_meet_on_fingerprints(spark, monkeypatch):
    seen, rare = [], similarity._rare_receivers
    monkeypatch.setattr(similarity, "_rare_receivers", lambda paid: seen.append(dict(paid.dtypes)) or rare(paid))
    e = spark.createDataFrame([(s, d) for s in ("p", "q") for d in "xyz"], "src string, dst string")
    assert [tuple(r) for r in similarity.similar_payers(e).collect()] == [("p", "q", 3, 1.0)]
    assert seen[0]["src"] == seen[0]["dst"] == "binary"
