"""The golden ledger: hand-checked classes, daily reports and graph figures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import golden_raw
from ledgerlens.operators import addresses, classify, daily, graph, stats
from ledgerlens.sources.ledger import canonical_transfers


@pytest.fixture(scope="module")
def t(spark):
    return canonical_transfers(golden_raw(spark))


@pytest.fixture(scope="module")
def t32(spark):
    return canonical_transfers(golden_raw(spark), int32=True)


def test_row_count(t):
    assert t.count() == 38


def test_classes(t):
    labels = {r["address"]: r["class"] for r in classify.classify_addresses(t).collect()}
    expected = {
        "1DiceX": "casino", "1LUCKYy": "casino",
        "poolLo": "mining_pool", "poolHi": "mining_pool",
        "edge": "personal", "self": "personal",
    }
    for a in ["under", "over", "pay7", "recv5", "hub", "big", "bad", "payOnly", "x1dice",
              "null", "NaN"]:
        expected[a] = "services_and_exchange"
    assert labels == expected


def test_class_counts_and_address_count(t):
    counts = {r["class"]: r["count"] for r in
              classify.class_counts(classify.classify_addresses(t)).collect()}
    assert counts == {"casino": 2, "mining_pool": 2, "personal": 2, "services_and_exchange": 11}
    assert addresses.address_count(t).first()["count"] == 18


def test_set_algebra_reproduces_classifier(t):
    casino = classify.casino_addresses(t)
    pool = classify.mining_pool_addresses(t)
    merged = addresses.merge_address_sets(pool, casino)
    personal = addresses.exclude_addresses(
        addresses.personal_candidates(t).where(F.col("address").isNotNull()), merged)
    got = {r[0] for r in personal.collect()}
    assert got == {"edge", "self"}
    assert {r[0] for r in casino.collect()} == {"1DiceX", "1LUCKYy"}
    assert {r[0] for r in pool.collect()} == {"poolLo", "poolHi"}


def test_daily_reports(t):
    rows = {r["date"]: r for r in daily.daily_report(t).collect()}
    assert sorted(rows) == [dt.date(2018, 8, d) for d in (1, 2, 3, 4)]
    expected = {
        1: (5, 1450000001, 67.5),
        2: (25, 3000000000, 33.41037948),
        3: (6, 100000000, 2.56839658),
        4: (1, None, None),
    }
    for day, (count, mx, btc) in expected.items():
        r = rows[dt.date(2018, 8, day)]
        assert (r["count"], r["max_satoshis"]) == (count, mx)
        assert r["Sum_BTC"] == pytest.approx(btc) if btc is not None else r["Sum_BTC"] is None
    sums = {r["date"]: r["Sum_satoshis"] for r in daily.daily_sum(t).collect()}
    assert sums[dt.date(2018, 8, 2)] == 3341037948


def test_daily_reports_int32(t32):
    rows = {r["date"]: r for r in daily.daily_report(t32).collect()}
    aug2 = rows[dt.date(2018, 8, 2)]
    assert aug2["max_satoshis"] == 56839628
    assert aug2["Sum_BTC"] == pytest.approx(3.41037948)
    assert rows[dt.date(2018, 8, 1)]["max_satoshis"] == 1450000001


def test_graph_figures(t):
    e = graph.graph_edges(t)
    v = graph.graph_vertices(e)
    assert e.count() == 32
    assert v.count() == 12
    assert addresses.endpoint_ids(e).count() == 20
    assert graph.degree_profile(e).count() == 8
    top_in = [(r["id"], r["inDegree"]) for r in graph.top_in_degree(e, 3).collect()]
    assert top_in == [("hub", 15), ("recv5", 5), ("edge", 4)]
    top_out = [(r["id"], r["outDegree"]) for r in graph.top_out_degree(e, 3).collect()]
    assert top_out == [("hub", 11), ("edge", 7), ("pay7", 7)]
    large = graph.filter_edges(e)
    assert sorted((r["src"], r["dst"]) for r in large.collect()) == [
        ("1LUCKYy", "x1dice"), ("NaN", "poolHi"), ("edge", "hub")]
    assert graph.drop_isolated_vertices(v, large).count() == 6


def test_largest_transfers_ranks(t):
    top = stats.largest_transfers(t, 3).collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert [r["satoshis"] for r in top] == [3000000000, 1450000001, 1450000000]


def test_reciprocal_pairs_and_self_transfers(t):
    e = graph.graph_edges(t)
    pairs = {(r["a"], r["b"]): (r["a_to_b"], r["b_to_a"]) for r in
             graph.reciprocal_pairs(e).collect()}
    assert pairs == {("edge", "hub"): (7, 4), ("hub", "pay7"): (1, 7), ("hub", "recv5"): (5, 1)}
    own = {r["address"]: r["transfers"] for r in stats.self_transfers(t).collect()}
    assert own == {"self": 1, "poolLo": 1, "big": 1, "bad": 1}


def test_largest_transfers_without_limit_orders_every_row(t):
    rows = stats.largest_transfers(t, None).collect()
    assert len(rows) == 37
    amounts = [r["satoshis"] for r in rows]
    assert amounts == sorted(amounts, reverse=True)
