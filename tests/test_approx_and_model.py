"""Approximate queries against exact counts, and the kind model against held-out tags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import addresses, daily, model, sketches, tags
from ledgerlens.sources.ledger import read_table, read_transfers


@pytest.fixture(scope="module")
def t(spark, sf01):
    return read_transfers(spark, sf01)


def test_approx_address_count_within_two_percent(t):
    exact = addresses.address_count(t).first()["count"]
    approx = sketches.approx_address_count(t).first()["approx_count"]
    assert abs(approx - exact) <= 0.02 * exact


def test_approx_daily_active_within_five_percent(t):
    exact = {r["date"]: r["active_addresses"] for r in daily.active_addresses_daily(t).collect()}
    approx = {r["date"]: r["approx_active"] for r in
              sketches.approx_daily_active_addresses(t).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(t):
    rows = t.where(F.col("date").isNotNull() & F.col("satoshis").isNotNull())
    values = {}
    for r in rows.select("date", "satoshis").collect():
        values.setdefault(r["date"], []).append(r["satoshis"])
    for r in sketches.approx_daily_amount_quantiles(t).collect():
        v = sorted(values[r["date"]])
        n = len(v)
        for q, got in ((0.5, r["p50"]), (0.99, r["p99"])):
            positions = [i for i, x in enumerate(v) if x == got]
            assert positions, "quantile must be an amount of that day"
            assert min(abs(p - q * n) for p in positions) <= max(0.01 * n, 1)


def test_heavy_hitters_cover_the_one_percent(t):
    total = t.count()
    exact = {r["address"]: r["n"] for r in t.where(F.col("receipt_address").isNotNull())
             .groupBy(F.col("receipt_address").alias("address")).agg(F.count("*").alias("n"))
             .collect()}
    got = {r["address"]: r["approx_rows"] for r in sketches.heavy_hitter_receivers(t).collect()}
    for a, n in exact.items():
        if n >= 0.01 * total:
            assert a in got
    for a, est in got.items():
        assert exact[a] >= 0.005 * total
        assert abs(est - exact[a]) <= 0.02 * exact[a]


def test_kind_model_beats_majority_on_held_out_tags(spark, sf01):
    t = read_transfers(spark, sf01)
    consensus = tags.tag_consensus(read_table(spark, sf01, "address_tags"))
    labelled = model.address_activity_features(t).join(consensus.select("address", "kind"),
                                                       "address")
    train, test = labelled.randomSplit([0.7, 0.3], seed=11)
    fitted = model.fit_kind_model(train)
    scored = model.predict_kinds(fitted, test.drop("kind")).join(
        test.select("address", F.col("kind").alias("truth")), "address")
    accuracy = scored.agg(F.avg((F.col("kind") == F.col("truth")).cast("double"))).first()[0]
    majority = (test.groupBy("kind").count().agg(F.max("count")).first()[0]) / test.count()
    assert accuracy > majority


def test_kind_model_predicts_every_untagged_address(spark, sf001):
    t = read_transfers(spark, sf001)
    consensus = tags.tag_consensus(read_table(spark, sf001, "address_tags"))
    out = model.address_kind_model(t, consensus)
    features = model.address_activity_features(t)
    untagged = features.join(consensus.select("address"), "address", "left_anti")
    assert out.count() == untagged.count()
    assert out.where(F.col("kind").isNull()).count() == 0
