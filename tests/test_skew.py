"""A hot address in a join goes through a broadcast, not one task, with the same result."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fixtures import RAW_COLUMNS
from ledgerlens.operators import classify
from ledgerlens.plans import classes
from ledgerlens.sources.ledger import canonical_transfers

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture()
def skew_session(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_payer_join_is_routed_through_a_broadcast(skew_session, tmp_path):
    spark = skew_session
    rnd = random.Random(5)
    # Made-up ledger: one exchange wallet pays a third of all rows, to many receivers.
    rows = [("1/8/2018", "hotExchange", f"user{i}", str(rnd.randint(1, 10**9)), "tx", "f")
            for i in range(3000)]
    rows += [("2/8/2018", f"user{rnd.randint(0, 2999)}", f"user{rnd.randint(0, 2999)}",
              str(rnd.randint(1, 10**9)), "tx", "f") for _ in range(6000)]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS + ["transaction_id", "source_file"])
    spark.createDataFrame(rows, schema).repartition(8).write.parquet(
        str(tmp_path / "ledger_rows.parquet"))
    df = classes.class_flow_matrix(spark, str(tmp_path))
    got = {(r["payer_class"], r["receiver_class"]): r["transfers"] for r in df.collect()}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan

    t = canonical_transfers(spark.read.parquet(str(tmp_path / "ledger_rows.parquet")))
    labels = {r["address"]: r["class"] for r in classify.classify_addresses(t).collect()}
    expected = Counter((labels[p], labels[r]) for _, p, r, *_ in rows)
    assert got == dict(expected)


def test_hot_key_join_equals_plain_join(spark):
    from ledgerlens.operators.joins import hot_key_join
    fact = spark.createDataFrame([("hot", i) for i in range(300)]
                                 + [(f"k{i % 50}", i) for i in range(200)]
                                 + [(None, 1), ("missing", 2)], "key string, v int")
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"D{i}") for i in range(50)]
                                + [(None, "N")], "key string, label string")
    plain = sorted(map(tuple, fact.join(dim, "key").collect()))
    split = sorted(map(tuple, hot_key_join(fact, dim, "key", share=0.1).collect()))
    assert split == plain
    semi = sorted(map(tuple, fact.join(dim, "key", "left_semi").collect()))
    assert sorted(map(tuple, hot_key_join(fact, dim, "key", "left_semi", 0.1).collect())) == semi


def test_hot_key_left_join_equals_plain_join(spark):
    from ledgerlens.operators.joins import hot_key_join
    fact = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), ("none", 2),
                                                                      (None, 3)],
                                 "key string, v int")
    dim = spark.createDataFrame([("hot", "H"), ("cold", "C")], "key string, label string")
    plain = sorted(map(tuple, fact.join(dim, "key", "left").collect()), key=str)
    split = sorted(map(tuple, hot_key_join(fact, dim, "key", "left", share=0.1).collect()), key=str)
    assert split == plain


def test_hot_file_in_ingest_is_split_at_run_time(skew_session):
    from ledgerlens.sources.export_lines import ingest_export_lines
    spark = skew_session
    header = "DTime,inputs_input_pubkey_base58,outputs_output_pubkey_base58,outputs_output_satoshis"
    # Made-up export lines: one file holds a third of all lines.
    rows = [("hot.csv", 1, header)] + [("hot.csv", i, f"1/9/2018,p{i},r{i},{i}")
                                       for i in range(2, 3002)]
    for f in range(40):
        rows += [(f"f{f}.csv", 1, header)] + [(f"f{f}.csv", i, f"2/9/2018,a{i},b{i},{i}")
                                              for i in range(2, 152)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(8)
    good, bad = ingest_export_lines(lines)
    assert len(good.collect()) == 3000 + 40 * 150
    plan = good._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
    assert bad.count() == 0
