"""Properties that hold for any ledger, checked on generated ones."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fixtures import raw_frame
from ledgerlens.operators import addresses, classify, daily, graph
from ledgerlens.sources.chunks import assign_chunks
from ledgerlens.sources.ledger import canonical_transfers

# Made-up addresses for generated ledgers, casino-like and placeholder texts included.
ADDRESSES = ["", "null", "NaN", "1diceA", "1LUCKYb", "x1dice", "poolA", "walletA", "walletB",
             " walletA", "hubX"]
AMOUNTS = ["10", "56839628", "56839629", "1250000000", "1450000000", "100000000", "abc", "",
           "3000000000", "-5"]
DAYS = ["31/07/2018", "1/8/2018", "02/08/2018", "31/02/2018", "3/8/2018"]

rows = st.lists(st.tuples(st.sampled_from(DAYS), st.sampled_from(ADDRESSES),
                          st.sampled_from(ADDRESSES), st.sampled_from(AMOUNTS)),
                min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_classes_partition_the_known_addresses(spark, data):
    t = canonical_transfers(raw_frame(spark, data))
    labels = classify.classify_addresses(t).collect()
    names = [r["address"] for r in labels]
    assert len(names) == len(set(names))
    known = {a for _, p, r, _ in data for a in (p, r) if a != ""}
    assert set(names) == known
    assert addresses.address_count(t).first()["count"] == len(known) + (
        1 if any("" in (p, r) for _, p, r, _ in data) else 0)


@SETTINGS
@given(rows)
def test_degrees_sum_to_edges(spark, data):
    e = graph.graph_edges(canonical_transfers(raw_frame(spark, data)))
    n = e.count()
    ins = graph.in_degrees(e).agg(F.coalesce(F.sum("inDegree"), F.lit(0))).first()[0]
    outs = graph.out_degrees(e).agg(F.coalesce(F.sum("outDegree"), F.lit(0))).first()[0]
    assert ins == outs == n


@SETTINGS
@given(rows)
def test_daily_counts_sum_to_kept_rows(spark, data):
    t = canonical_transfers(raw_frame(spark, data))
    total = daily.daily_count(t).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    kept = sum(1 for d, *_ in data if d not in ("31/07/2018", "31/02/2018"))
    assert total == kept


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=7))
def test_chunks_reassemble_the_input(spark, data, size):
    df = raw_frame(spark, data)
    chunked = assign_chunks(df, list(df.columns), rows=size).collect()
    assert sorted(tuple(r)[:4] for r in chunked) == sorted(data)
    counts = {}
    for r in chunked:
        counts[r["chunk"]] = counts.get(r["chunk"], 0) + 1
    n = len(data)
    assert counts == {i + 1: min(size, n - i * size) for i in range((n + size - 1) // size)}


@SETTINGS
@given(rows)
def test_results_do_not_depend_on_partitioning(spark, data):
    df = raw_frame(spark, data)
    one = classify.classify_addresses(canonical_transfers(df.coalesce(1))).collect()
    many = classify.classify_addresses(canonical_transfers(df.repartition(5))).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "hot", None]), st.integers(0, 9)),
                min_size=1, max_size=60),
       st.sampled_from(["inner", "left", "left_semi"]), st.sampled_from([0.01, 0.2, 0.6]))
def test_hot_key_join_equals_plain_join(spark, data, how, share):
    from ledgerlens.operators import joins
    fact = spark.createDataFrame(data, "key string, v int")
    dim = spark.createDataFrame([("a", "A"), ("hot", "H"), (None, "N")], "key string, label string")
    plain = sorted(map(tuple, fact.join(dim, "key", how).collect()), key=str)
    split = sorted(map(tuple, joins.hot_key_join(fact, dim, "key", how, share=share).collect()), key=str)
    assert split == plain


def test_chunk_numbering_keeps_many_partitions(spark):
    df = spark.range(0, 5000).selectExpr("cast(id % 97 as string) as a", "id as b").repartition(6)
    numbered = assign_chunks(df, ["a", "b"], rows=1000)
    assert numbered.rdd.getNumPartitions() > 1
    sizes = numbered.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) < 5000
