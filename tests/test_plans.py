"""Plan shape: JVM-only expressions, pruned scans and few shuffles."""

from __future__ import annotations

from ledgerlens.plans import activity, classes, daily, graph, transfers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_queries(spark, sf001):
    for fn in (classes.classify_addresses, daily.daily_summary, graph.degree_profile,
               classes.address_profile, transfers.transaction_rollup, activity.address_count):
        plan = _plan(fn(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_classifier_is_one_scan_and_one_shuffle(spark, sf001):
    plan = _plan(classes.classify_addresses(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_address_profile_is_one_scan_and_one_shuffle(spark, sf001):
    plan = _plan(classes.address_profile(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_daily_report_reads_two_columns(spark, sf001):
    df = daily.daily_summary(spark, sf001)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<DTime:string,outputs_output_satoshis:string>" in scan


def test_top_k_does_not_sort_globally(spark, sf001):
    plan = _plan(graph.top_edges(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, sf001):
    for fn in (classes.classify_addresses, activity.payer_counts, daily.daily_summary,
               graph.collapsed_edges):
        plan = _plan(fn(spark, sf001))
        exchange = plan.index("Exchange hashpartitioning")
        assert "partial_" in plan[exchange:], fn.__name__


def test_hot_address_classified_once(spark):
    from fixtures import raw_frame
    from ledgerlens.operators import classify
    from ledgerlens.sources.ledger import canonical_transfers
    # Made-up ledger: one exchange wallet is payer or receiver in a third of the rows.
    rows = [("1/8/2018", "hotWallet", f"user{i}", "1000") for i in range(300)]
    rows += [("1/8/2018", f"user{i}", f"user{i + 1}", "5") for i in range(600)]
    t = canonical_transfers(raw_frame(spark, rows).repartition(6))
    labels = {r["address"]: r["class"] for r in classify.classify_addresses(t).collect()}
    assert labels["hotWallet"] == "services_and_exchange"
    assert labels["user5"] == "personal"
    assert len(labels) == 602


def test_day_partitioned_transfers_prune_days(spark, sf001, tmp_path):
    import datetime as dt
    from pyspark.sql import functions as F
    from ledgerlens.operators import daily as daily_ops
    from ledgerlens.sources.ledger import read_transfers_by_day, write_transfers_by_day
    path = str(tmp_path / "by_day")
    raw = spark.read.parquet(f"{sf001}/ledger_rows.parquet")
    write_transfers_by_day(raw, path)
    t = read_transfers_by_day(spark, path)
    assert t.columns == ["date", "pay_address", "receipt_address", "satoshis"]
    week = t.where(F.col("date").between(dt.date(2018, 8, 1), dt.date(2018, 8, 7)))
    plan = _plan(daily_ops.daily_summary(week))
    import re
    assert re.search(r"PartitionFilters: \[[^\]]*2018-08-07", plan)
    full = {r["date"]: r["count"] for r in daily.daily_summary(spark, sf001).collect()}
    got = {r["date"]: r["count"] for r in daily_ops.daily_summary(week).collect()}
    assert got == {d: c for d, c in full.items() if dt.date(2018, 8, 1) <= d <= dt.date(2018, 8, 7)}


def test_day_partitioned_transfers_keep_unparsed_days(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from ledgerlens.sources.ledger import (
        canonical_transfers,
        read_transfers_by_day,
        write_transfers_by_day,
    )
    raw = spark.read.parquet(f"{sf001}/ledger_rows.parquet")
    path = str(tmp_path / "by_day")
    write_transfers_by_day(raw, path)
    back = read_transfers_by_day(spark, path)
    direct = canonical_transfers(raw)
    assert back.count() == direct.count()
    missing = F.col("date").isNull()
    assert back.where(missing).count() == direct.where(missing).count()
