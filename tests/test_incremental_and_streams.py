"""Incremental merges and streams: equal to the batch reports, and safe to rerun."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN, RAW_COLUMNS
from ledgerlens.operators import classify, daily
from ledgerlens.sources.ledger import canonical_transfers
from ledgerlens.streaming import incremental, jobs
from ledgerlens.streaming.tables import StepTable

SHARD_COLUMNS = ["DTime", "transaction_id", RAW_COLUMNS[1], RAW_COLUMNS[2], RAW_COLUMNS[3],
                 "source_file"]


def _shards(spark):
    """The golden ledger spread over three shards, plus a repeated header, a late row and a
    row whose day does not parse."""
    rows = []
    for i, (copies, day, pay, recv, amount) in enumerate(GOLDEN):
        shard = f"btc-export-2018080{1 + i % 3}-000-00.csv"
        for _ in range(copies):
            rows.append((day, f"tx{i:02d}", pay, recv, amount, shard))
    rows.append(("DTime", "transaction_id", *RAW_COLUMNS[1:], "btc-export-20180802-000-00.csv"))
    rows.append(("01/08/2018", "late", "a", "b", "5", "btc-export-20180803-000-00.csv"))
    rows.append(("32/08/2018", "badday", "a", "b", "7", "btc-export-20180803-000-00.csv"))
    schema = ", ".join(f"{c} string" for c in SHARD_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _as_dict(df, key):
    return {r[key]: tuple(r[c] for c in df.columns if c != key) for r in df.collect()}


def test_daily_incremental_equals_report_and_reruns_add_nothing(spark, tmp_path):
    raw = _shards(spark)
    expected = _as_dict(daily.daily_summary(canonical_transfers(raw)), "date")
    path = str(tmp_path / "daily")
    got = _as_dict(incremental.run_daily_incremental(spark, raw, path), "date")
    assert got.keys() == expected.keys()
    for d in expected:
        assert got[d][0] == expected[d][0]
        assert got[d][1] == pytest.approx(expected[d][1]) if expected[d][1] is not None \
            else got[d][1] is None
    again = _as_dict(incremental.run_daily_incremental(spark, raw, path), "date")
    assert again == got
    assert StepTable(spark, path).commits().count() == 3


def _lose_commit(path, folder):
    """Undo the last commit and leave only one of the step's files, as a crash in the move does."""
    commits = sorted(Path(path, "commits").glob("part-*.parquet"), key=os.path.getmtime)
    commits[-1].unlink()
    step = max(Path(path, folder).glob("number=*/attempt=*"), key=os.path.getmtime)
    for file in sorted(step.glob("*.parquet"))[1:]:
        file.unlink()


@pytest.mark.parametrize("merge", [incremental.run_daily_incremental, incremental.run_activity_upsert])
def test_half_written_merge_is_repeated(spark, tmp_path, merge):
    raw = _shards(spark)
    first = raw.where(F.col("source_file") < "btc-export-20180802")
    expected = sorted(map(str, merge(spark, raw, str(tmp_path / "whole")).collect()))
    path = str(tmp_path / "crashed")
    merge(spark, first, path)
    merge(spark, raw, path)
    _lose_commit(path, "rows")
    assert sorted(map(str, merge(spark, raw, path).collect())) == expected


def test_rows_without_a_shard_name_are_a_batch(spark, tmp_path):
    raw = _shards(spark).withColumn("source_file", F.when(F.col("source_file") > "btc-export-20180802",
                                                          F.col("source_file")))
    path = str(tmp_path / "daily")
    for _ in range(2):
        got = _as_dict(incremental.run_daily_incremental(spark, raw, path), "date")
        assert got == _as_dict(daily.daily_summary(canonical_transfers(raw)), "date")


def test_class_is_stored_after_each_batch(spark, tmp_path):
    # Made-up shards for the test: an address pays often, then receives a block reward.
    rows = [("01/08/2018", "t", "a", "b", "5", "1.csv")] + [("01/08/2018", "t", "a", "b", "5", "2.csv")] * 6 + [
        ("02/08/2018", "t", "NaN", "a", "1300000000", "3.csv")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SHARD_COLUMNS))
    path = str(tmp_path / "act")
    incremental.run_activity_upsert(spark, raw, path)
    stored = StepTable(spark, path).read(f"{incremental.ACTIVITY_SCHEMA}, place long").where("address = 'a'")
    assert [(r["payments"], r["class"]) for r in stored.orderBy("place").collect()] == [
        (1, "services_and_exchange"), (7, "services_and_exchange"), (7, "mining_pool")]


def test_activity_upsert_matches_classifier(spark, tmp_path):
    raw = _shards(spark)
    table = incremental.run_activity_upsert(spark, raw, str(tmp_path / "act"))
    labels = _as_dict(classify.classify_addresses(canonical_transfers(raw)), "address")
    got = _as_dict(table.select("address", "class"), "address")
    assert got == labels
    hub = table.where(F.col("address") == "hub").first()
    assert (hub["payments"], hub["receipts"]) == (11, 15)


def _write_shard_files(spark, raw, folder):
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    stamp = int(time.time()) - 1000
    for name in names:
        out = f"{folder}/{name}"
        raw.where(F.col("source_file") == name).coalesce(1).write.parquet(out)
        for f in sorted(os.listdir(out)):
            if f.endswith(".parquet"):
                os.utime(f"{out}/{f}", (stamp, stamp))
                stamp += 10
    return names


def test_streams_resume_without_double_counting(spark, tmp_path):
    raw = _shards(spark)
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    first, rest = raw.where(F.col("source_file") == names[0]), raw.where(
        F.col("source_file") != names[0])
    inputs = str(tmp_path / "in")
    _write_shard_files(spark, first, inputs)
    glob_path = f"{inputs}/*/*.parquet"
    ck, table = str(tmp_path / "ck"), str(tmp_path / "table")
    lck, ltable = str(tmp_path / "lck"), str(tmp_path / "ltable")
    ack, atable = str(tmp_path / "ack"), str(tmp_path / "atable")
    qck, qtable = str(tmp_path / "qck"), str(tmp_path / "qtable")
    def labels_compacting(spark, glob_path, c, tb):
        return jobs.start_address_labels(spark, glob_path, c, tb, compact_every=1)

    streams = ((jobs.start_daily_volume, ck, table),
               (labels_compacting, lck, ltable),
               (jobs.start_large_transfer_alerts, ack, atable),
               (jobs.start_day_quarantine, qck, qtable))
    for start, c, tb in streams:
        start(spark, glob_path, c, tb).awaitTermination()
    time.sleep(1)
    _write_shard_files(spark, rest, inputs)
    for start, c, tb in streams:
        start(spark, glob_path, c, tb).awaitTermination()
        start(spark, glob_path, c, tb).awaitTermination()
    t = canonical_transfers(raw)
    expected = {r["date"]: r["count"] for r in daily.daily_summary(t).collect()}
    assert {r["date"]: r["count"] for r in jobs.read_daily_volume(spark, table).collect()} == \
        expected
    labels = {r["address"]: r["class"] for r in classify.classify_addresses(t).collect()}
    assert {r["address"]: r["class"] for r in jobs.read_address_labels(spark, ltable).collect()} \
        == labels
    quarantined = spark.read.parquet(qtable).collect()
    assert [(r["DTime"], r["outputs_output_satoshis"]) for r in quarantined] == [("32/08/2018", "7")]
    alerts = jobs.read_alerts(spark, atable).collect()
    keys = [(r["transaction_id"], r["pay_address"], r["receipt_address"], r["satoshis"])
            for r in alerts]
    assert len(keys) == len(set(keys))
    assert sorted(k[3] for k in keys) == sorted(
        [100000000, 1250000000, 1249999999, 1300000000, 1300000000, 1450000000, 1450000001,
         3000000000])


def test_daily_incremental_keeps_a_quarantine(spark, tmp_path):
    shards = _shards(spark)
    raw = shards.union(spark.createDataFrame(
        [("31/02/2018", "txbad", "a", "b", "1", "btc-export-20180802-000-00.csv")], shards.schema))
    path = str(tmp_path / "daily")
    incremental.run_daily_incremental(spark, raw, path)
    incremental.run_daily_incremental(spark, raw, path)
    q = incremental.daily_quarantine(spark, path, raw).collect()
    assert sorted((r["DTime"], r["transaction_id"]) for r in q) == [("31/02/2018", "txbad"),
                                                                     ("32/08/2018", "badday")]


def test_address_table_compacts_and_resumes(spark, tmp_path):
    raw = _shards(spark)
    path = str(tmp_path / "act")
    first = raw.where(F.col("source_file") < "btc-export-20180802")
    incremental.run_activity_upsert(spark, first, path, compact_every=2)
    incremental.run_activity_upsert(spark, raw, path, compact_every=2)
    table = incremental.run_activity_upsert(spark, raw, path, compact_every=2)
    labels = _as_dict(classify.classify_addresses(canonical_transfers(raw)), "address")
    assert _as_dict(table.select("address", "class"), "address") == labels
    commits = StepTable(spark, path).commits()
    assert commits.count() == 3 and commits.where("whole").count() == 2
    hub = table.where(F.col("address") == "hub").first()
    assert (hub["payments"], hub["receipts"]) == (11, 15)


def test_half_written_stream_step_is_repeated(spark, tmp_path):
    raw = _shards(spark)
    expected = {r["date"]: r["count"] for r in daily.daily_summary(canonical_transfers(raw)).collect()}
    labels = _as_dict(classify.classify_addresses(canonical_transfers(raw)), "address")
    volumes = jobs.daily_volume_stream(raw)
    counters = jobs.address_counter_stream(raw)
    days, named = str(tmp_path / "days"), str(tmp_path / "labels")
    for attempt in range(2):  # the second writer starts after a crash and gets the same micro-batch again
        jobs._BatchWriter(days)(volumes, 0)
        jobs._LabelWriter(named, 16)(counters, 0)
        if attempt == 0:
            _lose_commit(days, "rows")
            _lose_commit(named, "rows")
    assert {r["date"]: r["count"] for r in jobs.read_daily_volume(spark, days).collect()} == expected
    assert _as_dict(jobs.read_address_labels(spark, named), "address") == labels


def _stream_in_two_waves(spark, tmp_path, rows, start):
    """Made-up shards for the test: the first two arrive together, the third after a restart."""
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SHARD_COLUMNS))
    later = F.col("source_file") >= "3.csv"
    for wave in (raw.where(~later), raw.where(later)):
        _write_shard_files(spark, wave, f"{tmp_path}/in")
        start(spark, f"{tmp_path}/in/*/*.parquet", f"{tmp_path}/ck", f"{tmp_path}/table").awaitTermination()
    return StepTable(spark, f"{tmp_path}/table")


def test_alerts_of_shards_read_together_name_the_first_shard(spark, tmp_path):
    large, small = "100000000", "99999999"
    rows = [("01/08/2018", "t", "a", "b", large, f) for f in ("2.csv", "1.csv", "3.csv")] + [
        ("01/08/2018", "u", "", "b", large, "2.csv"), ("01/08/2018", "u", "", "b", large, "3.csv"),
        ("01/08/2018", "v", "a", "b", large, "3.csv"), ("01/08/2018", "w", "a", "b", small, "1.csv")]
    table = _stream_in_two_waves(spark, tmp_path, rows, jobs.start_large_transfer_alerts)
    alerts = jobs.read_alerts(spark, table.path).orderBy("transaction_id").collect()
    assert [(r["transaction_id"], r["pay_address"], r["first_file"]) for r in alerts] == [
        ("t", "a", "1.csv"), ("u", None, "2.csv"), ("v", "a", "3.csv")]
    assert table.read("transaction_id string").count() == 3  # each alert is written once
    assert table.commits().count() == 2


def test_daily_volume_reads_small_shards_together(spark, tmp_path):
    rows = [(f"0{n}/08/2018", "t", "a", "b", "5", f"{f}.csv") for f in (1, 2, 3) for n in (1, f)]
    table = _stream_in_two_waves(spark, tmp_path, rows, jobs.start_daily_volume)
    got = jobs.read_daily_volume(spark, table.path).orderBy("date").collect()
    assert [(r["date"].day, r["count"]) for r in got] == [(1, 4), (2, 1), (3, 1)]
    assert table.commits().count() == 2  # one step for each arrival, not for each shard


def test_labels_of_shards_read_together_are_revised(spark, tmp_path):
    # An address pays and is paid little in two shards, then pays too often to be a person's.
    rows = [("01/08/2018", "t", "a", "b", "5", "1.csv"), ("01/08/2018", "t", "b", "a", "5", "2.csv")] + [
        ("02/08/2018", "t", "a", "b", "5", "3.csv")] * 6
    table = _stream_in_two_waves(spark, tmp_path, rows, jobs.start_address_labels)
    stored = table.read("address string, class string").where("address = 'a'").orderBy("number").collect()
    assert [r["class"] for r in stored] == ["personal", "services_and_exchange"]
    assert _as_dict(jobs.read_address_labels(spark, table.path), "address")["a"] == ("services_and_exchange",)


def test_current_labels_are_read_without_sorting_the_log(spark, tmp_path):
    table = StepTable(spark, str(tmp_path / "labels"))
    for number, (name, whole) in enumerate([("casino", False), ("personal", True), ("services_and_exchange", False)]):
        rows = spark.createDataFrame([("a", name, 0)] + [("b", "personal", 0)] * whole, "address string, class string, place long")
        table.add(number, spark.createDataFrame([(str(number),)], "batch string"), whole, rows=rows)
    current = jobs.read_address_labels(spark, table.path)
    assert _as_dict(current, "address") == {"a": ("services_and_exchange",), "b": ("personal",)}
    assert "Sort" not in current._jdf.queryExecution().executedPlan().toString()
