"""Inputs that once lost rows or stopped a job.  All rows are made up for the tests."""

from __future__ import annotations

import pytest

from ledgerlens.config import PERSONAL, SERVICES, ClassRule, RuleSet
from ledgerlens.functions.parsing import parse_amount, parse_date
from ledgerlens.operators.classify import classify_addresses
from ledgerlens.operators.daily import daily_summary
from ledgerlens.plans.jobs import run_daily_volume
from ledgerlens.sources.csv import csv_scan_inferred

TRANSFERS = "date date, pay_address string, receipt_address string, satoshis long"


def test_text_ending_in_a_newline_is_no_number_or_day(spark):
    row = spark.createDataFrame([("5\n", "1/8/2018\n")], "a string, d string")
    assert row.select(parse_amount("a"), parse_date("d")).first() == (None, None)


def test_daily_volume_beyond_64_bits(spark):
    rows = spark.sql(f"select date'2018-08-02', 'a', 'b', {9 * 10**18} from range(2)").toDF(
        "date", "pay_address", "receipt_address", "satoshis")
    assert daily_summary(rows).first()["Sum_BTC"] == 1.8e11


def test_rule_sets_without_caps_and_without_a_fallback(spark):
    rows = spark.createDataFrame([(None, "a", "b", 5), (None, "b", "a", 5), (None, "c", "a", 5)], TRANSFERS)
    open_caps = RuleSet("open", (ClassRule(PERSONAL), ClassRule(SERVICES)))
    assert dict(map(tuple, classify_addresses(rows, open_caps).collect())) == {
        "a": PERSONAL, "b": PERSONAL, "c": SERVICES}
    conditional = RuleSet("conditional", (ClassRule("casino", prefixes=("1dice",)), ClassRule(SERVICES, prefixes=("x",))))
    assert {r["class"] for r in classify_addresses(rows, conditional).collect()} == {SERVICES}


def test_shards_with_swapped_columns_fail_inferred_reads(spark, tmp_path):
    for name, text in (("a.csv", "payer,receiver,n\np,r,1\n"), ("b.csv", "receiver,payer,n\nr,p,1\n")):
        (tmp_path / name).write_text(text)
    with pytest.raises(Exception, match="b.csv|header"):
        csv_scan_inferred(spark, str(tmp_path / "*.csv")).collect()


def test_rows_without_a_day_reach_the_quarantine(spark, tmp_path):
    raw = spark.createDataFrame(
        [(None, "t", "a", "b", "5", "s"), ("1/8/2018", "t", "a", "b", "5", "s")],
        "DTime string, transaction_id string, inputs_input_pubkey_base58 string, "
        "outputs_output_pubkey_base58 string, outputs_output_satoshis string, source_file string")
    out = run_daily_volume(spark, raw, str(tmp_path / "daily"))
    assert out["quarantine"].count() == 1 and out["report"].count() == 1
