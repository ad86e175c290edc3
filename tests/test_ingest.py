"""Raw export lines: ingest and header checks against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources.export_lines import header_mismatches, ingest_export_lines, split_fields
from ledgerlens.sources.ledger import read_table

STANDARD = ["DTime", "inputs_input_pubkey_base58", "outputs_output_pubkey_base58",
            "outputs_output_satoshis"]


def _clean(line):
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def _day(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    d, m, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _amount(text):
    if text is None:
        return None
    s = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def brute_force(lines):
    files = {}
    for name, no, line in lines:
        files.setdefault(name, []).append((no, line))
    good, bad = set(), set()
    for name, numbered in files.items():
        numbered.sort()
        header = next(csv.reader([_clean(numbered[0][1])]))
        for no, line in numbered[1:]:
            text = _clean(line)
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if fields == header:
                continue
            if len(fields) != len(header):
                bad.add((name, no, "field_count"))
                continue
            row = dict(zip(header, fields))
            day = _day(row.get("DTime"))
            if day is None:
                bad.add((name, no, "bad_day"))
                continue
            pay = row.get("inputs_input_pubkey_base58") or None
            recv = row.get("outputs_output_pubkey_base58") or None
            good.add((name, no, day, pay, recv, _amount(row.get("outputs_output_satoshis"))))
    return good, bad


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_ingest_matches_csv_module(spark, tables):
    from conftest import data_root
    lines = read_table(spark, f"{data_root()}/{tables}", "export_lines")
    expected_good, expected_bad = brute_force(
        [(r["file_name"], r["line_no"], r["line"]) for r in lines.collect()])
    good, bad = ingest_export_lines(lines)
    assert {tuple(r) for r in good.collect()} == expected_good
    assert {(r["file_name"], r["line_no"], r["reason"]) for r in bad.collect()} == expected_bad


def test_ingest_small_files(spark):
    # Made-up export lines for the test: a quoted file with swapped columns, a byte-order
    # mark, carriage returns, a repeated header, an empty line and a short row.
    rows = [
        ("a.csv", 1, '\ufeff"DTime","outputs_output_pubkey_base58","inputs_input_pubkey_base58",'
                     '"outputs_output_satoshis"\r'),
        ("a.csv", 2, '"1/9/2018","recv1","pay1","1,250,000,000"\r'),
        ("a.csv", 3, '"DTime","outputs_output_pubkey_base58","inputs_input_pubkey_base58",'
                     '"outputs_output_satoshis"'),
        ("a.csv", 4, ""),
        ("a.csv", 5, '"02/09/2018","","pay2"," 42 "'),
        ("a.csv", 6, '"3/9/2018","recv3"'),
        ("b.csv", 1, ",".join(STANDARD + ["transaction_id"])),
        ("b.csv", 2, "2018-09-05,p,r,5,tx"),
        ("b.csv", 3, "5/9/2018,p,r,5,tx"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    good, bad = ingest_export_lines(lines)
    assert sorted(tuple(r) for r in good.collect()) == [
        ("a.csv", 2, dt.date(2018, 9, 1), "pay1", "recv1", None),
        ("a.csv", 5, dt.date(2018, 9, 2), "pay2", None, 42),
        ("b.csv", 3, dt.date(2018, 9, 5), "p", "r", 5),
    ]
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in bad.collect()) == [
        ("a.csv", 6, "field_count"), ("b.csv", 2, "bad_day")]
    problems = {r["file_name"]: r["problem"] for r in header_mismatches(lines).collect()}
    assert problems == {"a.csv": "reordered", "b.csv": "extra_columns"}


def test_split_fields_matches_csv_module(spark):
    # Made-up lines for the test, one with 20,000 doubled quotes.
    lines = ['"' + '""' * 20_000 + '",x', 'a,"b,""c"",",d', ",,", '""', '"a","",b\x01s,\x01', '"""",""",""",z', "é,\u4e2d"]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(split_fields(F.col("line"))).collect()]
    assert got == list(csv.reader(lines))
