"""Transaction rollup and header-bound type inference against brute-force versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from ledgerlens.plans import transfers
from ledgerlens.sources.export_lines import read_lines_inferred


def _amount(text):
    s = (text or "").strip(" ")
    return int(s) if re.fullmatch(r"-?[0-9]+", s) and abs(int(s)) < 2**63 else None


def _day(text):
    if not text or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    d, m, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def test_transaction_rollup_matches_brute_force(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/ledger_rows.parquet").collect()
    per_tx = defaultdict(list)
    for r in raw:
        if r["DTime"] == "DTime":
            continue
        per_tx[r["transaction_id"]].append(r)
    expected = {}
    for tx, rows in per_tx.items():
        outputs = {((r["outputs_output_pubkey_base58"] or None),
                    _amount(r["outputs_output_satoshis"])) for r in rows}
        shards = defaultdict(Counter)
        for r in rows:
            shards[r["source_file"]][((r["outputs_output_pubkey_base58"] or None),
                                      _amount(r["outputs_output_satoshis"]))] += 1
        inputs = 0
        for counts in shards.values():
            freq = Counter(counts.values())
            top = max(freq.values())
            inputs = max(inputs, min(k for k, v in freq.items() if v == top))
        payers = {r["inputs_input_pubkey_base58"] for r in rows} - {None, ""}
        amounts = [a for _, a in outputs if a is not None]
        days = [d for d in (_day(r["DTime"]) for r in rows) if d is not None]
        coinbase = any((r["inputs_input_pubkey_base58"] or None) in (None, "NaN") for r in rows)
        expected[tx] = (len(rows), len(payers), inputs, len(outputs),
                        sum(amounts) if amounts else None, coinbase,
                        min(days) if days else None, max(days) if days else None)
    got = {r["transaction_id"]: tuple(r)[1:] for r in
           transfers.transaction_rollup(spark, sf001).collect()}
    assert got == expected


def test_inference_picks_the_narrowest_type(spark):
    # Made-up export lines for the test, with two headers naming columns differently.
    rows = [
        ("a.csv", 1, "DTime,amount,ratio,flag,note"),
        ("a.csv", 2, '1/9/2018,5,0.5,true,"x,y"'),
        ("a.csv", 3, "2/9/2018,,1e3,FALSE,"),
        ("b.csv", 1, "amount,DTime,big"),
        ("b.csv", 2, "7,3/9/2018,9000000000"),
        ("b.csv", 3, "8,4/9/2018"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    df = read_lines_inferred(lines)
    assert dict(df.dtypes) == {"file_name": "string", "line_no": "bigint", "malformed_line": "string", "DTime": "date",
                               "amount": "int", "big": "bigint", "flag": "boolean",
                               "note": "string", "ratio": "double"}
    out = {(r["file_name"], r["line_no"]): r for r in df.collect()}
    assert set(out) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3)}
    short = out[("b.csv", 3)]
    assert (short["malformed_line"], short["amount"], short["big"]) == ("8,4/9/2018", 8, None)
    assert out[("b.csv", 2)]["malformed_line"] is None
    assert out[("a.csv", 2)]["note"] == "x,y"
    assert out[("a.csv", 3)]["amount"] is None and out[("a.csv", 3)]["ratio"] == 1000.0
    assert out[("b.csv", 2)]["DTime"] == dt.date(2018, 9, 3)
    assert out[("b.csv", 2)]["big"] == 9000000000 and out[("b.csv", 2)]["flag"] is None


def test_inference_keeps_all_digits_and_all_columns(spark):
    # Made-up export lines for the test: long numbers, and headers that clash or hold a dot.
    rows = [
        ("a.csv", 1, "id,ID,a.b,line_no,wide,mixed"),
        ("a.csv", 2, "2147483647,9223372036854775807,1,x,92233720368547758070,1234567890123456789"),
        ("a.csv", 3, "-5,1,2,y,1,0.5"),
    ]
    df = read_lines_inferred(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert dict(df.dtypes) == {
        "file_name": "string", "line_no": "bigint", "malformed_line": "string", "ID": "bigint", "a.b": "int",
        "id_2": "int", "line_no_2": "string", "mixed": "string", "wide": "decimal(38,0)"}
    first = df.orderBy("line_no").first()
    assert (first["ID"], first["id_2"], int(first["wide"])) == (2**63 - 1, 2**31 - 1, 92233720368547758070)
