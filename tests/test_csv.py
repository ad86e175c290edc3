"""CSV shards: reading, repeated headers, quoting, typed values and chunked writing."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from fixtures import RAW_COLUMNS, raw_frame
from ledgerlens.sources.chunks import assign_chunks, write_csv_chunks
from ledgerlens.sources.csv import csv_scan, csv_scan_inferred
from ledgerlens.sources.ledger import canonical_transfers, drop_repeated_headers

HEADER = ",".join(RAW_COLUMNS)


def _write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return str(path)


def test_two_shards_with_headers(spark, tmp_path):
    a = _write(tmp_path / "a.csv", [HEADER, "1/8/2018,p1,r1,10", "2/8/2018,p2,r2,20"])
    b = _write(tmp_path / "b.csv", [HEADER, "3/8/2018,p3,r3,30"])
    raw = csv_scan(spark, [a, b])
    assert raw.columns == RAW_COLUMNS
    assert raw.count() == 3


def test_repeated_headers_removed(spark, tmp_path):
    quoted = ",".join(f'"{c}"' for c in RAW_COLUMNS)
    a = _write(tmp_path / "a.csv", [HEADER, "1/8/2018,p1,r1,10", HEADER, "2/8/2018,p2,r2,20",
                                    quoted, "3/8/2018,p3,r3,30"])
    raw = drop_repeated_headers(csv_scan(spark, a))
    assert sorted(r[0] for r in raw.collect()) == ["1/8/2018", "2/8/2018", "3/8/2018"]


def test_quoted_fields_and_embedded_commas(spark, tmp_path):
    a = _write(tmp_path / "a.csv", [HEADER, '"1/8/2018","p1","r1","10"',
                                    '"2/8/2018","","x,y","20"', '3/8/2018,"a""b",r3,30'])
    t = canonical_transfers(csv_scan(spark, a)).orderBy("date").collect()
    assert [r["pay_address"] for r in t] == ["p1", None, 'a"b']
    assert t[1]["receipt_address"] == "x,y"
    assert [r["satoshis"] for r in t] == [10, 20, 30]


def test_shards_with_reordered_columns_fail(spark, tmp_path):
    swapped = "DTime,outputs_output_pubkey_base58,inputs_input_pubkey_base58,outputs_output_satoshis"
    a = _write(tmp_path / "a.csv", [HEADER, "1/8/2018,p1,r1,10"])
    b = _write(tmp_path / "b.csv", [swapped, "1/8/2018,r2,p2,10"])
    with pytest.raises(Exception):
        csv_scan(spark, [a, b]).collect()


def test_short_row_fails(spark, tmp_path):
    a = _write(tmp_path / "a.csv", [HEADER, "1/8/2018,p1,r1,10", "1/8/2018,p1"])
    with pytest.raises(Exception):
        csv_scan(spark, a).collect()


def test_amount_parsing(spark):
    texts = ["2147483648", "", "abc", "12.7", "1e+08", " 250000", "-5000", "+5",
             "99999999999999999999", "1,250,000,000", None]
    raw = raw_frame(spark, [("1/8/2018", "p", "r", s) for s in texts])
    wide = [r["satoshis"] for r in canonical_transfers(raw).collect()]
    narrow = [r["satoshis"] for r in canonical_transfers(raw, int32=True).collect()]
    assert wide == [2147483648, None, None, None, None, 250000, -5000, None, None, None, None]
    assert narrow[0] is None and narrow[5] == 250000


def test_date_parsing(spark):
    good = ["1/8/2018", "01/08/2018"]
    bad = ["31/02/2018", "01/08/2018 10:00", "2018-08-15", "32/08/2018", "8/15/2018",
           "15.08.2018", "", "001/08/2018"]
    raw = raw_frame(spark, [(d, "p", "r", "1") for d in good + bad])
    dates = [r["date"] for r in canonical_transfers(raw).collect()]
    assert dates == [dt.date(2018, 8, 1)] * 2 + [None] * len(bad)
    strict = raw_frame(spark, [("31/02/2018", "p", "r", "1")])
    with pytest.raises(Exception):
        canonical_transfers(strict, strict_dates=True).collect()


def test_inferred_read(spark, tmp_path):
    a = _write(tmp_path / "a.csv", [HEADER, "1/8/2018,p1,r1,10", "2/8/2018,p2,r2,20"])
    df = csv_scan_inferred(spark, a)
    assert dict(df.dtypes)["outputs_output_satoshis"] == "int"


@pytest.mark.parametrize("n,sizes", [(3, [3]), (5, [5]), (10, [5, 5]), (12, [5, 5, 2])])
def test_chunk_sizes(spark, n, sizes):
    df = spark.createDataFrame([(i % 4, f"k{i:03d}") for i in range(n)], "a int, b string")
    got = assign_chunks(df, ["a", "b"], rows=5).groupBy("chunk").count().orderBy("chunk")
    assert [r["count"] for r in got.collect()] == sizes


def test_chunks_follow_the_order_with_ties(spark):
    # A third of the rows are identical; ties must still fill chunks exactly.
    rows = [("same", None)] * 40 + [(f"v{i:03d}", i) for i in range(80)] + [(None, 7)] * 5
    df = spark.createDataFrame(rows, "s string, x int").repartition(7)
    out = assign_chunks(df, ["s", "x"], rows=9).collect()
    assert len(out) == len(rows)
    ordered = sorted(rows, key=lambda r: ((r[0] is None, r[0] or ""), (r[1] is None, r[1] or 0)))
    expected = {}
    for pos, r in enumerate(ordered, start=1):
        expected.setdefault(r, []).append((pos - 1) // 9 + 1)
    got = {}
    for r in out:
        got.setdefault((r["s"], r["x"]), []).append(r["chunk"])
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_write_csv_chunks_round_trip(spark, tmp_path):
    rows = [(f"{d}/8/2018", f"p{i}" if i % 4 else f" p{i} ", None if i % 5 == 0 else f"r{i}",
             str(i)) for i, d in enumerate([1, 2, 3] * 9)]
    df = raw_frame(spark, rows).repartition(4)
    out = str(tmp_path / "chunks")
    write_csv_chunks(df, out, rows=10, order_by=RAW_COLUMNS)
    folders = sorted(glob.glob(f"{out}/chunk=*"), key=lambda p: int(p.rsplit("=", 1)[1]))
    assert [os.path.basename(p) for p in folders] == ["chunk=1", "chunk=2", "chunk=3"]
    back = []
    for folder in folders:
        files = glob.glob(f"{folder}/*.csv")
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == HEADER
        back.extend(lines[1:])
    assert [len(back[i:i + 10]) for i in range(0, len(back), 10)] == [10, 10, 7]
    expected = sorted(rows, key=lambda r: tuple((v is None, v or "") for v in r))
    assert back == [",".join(v or "" for v in r) for r in expected]
    reread = csv_scan(spark, out)
    assert reread.where(F.col("chunk") == 3).count() == 7
    assert sorted(r[1] for r in reread.collect()) == sorted(r[1] for r in rows)
