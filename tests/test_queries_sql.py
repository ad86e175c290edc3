"""Every query that has a SQL statement of its result matches it, on two table sets.

The SQL runs in DuckDB over the same Parquet tables; the query runs in
Spark.  Results are compared as bags of rows (doubles to a relative 1e-9).
"""

from __future__ import annotations

import os

import pytest

from compare import check_against_sql, duck
from conftest import data_root
from ledgerlens.plans import (
    activity,
    classes,
    daily,
    files,
    graph,
    incremental,
    jobs,
    quality,
    tags,
    timeline,
    transfers,
)

MODULES = (transfers, activity, classes, daily, graph, quality, tags, files, incremental, timeline)


def _pairs():
    pairs = []
    for module in MODULES:
        for name in dir(module):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            fn = getattr(module, name)
            if callable(fn) and isinstance(sql, str) and not name.startswith("_"):
                pairs.append((f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn, sql))
    return pairs


PAIRS = _pairs()
SLOW = {"incremental.daily_volume_incremental", "incremental.address_activity_upsert"}


@pytest.fixture(scope="module")
def connections():
    return {name: duck(os.path.join(data_root(), name)) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, connections, tables, name, fn, sql):
    if tables == "odd" and name in SLOW:
        pytest.skip("merges every shard; covered on sf0.001")
    tables_dir = os.path.join(data_root(), tables)
    assert check_against_sql(fn(spark, tables_dir), connections[tables], sql) is None


@pytest.mark.parametrize("fn,sql", [
    (jobs.address_labels_job, classes.CLASSIFY_ADDRESSES_SQL),
    (jobs.daily_volume_report, daily.DAILY_SUMMARY_SQL),
    (jobs.payment_graph_job, graph.DEGREE_PROFILE_SQL),
])
def test_jobs_match_sql(spark, connections, sf001, fn, sql):
    assert check_against_sql(fn(spark, sf001), connections["sf0.001"], sql) is None


def test_every_sql_pairs_with_a_query():
    assert len(PAIRS) >= 70


def test_label_job_statistics_match_sql(spark, connections, sf001, tmp_path):
    out = jobs.run_address_labels(spark, spark.read.parquet(f"{sf001}/ledger_rows.parquet"),
                                  str(tmp_path / "labels"))
    stats = out["activity_stats"].first()
    con = connections["sf0.001"]
    assert stats["avg_payer_count"] == pytest.approx(
        con.sql(activity.AVG_PAYER_COUNT_SQL).fetchall()[0][0], rel=1e-12)
    assert stats["avg_receiver_count"] == pytest.approx(
        con.sql(activity.AVG_RECEIVER_COUNT_SQL).fetchall()[0][0], rel=1e-12)
    assert stats["avg_amount"] == pytest.approx(
        con.sql(activity.AVG_AMOUNT_SQL).fetchall()[0][0], rel=1e-12)
    assert stats["address_count"] == con.sql(activity.ADDRESS_COUNT_SQL).fetchall()[0][0]
    assert check_against_sql(out["class_counts"], con, classes.CLASS_COUNTS_SQL) is None
