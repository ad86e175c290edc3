"""Coin arrival, holding times, sessions, wallets and communities against brute-force versions.

Transfers here are made up for the tests: short addresses, a few blocks, and
one exchange that takes part in a third of all rows.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from conftest import data_root
from ledgerlens.operators import daily, graph, timeline, wallets
from ledgerlens.plans import jobs

TRANSFERS = "date date, pay_address string, receipt_address string, satoshis long, transaction_id string"
BLOCKS = "transaction_id string, block_height long, block_position long, block_time timestamp"
DAY = dt.date(2018, 8, 5)


@pytest.fixture(scope="module")
def made_up():
    """Transfers and blocks; some transactions have no block."""
    rng = random.Random(8)
    names = ["1diceA", "hot", "null", "NaN", None, *(f"a{i}" for i in range(40))]
    transfers, blocks = [], []
    for i in range(300):
        payers = rng.sample(names, rng.choice([1, 1, 1, 2, 3]))
        for _ in range(rng.randint(1, 3)):
            receiver = rng.choice(names + ["hot"] * 15)
            transfers += [(DAY, p, receiver, rng.randint(1, 3) * 10**8, f"t{i:03}") for p in payers]
        if i % 50:
            time = dt.datetime(2018, 8, 5) + dt.timedelta(hours=i // 6 * 2)
            blocks.append((f"t{i:03}", i // 6, rng.choice([i % 6, 3]), time))
    return transfers + transfers[:40], blocks


@pytest.fixture(scope="module")
def frames(spark, made_up):
    return spark.createDataFrame(made_up[0], TRANSFERS).repartition(4), spark.createDataFrame(made_up[1], BLOCKS)


def brute_force_arrivals(transfers, blocks) -> set[tuple]:
    place = {t: (h, p, t) for t, h, p, _ in blocks}
    since: dict[str, tuple] = {}
    for at in sorted(set(place.values())):
        pairs = [(s, d) for _, s, d, _, t in transfers
                 if place.get(t) == at and None not in (s, d) and "null" not in (s, d)]
        held = {s for s, _ in pairs if s.lower().startswith("1dice") or s in since}
        for s, d in pairs:
            if s in held and not d.lower().startswith("1dice"):
                since.setdefault(d, at)
    return {(a, at[0], at[2]) for a, at in since.items()}


def test_casino_coin_arrives_in_order(frames, made_up):
    found = {tuple(r) for r in timeline.coin_arrival(*frames).collect()}
    assert found == brute_force_arrivals(*made_up) and len(found) > 20


def test_coin_passes_a_chain_within_one_block(spark):
    """Positions decide within a block; a payment before the coin's arrival passes nothing on."""
    chain = ["1diceX", *(f"c{i}" for i in range(6))]
    rows = [(DAY, a, b, 1, f"t{i}") for i, (a, b) in enumerate(zip(chain, chain[1:]))]
    rows += [(DAY, "c5", "early", 1, "t8"), (DAY, "c0", "same", 1, "t0"), (DAY, "1diceX", None, 1, "t9")]
    blocks = [(f"t{i}", 5, i, None) for i in range(6)] + [("t8", 5, -1, None), ("t9", 5, 9, None)]
    found = timeline.coin_arrival(spark.createDataFrame(rows, TRANSFERS), spark.createDataFrame(blocks, BLOCKS))
    assert {tuple(r) for r in found.collect()} == {(f"c{i}", 5, f"t{i}") for i in range(6)}


def owners(transfers, column: int) -> dict[str, set[str]]:
    out = defaultdict(set)
    for row in transfers:
        if row[column] not in (None, "null", "NaN"):
            out[row[4]].add(row[column])
    return out


@pytest.mark.parametrize("span", [timeline.SPAN_BLOCKS, 1, 1000])
def test_holding_times(frames, made_up, monkeypatch, span):
    monkeypatch.setattr(timeline, "SPAN_BLOCKS", span)
    place = {t: (h, p, t) for t, h, p, _ in made_up[1]}
    paid = defaultdict(list)
    for t, own in owners(made_up[0], 1).items():
        for a in own if t in place else ():
            paid[a].append(place[t])
    want = set()
    for t, own in owners(made_up[0], 2).items():
        for a in own if t in place else ():
            later = min((x for x in paid[a] if x > place[t]), default=None)
            want.add((a, t, later and later[2], later and later[0] - place[t][0]))
    assert {tuple(r) for r in timeline.coin_holding_times(*frames).collect()} == want


def test_sessions(frames, made_up):
    time = {t: at for t, _, _, at in made_up[1]}
    paid = defaultdict(list)
    for t, own in owners(made_up[0], 1).items():
        for a in own if t in time else ():
            paid[a].append(time[t])
    want = Counter()
    for a, times in paid.items():
        times.sort()
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or (times[i] - times[i - 1]).total_seconds() > 6 * 3600:
                want[a, (times[i - 1] - times[start]).total_seconds(), i - start] += 1
                start = i
    found = Counter((r.address, (r.session_end - r.session_start).total_seconds(), r.payments)
                    for r in timeline.payer_sessions(*frames).collect())
    assert found == want


def brute_force_wallets(transfers) -> dict[str, set[str]]:
    wallet: dict[str, set[str]] = {}
    for own in owners(transfers, 1).values():
        merged = set(own).union(*(wallet.get(a, set()) for a in own))
        wallet.update(dict.fromkeys(merged, merged))
    return wallet


def few_joint_payments(transfers):
    """Transfers whose wallets stay apart: only some transactions keep more than one payer."""
    seen: dict[str, str] = {}
    return [r for r in transfers if int(r[4][1:]) % 9 == 0 or seen.setdefault(r[4], r[1] or "") == (r[1] or "")]


def test_wallets_and_their_flows(spark, made_up):
    transfers = few_joint_payments(made_up[0])
    frame = spark.createDataFrame(transfers, TRANSFERS)
    want = brute_force_wallets(transfers)
    found = wallets.wallet_clusters(frame).persist()
    assert {tuple(r) for r in found.collect()} == {(a, min(w), len(w)) for a, w in want.items()}
    assert len({min(w) for w in want.values()}) > 3

    flows = defaultdict(set)
    for _, src, dst, _, t in transfers:
        if not {src, dst} & {None, "null", "NaN"}:
            pair = min(want[src]), min(want.get(dst, {dst}))
            if pair[0] != pair[1]:
                flows[pair].add(t)
    assert {tuple(r) for r in wallets.wallet_flows(frame, found).collect()} == {(*k, len(v)) for k, v in flows.items()}

    payers, sums = owners(transfers, 1), Counter()
    for _, _, dst, amount, t in {r[:1] + (None,) + r[2:] for r in transfers}:
        if not payers[t]:
            sums["minted"] += amount
        else:
            sums["change" if dst in want[min(payers[t])] else "moved"] += amount
    report = wallets.economic_volume(frame, found).collect()
    assert [tuple(r) for r in report] == [(DAY, *(sums[k] / 10**8 for k in ("minted", "change", "moved")))]


def test_many_payers_of_one_transaction(spark):
    rows = [(DAY, f"p{i:05}", "x", 1, "t") for i in range(10_000)] + [(DAY, "p00007", "x", 1, "u"), (DAY, "q", "x", 1, "u")]
    found = wallets.wallet_clusters(spark.createDataFrame(rows, TRANSFERS))
    assert [tuple(r) for r in found.groupBy("wallet", "size").count().collect()] == [("p00000", 10_001, 10_001)]


def test_tags_spread_over_wallets(spark):
    known = spark.createDataFrame([("a", "a", 2), ("b", "a", 2), ("c", "c", 1)], "address string, wallet string, size long")
    early, late = dt.datetime(2018, 1, 1), dt.datetime(2019, 1, 1)
    tags = [("a", "casino", early), ("b", "exchange", late), ("b", None, late), ("z", "casino", late), ("z", "casino", late)]
    found, disputed = wallets.attribute_wallets(
        spark.createDataFrame(tags, "address string, kind string, tagged_at timestamp"), known)
    assert {tuple(r) for r in found.collect()} == {
        ("a", "a", "exchange", 1), ("b", "a", "exchange", 1), ("z", "z", "casino", 2)}
    assert [tuple(r) for r in disputed.collect()] == [("a", ["casino", "exchange"])]


def test_communities(spark):
    rng = random.Random(4)
    edges = [(f"v{rng.randint(0, 9) + 10 * g}", f"v{rng.randint(0, 9) + 10 * g}") for g in range(4) for _ in range(30)]
    edges += [("v1", "v11"), ("v12", "v25"), ("lone", "lone")] + [("hub", f"v{i}") for i in range(0, 40, 3)]
    votes = defaultdict(Counter)
    for a, b in edges:
        if a != b:
            votes[a][b] += 1
            votes[b][a] += 1
    label = {v: v for pair in edges for v in pair}
    for _ in range(10):
        counted = {v: Counter({label[v]: 1}) for v in label}
        for v, own in votes.items():
            for other, n in own.items():
                counted[v][label[other]] += n
        label = {v: min(c, key=lambda k: (-c[k], k)) for v, c in counted.items()}
    frame = spark.createDataFrame([(*e, 10**8) for e in edges], "src string, dst string, relationship long")
    assert {tuple(r) for r in graph.label_communities(frame).collect()} == set(label.items())


def test_totals_beyond_64_bits(spark, tmp_path):
    rows = [(DAY, "a", "b", 9 * 10**18, "t")] * 2
    frame = spark.createDataFrame(rows, TRANSFERS)
    assert int(daily.daily_sum(frame).first().Sum_satoshis) == 18 * 10**18
    stats = jobs.label_transfers(spark, frame, str(tmp_path / "labels"))["activity_stats"].first()
    assert stats.avg_amount == 9e18


def test_export_analysis_and_class_changes(spark):
    """Lines with a bad day count for labels and graph, but not for the daily report."""
    tables = os.path.join(data_root(), "sf0.001")
    changes = jobs.class_changes_job(spark, tables).collect()
    old = Counter(r["class"] for r in jobs.address_labels_job(spark, tables).collect())
    new = Counter(r["class"] for r in jobs.export_files_analysis_job(spark, tables).collect())
    for column, labels in (("old_class", old), ("new_class", new)):
        found = Counter()
        for r in changes:
            found[r[column]] += r.addresses
        del found[None]
        assert found == labels


def test_export_analysis_keeps_lines_with_a_bad_day(spark, tmp_path):
    lines = ["DTime,inputs_input_pubkey_base58,outputs_output_pubkey_base58,outputs_output_satoshis",
             "1/9/2018,a,b,100000000", "soon,c,1Lucky,5", "2/9/2018,d", ""]
    frame = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines, 1)], "file_name string, line_no long, line string")
    out = jobs.run_export_analysis(spark, frame, str(tmp_path / "out"))
    assert {tuple(r) for r in out["labels"].collect()} == {
        (a, "services_and_exchange") for a in "abc"} | {("1Lucky", "casino")}
    assert [(r["count"], r.Sum_BTC) for r in out["report"].collect()] == [(1, 1.0)]
    assert out["edges"].count() == 2 and out["vertices"].count() == 4
    assert {(r.line_no, r.line, r.reason) for r in out["quarantine"].collect()} == {
        (3, lines[2], "bad_day"), (4, lines[3], "field_count")}


def test_empty_tables(spark):
    t, blocks = spark.createDataFrame([], TRANSFERS), spark.createDataFrame([], BLOCKS)
    for found in (timeline.coin_arrival(t, blocks), timeline.coin_holding_times(t, blocks), wallets.wallet_clusters(t),
                  timeline.payer_sessions(t, blocks), timeline.address_first_seen(t, blocks)):
        assert found.count() == 0


def _paid_together(spark):
    """Made-up transfers and wallets for the test: a and b pay c twice and return change."""
    rows = [(DAY, *row) for row in (("a", "c", 5, "t1"), ("b", "c", 5, "t1"), ("a", "b", 2, "t1"), ("b", "b", 2, "t1"),
                                    ("b", "c", 7, "t2"))]
    wallets_ = spark.createDataFrame([("a", "a", 2), ("b", "a", 2)], "address string, wallet string, size long")
    return spark.createDataFrame(rows, TRANSFERS), wallets_


def test_wallet_flows_do_not_join_on_transaction_texts(spark):
    flows = wallets.wallet_flows(*_paid_together(spark))
    assert [tuple(r) for r in flows.collect()] == [("a", "c", 2)]
    assert "transaction_id" not in flows._jdf.queryExecution().optimizedPlan().toString()


def test_economic_volume_does_not_join_on_transaction_texts(spark):
    report = wallets.economic_volume(*_paid_together(spark))
    assert [tuple(r) for r in report.collect()] == [(DAY, 0.0, 2e-8, 12e-8)]
    joins = [line for line in report._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert joins and not any("transaction_id" in line for line in joins)


def test_places_are_numbers_in_the_order_of_the_chain(spark):
    # Made-up blocks: b and c share a position, and b is there twice.
    rows = [("c", 7, 0, None), ("b", 7, 0, None), ("b", 7, 0, None), ("a", 7, 1, None)]
    places = timeline._numbered_places(spark.createDataFrame(rows, BLOCKS))
    assert dict(places.dtypes)["at"] == "struct<block_height:bigint,block_position:bigint,turn:int>"
    assert [r["transaction_id"] for r in places.orderBy("at").collect()] == ["b", "c", "a"]


def test_holding_times_gather_each_transaction(frames):
    plan = timeline.coin_holding_times(*frames)._jdf.queryExecution().optimizedPlan().toString()
    groups = {re.sub(r"#\d+", "", keys) for keys in re.findall(r"Aggregate \[(.*?)\]", plan)}
    assert "transaction_id" in groups and "address, transaction_id" not in groups


def test_wallet_links_need_no_join(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(wallets, "connected_components", lambda e, v: seen.append(e) or graph.connected_components(e, v))
    found = wallets.wallet_clusters(_paid_together(spark)[0])
    assert {tuple(r) for r in found.collect()} == {("a", "a", 2), ("b", "a", 2)}
    assert "Join" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()
