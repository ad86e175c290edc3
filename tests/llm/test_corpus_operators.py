"""Corpus operators against brute-force versions and exact round trips.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import (
    backtrack_bpe,
    exact_dedup,
    grammar,
    language_spans,
    license_scan,
    nearest,
    packing,
    repeated_text,
    warc_derivatives,
    weighted_minhash,
)
from ledgerlens.llm.pieces import default_tokenizer, library_encoder

ODD = [None, "", " ", "a  b \n c\t\td  ", "<|endoftext|>x <|endoftext|> y", "I'll 'tis don't x\x1c y",
       "a" * 3000, "你好 \U0001f600 123 4567", " lead", "trail\n", "trail\n b", "\n\n a"]
SCHEMA = "doc_id long, text string, lang string, key string, band string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 400)
    changed = base.split()
    changed[200] = "otherword"
    return [*ODD, base, base, " ".join(changed), prose(2, 90) + " " + base[300:700], prose(3, 2500) + ". End.",
            "ab" * 300, "same  words", "same words"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with odd rows and with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", "k", "b") for i, t in enumerate(texts)], SCHEMA)


def library_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_both_encoders_equal_the_library(texts):
    want = library_ids(texts)
    for encode in (library_encoder(default_tokenizer()), backtrack_bpe.codec(default_tokenizer()).encode):
        for _ in range(2):  # a second time, from the cache
            assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == want


def test_round_trip_digests(docs, texts):
    rows = {r.doc_id: r for r in backtrack_bpe.round_trip(docs, default_tokenizer()).collect()}
    for i, (text, ids) in enumerate(zip(texts, library_ids(texts))):
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_grammar_reads_any_range():
    ids = np.random.default_rng(3).integers(0, 6, 50_000).astype(np.uint32)
    symbols, rules = grammar.compress(ids, 50_257)
    assert len(rules) and len(symbols) < len(ids) / 2
    read = grammar.Grammar(symbols, rules, 50_257, grammar.rule_sizes(rules, 50_257)).read
    assert (read(0, len(ids)) == ids).all() and len(read(5, 5)) == 0
    assert all((read(i, i + 77) == ids[i:i + 77]).all() for i in range(0, 49_000, 613))


def test_large_vocabularies_get_rules_and_rows_without_id_come_first(spark, tmp_path):
    rows = [(3, "a b " * 500), (None, "no id"), (None, None), (1, "x")]
    path = str(tmp_path / "blocks")
    grammar.write_token_blocks(spark.createDataFrame(rows, "doc_id long, text string"), path, default_tokenizer(),
                               vocabulary=100_000)
    blocks = spark.read.parquet(path)
    assert any(r.rules for r in blocks.collect())
    found = grammar.read_documents(blocks).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 1, 3]
    assert sorted(r.n_tokens for r in found[:2]) == [1, 1 + len(library_ids(["no id"])[0])]


def test_token_files_are_in_document_order(spark, docs, texts, tmp_path):
    path = str(tmp_path / "blocks")
    grammar.write_token_blocks(docs, path, default_tokenizer(), block_ids=300)
    start = 0
    rows = grammar.read_documents(spark.read.parquet(path)).orderBy("doc_id").collect()
    for row, ids in zip(rows, library_ids(texts), strict=True):
        ids = np.array([*ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_places_every_id_once(docs, texts):
    rows = packing.pack_documents(docs, default_tokenizer(), window=64, block_ids=500).collect()
    ids = {i: np.array([*x, 0], "<u4") for i, x in enumerate(library_ids(texts))}
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in rows)
    for key, size in (("doc_id", {i: len(x) for i, x in ids.items()}), ("sequence_id", None)):
        ends = Counter()
        for r in sorted(rows, key=lambda r: (r[key], r.start if size else r.offset)):
            assert (r.start if size else r.offset) == ends[r[key]]
            ends[r[key]] += r.length
        assert dict(ends) == size if size else max(ends.values()) <= 64


def test_best_cuts_equal_exhaustive_search():
    rng = random.Random(5)
    for _ in range(30):
        places = np.cumsum([0] + [rng.randint(1, 9) for _ in range(25)])
        fees = np.array([rng.randint(0, 6) for _ in places])
        cost = [0] * len(places)
        for j in range(1, len(places)):
            gaps = [(i, int(places[j] - places[i])) for i in range(j) if places[j] - places[i] <= 16]
            cost[j] = fees[j] + min(cost[i] + (0 if g in (2, 4, 8, 16) else 16 - g) for i, g in gaps)
        assert packing.best_cuts(places, fees, 16)[1].tolist() == cost


def test_exact_copies(docs, texts):
    normal = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    rows = {r.doc_id: r for r in exact_dedup.copy_groups(docs).collect()}
    for i, text in enumerate(normal):
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (
            normal.index(text), normal.count(text), normal.index(text) == i)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {normal.index(t) for t in normal}


def test_columns_with_names_used_inside_keep_their_values(spark):
    rows = [(1, "a", "mine", False), (2, "a", "other", True), (3, "b", "third", True)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, digest string, may_repeat boolean")
    assert {tuple(r) for r in exact_dedup.drop_copies(frame).collect()} == {rows[0], rows[2]}


def test_near_copies_without_id_keep_one_whole_text(spark):
    text = prose(4, 300).split()
    rows = [(None, " ".join(text)), (None, " ".join([*text[:150], "changed", *text[151:]])), (None, prose(5, 100))]
    kept = weighted_minhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    left = sorted(len(r.text) for r in repeated_text.remove_repeats(kept).collect())
    assert len(left) == 2 and left[0] == len(rows[2][1]) and left[1] in (len(rows[0][1]), len(rows[1][1]))


def test_long_texts_are_cut_into_overlapping_parts(monkeypatch):
    """Every passage of a long text lies in one stretch, wherever the text is cut."""
    monkeypatch.setattr(repeated_text, "SLICE_BYTES", 700)
    text = prose(3, 900)
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array([5, 6]), pa.array(["short", text])],
                                       names=["key", "hash", "text"])
    found = pa.Table.from_batches(repeated_text._find_stretches(iter([batch]))).to_pylist()
    starts = sorted(i for r in found for i in range(r["start"], r["start"] + r["passages"]))
    assert starts == list(range(len(text) - 199)) and {r["key"] for r in found} == {2}


def test_merged_blocks_stay_below_their_limit(monkeypatch):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", 5_000)
    sizes, transforms = [], repeated_text.MergedTransforms

    def measured(parts, weights):
        sizes.append(sum(map(len, parts)))
        return transforms(parts, weights)

    monkeypatch.setattr(repeated_text, "MergedTransforms", measured)
    rows = [(i // 3, i, 1, prose(i % 50, 60)[:300].encode()) for i in range(90)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["anchor", "content", "copies", "part"])
    assert sum(b.num_rows for b in repeated_text._find_repeats(iter([batch]))) == 0
    assert max(sizes) <= 5_000 and sum(sizes) == sum(len(r[3]) for r in rows)


def test_repeated_rows_keep_their_text_once(spark):
    """A table appended to itself, with and without ids, passes all stages that drop repeated text."""
    rows = [(i if i < 4 else None, prose(i + 50, 120)) for i in range(6)] + [(9, None), (None, None)]
    frame = spark.createDataFrame(rows * 2, "doc_id long, text string")
    kept = exact_dedup.drop_copies(frame)
    assert kept.count() == 7
    left = repeated_text.remove_repeats(weighted_minhash.drop_near_duplicates(kept)).collect()
    assert sorted(r.text or "" for r in left) == sorted(["", *(text for _, text in rows[:6])])


def test_near_copies(docs, texts):
    rows = {r.doc_id: r.group_id for r in weighted_minhash.near_duplicates(docs).collect()}
    base = len(ODD)
    assert sorted(i for i, g in rows.items() if g == base) == [base, base + 1, base + 2]
    assert rows[len(texts) - 1] == len(texts) - 2 and rows[0] == 0 and rows[1] == 1
    assert weighted_minhash.drop_near_duplicates(docs).count() == len(set(rows.values()))


def weighted_overlap(a: str, b: str) -> float:
    """Weighted Jaccard similarity of the five-word runs of two texts."""
    runs = [Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a.split(), b.split())]
    return (runs[0] & runs[1]).total() / (runs[0] | runs[1]).total()


def brute_force_groups(texts: list[str]) -> list[int]:
    """The smallest place that links of at least 0.8 lead to, by comparing all pairs."""
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and weighted_overlap(texts[i], texts[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def drifting_copies(copies: int) -> list[str]:
    """Made-up copies of one text, each a copy of an earlier one with two words changed."""
    rng = random.Random(5)
    made = [prose(77, 150).split()]
    while len(made) < copies:
        words = list(rng.choice(made))
        for _ in range(2):
            words[rng.randrange(len(words))] = f"new{len(made)}"
        made.append(words)
    return [" ".join(words) for words in made]


@pytest.mark.parametrize("block_chars", [weighted_minhash.BLOCK_CHARS, 20_000])
def test_no_link_is_lost_in_large_bands(spark, monkeypatch, block_chars):
    monkeypatch.setattr(weighted_minhash, "BLOCK_CHARS", block_chars)
    texts = drifting_copies(150)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in weighted_minhash.near_duplicates(frame).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force_groups(texts)


def test_near_copies_keep_rows_without_id(spark):
    rows = [(None, "a b c d e f"), (None, None), (1, "x y z"), (None, "x  y z"), (2, "")]
    found = weighted_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 1, True), (0, 0, 1, True), (0, 1, 2, False), (1, 1, 2, True), (2, 2, 1, True)]


def test_cell_links_connect_the_same_groups_as_all_pairs():
    texts = drifting_copies(60) + [prose(s, 80) for s in (1, 2)] + ["a b a b a b a b a b", "a b a b a b a b"]
    members = [(i, i, True, True, text) for i, text in enumerate(texts)]
    links = list(weighted_minhash.cell_links(members, 0.8))
    group = list(range(len(texts)))
    for a, b in links:
        assert group[a] != group[b] and weighted_overlap(texts[a], texts[b]) >= 0.8
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == brute_force_groups(texts)


def test_signatures_estimate_weighted_overlap():
    elements = np.arange(300, dtype=np.uint64)
    owner = np.repeat([0, 1], 300)
    left, right = np.full(300, 4), np.where(np.arange(300) % 2, 4, 2)
    signed = weighted_minhash.signatures(owner, np.tile(elements, 2), np.append(left, right), 2, 4000)
    assert abs((signed[0] == signed[1]).mean() - 0.75) < 0.04


def test_repeated_text_equals_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    rows = {r.doc_id: r for r in repeated_text.repeat_digests(docs).collect()}
    for i, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for j in range(len(text) - 199):
            if seen[text[j:j + 200]] > 1:
                gone[j:j + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(text), gone.sum())
        assert rows[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeated_text.remove_repeats(docs).columns == docs.columns


def test_common_line_in_many_surroundings(spark, monkeypatch):
    """No task gathers all the text around a common line, and every repeat is still found."""
    limit, line, find = 20_000, prose(900, 30)[:150], repeated_text._find_repeats

    def bounded(batches):
        batches, sizes = list(batches), Counter()
        for batch in batches:
            for anchor, part in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                sizes[anchor] += len(part)
        assert max(sizes.values(), default=0) <= limit
        yield from find(iter(batches))

    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", limit)
    monkeypatch.setattr(repeated_text, "_find_repeats", bounded)
    # Some surroundings come again, so that passages around the line repeat too.
    texts = [prose(i % 190, 50) + line + prose(i % 170 + 1000, 50) for i in range(200)]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    rows = repeated_text.repeat_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in rows.collect():
        text = texts[row.doc_id]
        gone = {j for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        kept = "".join(c for j, c in enumerate(text) if j not in gone)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 16))
    vectors[50:120] = vectors[40]  # a common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(frame, frame.vec_id % 20 == 0, 10).collect()
    assert {r.query_id for r in found} == set(range(0, 400, 20))
    hits = 0
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        own = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        hits += len(set(own) & set(np.lexsort((np.arange(400), -scores))[:10].tolist()))
    assert hits >= 0.9 * 200


def test_index_skips_most_of_many_vectors():
    """25,000 vectors without any clusters, the hardest case for an index."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(25_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    ids, tree, hits = np.arange(len(vectors)), nearest.ProjectionTree(vectors), 0
    for q in range(0, 25_000, 250):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        found, own = tree.search(vectors[q], ids, q, 20)
        assert np.allclose(own, scores[found], rtol=0, atol=1e-12) and (np.diff(own) <= 0).all()
        hits += len(set(found.tolist()) & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 2000
    assert tree.verified < 0.45 * 100 * len(vectors)


def test_languages(spark):
    """Two made-up languages with letters of their own, and a text that mixes them."""
    rng = random.Random(2)
    say = {"one": lambda: "".join(rng.choice("abcde") for _ in range(5)),
           "two": lambda: "".join(rng.choice("vwxyz") for _ in range(5))}
    rows = [(i, " ".join(say[lang]() for _ in range(60)), lang) for i in range(40) for lang in ("one", "two")]
    learn = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_spans.learn_languages(learn)
    mixed = " ".join([*(say["one"]() for _ in range(30)), *(say["two"]() for _ in range(10))])
    asked = spark.createDataFrame([(1, mixed), (2, None), (3, "12 34"), (4, "")], "doc_id long, text string")
    out = {r.doc_id: r for r in language_spans.language_spans(asked, model).collect()}
    assert [(s.first, s.words, s.lang) for s in out[1].spans] == [(0, 30, "one"), (30, 10, "two")]
    assert out[1].lang_pred == "one" and out[1].score == 0.75
    assert all(out[i].lang_pred == "und" and out[i].score == 0 for i in (2, 3, 4))
    assert [r.doc_id for r in language_spans.keep_identified(asked, model).collect()] == [1]


def test_only_learned_languages_are_identified(spark):
    """Made-up text in learned languages stays; other scripts, languages and random letters go."""
    rng = random.Random(4)

    def say(alphabet: str, words: int) -> str:
        return " ".join("".join(rng.choice(alphabet) for _ in range(5)) for _ in range(words))

    known = {"one": "abcde", "two": "vwxyz"}
    rows = [(i, say(known[lang], 60), lang) for i in range(40) for lang in known]
    model = language_spans.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [say("abcde", 50), say("vwxyz", 4), say("abcde", 20) + " " + say("vwxyz", 20),
             say("\u03b1\u03b2\u03b3\u03b4\u03b5", 50), say("klmnop", 50), say("abcdefghijklmnopqrstuvwxyz", 50)]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in language_spans.keep_identified(asked, model).collect()) == [0, 1, 2]


def test_licence_notices(spark):
    rows = [(i, prose(i, 40) + "\n" + prose(i + 500, 30)) for i in range(60)]
    rows += [(100, "Some text\nReleased under the MIT License."), (101, "Licensed under CC BY-NC 4.0."), (102, None)]
    found = license_scan.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(100, 1, "MIT"), (101, 0, "CC-BY-NC")}


def test_other_licences_are_unknown_and_sentences_are_nothing(spark):
    other = ["This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is made available under the terms of the Eclipse Public License 2.0.",
             "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
             "hereby granted.", "Licensed under the Example Public License, version 7."]
    known = {"This work is licensed under the GNU General Public License, version 3.": "GPL",
             "Licensed under the Apache License, Version 2.0.": "Apache", "Licensed under CC BY-SA 4.0.": "CC-BY-SA",
             "Licensed under CC BY 4.0.": "CC-BY", "All rights reserved.": "All rights reserved"}
    plain = ["The copy of the License is free.", "He was granted a licence to drive.", "All is well in the public park."]
    texts = [*other, *known, *plain, *(prose(i, 40) for i in range(60))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [sorted((r.text, r.family, r.probability) for r in license_scan.licence_notices(x).collect())
             for x in (frame, frame.repartition(5))]
    assert {(text, family) for text, family, _ in found[0]} == {(t, "unknown") for t in other} | set(known.items())
    assert [x[:2] for x in found[0]] == [x[:2] for x in found[1]]


def test_pages_of_open_tags_take_linear_time():
    """Made-up pages of a megabyte whose tags never end."""
    for tag in ("<script>", "<!--", "<a ", "</head ", "<p"):
        started = time.process_time()
        warc_derivatives.page_text(tag * (1_000_000 // len(tag)))
        assert time.process_time() - started < 3
    page = "a<!-- <script> -->b<SCRIPT x>c</b></script >d<style>e<head>f</head>g<!-- h"
    assert warc_derivatives.page_text(page) == "a b de g<!-- h"


def test_warc_records(spark):
    page = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n<html><head><title>T</title></head><p>A &amp; b<script>x</script><p>c"
    rows = [("<urn:uuid:1>", "http://a.example/", "2018-09-01T00:00:00Z", page), (None, None, None, None)]
    source = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary")
    out = warc_derivatives.derivative_records(source).collect()
    assert len(out) == 4
    meta, text = (next(r for r in out if r.warc_type == k and r.refers_to) for k in ("metadata", "conversion"))
    assert bytes(text.block) == b"A & b\nc" and text.refers_to == "<urn:uuid:1>"
    assert b"source-header: Server: test" in bytes(meta.block) and meta.source_digest == text.source_digest
    assert bytes(text.record).startswith(b"WARC/1.1\r\n") and b"WARC-Refers-To: <urn:uuid:1>" in bytes(text.record)


def test_warc_text_of_encoded_responses():
    """Made-up responses with the encodings and types that archives hold."""
    page = "<p>Caf\u00e9 &amp; bar</p>".encode()
    packed = gzip.compress(page)
    chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(x), x) for x in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    raw = zlib.compressobj(wbits=-15)

    def text(headers: str, payload: bytes) -> str | None:
        source = {"record_id": "r", "target_uri": "u", "warc_date": "d",
                  "block": f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + payload}
        found = [r["block"].decode() for r in warc_derivatives.derive(source) if r["warc_type"] == "conversion"]
        return found[0] if found else None

    want = "Caf\u00e9 & bar"
    assert text("Content-Encoding: gzip", packed) == want
    assert text("content-encoding: gzip\r\nTransfer-Encoding: chunked\r\nContent-Type: text/html", chunks) == want
    assert text("Content-Encoding: deflate", zlib.compress(page)) == want
    assert text("Content-Encoding: deflate", raw.compress(page) + raw.flush()) == want
    for coding, codec in (("br", "brotli"), ("zstd", "zstd")):
        assert text(f"Content-Encoding: {coding}", pa.compress(page, codec, asbytes=True)) == want
    long = prose(7, 3000)
    cut = text("Content-Encoding: br", pa.compress(long.encode(), "brotli", asbytes=True)[:-9])
    assert len(cut) > 0.9 * len(long) and long.startswith(cut)
    # Some archives store the decoded page under its old headers.
    assert text("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page) == want
    assert text("Content-Type: text/plain", b"a <b> c") == "a <b> c"
    assert text("Content-Type: image/png", b"\x89PNG\r\n\x1a\n") is None
    assert text("Server: x", b"\x89PNG\r\n\x1a\n\0\0") is None


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (exact_dedup.copy_groups, exact_dedup.drop_copies, weighted_minhash.near_duplicates,
                     repeated_text.repeat_digests, license_scan.licence_notices):
        assert operator(empty).count() == 0
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0
    model = language_spans.learn_languages(empty)
    assert language_spans.language_spans(empty, model).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest.nearest_neighbours(vectors, vectors.vec_id % 20 == 0).count() == 0


def test_a_cell_of_long_texts_takes_little_memory():
    # Half a million short words; as lists of strings they would take over 30 MB.
    texts = [" ".join(str(i * 5_000 + j % 4_900) for j in range(5_000)) for i in range(100)]
    members = [(i, i, i == 0, True, texts[max(1, i)]) for i in range(100)]
    tracemalloc.start()
    try:
        assert list(weighted_minhash.cell_links(members, 0.8)) == [(0, 1)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 66_000_000
