"""Packing by fillings, ranked search and the conversation trie against brute-force versions.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import configuration_packing, grammar, lexical_search, prefix_trie
from ledgerlens.llm.pieces import PieceCache, default_tokenizer, library_encoder

TEXTS = [None, "", "  ", "one two", "a " * 700, "Two, two; THREE", "x" * 5000, "one two", "Über über 3d", "a\x00b"]


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdef") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    return [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)]


def test_sequences_hold_every_piece_once(spark):
    from tokenizers import Tokenizer

    texts = TEXTS + made_up_texts(60)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, at long, part string").repartition(3)
    rows = configuration_packing.pack_whole_documents(docs, default_tokenizer(), window=64).collect()
    library = Tokenizer.from_file(default_tokenizer())
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for i, own in enumerate(ids):
        lengths = [n for _, _, n in sorted(pieces[i])]
        assert [p for p, _, _ in sorted(pieces[i])] == list(range(len(lengths)))
        assert sum(lengths) == len(own) and all(n == 64 for n in lengths[1:])
        assert [s for _, s, _ in sorted(pieces[i])] == [sum(lengths[:k]) for k in range(len(lengths))]
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= math.ceil(sum(map(len, ids)) / 64) + 1


@pytest.mark.parametrize("times", [1, 50, 1_000_000])
def test_plans_stay_near_the_bound_and_small(times):
    """The number of sequences is close to the least possible; the plan doesn't grow with the counts."""
    rng = np.random.default_rng(3)
    lengths, counts = np.unique(rng.integers(1, 257, 3000), return_counts=True)
    counts = counts * times
    plan = configuration_packing.plan_sequences(lengths, counts, 256)
    bound = configuration_packing.solve_program(lengths, counts, 256).bound
    assert dict(plan.dealt) == dict(zip(lengths.tolist(), counts.tolist()))
    assert bound <= plan.sequences <= 1.02 * bound + 2
    assert len(plan.places) < 20_000


def test_lengths_that_cannot_share_a_sequence():
    plan = configuration_packing.plan_sequences(np.array([60, 70]), np.array([5, 4]), 100)
    assert plan.sequences == 9
    sequence, offset = plan.locate(np.array([60] * 5 + [70] * 4), np.array([0, 1, 2, 3, 4, 0, 1, 2, 3]))
    assert sorted(sequence.tolist()) == list(range(9)) and not offset.any()


def brute_force_ranking(docs: list[tuple], queries: dict[int, set[str]], k: int) -> set[tuple]:
    def terms(text: str | None) -> list[str]:
        return [re.sub("[A-Z]+", lambda m: m[0].lower(), t)
                for t in re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")]

    held = [(i, own) for i, text in docs if (own := Counter(terms(text)))]
    total = sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = set()
    for query, texts in queries.items():
        scores = []
        for i, own in held:
            length = 50 + 50 * own.total() * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 20 * length))
                        for t in {t for text in texts for t in terms(text)} if t in own)
            if score > 0:
                scores.append((-score, i))
        out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 20])
def test_ranking_equals_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "HELD", 100)  # documents are scored in several steps
    docs = list(enumerate(TEXTS + made_up_texts(150) + made_up_texts(5)))
    queries = [(i, t) for i, t in enumerate(["One two", None, "!", "3d Über", *made_up_texts(12)])] + [(0, "three")]
    frame = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, n long, score long")
    found = lexical_search.rank_documents(frame.repartition(3), spark.createDataFrame(
        queries, "item_id long, text string"), 7).collect()
    wanted = defaultdict(set)
    for i, text in queries:
        wanted[i].add(text)
    assert {tuple(r) for r in found} == brute_force_ranking(docs, wanted, 7) and len(found) > 50


def test_documents_without_id_are_ranked_last(spark):
    docs = spark.createDataFrame([(None, "aa b"), (3, "aa b"), (4, "c d"), (5, "e f")], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "aa")], "item_id string, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.rank_documents(docs, queries).orderBy("rank").collect()
            ] == [("q", 1, 3), ("q", 2, None)]


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), Counter()
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children.update(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node],
             saved[node], hashlib.sha256(",".join(
                 str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, own in members.items()}


@pytest.mark.parametrize("segment", [prefix_trie.SEGMENT, 2, 1])
def test_trie_equals_brute_force(spark, monkeypatch, segment):
    """Conversations of up to 23 turns with long common openings, cut into short segments."""
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    rng = random.Random(6)
    made: dict[int, list[tuple[str, str]]] = {7: [("user", "hi")]}
    for c in rng.sample(range(5, 400), 40):
        opening = rng.choice(list(made.values()))
        made[c] = opening[:rng.randint(0, 20)] + [
            (rng.choice(["user", "", "us"]), rng.choice(["", "er", "ja ü"])) for _ in range(rng.randint(0, 4))]
        made[c] = made[c] or [("user", "")]
    rows = [(c, None if i == 0 else i, role or None, text or None, "x")
            for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x")],
                                  "conv_id long, turn long, role string, text string, name string")
    found = {tuple(r) for r in prefix_trie.conversation_trie(frame).collect()}
    assert found == brute_force_trie(made)


def test_many_conversations_that_end_alike(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_TEXT", 3)
    ends = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 120), ("b", 9)], "name string, conv_id long")
    want = {k: hashlib.sha256(t.encode()).hexdigest() for k, t in (("a", ",".join(map(str, range(50)))), ("b", "9,120"))}
    assert {r.name: r.ends_sha256 for r in prefix_trie.id_digests(ends.repartition(5)).collect()} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert configuration_packing.pack_whole_documents(docs, default_tokenizer()).count() == 0
    assert lexical_search.rank_documents(docs, queries).count() == 0
    assert lexical_search.rank_documents(queries.withColumnRenamed("item_id", "doc_id"), queries.limit(0)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.conversation_trie(turns).count() == 0


def test_plain_pieces_are_encoded_once_and_like_whole_texts():
    from tokenizers import Tokenizer

    asked = []

    def encode_piece(piece):
        asked.append(piece)
        return piece.encode("utf-32-le")

    cache = PieceCache(lambda texts: [list(map(ord, t)) for t in texts], encode_piece)
    assert cache(["a b a", "c b b", None]) == ["a b a".encode("utf-32-le"), "c b b".encode("utf-32-le"), b""]
    assert sorted(asked) == [" a", " b", "a", "c"]

    # Made-up words that mix letters, signs, digits, line ends and contractions.
    texts = ["".join(random.Random(i).choices("aZé b.'s\n09½_中。́– \t", k=40)) for i in range(3000)]
    library = Tokenizer.from_file(default_tokenizer())
    expected = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert library_encoder(default_tokenizer())(texts) == expected


@pytest.mark.parametrize("vocabulary", [40, 70_000])  # pairs that fit 32 bits, and pairs that don't
def test_grammar_reads_any_range_without_expanding_again(monkeypatch, vocabulary):
    ids = np.tile(np.random.default_rng(1).integers(0, vocabulary, 300), 60).astype(np.uint32)
    symbols, rules = grammar.compress(ids, vocabulary, vocabulary + 5000)
    assert len(symbols) < len(ids) / 4
    written = grammar.Grammar(symbols, rules, vocabulary, grammar.rule_sizes(rules, vocabulary))
    monkeypatch.setattr(grammar.Grammar, "_expand", None)
    for start, stop in [(0, len(ids)), (5, 5), (7, 8), (299, 1501), (len(ids) - 1, len(ids))]:
        assert np.array_equal(written.read(start, stop), ids[start:stop])
