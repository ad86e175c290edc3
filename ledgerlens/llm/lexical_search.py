"""Ranked search for many queries at once, which compute what they share only once.

Every query is a set of terms.  Sets of terms that several queries hold are
mined beforehand: the pair that most queries hold becomes a new symbol, and so
on with terms and symbols.  The symbols form a graph in which every query is a short
sum.  A task adds up each shared symbol once for all its documents and lets
all queries that hold it use the sum.

Queries come in blocks of bounded size.  For each block the documents are read
once to count its terms.  The counts are stored, give the statistics of the
whole table, and are then scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import shared_dir

RESULTS = 50
# Terms of the queries that are evaluated together, with repeats between queries.
BLOCK_TERMS = 50_000
# Symbols of a query among which shared pairs are looked for.
PAIRED = 48
# Numbers held at a time by the sums of shared symbols (64 MB).
HELD = 8_000_000

# Letters and digits stay, in lower case, as do all bytes above 127; the rest parts terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and characters outside ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class SharedSums:
    """A graph of shared term sets: symbol ``terms + i`` is the sum of the two symbols ``pairs[i]``.

    ``sums`` lists the symbols of each query.
    """

    def __init__(self, queries: list[list[int]], terms: int) -> None:
        self.sums = [list(q) for q in queries]
        self.terms, self.pairs = terms, []
        while True:
            users = Counter(s for q in self.sums for s in q)
            # The commonest symbols come first, and pairs are counted among those.
            self.sums = [sorted(q, key=lambda s: (-users[s], s)) for q in self.sums]
            found = Counter(pair for q in self.sums
                            for pair in combinations([s for s in q[:PAIRED] if users[s] > 1], 2))
            names: dict[int, tuple[int, int]] = {}  # of a pair's first symbol, the second and their sum
            taken: set[int] = set()
            for (a, b), n in found.most_common():
                if n < 2:
                    break
                if a not in taken and b not in taken:
                    names[a] = b, terms + len(self.pairs)
                    self.pairs.append((a, b))
                    taken |= {a, b}
            if not names:
                return
            self.sums = [self._shorter(q, names) for q in self.sums]

    @staticmethod
    def _shorter(query: list[int], names: dict[int, tuple[int, int]]) -> list[int]:
        own = set(query)
        for s in query:
            other, both = names.get(s, (None, None))
            if other in own:
                own = (own - {s, other}) | {both}
        return list(own)

    def scores(self, owner: np.ndarray, term: np.ndarray, value: np.ndarray, docs: int) -> Iterator[np.ndarray]:
        """The score of every document for each query, given the documents' terms and their values."""
        order = np.argsort(term, kind="stable")
        owner, value = owner[order], value[order]
        starts = np.searchsorted(term[order], np.arange(self.terms + 1)).tolist()
        shared: list[np.ndarray] = []

        def total(symbols: Iterable[int]) -> np.ndarray:
            out = np.zeros(docs, np.int64)
            for s in symbols:
                if s < self.terms:  # a document holds a term once in this list
                    out[owner[starts[s]:starts[s + 1]]] += value[starts[s]:starts[s + 1]]
                else:
                    out += shared[s - self.terms]
            return out

        for pair in self.pairs:
            shared.append(total(pair))
        return map(total, self.sums)


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Query ids with their distinct terms, in blocks of about ``BLOCK_TERMS`` terms."""
    ids, terms, held = [], [], 0
    rows = queries.groupBy("item_id").agg(F.collect_list(F.col("text").cast("string")).alias("texts"))
    for row in rows.toLocalIterator():
        own = sorted({t for text in row.texts for t in split_terms(text)})
        ids.append(row.item_id)
        terms.append(own)
        held += len(own)
        if held >= BLOCK_TERMS:
            yield ids, terms
            ids, terms, held = [], [], 0
    if held:
        yield ids, terms


def _count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)`` for every document with a term: all its terms, and those in ``numbers``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, lengths, ends, terms, counts = [], [], [0], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = split_terms(text.as_py())
                if own:
                    known = Counter(filter(None, map(numbers.get, own)))
                    keys.append(key)
                    lengths.append(len(own))
                    terms += known.keys()
                    counts += known.values()
                    ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))],
                ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


def _holders(counts: DataFrame, terms: int) -> np.ndarray:
    """For each term, the number of documents that hold it; every task adds up its own first."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms + 1, np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms + 1)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["term", "docs"])

    out = np.zeros(terms + 1, np.int64)
    for row in counts.select("terms").mapInArrow(tally, "term long, docs long").groupBy("term").agg(
            F.sum("docs").alias("docs")).collect():
        out[row.term] = row.docs
    return out


def _best(ids: np.ndarray, missing: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, missing, -scores))[:k]


def _rank_block(counts: DataFrame, ids: list, graph: SharedSums, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every query: ``(query, doc_id, score)``."""
    stats = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    docs, total = stats[0], stats[1] or 1
    holders = _holders(counts, graph.terms - 1)
    weights = np.array([floor(1000 * log((2 * docs + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
    step = max(16, HELD // (len(graph.pairs) + 1))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per query: ids, whether they are missing, and scores.
        best = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))] * len(ids)
        for batch in batches:
            for low in range(0, batch.num_rows, step):
                own = batch.slice(low, step)
                sizes = own.column(2).value_lengths().to_numpy()
                owner = np.repeat(np.arange(len(sizes)), sizes)
                length = 50 + 50 * own.column(1).to_numpy() * docs // total
                term, tf = own.column(2).flatten().to_numpy(), own.column(3).flatten().to_numpy().astype(np.int64)
                value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[owner]))
                missing = own.column(0).is_null().to_numpy(zero_copy_only=False)
                keys = own.column(0).fill_null(0).to_numpy()
                for q, scores in enumerate(graph.scores(owner, term, value, len(sizes))):
                    held = best[q]
                    hit = np.flatnonzero(scores >= (held[2][-1] if len(held[2]) == k else 1))
                    if len(hit):
                        held = [np.append(x, y[hit]) for x, y in zip(held, (keys, missing, scores))]
                        top = _best(*held, k)
                        best[q] = tuple(x[top] for x in held)
        sizes = [len(x[0]) for x in best]
        keys, missing, scores = (np.concatenate([x[i] for x in best]) for i in range(3))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(ids)), sizes)), pa.array(keys, mask=missing), pa.array(scores)],
            ["query", "doc_id", "score"])

    return counts.mapInArrow(rank, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents of ``docs(doc_id, text)`` for each row of ``queries(item_id, text)``.

    Returns ``(item_id, rank, doc_id, score)``: only scores above 0, highest
    first, ties to the smaller ``doc_id`` (NULL last).  A document scores for
    each distinct term it shares with the query: more for rare terms, for
    repeats, and in short documents.  Query rows with the same ``item_id``
    count as one query.  NULL and empty texts have no terms, repeated
    documents are ranked like any others, and other columns are ignored.
    """
    spark = docs.sparkSession
    kind = queries.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for ids, terms in _query_blocks(queries):
        # Numbers start at 1; 0 stands for no term.
        numbers = {t: i for i, t in enumerate(sorted({t for own in terms for t in own}), 1)}
        graph = SharedSums([[numbers[t] for t in own] for own in terms], len(numbers) + 1)
        path = shared_dir(spark, "term-counts")
        _count_terms(docs, numbers).write.parquet(path)
        ranked = _rank_block(spark.read.parquet(path), ids, graph, k)
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {kind}")
        found = found.unionByName(ranked.join(F.broadcast(names), "query").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
