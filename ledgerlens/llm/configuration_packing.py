"""Packing into few training sequences, by a linear program over the ways to fill one.

Documents longer than a sequence are cut into full sequences and a shorter
first piece.  What matters about a piece is its length alone, so the problem
shrinks to a histogram with one count per length, whatever the size of the
corpus.  A filling is a set of lengths that fits in a sequence.  The linear
program asks for the fewest fillings that cover the histogram.

Multiplicative weights solve it.  Every length has a price; dynamic
programming finds the fillings worth most, and lengths that these cover too
rarely become dearer.  The prices also bound from below how many sequences any
packing needs.  The shares found are rounded down, and the pieces that remain
are placed by best fit.

Every piece has a rank among those of its length.  Ranks are dealt to the
places of the chosen fillings, so pieces find their sequences without meeting.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import shared_dir
from ledgerlens.llm.pieces import library_encoder, text_slices

# Rounds of the multiplicative weights, how fast prices move, and how far from
# the best a filling may be to count as a solution of a round; noise of the prices.
ROUNDS = 24
RATE = 0.2
SLACK = 0.02
NOISE = 0.001
# The program is solved anew for what is left while it places at least this share.
LEAST_USED = 0.1


class Fillings:
    """The fillings worth most at given prices: for every room up to ``window``, its best value."""

    def __init__(self, lengths: np.ndarray, prices: np.ndarray, window: int) -> None:
        self.lengths, self.prices, self.window = lengths, prices, window
        self.value = np.zeros(window + 1)
        self.last = np.full(window + 1, -1)  # the length that the best filling of a room ends with
        fitting = np.searchsorted(lengths, np.arange(window + 1), side="right").tolist()
        for room in range(1, window + 1):
            if n := fitting[room]:
                worth = self.value[room - lengths[:n]] + prices[:n]
                at = int(worth.argmax())
                self.value[room], self.last[room] = worth[at], at

    def with_each(self) -> np.ndarray:
        """For every length, the value of the best filling that holds it."""
        return self.prices + self.value[self.window - self.lengths]

    def coverage(self, chosen: np.ndarray, share: np.ndarray) -> np.ndarray:
        """How often each length occurs if the best filling with each ``chosen`` length is used ``share`` times."""
        out = np.bincount(chosen, share, len(self.lengths))
        room = self.window - self.lengths[chosen]
        while len(room):
            item = self.last[room]
            open_ = item >= 0
            item, room, share = item[open_], room[open_], share[open_]
            out += np.bincount(item, share, len(self.lengths))
            room = room - self.lengths[item]
        return out

    def holding(self, item: int) -> Counter:
        """The best filling that holds a length, as lengths' numbers and how often each occurs."""
        out, room = Counter([item]), self.window - int(self.lengths[item])
        while (item := int(self.last[room])) >= 0:
            out[item] += 1
            room -= int(self.lengths[item])
        return out


@dataclass
class Program:
    """A solution of the linear program: shares of fillings, and a bound for every packing.

    Each round adds its fillings, the lengths they were chosen for and how many
    sequences should hold the filling of each.
    """

    bound: float = 0.0
    rounds: list[tuple[Fillings, np.ndarray, np.ndarray]] = field(default_factory=list)


def solve_program(lengths: np.ndarray, counts: np.ndarray, window: int) -> Program:
    """The fewest fillings, in fractions, that cover ``counts`` pieces of the ascending ``lengths``.

    No packing needs fewer sequences than the histogram's value at any prices,
    divided by the most that one filling can be worth.
    """
    program, prices = Program(), lengths / window
    rng = np.random.default_rng(11)
    for _ in range(ROUNDS):
        # Many fillings are worth the same; the noise lets every round find others.
        fillings = Fillings(lengths, prices * (1 + NOISE * rng.random(len(prices))), window)
        top = fillings.value[window]
        program.bound = max(program.bound, float(counts @ fillings.prices) / top)
        chosen = np.flatnonzero(fillings.with_each() >= (1 - SLACK) * top)
        share = counts[chosen].astype(float)
        covered = fillings.coverage(chosen, share)
        scale = counts.sum() / covered.sum()
        program.rounds.append((fillings, chosen, share * scale / ROUNDS))
        # 1 where a length occurs as often as it is needed.
        prices = prices * np.exp(RATE * np.clip(1 - covered * scale / counts, -1, 1))
    return program


@dataclass
class Plan:
    """Where the pieces of each length go: runs of equal fillings, and the places they have."""

    sequences: int = 0
    # Per run of places: length, first rank, first sequence, places in a sequence, offset of the first.
    places: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    dealt: Counter = field(default_factory=Counter)

    def use(self, filling: Counter, times: int) -> None:
        """Add ``times`` sequences that hold ``filling``, a count for each length."""
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            self.places.append((length, self.dealt[length], self.sequences, n, offset))
            self.dealt[length] += n * times
            offset += n * length
        self.sequences += times

    def locate(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        table = np.array(sorted(self.places), np.int64).reshape(-1, 5)
        # Runs are found by length first and rank second.
        order = np.lexsort((np.append(np.zeros(len(table)), np.ones(len(rank))), np.append(table[:, 1], rank),
                            np.append(table[:, 0], length)))
        run = np.empty(len(order), np.int64)
        run[order] = np.cumsum(order < len(table)) - 1
        _, first, sequence, places, offset = table[run[len(table):]].T
        within = rank - first
        return sequence + within // places, offset + within % places * length


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, window: int) -> Plan:
    """Fillings that hold exactly ``counts`` pieces of each of the ascending ``lengths``.

    The program's shares are rounded down, and it is solved anew for what is
    left.  The last pieces go where they fit best, longest first.  Sequences filled alike are handled as one, so
    the plan's size depends on the number of lengths, not on that of pieces.
    """
    plan, left = Plan(), counts.astype(np.int64)
    if not len(lengths):
        return plan
    while (there := np.flatnonzero(left)).size:
        own, before = left[there], plan.sequences
        program = solve_program(lengths[there], own, window)
        # Fillings whose lengths occur too often together are used less, so that none runs out.
        room = own / np.maximum(sum(f.coverage(chosen, share) for f, chosen, share in program.rounds), own)
        for fillings, chosen, share in program.rounds:
            tight = (share >= 1) & (fillings.with_each()[chosen] >= (1 - 2 * NOISE) * fillings.value[window])
            for item, part in zip(chosen[tight].tolist(), share[tight].tolist()):
                filling = fillings.holding(item)
                times = int(part * min(room[i] for i in filling))
                times = min(times, *(int(left[there[i]]) // n for i, n in filling.items()))
                if times:
                    plan.use(Counter({int(lengths[there[i]]): n for i, n in filling.items()}), times)
                    for i, n in filling.items():
                        left[there[i]] -= n * times
        if plan.sequences - before < LEAST_USED * program.bound:
            break
    rooms: list[tuple[int, int, dict[int, int]]] = []  # room, sequences that have it, what they hold
    for at in np.flatnonzero(left)[::-1].tolist():
        length, n = int(lengths[at]), int(left[at])
        while n:
            best = bisect_left(rooms, (length,))
            if best == len(rooms):
                most = min(n, window // length)
                insort(rooms, (window - most * length, n // most, {length: most}), key=lambda r: r[0])
                n -= n // most * most
            else:
                room, times, own = rooms.pop(best)
                most = min(n, room // length)
                used = min(times, n // most)
                if used < times:
                    insort(rooms, (room, times - used, own), key=lambda r: r[0])
                insort(rooms, (room - most * length, used, own | {length: own.get(length, 0) + most}),
                       key=lambda r: r[0])
                n -= used * most
    for _, times, own in rooms:
        plan.use(Counter(own), times)
    return plan


def _cut_documents(docs: DataFrame, tokenizer_file: str, window: int, end_id: int) -> DataFrame:
    """Every piece of every document; ``at`` counts the earlier ones of its length in its ``part``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        seen = np.zeros(window + 1, np.int64)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for own in text_slices(texts):
                rows = []
                for key, ids in zip(keys[own], encoder(texts[own])):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for piece in range(-(-total // window)):
                        stop = start + (total - start - 1) % window + 1
                        rows.append((key, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]), part,
                                     int(seen[stop - start])))
                        seen[stop - start] += 1
                        start = stop
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, at long")


_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("part", pa.int32()), ("at", pa.int64())])


def pack_whole_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of ``docs(doc_id, text)`` in as few sequences of ``window`` ids as can be.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``:
    the piece's number within its document, the ids before it, its own ids and
    their checksum, and its place.  Only documents of more than ``window`` ids
    are cut; all their pieces but the first are full.  NULL text counts as
    empty, ``end_id`` closes every document, repeated rows are packed like any
    others and other columns are ignored.

    The driver sees one count per length.
    """
    path = shared_dir(docs.sparkSession, "pieces")
    _cut_documents(docs, tokenizer_file, window, end_id).write.parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = sorted(counts.groupBy("length").agg(F.sum("n")).collect())
    plan = plan_sequences(*(np.array(c, np.int64) for c in zip(*histogram)), window) if histogram else Plan()

    # Ranks of a length go on from one part of the table to the next.
    earlier = counts.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("earlier"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.locate(batch["length"].to_numpy(), batch["rank"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return (pieces.join(earlier, ["length", "part"])
            .select(*names[:5], (F.col("at") + F.col("earlier")).alias("rank"))
            .mapInArrow(locate, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                "sequence_id long, offset long"))
