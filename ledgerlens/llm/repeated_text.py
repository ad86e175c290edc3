"""Passages that occur more than once, found by merging Burrows-Wheeler transforms.

A string of 200 bytes that occurs twice holds the same anchor both times: the
64-byte run in it with the smallest hash.  Spark brings together the
stretches of text around equal anchors, so every repeat is decided within one
group, and stretches whose anchor occurs once are never looked at again.
Equal stretches travel as one with their number.  Where a common line stands in
many different surroundings, the stretches around its anchor can outgrow a task;
their passages are then counted one by one, by hashes of all their bytes.

A task then sorts the suffixes of its stretches shard by shard and merges the
shards' Burrows-Wheeler transforms.  The transform of a shard lists what
stands before each of its sorted suffixes.  Walking through the shards in an
interleaved order and dealing each suffix's predecessor to the place of its
first symbol refines that order by one symbol.  After as many rounds as a
passage has symbols, the shards are merged as far as passages tell them apart,
though no suffix was sorted again.  Suffixes still in one block share a common
prefix of at least a passage, and a block with several of them is a repeat.

A symbol is a block of 50 bytes, told apart by its hash, so a 200-byte passage
has four.  Every byte position starts a suffix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import shared_dir
from ledgerlens.operators.joins import hot_by_count, hot_key_join

PASSAGE = 200
ANCHOR = 64
SYMBOL = 50
ROUNDS = PASSAGE // SYMBOL
# Passages in a stretch at most: as many as can hold one anchor.
LONGEST = PASSAGE - ANCHOR + 1
# Bytes of text in which a task looks for stretches at a time.
SLICE_BYTES = 1_000_000
# Most bytes of stretches that a task sorts and merges at a time, and their shards.
BLOCK_BYTES = 2_000_000
SHARDS = 4

_U = np.uint64
_LAST = _U(2**64 - 1)


_BASE = 0x9E3779B97F4A7C15


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position that has as many.

    Hashes of longer runs are put together from those of shorter ones, by the
    binary digits of ``size``.
    """
    total = len(data) - size + 1
    if total <= 0:
        return np.zeros(0, _U)
    part = (data.astype(_U) + _U(1)) * _U(0xFF51AFD7ED558CCD)
    part ^= part >> _U(32)
    out, done, width = np.zeros(total, _U), 0, 1
    while True:
        if size & width:
            out = out * _U(pow(_BASE, width, 2**64)) + part[done:done + total]
            done += width
        width *= 2
        if width > size:
            break
        half = width // 2
        longer = part[:-half] * _U(pow(_BASE, half, 2**64)) + part[half:]
        part = longer ^ (longer >> _U(29))
    out = (out ^ (out >> _U(31))) * _U(0xC4CEB9FE1A85EC53)
    return out ^ (out >> _U(33))


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, _LAST)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _recurring(hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Anchors that occur again before a window has passed, as in text that repeats itself at once."""
    width = len(hashes) - len(anchors) + 1
    # A position is an anchor if some window around it has no smaller hash.
    edge = np.full(width - 1, _LAST)
    chosen = np.flatnonzero(hashes == ~_least_in_windows(np.concatenate([edge, ~anchors, edge]), width))
    near = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (np.diff(chosen) <= width)
    return np.unique(hashes[chosen[1:][near]])


def stretches(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of several texts, which lie in ``data`` one after the other.

    A stretch joins neighbouring passages with the same anchor.  Returns each
    one's text, start within the text, number of passages, anchor, and whether
    it may hold a passage twice by itself.
    """
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    if len(data) < PASSAGE:
        return (*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    hashes = run_hashes(data, ANCHOR)
    anchors = _least_in_windows(hashes, LONGEST)
    doc = doc[:len(anchors)]
    whole = np.arange(len(anchors)) + PASSAGE <= ends[doc]
    first = np.ones(len(anchors), bool)
    first[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])
    # A text that repeats itself can keep an anchor for long; its stretches are cut.
    at = np.arange(len(anchors))
    edges = np.flatnonzero(first | ((at - np.maximum.accumulate(np.where(first, at, 0))) % LONGEST == 0))
    counts = np.diff(np.append(edges, len(anchors)))
    kept = whole[edges]
    edges, counts = edges[kept], counts[kept]
    own = anchors[edges]
    return (doc[edges], edges - (ends - sizes)[doc[edges]], counts, own.view(np.int64),
            np.isin(own, _recurring(hashes, anchors)))


class MergedTransforms:
    """Stretches of text cut into shards, their Burrows-Wheeler transforms, and the merge of those.

    Positions count the bytes of all stretches and one end mark after each.
    """

    def __init__(self, parts: list[bytes], weights: np.ndarray) -> None:
        self.data = np.frombuffer(b"\0".join([*parts, b""]), np.uint8)
        sizes = np.array([len(p) + 1 for p in parts], np.int64)
        self.ends = np.cumsum(sizes)
        self.depth = -(-int(sizes.max()) // SYMBOL)
        self.weights = np.repeat(weights, sizes)
        left = np.repeat(self.ends, sizes) - np.arange(len(self.data))
        self.first = left > np.repeat(sizes, sizes) - SYMBOL  # nothing stands a symbol before these
        # A symbol is the part of a hash that fits beside a position in 64 bits; 0 stands for none.
        self.bits = _U(len(self.data).bit_length())
        self.symbol = np.zeros(len(self.data), _U)
        runs = run_hashes(self.data, SYMBOL)
        self.symbol[:len(runs)] = np.maximum(runs >> self.bits, _U(1))
        self.symbol[left <= SYMBOL] = 0
        self.passage = left > PASSAGE

    def symbols_before(self, suffixes: np.ndarray) -> np.ndarray:
        """The transform of sorted suffixes: the symbol before each, or 0."""
        return np.where(self.first[suffixes], _U(0), self.symbol[suffixes - SYMBOL])

    def _dealt(self, symbols: np.ndarray) -> np.ndarray:
        """Places in the order of their symbols, equal symbols as they stand."""
        keys = np.sort((symbols << self.bits) | np.arange(len(symbols), dtype=_U))
        return (keys & ((_U(1) << self.bits) - _U(1))).astype(np.int64)

    def sort_shard(self, low: int, high: int) -> np.ndarray:
        """The suffixes of one shard in full order; end marks are ordered by position."""
        order = np.arange(low, high)
        for _ in range(self.depth):
            ends = np.sort(order[self.symbol[order] == 0])
            before = order[~self.first[order]] - SYMBOL
            order = np.append(ends, before[self._dealt(self.symbol[before])])
        return order

    def merge(self, shards: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes in order, and the block of common passage prefix each belongs to.

        ``interleave`` tells from which shard the next suffix comes.  A round
        reads the shards' transforms in that order and deals each entry to its
        symbol, which sorts the interleave by one more symbol.  Blocks part
        where the symbol or the block read from changes, so a block left at
        the end has a common prefix of a whole passage.
        """
        suffixes = np.concatenate(shards)
        before = self.symbols_before(suffixes)
        starts = np.cumsum([0] + [len(x) for x in shards])
        interleave = np.repeat(np.arange(len(shards), dtype=np.int8), np.diff(starts))
        block = np.zeros(len(suffixes), np.int64)
        for _ in range(ROUNDS):
            symbols = before[self._places(interleave, starts)]
            dealt = self._dealt(symbols)
            symbols, behind = symbols[dealt], block[dealt]
            new = symbols == 0  # every end is a block of its own
            new[1:] |= (symbols[1:] != symbols[:-1]) | (behind[1:] != behind[:-1])
            block, interleave = np.cumsum(new), interleave[dealt]
        return suffixes[self._places(interleave, starts)], block

    @staticmethod
    def _places(interleave: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where each suffix of an interleave stands in the shards."""
        out = np.empty(len(interleave), np.int64)
        for shard, (low, high) in enumerate(zip(starts, starts[1:])):
            out[interleave == shard] = np.arange(low, high)
        return out

    def repeated(self) -> np.ndarray:
        """For each position, whether the passage from it occurs again."""
        cuts = [0]
        for end in self.ends.tolist():
            if end - cuts[-1] >= -(-len(self.data) // SHARDS) or end == len(self.data):
                cuts.append(end)
        order, block = self.merge([self.sort_shard(a, b) for a, b in zip(cuts, cuts[1:])])
        found = np.zeros(len(self.data), bool)
        found[order] = np.bincount(block, self.weights[order])[block] > 1
        return found & self.passage


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _slices(texts: pa.Array) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Rows, offsets and bytes of texts, about ``SLICE_BYTES`` at a time.

    A long text comes in several parts, which overlap so that each of its
    passages lies whole in one of them.
    """
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        data = text.as_py() or b""
        for at in range(0, max(1, len(data) - PASSAGE + 1), SLICE_BYTES):
            rows.append(row)
            offsets.append(at)
            parts.append(data[at:at + SLICE_BYTES + PASSAGE - 1])
            size += len(parts[-1])
            if size >= SLICE_BYTES:
                yield rows, offsets, parts
                rows, offsets, parts, size = [], [], [], 0
    if rows:
        yield rows, offsets, parts


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from xxhash import xxh3_64_intdigest

    for batch in batches:
        keys, hashes, texts = batch.column(0), batch.column(1), batch.column(2).cast(pa.binary())
        for rows, offsets, own in _slices(texts):
            data, sizes = b"".join(own), np.array([len(t) for t in own], np.int64)
            doc, start, count, anchor, again = stretches(np.frombuffer(data, np.uint8), sizes)
            begin = start + (np.cumsum(sizes) - sizes)[doc]
            content = np.array([xxh3_64_intdigest(data[a:b]) for a, b in
                                zip(begin.tolist(), (begin + count + PASSAGE - 1).tolist())], _U)
            row = pa.array(np.array(rows, np.int64)[doc])
            yield pa.RecordBatch.from_arrays(
                [keys.take(row), hashes.take(row), pa.array(start + np.array(offsets, np.int64)[doc]),
                 pa.array(count, pa.int64()), pa.array(anchor, pa.int64()), pa.array(content.view(np.int64), pa.int64()),
                 pa.array(again)], ["key", "hash", "start", "passages", "anchor", "content", "again"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the stretches asked for, from rows of text and their stretches."""
    schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("copies", pa.int64()), ("part", pa.binary())])
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
        asked = batch.column(batch.schema.get_field_index("__asked"))
        rows, size = [], 0
        for text, wanted in zip(texts, asked):
            text = text.as_py()
            for x in wanted.as_py():
                part = text[x["start"]:x["start"] + x["passages"] + PASSAGE - 1]
                rows.append({"anchor": x["anchor"], "content": x["content"], "copies": x["copies"], "part": part})
                size += len(part)
            if size > BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated bytes in each stretch; rows come sorted by anchor and content."""
    names = ["anchor", "content", "low", "high"]

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        # More than one copy is as good as two.
        merged = MergedTransforms([r[3] for r in rows], np.array([min(r[2], 2) for r in rows], np.int8))
        starts, ends = _runs(merged.repeated())
        owner = np.searchsorted(merged.ends, starts, side="right")
        begin = np.append(0, merged.ends)[owner]
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][0] for i in owner.tolist()], pa.int64()),
             pa.array([rows[i][1] for i in owner.tolist()], pa.int64()),
             pa.array(starts - begin, pa.int64()), pa.array(ends - begin + PASSAGE - 1, pa.int64())], names)

    rows: list[tuple] = []
    size = first = 0  # bytes in ``rows``, and where the rows of the last anchor begin
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[:2] == rows[-1][:2]:
                continue  # rows of ``docs`` that are equal bring their stretches several times
            if rows and row[0] != rows[-1][0]:
                first = len(rows)
            if first and size + len(row[3]) > BLOCK_BYTES:
                yield settle(rows[:first])
                rows, first = rows[first:], 0
                size = sum(len(r[3]) for r in rows)
            rows.append(row)
            size += len(row[3])
    if rows:
        yield settle(rows)


def _hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each passage of the given stretches, with two hashes that stand for its bytes."""
    for batch in batches:
        for low in range(0, batch.num_rows, 2_000):
            own = batch.slice(low, 2_000)
            parts = own.column(3).to_pylist()
            data = np.frombuffer(b"".join(parts), np.uint8)
            sizes = np.array([len(p) for p in parts], np.int64)
            ends = np.cumsum(sizes)
            owner = np.repeat(np.arange(len(parts)), sizes)
            at = np.flatnonzero(np.arange(len(data)) + PASSAGE <= ends[owner])
            owner = owner[at]
            hashes = (run_hashes(x, PASSAGE)[at].view(np.int64) for x in (data, ~data))
            yield pa.RecordBatch.from_arrays(
                [*(own.column(i).take(pa.array(owner)) for i in range(3)),
                 pa.array(at - (ends - sizes)[owner], pa.int64()), *map(pa.array, hashes)],
                ["anchor", "content", "copies", "low", "one", "two"])


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared folder, so that they are computed once."""
    path = shared_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _repeats_by_passage(parts: DataFrame) -> DataFrame:
    """Repeated passages of stretches, each passage counted by itself.

    Partial counts shrink a common passage to one row per task, so no task
    needs all the stretches around one anchor.
    """
    passage = ["one", "two"]
    passages = _stored(parts.mapInArrow(
        _hash_passages, "anchor long, content long, copies long, low long, one long, two long"), "passages")
    again = _stored(passages.groupBy(passage).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
                    .filter("copies > 1"), "repeated-passages")
    return (hot_key_join(passages, again, passage, "left_semi", hot=hot_by_count(again, passage, "rows"))
            .select("anchor", "content", "low", (F.col("low") + PASSAGE).alias("high")))


def with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__spans``: where bytes of its text belong to repeated passages.

    A passage repeats if it also starts anywhere else, in the same text or
    another.  Spans (``low``, ``high``) may overlap; NULL means none.  Rows
    that share a ``doc_id`` are told apart by their text.
    """
    keyed = docs.withColumn("__key", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))).withColumn(
        "__hash", F.xxhash64(F.col("text").cast("string")))
    found = _stored(keyed.select("__key", "__hash", F.col("text").cast("string"))
                    .mapInArrow(_find_stretches, "key long, hash long, start long, passages long, anchor long, "
                                                 "content long, again boolean"), "stretches")
    # Stretches alone with their anchor go no further.
    anchors = _stored(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("rows"), F.max("again").alias("again"))
                      .filter("rows > 1 or again").select("anchor", "rows"), "anchors")
    shared = _stored(hot_key_join(found.drop("again"), anchors, "anchor", "left_semi",
                                  hot=hot_by_count(anchors, "anchor", "rows")), "shared-stretches")
    # Equal stretches travel as one; all ``first`` values of a group come from the same row.
    same = ["anchor", "content"]
    kinds = _stored(shared.groupBy(same).agg(
        F.count(F.lit(1)).alias("copies"),
        *(F.first(c).alias(c) for c in ("key", "hash", "start", "passages"))), "kinds")
    # At most one anchor for every BLOCK_BYTES of stretches, so this set can be broadcast.
    large = _stored(kinds.groupBy("anchor").agg(F.sum(F.col("passages") + PASSAGE - 1).alias("size"))
                    .filter(F.col("size") > BLOCK_BYTES).select("anchor"), "large-anchors")

    def parts(how: str) -> DataFrame:
        asked = (kinds.join(F.broadcast(large), "anchor", how)
                 .groupBy(F.col("key").alias("__key"), F.col("hash").alias("__hash"))
                 .agg(F.collect_list(F.struct("start", "passages", "anchor", "content", "copies")).alias("__asked")))
        return keyed.join(asked, ["__key", "__hash"]).mapInArrow(
            _cut_out, "anchor long, content long, copies long, part binary")

    repeats = (parts("left_anti").repartition("anchor").sortWithinPartitions("anchor", "content")
               .mapInArrow(_find_repeats, "anchor long, content long, low long, high long"))
    if not large.isEmpty():
        repeats = repeats.unionByName(_repeats_by_passage(parts("left_semi")))
    spans = _stored(repeats.groupBy(same).agg(F.collect_set(F.struct("low", "high")).alias("spans")), "spans")
    by_text = (hot_key_join(shared.select("key", "hash", "start", *same), spans, same,
                            hot=hot_by_count(kinds, same, "copies"))
               .withColumn("spans", F.transform("spans", lambda x: F.struct(
                   (F.col("start") + x["low"]).alias("low"), (F.col("start") + x["high"]).alias("high"))))
               .groupBy(F.col("key").alias("__key"), F.col("hash").alias("__hash"))
               .agg(F.flatten(F.collect_list("spans")).alias("__spans")))
    return keyed.join(by_text, ["__key", "__hash"], "left").select(*docs.columns, "__spans")


def _covered(size: int, spans: list[dict] | None) -> np.ndarray:
    change = np.zeros(size + 1, np.int64)
    for x in spans or ():
        change[x["low"]] += 1
        change[x["high"]] -= 1
    return np.cumsum(change)[:size] > 0


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What removing all repeated passages does to each text of ``docs(doc_id, text)``.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)``: bytes of
    the text in UTF-8, bytes and runs removed, and the digest of the bytes that
    stay.  NULL text counts as empty.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                data = text.as_py() or b""
                if spans.is_valid:
                    gone = _covered(len(data), spans.as_py())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    rows.append((len(data), int(gone.sum()), len(_runs(gone)[0]), hashlib.sha256(kept).hexdigest()))
                else:
                    rows.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return with_repeats(docs.select("doc_id", F.col("text").cast("string"))).mapInArrow(
        measure, f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all repeated passages cut from ``text``; every row and column is kept.

    Characters that a cut would split are removed with it.  NULL text stays NULL.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.cast(pa.binary()), spans):
            data = text.as_py()
            if data and own.is_valid:
                data = np.frombuffer(data, np.uint8)[~_covered(len(data), own.as_py())].tobytes()
            out.append(None if data is None else data.decode("utf-8", "ignore"))
        return pa.array(out, pa.string())

    marked = with_repeats(docs)
    return marked.select(*(cut(F.col("text").cast("string"), F.col("__spans")).alias("text") if c == "text"
                           else F.col(c) for c in docs.columns))
