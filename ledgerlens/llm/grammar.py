"""Token ids written as Re-Pair grammars: one block of documents per row, readable at random.

A block replaces its frequent pairs of neighbouring ids by new symbols, again
and again, until new symbols stop paying or the symbol space is used up.  It
stores the remaining symbols, the rules with the lengths they expand to, and
where each document starts.  Those lengths give the place of any id without
decoding what lies before it.

Blocks are rows of a Parquet table:

=============  ==========  ====================================================
``shard``      int         Position of the file's rows in the overall order
``block``      int         Position of the block within its shard
``before``     long        Ids of the same shard before the block
``n_ids``      long        Ids in the block
``no_ids``     int         Documents at the block's start that have no id
``doc_ids``    binary      Document ids, signed 64-bit; 0 for those without
``doc_sizes``  binary      Ids per document, unsigned 32-bit
``rules``      binary      Left and right symbol of each rule, unsigned 32-bit
``rule_sizes`` binary      Ids that each rule expands to, unsigned 32-bit
``first_rule`` long        Symbol of the first rule; smaller symbols are ids
``symbols``    binary      The compressed sequence, unsigned 16- or 32-bit
``width``      int         Bytes per stored symbol
=============  ==========  ====================================================

All numbers are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.pieces import library_encoder, ragged_positions, text_slices

BLOCK_SCHEMA = ("shard int, block int, before long, n_ids long, no_ids int, doc_ids binary, doc_sizes binary, "
                "rules binary, rule_sizes binary, first_rule long, symbols binary, width int")
_BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("no_ids", pa.int32()),
    ("doc_ids", pa.binary()), ("doc_sizes", pa.binary()), ("rules", pa.binary()), ("rule_sizes", pa.binary()), ("first_rule", pa.int64()),
    ("symbols", pa.binary()), ("width", pa.int32())])

_BUCKETS = 1 << 20


def _frequent_pairs(seq: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs occurring at least ``least`` times, most frequent first, and for each position its pair's number from 1."""
    # Pairs of 16-bit symbols fit 32 bits, which halves the memory to go through.
    kind, half, factor = ((np.uint32, 16, 0x9E3779B1) if int(seq.max()) < 1 << 16 else
                          (np.uint64, 32, 0x9E3779B97F4A7C15))
    pairs = (seq[:-1].astype(kind) << kind(half)) | seq[1:]

    def bucket(of: np.ndarray) -> np.ndarray:
        return ((of * kind(factor)) >> kind(2 * half - 20)).astype(np.int64)

    buckets = bucket(pairs)
    busy = np.bincount(buckets, minlength=_BUCKETS) >= least
    found = np.sort(pairs[busy[buckets]])
    edges = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
    found, counts = found[edges], np.diff(np.append(edges, len(found)))
    kept = np.flatnonzero(counts >= least)
    kept = kept[np.argsort(-counts[kept], kind="stable")][:most]
    rank = np.zeros(_BUCKETS, np.int32)
    chosen = found[kept]
    rank[bucket(chosen)[::-1]] = np.arange(len(chosen), 0, -1)  # of pairs sharing a bucket, the commonest
    at = rank[buckets]
    at[np.append(kind(0), chosen)[at] != pairs] = 0
    return np.stack([chosen >> kind(half), chosen & kind((1 << half) - 1)], 1).astype(np.uint32), at


def compress(ids: np.ndarray, first_rule: int, symbols: int = 1 << 16,
             least: int = 32, gain: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules that expand to ``ids``.

    Each pass replaces every pair that occurs at least ``least`` times, giving
    overlapping pairs to the more frequent one.  Passes end when one shortens
    the sequence by less than ``gain``, or when ``symbols`` are in use.
    """
    seq, rules, free = ids.astype(np.uint32), [], max(0, symbols - first_rule)
    while free and len(seq) > 1:
        pairs, at = _frequent_pairs(seq, least, -(-free // 2))
        order = np.zeros(len(at) + 2, np.int32)  # more frequent pairs rank higher
        np.subtract(free + 1, at, out=order[1:-1], where=at > 0)
        taken = np.flatnonzero((order[1:-1] > order[:-2]) & (order[1:-1] >= order[2:]))
        if len(taken) == 0:
            break
        chosen = at[taken]
        used = np.flatnonzero(np.bincount(chosen))
        number = np.zeros(used[-1] + 1, np.uint32)
        number[used] = np.arange(len(used)) + first_rule + sum(map(len, rules))
        rules.append(pairs[used - 1])
        seq[taken] = number[chosen]
        left = np.ones(len(seq), bool)
        left[taken + 1] = False
        seq, free = seq[left], free - len(used)
        if len(taken) < gain * len(left):
            break
    return seq, np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32)


def rule_sizes(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule expands to; a rule holds ids and earlier rules only."""
    sizes = np.zeros(len(rules), np.int64)
    while len(open_ := np.flatnonzero(sizes == 0)):
        inner = rules[open_].astype(np.int64) - first_rule
        parts = np.where(inner >= 0, sizes[np.maximum(inner, 0)], 1)
        done = (parts > 0).all(axis=1)
        sizes[open_[done]] = parts[done].sum(axis=1)
    return sizes


class Grammar:
    """Reads ids back from a compressed sequence, whole or by position.

    ``sizes`` are the lengths the rules expand to.  They tell where every
    symbol's ids lie.  Rules are expanded once, so a read only copies the ids
    of the symbols it needs.
    """

    def __init__(self, symbols: np.ndarray, rules: np.ndarray, first_rule: int, sizes: np.ndarray) -> None:
        self.symbols, self.rules, self.first_rule = symbols.astype(np.int64), rules, first_rule
        # The ids themselves, then those of every rule, and where each symbol's begin.
        own, sizes = np.arange(first_rule), sizes.astype(np.int64)
        self.expanded = np.concatenate([own.astype(np.uint32), self._expand(np.arange(len(rules)) + first_rule)])
        self.starts = np.concatenate([own, first_rule + np.cumsum(sizes) - sizes])
        self.lengths = np.concatenate([np.ones(first_rule, np.int64), sizes])[self.symbols]
        self.ends = np.cumsum(self.lengths)

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        while len(deep := np.flatnonzero(symbols >= self.first_rule)):  # one level of the rules at a time
            times = np.ones(len(symbols), np.int64)
            times[deep] = 2
            pair = self.rules[symbols[deep] - self.first_rule]
            symbols = np.repeat(symbols, times)
            at = deep + np.arange(len(deep))
            symbols[at], symbols[at + 1] = pair[:, 0], pair[:, 1]
        return symbols.astype(np.uint32)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, expanding only the symbols that cover them."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first = int(np.searchsorted(self.ends, start, side="right"))
        last = int(np.searchsorted(self.ends, stop, side="left"))
        skipped = int(self.ends[first - 1]) if first else 0
        places = ragged_positions(self.starts[self.symbols[first:last + 1]], self.lengths[first:last + 1])
        return self.expanded[places[start - skipped:stop - skipped]]


def _block(shard: int, number: int, before: int, docs: list[int | None], sizes: list[int],
           ids: bytes, first_rule: int) -> pa.RecordBatch:
    all_ids = np.frombuffer(ids, "<u4")
    base = max(first_rule, int(all_ids.max()) + 1 if len(all_ids) else 0)
    # Symbols fit 16 bits unless the vocabulary leaves them too little room.
    symbols, rules = compress(all_ids, base, 1 << 16 if base < 60_000 else base + (1 << 16))
    width = 2 if base + len(rules) <= 1 << 16 else 4
    return pa.RecordBatch.from_pylist([{
        "shard": shard, "block": number, "before": before, "n_ids": len(all_ids),
        "no_ids": docs.count(None), "doc_ids": np.array([d or 0 for d in docs], "<i8").tobytes(), "doc_sizes": np.array(sizes, "<u4").tobytes(),
        "rules": rules.astype("<u4").tobytes(), "first_rule": base,
        "rule_sizes": rule_sizes(rules, base).astype("<u4").tobytes(),
        "symbols": symbols.astype(f"<u{width}").tobytes(), "width": width}], _BLOCK_ARROW)


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                       vocabulary: int = 50_257, block_ids: int = 2_000_000) -> None:
    """Write the ids of ``docs(doc_id, text)`` to ``path`` in ascending ``doc_id`` order.

    NULL text counts as empty; ``end_id`` closes every document.  Rows with
    equal ``doc_id`` follow each other, and rows without one come first.  Other columns are ignored.  Range
    partitioning orders the documents without a single task seeing them all.
    Blocks hold whole documents and about ``block_ids`` ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file)
        shard, number = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        held, sizes, parts, count, before = [], [], [], 0, 0
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in text_slices(texts):
                for key, ids in zip(keys[part], encoder(texts[part])):
                    held.append(key)
                    sizes.append(len(ids) // 4 + 1)
                    parts += [ids, end]
                    count += sizes[-1]
                    if count >= block_ids:
                        yield _block(shard, number, before, held, sizes, b"".join(parts), vocabulary)
                        before, number = before + count, number + 1
                        held, sizes, parts, count = [], [], [], 0
        if held:
            yield _block(shard, number, before, held, sizes, b"".join(parts), vocabulary)

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, BLOCK_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def read_grammar(row: dict) -> Grammar:
    """The grammar of one row of a block table."""
    return Grammar(np.frombuffer(row["symbols"], f"<u{row['width']}"),
                   np.frombuffer(row["rules"], "<u4").reshape(-1, 2), row["first_rule"],
                   np.frombuffer(row["rule_sizes"], "<u4"))


def read_documents(blocks: DataFrame) -> DataFrame:
    """One row per document of a block table: place, size and checksum of its ids.

    Returns ``(doc_id, start, n_tokens, ids_crc32)``; ``start`` counts the ids
    of all documents before it over all shards.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                grammar = read_grammar(row)
                sizes = np.frombuffer(row["doc_sizes"], "<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                ids = grammar.read(0, row["n_ids"]).astype("<u4")
                crcs = [zlib.crc32(ids[e - n:e].tobytes()) for e, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), row["shard"], np.int32)),
                     pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=np.arange(len(sizes)) < row["no_ids"]),
                     pa.array(ends - sizes + row["before"]), pa.array(sizes),
                     pa.array(crcs, pa.int64())],
                    ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per shard gives the ids of all earlier shards.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("earlier"))
    return (blocks.mapInArrow(decode, "shard int, doc_id long, start long, n_tokens long, ids_crc32 long")
            .join(F.broadcast(earlier), "shard")
            .select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32"))
