"""Order-preserving packing: documents cut into training sequences at the best boundaries.

The documents of a partition form one stream of ids.  Dynamic programming
chooses where sequences end.  It may cut between documents for free, between
sentences for a small penalty and within long sentences for a larger one, and
pays for every padded position.  A sequence is padded to the full window
unless its length is a power of two.  The best earlier cut within a window is
the minimum of a sliding range, which a monotone queue yields in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.pieces import library_encoder, text_slices

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")
_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

# Penalties in padded positions: what a cut within a document costs.
SENTENCE_CUT = 4
INNER_CUT = 16
# What every sequence costs besides its padding.
PER_SEQUENCE = 8
# Distance of the possible cuts within a sentence.
INNER_STEP = 128


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest previous cut of each place, and the cost of the stream up to it.

    ``places`` ascend from 0 with gaps of at most ``window``.  A sequence from
    ``i`` to ``j`` costs its padding plus the penalty of ``j``.
    """
    n = len(places)
    exact = [()] * n  # of j, the earlier places a power of two away: those need no padding
    size = max(1, window // 8)  # shorter sequences never pay for themselves
    while size < window:  # a whole window needs none anyway
        at = np.searchsorted(places, places - size)
        hit = np.flatnonzero((places >= size) & (places[np.minimum(at, n - 1)] == places - size))
        for j, i in zip(hit.tolist(), at[hit].tolist()):
            exact[j] += (i,)
        size *= 2
    at, fee = places.tolist(), penalties.tolist()
    cost, previous = [0] * n, [0] * n
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # cost + position, which ascends, position and place
    for j in range(1, n):
        here = at[j]
        while queue[0][1] < here - window:
            queue.popleft()
        key, _, i = queue[0]
        best = key + window - here
        for k in exact[j]:
            if cost[k] < best:
                best, i = cost[k], k
        best += fee[j]
        cost[j], previous[j] = best, i
        key = best + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, j))
    return np.array(previous), np.array(cost)


def cut_places(sizes: np.ndarray, ends_sentence: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts of a stream of documents with ``sizes`` ids, and their penalties."""
    total = len(ends_sentence)
    fee = np.full(total + 1, INNER_CUT)
    sentence = np.flatnonzero(ends_sentence) + 1
    fee[sentence] = SENTENCE_CUT
    documents = np.append(0, np.cumsum(sizes))
    fee[documents] = 0
    possible = np.zeros(total + 1, bool)
    possible[::min(INNER_STEP, window)] = possible[sentence] = possible[documents] = True
    places = np.flatnonzero(possible)
    return places, fee[places] + PER_SEQUENCE


@lru_cache(maxsize=4)
def sentence_ends(tokenizer_file: str) -> np.ndarray:
    """For each id, whether its text ends a sentence or a line."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    size = tokenizer.get_vocab_size()
    texts = tokenizer.decode_batch([[i] for i in range(size)], skip_special_tokens=False)
    return np.array([t.rstrip(" \"')").endswith((".", "!", "?", "\n", "。")) for t in texts])


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0,
                   block_ids: int = 1_000_000) -> DataFrame:
    """Pieces of ``docs(doc_id, text)`` placed in sequences of at most ``window`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``ids_crc32``, ``doc_tokens`` (all ids of the
    document), ``sequence_id`` and ``offset`` within the sequence.  NULL text
    counts as empty, ``end_id`` closes every document, repeated rows are
    packed like any others and other columns are ignored.  Documents keep the
    order of the table, so nothing is shuffled; a task holds about
    ``block_ids`` ids at a time and carries its last open sequence on.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, closing = library_encoder(tokenizer_file), sentence_ends(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        # Per document still open: id, all its ids, and those placed already.
        keys, totals, placed, parts, held = [], [], [], [], 0

        def place(last: bool) -> pa.RecordBatch:
            nonlocal keys, totals, placed, parts, held, sequence
            ids = np.frombuffer(b"".join(parts), "<u4")
            sizes = np.array(totals) - np.array(placed)
            places, fees = cut_places(sizes, closing[np.minimum(ids, len(closing) - 1)], window)
            previous, cost = best_cuts(places, fees, window)
            j = len(places) - 1
            if not last:  # end where the stream so far is cheapest, within the last window
                near = np.flatnonzero(places >= places[-1] - window)
                j = int(near[np.argmin(cost[near])])
            cuts = [int(places[j])]
            while j:
                j = int(previous[j])
                cuts.append(int(places[j]))
            cuts = np.array(cuts[::-1])
            done = int(cuts[-1])
            ends = np.cumsum(sizes)
            edges = np.unique(np.concatenate([cuts, ends[ends <= done]]))
            starts, stops = edges[:-1], edges[1:]
            doc = np.searchsorted(ends, starts, side="right")
            window_no = np.searchsorted(cuts, starts, side="right") - 1
            raw = ids.tobytes()
            out = pa.RecordBatch.from_arrays([
                pa.array([keys[d] for d in doc.tolist()], pa.int64()),
                pa.array(starts - (ends - sizes)[doc] + np.array(placed)[doc], pa.int64()),
                pa.array(stops - starts, pa.int64()),
                pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), stops.tolist())],
                         pa.int64()),
                pa.array(np.array(totals)[doc], pa.int64()),
                pa.array(sequence + window_no, pa.int64()),
                pa.array(starts - cuts[window_no], pa.int64())], _NAMES)
            sequence += len(cuts) - 1
            first = int(np.searchsorted(ends, done, side="right"))
            if first < len(keys):
                placed[first] += done - int((ends - sizes)[first])
            keys, totals, placed = keys[first:], totals[first:], placed[first:]
            parts, held = [raw[4 * done:]], len(ids) - done
            return out

        for batch in batches:
            ids_of, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in text_slices(texts):
                for key, ids in zip(ids_of[part], encoder(texts[part])):
                    keys.append(key)
                    totals.append(len(ids) // 4 + 1)
                    placed.append(0)
                    parts += [ids, end]
                    held += totals[-1]
                    if held >= block_ids:
                        yield place(last=False)
        if held:
            yield place(last=True)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(pack, PIECE_SCHEMA))

