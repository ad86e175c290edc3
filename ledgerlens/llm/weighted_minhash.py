"""Near duplicates by weighted MinHash over word shingles.

A document is a multiset of runs of five words.  Its signature keeps, for each
component, the earliest point of a random process over the shingles and their
weights, so two signatures agree in a component with the probability of their
weighted Jaccard similarity.  The weights 1, 2, 4, ... cut the weight axis into
ranges with a process of their own; a shingle only follows the ranges its
count reaches into, and points beyond the worst component so far are never
drawn.

Signatures are cut into bands.  Documents sharing a band are candidates, and
their exact multiset overlap decides.  Within a band every document is first
compared with one centre, which brings most near copies into one group.  What
is still apart is then compared with every member of the band, in cells of
bounded size: two blocks of members meet in one task, which returns one link
for two groups instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ensure_checkpoint_dir, shared_dir
from ledgerlens.llm.pieces import ragged_positions, text_slices
from ledgerlens.operators.joins import hot_by_count, hot_key_join

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
# Characters of text in one block of a band's members.
BLOCK_CHARS = 4_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _salt(number: int) -> np.uint64:
    """A number's own offset for seeds, within 64 bits."""
    return np.uint64(number * int(_GOLDEN) % 2**64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of several texts: their text's place, hash and count.

    Words are what white space separates.  A text of fewer than five words
    is one shingle; a text without words has none.
    """
    from xxhash import xxh3_64_intdigest

    split = [(t or "").split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    total = int(sizes.sum())
    words = np.fromiter((xxh3_64_intdigest(w) for ws in split for w in ws), np.uint64, total)
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(total) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = sizes[owner] - place
    runs, after = np.zeros(total, np.uint64), np.append(words, np.zeros(WORDS, np.uint64))
    for i in range(WORDS):
        runs = runs * _GOLDEN + np.where(left > i, after[i:i + total], np.uint64(0))
    kept = (left >= WORDS) | (place == 0)
    owner, runs = owner[kept], _mix(runs[kept])
    order = np.lexsort((runs, owner))
    owner, runs = owner[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    return owner[starts], runs[starts], np.diff(np.append(starts, len(runs)))


def signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int,
               components: int = BANDS * ROWS) -> np.ndarray:
    """The signature of each text: ``components`` arrival times, infinite without elements."""
    first = np.full((texts, components), np.inf)
    flat = first.reshape(-1)
    # One stream per element and weight range [low, 2 * low), the first being [0, 1).
    docs, seeds, lows, highs, tops = [], [], [], [], []
    low, high, reach = 0, 1, np.arange(len(elements))
    while len(reach):
        docs.append(owner[reach])
        seeds.append(_mix(elements[reach] + _salt(high)))
        lows.append(np.full(len(reach), float(low)))
        highs.append(np.full(len(reach), float(high)))
        tops.append(weights[reach].astype(float))
        low, high = high, high * 2
        reach = reach[weights[reach] > low]
    if not docs:
        return first
    doc, seed, low, high, top = (np.concatenate(x) for x in (docs, seeds, lows, highs, tops))
    time, step = np.zeros(len(doc)), 0
    while len(doc):
        step += 1
        draw = _mix(seed + _salt(step))
        chance = ((draw >> np.uint64(12)).astype(float) + 0.5) / 2.0**52
        time = time - np.log(chance) / (high - low)
        again = _mix(draw ^ np.uint64(0xD6E8FEB86659FD93))
        component = ((again >> np.uint64(32)) % np.uint64(components)).astype(np.int64)
        weight = low + (high - low) * ((again & np.uint64(0xFFFFFFFF)).astype(float) / 2.0**32)
        hit = weight < top  # points above the element's weight are not its own
        np.minimum.at(flat, doc[hit] * components + component[hit], time[hit])
        on = time < first.max(axis=1)[doc]
        doc, seed, low, high, top, time = (x[on] for x in (doc, seed, low, high, top, time))
    return first


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One number per band of each signature."""
    bits = signature.view(np.uint64).reshape(len(signature), BANDS, ROWS)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for i in range(ROWS):
        out = _mix(out * _GOLDEN + bits[:, :, i])
    return out.view(np.int64)


def _sign(docs: DataFrame) -> DataFrame:
    """``(doc_id, words, bands)``: a digest of the words and the band hashes; NULL without words."""
    from hashlib import blake2b

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in text_slices(texts, 700_000):
                own = texts[part]
                owner, elements, weights = shingles(own)
                bands = band_hashes(signatures(owner, elements, weights, len(own)))
                full = np.bincount(owner, minlength=len(own)) > 0
                words = [blake2b(" ".join(t.split()).encode(), digest_size=16).digest() if f else None
                         for t, f in zip(own, full)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], pa.array(words, pa.binary()),
                     pa.array([b if f else None for b, f in zip(bands, full)], pa.list_(pa.int64()))],
                    ["doc_id", "words", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, words binary, bands array<long>")


def _overlaps(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Adds ``linked`` to ``pairs(a, b)``: whether the weighted Jaccard similarity reaches ``least``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, left, right = (c.to_pylist() for c in batch.columns)
            for part in text_slices(left, 500_000):
                both = left[part] + right[part]
                owner, elements, weights = shingles(both)
                n = len(both) // 2
                pair = owner % n
                order = np.lexsort((elements, pair))
                pair, elements, weights = pair[order], elements[order], weights[order]
                same = (pair[1:] == pair[:-1]) & (elements[1:] == elements[:-1])
                common = np.bincount(pair[1:][same], np.minimum(weights[1:], weights[:-1])[same], n)
                total = np.bincount(pair, weights, n) - common
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[part], pa.int64()), pa.array(b[part], pa.int64()),
                     pa.array(common >= least * total - 1e-9)], ["a", "b", "linked"])

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    return (pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
            .mapInArrow(compare, "a long, b long, linked boolean"))


def cell_links(members: list[tuple[int, int, bool, bool, str]], least: float) -> Iterator[tuple[int, int]]:
    """One link for every two groups of a cell that a pair of its texts connects.

    Members are ``(id, group, asks, answers, text)``.  Each that asks is
    compared with all that answer and are not in its group by then.
    """
    ids, group, asks, answers, texts = zip(*members)
    group, answers = np.array(group), np.array(answers)
    # Word lists of a whole cell would take most of its memory, so texts are cut slice by slice.
    parts = [(part.start, *shingles(texts[part])) for part in text_slices(texts, 500_000)]
    owner = np.concatenate([start + own for start, own, _, _ in parts])
    elements, weights = (np.concatenate([part[i] for part in parts]) for i in (2, 3))
    # The second occurrence of a shingle is an element of its own, so sets can stand for multisets.
    times = ragged_positions(np.zeros(len(weights), np.int64), weights).astype(np.uint64)
    sizes = np.bincount(owner, weights, len(ids)).astype(np.int64)
    ends = np.cumsum(sizes)
    _, element = np.unique(_mix(np.repeat(elements, weights) + times * _GOLDEN), return_inverse=True)
    own = np.zeros(len(element), bool)
    for x in np.flatnonzero(asks).tolist():
        others = answers & (group != group[x])
        if not others.any():
            continue
        mine = element[ends[x] - sizes[x]:ends[x]]
        own[mine] = True
        common = np.diff(np.append(0, np.cumsum(own[element])[ends - 1]))
        own[mine] = False
        near = np.flatnonzero(others & (common >= least * (sizes + sizes[x] - common) - 1e-9))
        joined, first = np.unique(group[near], return_index=True)
        yield from ((ids[x], ids[y]) for y in near[first].tolist())
        group[np.isin(group, joined)] = group[x]


def _links_between_groups(members: DataFrame, groups: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` between documents of ``members(band, id)`` that share a band but no group yet.

    The largest group of a band only answers; all others ask.  Askers and
    answerers are dealt into blocks, and each pair of blocks is a cell.
    """
    placed = (members.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
              .join(texts.select(F.col("doc_id").alias("id"), F.length("text").alias("size")), "id"))
    parts = placed.groupBy("band", "group").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("id")).alias("who"))
    rank = F.struct("n", -F.col("group"))
    bands = (parts.groupBy("band").agg(
        F.max_by("group", rank).alias("main"), F.max_by("size", rank).alias("main_size"), F.sum("size").alias("size"),
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.bit_xor("who").alias("who"))
        .filter("groups > 1 and n > 2")  # a band of two has compared its only pair
        # Bands with the same members need only one comparison.
        .groupBy("n", "who").agg(F.min_by(F.struct("band", "main", "main_size", "size"), "band").alias("one"))
        .select("one.band", "one.main",
                F.ceil((F.col("one.size") - F.col("one.main_size") + 1) / BLOCK_CHARS).alias("askers"),
                F.ceil((F.col("one.size") + 1) / BLOCK_CHARS).alias("answerers")))
    cells = (placed.join(bands, "band")
             .withColumn("asker", F.when(F.col("group") != F.col("main"), F.pmod(F.xxhash64("id", F.lit(1)), "askers")))
             .withColumn("answerer", F.pmod(F.xxhash64("id"), "answerers"))
             .withColumn("cell", F.explode(F.expr("""array_union(
                 transform(sequence(0, askers - 1), x -> struct(x as row, answerer as col)),
                 if(asker is null, array(),
                    transform(sequence(0, answerers - 1), x -> struct(asker as row, x as col))))""")))
             .select("band", "cell.row", "cell.col", "id", "group",
                     F.coalesce(F.col("asker") == F.col("cell.row"), F.lit(False)).alias("asks"),
                     (F.col("answerer") == F.col("cell.col")).alias("answers")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        links = chain.from_iterable(cell_links([row[3:] for row in cell], least)
                                    for _, cell in groupby(rows, key=lambda row: row[:3]))
        while some := list(islice(links, 10_000)):
            a, b = zip(*some)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (cells.join(texts.select(F.col("doc_id").alias("id"), "text"), "id")
            .select("band", "row", "col", "id", "group", "asks", "answers", "text")
            .repartition("band", "row", "col").sortWithinPartitions("band", "row", "col")
            .mapInArrow(link, "a long, b long"))


def _groups(links: DataFrame) -> DataFrame:
    """``(id, group)``: the smallest id that links lead to, for every id in ``links(a, b)``.

    Each round takes over the smallest group of all neighbours, and then that
    group's own, so long chains shrink by half.
    """
    edges = links.select(F.inline(F.array(
        *(F.struct(F.col(x).alias("id"), F.col(y).alias("next")) for x in "ab" for y in "ab")))).distinct().checkpoint()
    groups = edges.groupBy("id").agg(F.min("next").alias("group"))
    while True:
        known = groups.select(F.col("id").alias("next"), "group")
        own = F.max(F.when(F.col("id") == F.col("next"), F.col("group")))
        near = edges.join(known, "next").groupBy("id").agg(F.min("group").alias("near"), own.alias("old"))
        groups = (near.join(known.toDF("near", "group"), "near")
                  .select("id", F.least("near", "group").alias("group"), "old").checkpoint())
        if groups.filter("group != old").isEmpty():
            return groups.select("id", "group")


def near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The group of near duplicates each document belongs to.

    Returns one row per row of ``docs(doc_id, text)``: ``doc_id``,
    ``group_id`` (the smallest ``doc_id`` of the group), ``group_size`` (its
    rows) and ``kept`` (whether it is the group's first).  Documents are
    linked if the weighted Jaccard similarity of their shingles is at least
    ``least``; groups join all linked documents.  Text that is NULL or has no
    words is alone in its group.  ``doc_id`` should be unique; of rows that
    share it, all have the same verdict.  Rows without a ``doc_id`` group with
    equal words only.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = _sign(docs).checkpoint()
    # Documents of equal words are one node; copies never reach the bands.
    nodes = (signed.filter("words is not null").groupBy("words")
             .agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
             .select("words", "rows", "first.doc_id", "first.bands"))
    members = nodes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("id"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = members.join(shared, "band").checkpoint()
    # The centre of a band is its member with the most company over all bands: of copies with
    # different changes, that is the one nearest to what they were made from.
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    shared = shared.select("band", "id").join(company, "id")
    centres = shared.groupBy("band").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("centre"))
    waiting = shared.join(centres, "band").select("band", "id", "centre").checkpoint()
    # Texts of candidates only, written once for all rounds.
    path = shared_dir(docs.sparkSession, "candidates")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .join(waiting.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
     .dropDuplicates(["doc_id"]).write.parquet(path))
    texts = docs.sparkSession.read.parquet(path)
    pairs = waiting.filter("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    compared = _overlaps(pairs, texts, least).checkpoint()
    linked = compared.filter("linked").select("a", "b")
    more = _links_between_groups(waiting.select("band", "id"), _groups(linked), texts, least)
    groups = _groups(linked.unionByName(more))
    classes = (nodes.select("words", "rows", F.col("doc_id").alias("id")).join(groups, "id", "left")
               .select("words", "rows", F.coalesce("group", "id").alias("group_id")).checkpoint())
    sizes = classes.groupBy("group_id").agg(F.sum("rows").alias("group_size")).checkpoint()
    # One group, or one text, may hold a large share of all rows.
    classes = (hot_key_join(classes, sizes, "group_id", "left", hot=hot_by_count(sizes, "group_id", "group_size"))
               .withColumn("group_size", F.coalesce("group_size", "rows")).checkpoint())
    labelled = hot_key_join(signed.filter("words is not null").select("doc_id", "words"), classes, "words",
                            hot=hot_by_count(classes, "words", "rows")).select("doc_id", "group_id", "group_size")
    alone = signed.filter("words is null").select(
        "doc_id", F.col("doc_id").alias("group_id"), F.lit(1).cast("long").alias("group_size"))
    return labelled.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def drop_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; every column is kept.

    Rows without a ``doc_id`` are known by their text instead and give way to
    rows that have one.  Those of equal text stay or go together.
    """
    by_text = F.lit(1 << 62) + F.xxhash64(F.col("text").cast("string")).bitwiseAND(F.lit((1 << 61) - 1))
    known = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), by_text))
    gone = (near_duplicates(known.select(F.col("__id").alias("doc_id"), "text"), least)
            .filter("not kept").select(F.col("doc_id").alias("__id")).distinct())
    return known.join(gone, "__id", "left_anti").select(docs.columns)
