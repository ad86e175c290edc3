"""The prefix trie of conversations: which opening turns they share, and what sharing saves.

A node stands for one sequence of opening turns.  Conversations can be of any
length, so the trie is built by cutting them.  Sequences are cut at half their
depth again and again until pieces of ``SEGMENT`` turns are left.  All pieces
are named at the same time, each from its own turns.  The name of the prefix
before a cut then follows from the halves above it, one halving at a time, and
makes the names below the cut global.  Turns with equal names are one node.

Totals travel the same way back.  What a node adds is kept in the smallest
conversation through it, summed within that conversation's pieces, grafted on
the pieces above, and added up over all conversations of each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import shared_dir
from ledgerlens.operators.joins import hot_by_count, hot_key_join

# Turns that are named together.
SEGMENT = 64
# Conversation ids that are joined to one text before it is hashed.
IDS_PER_TEXT = 10_000


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    path = shared_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, turns, turn, size)``: every turn with its place from 1 in its conversation.

    Turns are ordered by ``turn``, NULL first, then role and text.  ``turns``
    is the conversation's length, ``turn`` a digest of role and text (NULL
    counts as empty) and ``size`` the text's bytes.  Rows without ``conv_id``
    are left out.  The order comes from range partitions, so a conversation
    of any length is spread over tasks.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = (conversations.filter("conv_id is not null")
            .select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("at"), role.alias("role"),
                    text.alias("text"), F.monotonically_increasing_id().alias("row")))
    order = ["conv_id", F.col("at").asc_nulls_first(), "role", "text", "row"]
    line = _stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line"),
            _digest(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").alias("turn"),
            F.octet_length("text").cast("long").alias("size")), "turns")
    # One row for each part that a conversation lies in.
    parts = line.groupBy("conv_id", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("conv_id")
    parts = parts.select(
        "conv_id", "part", F.sum("n").over(whole).alias("turns"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first") + 1).alias("shift"))
    return line.join(parts, ["conv_id", "part"]).select(
        "conv_id", (F.col("line") + F.col("shift")).alias("place"), "turns", "turn", "size")


def _cut_names(segments: DataFrame, halvings: int) -> DataFrame:
    """The name of everything before each segment of ``(conv_id, segment, own)``.

    The halves of a piece are named first, all pieces at once, down to single
    segments.  The name before a lower half is that of the piece it belongs
    to, followed by its upper half.
    """
    if not halvings:
        return segments.select("conv_id", "segment", F.lit("").alias("before"))
    half = F.floor(F.col("segment") / 2).cast("long")
    upper = F.max(F.when(F.col("segment") % 2 == 0, F.col("own")))
    lower = F.max(F.when(F.col("segment") % 2 == 1, F.col("own")))
    pairs = _stored(segments.groupBy("conv_id", half.alias("piece")).agg(
        upper.alias("upper"), lower.alias("lower")), "halves")
    names = _cut_names(pairs.select("conv_id", F.col("piece").alias("segment"), _digest(
        "upper", F.coalesce("lower", F.lit(""))).alias("own")), halvings - 1)
    pieces = pairs.withColumnRenamed("piece", "segment").join(names, ["conv_id", "segment"])
    ends = F.array(F.struct((F.col("segment") * 2).alias("segment"), F.col("before")),
                   F.when(F.col("lower").isNotNull(), F.struct(
                       (F.col("segment") * 2 + 1).alias("segment"), _digest("before", "upper").alias("before"))))
    return (pieces.select("conv_id", F.explode(F.array_compact(ends)).alias("end"))
            .select("conv_id", "end.segment", "end.before"))


def name_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, size, name, parent)``: what each turn's whole prefix is called.

    ``turns`` has ``conv_id``, ``depth`` (from 1, without gaps), ``turn`` and
    ``size``.  Two prefixes have the same name if they hold the same turns; the
    empty prefix is called ''.
    """
    segment = F.floor((F.col("depth") - 1) / SEGMENT).cast("long")
    pieces = _stored(turns.groupBy("conv_id", segment.alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "turn", "size"))).alias("turns")), "pieces")

    def name(n: Column | int) -> Column:
        """The name after ``n`` turns of the piece."""
        return _digest("before", F.array_join(F.slice("turns.turn", F.lit(1), n), ""))

    last = pieces.agg(F.max("segment")).first()[0] or 0
    if last:
        key = ["conv_id", "segment"]
        long = pieces.filter("segment > 0").select("conv_id").distinct()
        cuts = _cut_names(
            pieces.join(long, "conv_id", "left_semi").select(*key, _digest(F.array_join("turns.turn", "")).alias("own")),
            last.bit_length())
        pieces = _stored(pieces.join(cuts, key, "left").withColumn("before", F.coalesce("before", F.lit(""))), "named")
        above = pieces.filter(F.size("turns") == SEGMENT).select(
            "conv_id", (F.col("segment") + 1).alias("segment"), name(SEGMENT).alias("above"))
        pieces = pieces.join(above, key, "left").withColumn("above", F.coalesce("above", F.lit("")))
    else:
        pieces = pieces.withColumns({"before": F.lit(""), "above": F.lit("")})
    nodes = F.transform("turns", lambda x, i: F.struct(
        x["depth"].alias("depth"), x["size"].alias("size"), name(i + 1).alias("name"),
        F.when(i == 0, F.col("above")).otherwise(name(i)).alias("parent")))
    return pieces.select("conv_id", F.explode(nodes).alias("n")).select("conv_id", "n.*")


def _by_name(batches: Iterator[pa.RecordBatch], start: Callable, close: Callable, names: list[str],
             most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Folds neighbouring rows of equal name; ``start`` gives a function that takes each row's value."""
    name, state, count, out = None, None, 0, []
    for batch in batches:
        for row_name, key, value in zip(*(c.to_pylist() for c in batch.columns)):
            if row_name != name or count == most:
                if state is not None:
                    out.append(close(name, state))
                name, state, count = row_name, start(key), 0
            state[1](value)
            count += 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
            out = []
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(close(name, state))], names)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def start(key: int) -> tuple:
        held: list[int] = []
        return key, held.append, held

    return _by_name(batches, start, lambda name, s: (name, s[0], ",".join(map(str, s[2]))),
                    ["name", "first", "ids"], IDS_PER_TEXT)


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def start(_: int) -> tuple:
        total, comma = hashlib.sha256(), []

        def add(text: str) -> None:
            total.update(("," if comma else "").encode() + text.encode())
            comma[:] = [True]

        return total, add

    return _by_name(batches, start, lambda name, s: (name, s[0].hexdigest()), ["name", "ends_sha256"])


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` values of each ``name``.

    Ranges of ids are joined to texts first, so the one task that must hash
    a name's ids in order reads few rows and holds one text at a time.
    """
    order = ["name", "conv_id"]
    texts = (ends.select("name", "conv_id", F.col("conv_id").alias("value"))
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_join_ids, "name string, first long, ids string"))
    return (texts.repartition("name").sortWithinPartitions("name", "first")
            .mapInArrow(_hash_texts, "name string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns(conv_id, depth, turn, size)``.

    ``conversations`` lists every ``conv_id`` once; those without turns belong
    to the root alone.  Returns ``conv_id`` (the smallest conversation that
    starts with the node's turns), ``depth``, ``parent_conv_id`` (NULL for the
    root), ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of
    text that need no second copy in the node's subtree) and ``ends_sha256``,
    a digest of the conversations that end at the node.  An empty table has
    no nodes.
    """
    root = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"),
                                F.lit("").alias("name"), F.lit(None).cast("string").alias("parent"))
    members = _stored(root.unionByName(name_prefixes(turns)), "members")
    nodes = members.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        F.max("parent").alias("parent"), F.count(F.lit(1)).alias("n_convs"))
    nodes = _stored(nodes, "nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("name")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = _stored(nodes.join(children, "name", "left").fillna(0, ["n_children"]), "families")

    # What each node adds lies with its smallest conversation; sums run from the deepest turn upwards.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
                       (F.col("n_children") == 0).cast("long").alias("leaf"))
    piece = F.floor(F.col("depth") / SEGMENT).cast("long").alias("piece")
    paths = members.select("conv_id", "depth", "name", piece).join(own, ["conv_id", "depth"], "left").fillna(
        0, ["saved", "leaf"])
    below = Window.partitionBy("conv_id", "piece").orderBy(F.desc("depth"))
    paths = _stored(paths.select("conv_id", "piece", "depth", "name", F.sum("saved").over(below).alias("saved"),
                                 F.sum("leaf").over(below).alias("leaves")), "paths")
    tops = paths.groupBy("conv_id", "piece").agg(F.max("saved").alias("saved"), F.max("leaves").alias("leaves"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    grafts = tops.select("conv_id", "piece", F.sum("saved").over(deeper).alias("more_saved"),
                         F.sum("leaves").over(deeper).alias("more_leaves")).filter("more_leaves is not null")
    totals = (paths.join(grafts, ["conv_id", "piece"], "left").fillna(0, ["more_saved", "more_leaves"])
              .groupBy("name").agg(F.sum(F.col("leaves") + F.col("more_leaves")).alias("n_leaves"),
                                   F.sum(F.col("saved") + F.col("more_saved")).alias("saved_tokens")))

    deepest = members.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    nothing = hashlib.sha256(b"").hexdigest()
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    linked = hot_key_join(nodes.drop("n_convs", "n_children"), parents, "parent", "left",
                          hot=hot_by_count(parents, "parent", "n_children")).select("name", "parent_conv_id")
    return (nodes.join(linked, "name").join(totals, "name").join(id_digests(deepest), "name", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """``prefix_trie`` of a table with one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    turns = ordered_turns(conversations)
    return prefix_trie(turns.withColumnRenamed("place", "depth"), turns.select("conv_id").distinct())
