"""Groups of addresses among which coin can travel in a circle.

Two addresses are in one group if each can be reached from the other.  Most of
a payment graph is no circle at all but chains and fans, which would take as
many rounds as they are long if they were walked.  So the graph is contracted
first: an address with a single predecessor or successor is taken out and its
payments are drawn past it, for about a quarter of such addresses at a time.
What remains is small and dense and is searched by spreading labels.  Then the
addresses taken out get their groups, the last ones first.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import shared_dir
from ledgerlens.operators.graph import graph_vertices, hop_distance
from ledgerlens.operators.joins import hot_by_count, hot_key_join, hot_keys


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    A checkpoint would keep what Spark has inferred about the columns, which
    grows from round to round until planning takes longer than the work.
    """
    path = shared_dir(df.sparkSession, "circles")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _neighbours(edges: DataFrame) -> DataFrame:
    """Per address, its payments and receipts, and its first and last predecessor and successor."""
    sides = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("next"), F.lit(None).cast("string").alias("prev")),
        F.struct(F.col("dst").alias("id"), F.lit(None).cast("string").alias("next"), F.col("src").alias("prev")))))
    return sides.groupBy("id").agg(
        F.count("next").alias("payments"), F.count("prev").alias("receipts"),
        F.min("prev").alias("prev"), F.max("prev").alias("last_prev"),
        F.min("next").alias("next"), F.max("next").alias("last_next"))


def _contract(edges: DataFrame, neighbours: DataFrame, round_no: int) -> DataFrame:
    """One round of taking addresses out: ``(src, dst, no_src, no_dst)``.

    ``src`` and ``dst`` are the ends of what remains of each edge; ``no_src``
    and ``no_dst`` are the addresses taken out that the edge now bypasses.
    """
    def leaves(address: str) -> Column:
        # Drawn anew each round; who leaves needs a neighbour that stays.
        return F.xxhash64(address, F.lit(round_no)).bitwiseAND(1) == 1

    dead = F.col("prev").isNull() | F.col("next").isNull()
    to_prev = (F.col("prev") == F.col("last_prev")) & leaves("id") & ~leaves("prev")
    to_next = (F.col("next") == F.col("last_next")) & leaves("id") & ~leaves("next")
    fate = (F.when(dead, "dead").when(to_prev, "prev").when(to_next, "next"))
    out = (neighbours.withColumn("fate", fate).where("fate is not null")
           .withColumn("onto", F.when(F.col("fate") == "prev", F.col("prev")).otherwise(F.col("next"))))

    def known(end: str, rows: str) -> dict:
        return {"dim": out.select(F.col("id").alias(end), F.col("fate").alias(f"{end}_fate"), F.col("onto").alias(f"{end}_onto")),
                "key": end, "how": "left", "hot": hot_by_count(neighbours, "id", rows).withColumnRenamed("id", end)}

    both = hot_key_join(hot_key_join(edges, **known("src", "payments")), **known("dst", "receipts"))
    src_fate, dst_fate = F.coalesce("src_fate", F.lit("")), F.coalesce("dst_fate", F.lit(""))
    # The only edge between an address taken out and the one it is drawn past to goes.
    return both.where(~src_fate.isin("dead", "next") & ~dst_fate.isin("dead", "prev")).select(
        F.coalesce("src_onto", "src").alias("src"), F.coalesce("dst_onto", "dst").alias("dst"),
        F.when(F.col("src_onto").isNotNull(), F.col("src")).alias("no_src"),
        F.when(F.col("dst_onto").isNotNull(), F.col("dst")).alias("no_dst"))


def _spread_labels(edges: DataFrame) -> DataFrame:
    """The smallest address from which each address can be reached, or its own: ``(id, label)``."""
    hot = _written(hot_keys(edges, "src"))
    labels = _written(graph_vertices(edges).select("id", F.col("id").alias("label"), F.lit(True).alias("changed")))
    while not labels.where("changed").isEmpty():
        news = labels.where("changed").select(F.col("id").alias("src"), "label")
        passed = hot_key_join(edges, news, "src", hot=hot).select(
            F.col("dst").alias("id"), "label", F.lit(None).cast("string").alias("before"))
        labels = _written(passed.unionByName(labels.select("id", "label", F.col("label").alias("before")))
                          .groupBy("id").agg(F.min("label").alias("label"), F.max("before").alias("before"))
                          .select("id", "label", (F.col("label") < F.col("before")).alias("changed")))
    return labels.select("id", "label")


def _label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Edges whose ends have the same label; no circle uses any other."""
    ends = hot_key_join(edges, labels.select(F.col("id").alias("src"), F.col("label").alias("from")), "src")
    ends = hot_key_join(ends, labels.select(F.col("id").alias("dst"), F.col("label").alias("to")), "dst")
    return ends.where(F.col("from") == F.col("to")).select("src", "dst")


def circular_groups(e: DataFrame) -> DataFrame:
    """Every address of the edges ``(src, dst)`` with its group: ``(id, flow_group, size)``.

    ``flow_group`` is the smallest address of the group.  An address that lies
    on no circle with another one is a group of its own.

    The driver only learns whether anything is left to do.  Every round is
    written to the shared folder.
    """
    vertices = _written(graph_vertices(e))
    edges = _written(e.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    groups = vertices.limit(0).select("id", F.col("id").alias("label"))
    bypassed: list[DataFrame] = []
    for round_no in count():
        if edges.isEmpty():
            break
        neighbours = _written(_neighbours(edges))
        if not neighbours.where("prev is null or next is null or prev = last_prev or next = last_next").isEmpty():
            left = _written(_contract(edges, neighbours, round_no))
            bypassed.append(left.where("no_src is not null or no_dst is not null"))
            edges = left.where("src <> dst").select("src", "dst")
            continue
        # Whoever is reached from the smallest address and reaches it forms a group with it.
        labels = _spread_labels(edges)
        inside = _written(_label_edges(edges, labels))
        back = hop_distance(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                            labels.where("id = label").select("id"))
        found = _written(back.join(labels, "id").select("id", "label"))
        groups = groups.unionByName(found)
        rest = labels.join(found, "id", "left_anti")
        edges = _written(_label_edges(inside, rest))
    for left in reversed(bypassed):
        def named(end: str) -> DataFrame:
            return groups.select(F.col("id").alias(end), F.col("label").alias(f"{end}_group"))

        ends = hot_key_join(hot_key_join(left, named("src"), "src", "left"), named("dst"), "dst", "left")
        group = F.coalesce("src_group", "src")
        joined = (ends.where(group == F.coalesce("dst_group", "dst"))
                  .select(F.explode(F.array("no_src", "no_dst")).alias("id"), group.alias("label"))
                  .where("id is not null").distinct())
        # Each step back has more addresses than all before it, so writing them again costs little.
        groups = _written(groups.unionByName(joined))
    members = vertices.join(groups, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    sizes = members.groupBy("label").agg(F.min("id").alias("flow_group"), F.count(F.lit(1)).alias("size"))
    return hot_key_join(members, sizes, "label", hot=hot_by_count(sizes, "label", "size")).select("id", "flow_group", "size")
