"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of the rows makes one task do a third of the work.  ``hot_key_join``
splits the join: keys holding at least ``share`` of the rows (at most
``1 / share`` keys, so their dimension rows are a set of proven size) are
joined map-side against a broadcast of those few dimension rows, and all
other keys take the ordinary shuffle join.  The fact side appears in two
branches of one plan (three when the hot keys are counted from it); Spark
computes its shuffle once and reuses it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the rows, so there are at
# most 1 / HOT_SHARE hot keys.
HOT_SHARE = 0.001


def _threshold(total, share: float | None):
    return total * F.lit(HOT_SHARE if share is None else share)


def hot_keys(df: DataFrame, key: str | list[str], share: float | None = None) -> DataFrame:
    """Keys of ``df`` holding at least ``share`` of its rows: at most ``1 / share`` keys."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") >= _threshold(total, share)).select(key)


def hot_key_join(fact: DataFrame, dim: DataFrame, key: str | list[str], how: str = "inner",
                 share: float | None = None, hot: DataFrame | None = None) -> DataFrame:
    """``fact`` joined with ``dim`` (at most one row per key) on ``key``, hot keys split off.

    ``key`` is one column or a list of them.
    ``how`` is 'inner', 'left' or 'left_semi'.  ``hot`` is the set of hot keys (a
    ``key`` column of bounded size) when the caller already knows it, for
    example from per-key row counts kept in ``dim``; otherwise the keys
    holding ``share`` of ``fact``'s rows are used.  The result equals the
    plain join.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError("how must be 'inner', 'left' or 'left_semi'")
    hot = F.broadcast((hot_keys(fact, key, share) if hot is None else hot).select(key))
    hot_dim = dim.join(hot, key, "left_semi")
    hot_rows = fact.join(hot, key, "left_semi").join(F.broadcast(hot_dim), key, how)
    cold_rows = fact.join(hot, key, "left_anti").join(dim, key, how)
    return hot_rows.unionByName(cold_rows)


def hot_by_count(dim: DataFrame, key: str | list[str], rows: str, share: float | None = None) -> DataFrame:
    """Keys of ``dim`` whose ``rows`` count is at least ``share`` of the column's total.

    At most ``1 / share`` keys when the counts are non-negative.
    """
    total = dim.select(F.sum(rows)).scalar()
    return dim.where(F.col(rows) >= _threshold(total, share)).select(key)


def fingerprint(text: Column | str) -> Column:
    """The first 128 bits of a text's SHA-256, which stand for the text in joins and groups.

    They take less than half the room of an address and a quarter of that of a
    transaction id.  Two of a billion texts share them with a chance below 1e-20.
    """
    return F.unhex(F.substring(F.sha2(F.col(text) if isinstance(text, str) else text, 256), 1, 32))


class Outgoing:
    """Links kept by their ``src`` for a loop that follows some of them in each round.

    They are dealt out by ``src`` once, so a round only shuffles the rows that
    it follows them from.  Links of hot sources stay spread and meet those
    rows by broadcast.
    """

    def __init__(self, links: DataFrame) -> None:
        spark = links.sparkSession
        links = links.persist(StorageLevel.MEMORY_AND_DISK)
        self.hot = F.broadcast(hot_keys(links, "src").checkpoint(eager=True))
        # As many partitions as joins use, or Spark would deal them out again.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.cold_links = links.join(self.hot, "src", "left_anti").repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)
        self.hot_links = links.join(self.hot, "src", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        self.cold_links.count(), self.hot_links.count()
        links.unpersist()

    def all(self) -> DataFrame:
        """Every link."""
        return self.cold_links.unionByName(self.hot_links)

    def follow(self, reached: DataFrame) -> DataFrame:
        """The links joined with ``reached``, which has at most one row per ``src``."""
        hot = F.broadcast(reached.join(self.hot, "src", "left_semi"))
        return self.cold_links.join(reached, "src").unionByName(self.hot_links.join(hot, "src"))

    def close(self) -> None:
        self.cold_links.unpersist()
        self.hot_links.unpersist()
