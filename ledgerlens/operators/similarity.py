"""Payers with largely the same receivers, found without comparing all pairs.

Receivers are ordered from rare to busy.  Two payers that share at least half
of all their receivers must share one of the rarest, so payers only meet
there, and the busiest receivers hardly ever bring anyone together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import ensure_checkpoint_dir
from ledgerlens.operators.joins import fingerprint, hot_by_count, hot_key_join

# Payers with up to this many receivers meet on two of them at once.
FEW_RECEIVERS = 16


def _rare_receivers(paid: DataFrame) -> DataFrame:
    """Each payer's shared receivers with ``before``: how many of its receivers are rarer.

    ``paid`` has ``src``, ``dst`` and the payer's number of receivers ``n``.
    Receivers with one payer come first but are left out, since nobody else
    has them.  Equally rare receivers get the same ``before``.  Only one row
    per payer and rarity is ordered, so a payer of a million receivers is no
    burden.
    """
    payers = paid.groupBy("dst").agg(F.count(F.lit(1)).alias("payers"))
    shared = hot_key_join(paid, payers.where("payers > 1"), "dst", hot=hot_by_count(payers, "dst", "payers"))
    steps = shared.groupBy("src", "n", "payers").agg(F.count(F.lit(1)).alias("equal"))
    busier = Window.partitionBy("src").orderBy(F.desc("payers"))
    before = steps.select("src", "payers", (F.col("n") - F.sum("equal").over(busier)).alias("before"))
    return shared.join(before, ["src", "payers"])


def _meeting_points(rare: DataFrame) -> DataFrame:
    """Where payers meet: ``(src, n, first, second)``.

    With at least half of its receivers in common, a payer of ``n`` receivers
    has the rarest common one among its first ``n // 2 + 1``, and the second
    rarest among its first ``n // 2 + 2``.  Payers of few receivers meet on
    both, which keeps apart those that only share one busy receiver.  Sizes
    differ by a factor of two at most, so those of medium size meet both ways.
    """
    half = F.floor(F.col("n") / 2)
    one = (rare.where((F.col("n") > FEW_RECEIVERS) & (F.col("before") <= half))
           .select("src", "n", F.col("dst").alias("first"), F.lit(None).cast("binary").alias("second")))
    few = rare.where((F.col("n") <= 2 * FEW_RECEIVERS) & (F.col("before") <= half + 1))
    sets = few.groupBy("src", "n").agg(F.sort_array(F.collect_list("dst")).alias("own"))
    two = (sets.select("src", "n", "own", F.posexplode("own").alias("i", "first"))
           .select("src", "n", "first", F.explode(F.slice("own", F.col("i") + 2, F.size("own"))).alias("second")))
    return one.unionByName(two)


def similar_payers(e: DataFrame) -> DataFrame:
    """Pairs of payers that share at least half of their receivers: ``(a, b, shared, similarity)``.

    ``e`` has the edges ``(src, dst)``.  The similarity is the number of
    receivers that both pay, divided by the number that either pays.  Payers of
    fewer than 3 receivers are left out.  Parallel edges change nothing.
    """
    ensure_checkpoint_dir(e.sparkSession)
    # Fingerprints stand for addresses until the pairs are found.
    links = e.select(fingerprint("src").alias("src"), fingerprint("dst").alias("dst")).distinct().checkpoint(eager=True)
    sizes = links.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    paid = hot_key_join(links, sizes.where("n >= 3"), "src", hot=hot_by_count(sizes, "src", "n"))
    rare = _rare_receivers(paid).select("src", "n", "dst", "before").checkpoint(eager=True)
    points = _meeting_points(rare).checkpoint(eager=True)

    def side(name: str) -> DataFrame:
        return points.select(F.col("src").alias(name), F.col("n").alias(f"n_{name}"), "first", F.coalesce("second", F.lit(b"")).alias("second"))

    # Each pair once, the payer of fewer receivers first.
    smaller_first = F.struct("n_x", "x") < F.struct("n_y", "y")
    pairs = (side("x").join(side("y"), ["first", "second"])
             .where(smaller_first & (F.col("n_y") <= 2 * F.col("n_x")))
             .select("x", "y", "n_x", "n_y").distinct())
    common = (pairs.join(rare.select(F.col("src").alias("x"), "dst"), "x")
              .join(rare.select(F.col("src").alias("y"), "dst"), ["y", "dst"])
              .groupBy("x", "y", "n_x", "n_y").agg(F.count(F.lit(1)).alias("shared")))
    either = F.col("n_x") + F.col("n_y") - F.col("shared")
    similar = common.where(2 * F.col("shared") >= either).select("x", "y", "shared", (F.col("shared") / either).alias("similarity"))
    names = e.select(F.col("src").alias("name")).distinct().withColumn("key", fingerprint("name"))
    for end in ("x", "y"):
        similar = similar.join(names.select(F.col("key").alias(end), F.col("name").alias(f"{end}_name")), end).drop(end)
    return similar.select(F.least("x_name", "y_name").alias("a"), F.greatest("x_name", "y_name").alias("b"), "shared", "similarity")
