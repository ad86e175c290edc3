"""Exact duplicates by two passes of a Bloom filter, in DataFrame functions only.

The first pass counts how many texts fall on each place of a filter.  A text
can have a copy only if all its places were hit more than once.  The second
pass asks the filter; only texts it can't rule out are shuffled and compared
by their full digest, and the rest pass straight through.

The filter is broadcast.  It has 32 places per text up to ``MAX_PLACES``, which
bounds it to 64 MB; beyond that more texts are shuffled, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import shared_dir
from ledgerlens.operators.joins import hot_by_count, hot_key_join

# Places of a filter: at most 64 MB as bits.
MAX_PLACES = 1 << 29
# Bits in one row of a filter, as Spark's bitmap functions cut them.
ROW_BITS = 32_768
# White space that counts as one space: space, tab, line feed to carriage return.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def normal_text(text: Column) -> Column:
    """Text with every run of white space as one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, in lowercase hex."""
    return F.sha2(normal_text(text), 256)


def _places(digest: Column, places: int) -> Column:
    """The two places of a digest in a filter, from separate parts of it."""
    first = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    second = F.conv(F.substring(digest, 16, 15), 16, 10).cast("long")
    return F.array(first % places, second % places)


def repeated_filter(digests: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """A filter of the places that several digests share, and its number of places.

    One row per 32,768 places that holds any, with a bitmap.  A digest's two
    places count once if they are the same.
    """
    places = min(MAX_PLACES, max(ROW_BITS, 32 * rows))
    hits = (digests.select(F.explode(F.array_distinct(_places(F.col("__digest"), places))).alias("place"))
            .groupBy("place").count().filter("count > 1"))
    bitmaps = (hits.groupBy(F.bitmap_bucket_number("place").alias("part"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    return bitmaps, places


def may_repeat(rows: DataFrame, bitmaps: DataFrame, places: int) -> DataFrame:
    """Adds ``__may_repeat`` to rows with a ``__digest``: false only where no other row has it.

    The filter is broadcast; its size is bounded by ``MAX_PLACES``.
    """
    asked = rows.withColumn("__places", _places(F.col("__digest"), places))
    for i in (0, 1):
        place = F.col("__places")[i]
        side = F.broadcast(bitmaps.select(F.col("part").alias(f"__part{i}"), F.col("bits").alias(f"__bits{i}")))
        position = F.bitmap_bit_position(place)
        byte = F.conv(F.hex(F.substring(F.col(f"__bits{i}"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
        asked = (asked.join(side, F.bitmap_bucket_number(place) == F.col(f"__part{i}"), "left")
                 .withColumn(f"__hit{i}", F.coalesce(
                     F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1, F.lit(False)))
                 .drop(f"__part{i}", f"__bits{i}"))
    return asked.withColumn("__may_repeat", F.col("__hit0") & F.col("__hit1")).drop("__places", "__hit0", "__hit1")


def _digest_table(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, __digest)`` written to the shared folder, so that texts are read once."""
    path = shared_dir(spark, "digests")
    docs.select("doc_id", text_digest(F.col("text")).alias("__digest")).write.parquet(path)
    return spark.read.parquet(path)


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``.  Texts are
    equal if they are the same after white space is normalised; NULL counts
    as empty.  The smallest ``doc_id`` of a group stays.  Of rows that share
    text and ``doc_id``, all count as the one that stays.  Rows without a
    ``doc_id`` stay only if their whole group has none.
    """
    spark = docs.sparkSession
    digests = _digest_table(spark, docs)
    asked = may_repeat(digests, *repeated_filter(digests, digests.count()))
    alone = asked.filter(~F.col("__may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "__digest")
    path = shared_dir(spark, "possible-copies")
    asked.filter("__may_repeat").drop("__may_repeat").write.parquet(path)
    shared = spark.read.parquet(path)
    # Partial counts shrink a hot group to one row per task; it gets its result back by broadcast.
    groups = shared.groupBy("__digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    compared = hot_key_join(shared, groups, "__digest", hot=hot_by_count(groups, "__digest", "group_size")).select("doc_id", "keep_id", "group_size", "__digest")
    return alone.unionByName(compared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("__digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without later copies of a text; every column is kept.

    The row with the smallest ``doc_id`` of each group stays; of rows that share
    it, or of a group without any ``doc_id``, one stays.  Documents that can't
    have a copy are never shuffled.
    """
    spark, columns = docs.sparkSession, docs.columns
    digests = _digest_table(spark, docs)
    bitmaps, places = repeated_filter(digests, digests.count())
    keep = (may_repeat(digests, bitmaps, places).filter("__may_repeat")
            .groupBy("__digest").agg(F.min("doc_id").alias("keep_id")))
    asked = may_repeat(docs.withColumn("__digest", text_digest(F.col("text"))), bitmaps, places)
    alone = asked.filter(~F.col("__may_repeat")).select(columns)
    first = (asked.filter("__may_repeat").alias("d")
             .join(keep.alias("k"), (F.col("d.__digest") == F.col("k.__digest"))
                   & F.col("d.doc_id").eqNullSafe(F.col("k.keep_id")), "left_semi")
             .dropDuplicates(["__digest"]).select(columns))
    return alone.unionByName(first)
