"""Exact, ordered chunks of a large table, and CSV files of bounded row count.

``assign_chunks`` numbers rows in a total order and gives row ``p`` (from 1)
chunk ``ceil(p / rows)`` without moving the table into one partition:

1. range-partition on the ordering columns and sort within partitions, with
   a deterministic per-row tie-breaker so that runs of identical rows can be
   split across partitions (one repeated row may be a third of the table);
2. checkpoint that layout (range bounds are sampled, so the layout must
   be fixed before it is used twice);
3. count rows per partition, turn the counts into starting offsets (one row
   per partition, a table whose size is the partition count), and add
   each row's offset to its index within the partition.

``write_csv_chunks`` writes each chunk as one CSV file with a header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import ensure_checkpoint_dir

CHUNK_ROWS = 5_000_000
# monotonically_increasing_id puts the partition index above bit 33.
_INDEX_BITS = 33


def _order(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def number_rows(df: DataFrame, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``_pos``, the 1-based position of each row in ``order_by`` order.

    Rows equal in every ordering column are interchangeable, so their
    relative order is fixed by their position in the input.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or max(df.rdd.getNumPartitions(),
                                int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = df.withColumn("_input_id", F.monotonically_increasing_id())
    order = _order(order_by) + [F.col("_input_id").asc()]
    laid_out = (keyed.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = laid_out.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over a table bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    return (laid_out.withColumn("_part", part).withColumn("_index", index)
            .join(F.broadcast(offsets), "_part")
            .withColumn("_pos", F.col("_offset") + F.col("_index") + 1)
            .drop("_part", "_index", "_offset", "_mid", "_input_id"))


def assign_chunks(df: DataFrame, order_by: Sequence[str], rows: int = CHUNK_ROWS) -> DataFrame:
    """All rows of ``df`` plus ``chunk``: row p (from 1, in ``order_by`` order) is in ceil(p/rows)."""
    if rows <= 0:
        raise ValueError("rows must be positive")
    numbered = number_rows(df, order_by)
    return numbered.withColumn("chunk", F.ceil(F.col("_pos") / F.lit(rows)).cast("int")).drop("_pos")


def write_csv_chunks(df: DataFrame, path: str, rows: int = CHUNK_ROWS,
                     order_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as CSV files of at most ``rows`` data rows, each with a header.

    Without ``order_by`` rows are written in any order and
    ``maxRecordsPerFile`` caps every file.  With ``order_by`` chunk ``i``
    holds rows ``(i-1)*rows+1 .. i*rows`` of that order and is written as
    one file under ``chunk=i/``.  NULL is written as an empty field.
    """
    # Spaces around a value are part of it (addresses differ by them), so keep them.
    writer_opts = {"header": "true", "escape": '"', "nullValue": "", "emptyValue": '""',
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if not order_by:
        df.write.mode("errorifexists").options(maxRecordsPerFile=rows, **writer_opts).csv(path)
        return
    numbered = number_rows(df, order_by).withColumn(
        "chunk", F.ceil(F.col("_pos") / F.lit(rows)).cast("int"))
    # One task per chunk (a chunk is at most ``rows`` rows), rows in position order.
    (numbered.repartition("chunk").sortWithinPartitions("chunk", "_pos").drop("_pos")
     .write.mode("errorifexists").partitionBy("chunk").options(**writer_opts).csv(path))
