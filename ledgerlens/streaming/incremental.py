"""Incremental merges of export shards into running tables.

Each shard (``source_file``) is one batch, merged in ascending name order; rows
without a shard name form a batch of their own, the first:

* the daily volume table adds each batch's per-day count and satoshi sum;
* the address activity table adds each batch's per-address counters and
  derives the class again.

A run merges all new batches in one pass: a running sum per key over the batches
gives the key's row after every batch that touched it.  The table keeps those
rows, and its current state is the last one of each key.  A batch that is
already committed is skipped, so a rerun or restart counts no shard twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import PUBLISHED_RULES
from ledgerlens.functions.parsing import parse_date, to_btc
from ledgerlens.operators import classify
from ledgerlens.operators.filters import exclude_dates
from ledgerlens.sources.ledger import canonical_transfers, drop_repeated_headers
from ledgerlens.streaming.tables import StepTable

DAILY_SCHEMA = "date date, count long, sum_satoshis decimal(38,0)"
ACTIVITY_COUNTERS = ("payments", "receipts", "small_payments", "small_receipts", "reward_receipts")
ACTIVITY_SCHEMA = f"address string, {', '.join(f'{c} long' for c in ACTIVITY_COUNTERS)}, class string"


def merge_batches(table: StepTable, raw: DataFrame, batch_column: str, schema: str, key: str,
                  counters: Sequence[str], reduce: Callable[[DataFrame], DataFrame],
                  finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                  side: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                  compact_every: int = 16) -> None:
    """Merge the batches of ``raw`` that ``table`` doesn't hold yet.

    ``reduce`` turns raw rows into one row of ``counters`` per batch and key,
    ``finish`` adds the columns derived from running counters, and ``side``
    names further row sets to keep beside the table.  Every
    ``compact_every``-th step also repeats the keys it didn't touch, so that
    reading the table needs no earlier step.
    """
    known = table.commits()
    new = (raw.select(F.col(batch_column).alias("batch")).distinct()
           .join(known.select(F.col("batch").alias("known")), F.expr("batch <=> known"), "left_anti").persist())
    if new.count():
        number = (known.agg(F.max("number")).first()[0] or 0) + 1
        whole = number % compact_every == 0
        rows = raw.join(new, F.col(batch_column).eqNullSafe(F.col("batch")), "left_semi")
        before = table.latest(schema, key).select(key, *counters, F.lit(None).cast("string").alias("batch"),
                                                  F.lit(False).alias("new"))
        added = reduce(rows).select(key, *counters, F.col(batch_column).alias("batch"), F.lit(True).alias("new"))
        order = Window.partitionBy(key).orderBy("new", "batch")
        so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        types = dict(before.dtypes)
        totals = before.unionByName(added).select(
            key, "new", F.row_number().over(order).cast("long").alias("place"),
            *(F.sum(c).over(so_far).cast(types[c]).alias(c) for c in counters))
        totals = totals if whole else totals.where("new")
        table.add(number, new, whole, rows=finish(totals.drop("new")),
                  **{name: take(rows) for name, take in (side or {}).items()})
    new.unpersist()


def daily_batches(raw: DataFrame, batch_column: str = "source_file") -> DataFrame:
    """Every batch reduced to ``(batch, date, count, sum_satoshis)`` in one aggregation.

    Rows whose day does not parse are quarantined and 31 July is left out.
    """
    t = exclude_dates(canonical_transfers(raw, keep=(batch_column,)))
    return t.groupBy(batch_column, "date").agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.col("satoshis").cast("decimal(38,0)")).alias("sum_satoshis"))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw data rows whose day does not parse (header rows excluded)."""
    return drop_repeated_headers(raw, column="DTime").where(parse_date(F.col("DTime")).isNull())


def run_daily_incremental(spark: SparkSession, raw: DataFrame, table_path: str,
                          batch_column: str = "source_file") -> DataFrame:
    """Merge every new shard of ``raw`` into the daily table; returns ``(date, count, Sum_BTC)``.

    Rows whose day does not parse are kept beside the table (see
    ``daily_quarantine``).
    """
    table = StepTable(spark, table_path)
    merge_batches(table, raw, batch_column, DAILY_SCHEMA, "date", ("count", "sum_satoshis"),
                  lambda rows: daily_batches(rows, batch_column), side={"quarantine": quarantined_rows})
    return table.latest(DAILY_SCHEMA, "date").select("date", "count", to_btc("sum_satoshis").alias("Sum_BTC"))


def daily_quarantine(spark: SparkSession, table_path: str, raw: DataFrame) -> DataFrame:
    """The quarantined rows of every merged shard, once each, with the columns of ``raw``."""
    schema = ", ".join(f"`{name}` {kind}" for name, kind in raw.dtypes)
    return StepTable(spark, table_path).read(schema, "quarantine").drop("number")


def activity_batches(raw: DataFrame, batch_column: str = "source_file") -> DataFrame:
    """Every batch reduced to per-address counters (non-NULL addresses) in one aggregation."""
    features = classify.address_features(canonical_transfers(raw, keep=(batch_column,)),
                                         PUBLISHED_RULES, activity=True, by=(batch_column,))
    return features.select(batch_column, "address", "payments", "receipts",
                           F.col("r2_pay").alias("small_payments"),
                           F.col("r2_recv").alias("small_receipts"),
                           F.col("r1_reward").alias("reward_receipts"))


def with_activity_class(counters: DataFrame) -> DataFrame:
    """Adds each address's class, derived from its counters and text by the published rules."""
    named = counters.select(
        "*", F.col("reward_receipts").alias("r1_reward"), F.col("small_payments").alias("r2_pay"),
        F.col("small_receipts").alias("r2_recv"))
    return named.select(*counters.columns, classify.class_expression(PUBLISHED_RULES).alias("class"))


def run_activity_upsert(spark: SparkSession, raw: DataFrame, table_path: str,
                        batch_column: str = "source_file", compact_every: int = 16) -> DataFrame:
    """Merge every new shard into the address activity table; returns its current rows.

    The table stores each address's counters and class as they stood after
    every shard that touched it.
    """
    table = StepTable(spark, table_path)
    merge_batches(table, raw, batch_column, ACTIVITY_SCHEMA, "address", ACTIVITY_COUNTERS,
                  lambda rows: activity_batches(rows, batch_column), with_activity_class,
                  compact_every=compact_every)
    return table.latest(ACTIVITY_SCHEMA, "address")
