"""Activity statistics over canonical transfers.

Every statistic is a grouped aggregate: Spark aggregates each partition
first (partial aggregation), so a busy address costs one partial row per
task in the shuffle rather than all its rows.  Scalar statistics are
returned as one-row DataFrames rather than collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import (
    CASINO_PREFIXES,
    PERSONAL_MAX_PAYMENTS,
    PERSONAL_MAX_RECEIPTS,
    SMALL_MAX_SATOSHIS,
)
from ledgerlens.functions.predicates import has_prefix
from ledgerlens.operators.addresses import legs
from ledgerlens.operators.filters import block_reward_transfers, small_transfers


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows: ``(count)``."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def payer_counts(t: DataFrame) -> DataFrame:
    """Rows per paying address, the missing (NULL) payer as one group: ``(address, count)``."""
    return t.groupBy(F.col("pay_address").alias("address")).agg(F.count(F.lit(1)).alias("count"))


def receiver_counts(t: DataFrame) -> DataFrame:
    """Rows per receiving address, NULL as one group: ``(address, count)``."""
    return t.groupBy(F.col("receipt_address").alias("address")).agg(
        F.count(F.lit(1)).alias("count"))


def avg_payer_count(t: DataFrame) -> DataFrame:
    """Mean rows per payer group (NULL group included): ``(avg_count)``."""
    return payer_counts(t).agg(F.avg("count").alias("avg_count"))


def avg_receiver_count(t: DataFrame) -> DataFrame:
    """Mean rows per receiver group (NULL group included): ``(avg_count)``."""
    return receiver_counts(t).agg(F.avg("count").alias("avg_count"))


def low_activity_payers(t: DataFrame, max_count: int = PERSONAL_MAX_PAYMENTS,
                        max_satoshis: int = SMALL_MAX_SATOSHIS) -> DataFrame:
    """Payers with 1..max_count small payments: ``(address, incount)``."""
    counts = small_transfers(t, max_satoshis).groupBy(F.col("pay_address").alias("address")).agg(
        F.count(F.lit(1)).alias("incount"))
    return counts.where(F.col("incount") <= max_count)


def low_activity_receivers(t: DataFrame, max_count: int = PERSONAL_MAX_RECEIPTS,
                           max_satoshis: int = SMALL_MAX_SATOSHIS) -> DataFrame:
    """Receivers with 1..max_count small receipts: ``(address, outcount)``."""
    counts = small_transfers(t, max_satoshis).groupBy(
        F.col("receipt_address").alias("address")).agg(F.count(F.lit(1)).alias("outcount"))
    return counts.where(F.col("outcount") <= max_count)


def avg_amount(t: DataFrame) -> DataFrame:
    """Mean of the non-NULL amounts, NULL if none: ``(avg_satoshis)``."""
    return t.agg(F.avg("satoshis").alias("avg_satoshis"))


def payer_amount_stats(t: DataFrame) -> DataFrame:
    """Largest, smallest, mean and total amount per payer (NULL group included)."""
    return t.groupBy(F.col("pay_address").alias("address")).agg(
        F.max("satoshis").alias("max_satoshis"),
        F.min("satoshis").alias("min_satoshis"),
        F.avg("satoshis").alias("avg_satoshis"),
        F.sum("satoshis").alias("sum_satoshis"))


def payer_amount_totals(t: DataFrame) -> DataFrame:
    """Total amount per payer, NULL if it has no amount: ``(address, sum_satoshis)``."""
    return t.groupBy(F.col("pay_address").alias("address")).agg(
        F.sum("satoshis").alias("sum_satoshis"))


def casino_activity(t: DataFrame, prefixes: Iterable[str] = CASINO_PREFIXES) -> DataFrame:
    """Rows per casino-prefixed address, per side: ``(side, address, count)``."""
    return (legs(t).where(has_prefix("address", tuple(prefixes)))
            .groupBy("side", "address").agg(F.count(F.lit(1)).alias("count")))


def pool_reward_counts(t: DataFrame) -> DataFrame:
    """Block-reward rows per receiver, casinos and the NULL receiver included."""
    return block_reward_transfers(t).groupBy(F.col("receipt_address").alias("address")).agg(
        F.count(F.lit(1)).alias("count"))


def self_transfers(t: DataFrame) -> DataFrame:
    """Addresses paying themselves: ``(address, transfers, sum_satoshis)``."""
    own = t.where(F.col("pay_address").isNotNull()
                  & (F.col("pay_address") == F.col("receipt_address")))
    return own.groupBy(F.col("pay_address").alias("address")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("satoshis").alias("sum_satoshis"))


def ranked(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps its n best rows, so nothing is sorted globally.  The rank is then
    numbered over those n rows only.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def largest_transfers(t: DataFrame, n: int | None = 20) -> DataFrame:
    """The ``n`` largest transfers: ``(rank, pay_address, receipt_address, satoshis)``.

    Ordered by amount descending, then payer and receiver ascending (NULLs
    last); rows with a NULL amount are not ranked.  With ``n=None`` every
    row is returned in that order, without a rank, as a distributed sort.
    """
    rows = t.where(F.col("satoshis").isNotNull()).select(
        "pay_address", "receipt_address", "satoshis")
    order = [F.col("satoshis").desc(), F.col("pay_address").asc_nulls_last(),
             F.col("receipt_address").asc_nulls_last()]
    if n is None:
        return rows.orderBy(*order)
    return ranked(rows, order, n)


def preview(df: DataFrame, order_by: list[str] | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` rows for the console, ordered ascending by ``order_by`` if given."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)
