"""Address sets: exploding transfers into legs, set algebra, counts.

A transfer has two legs, the paying address and the receiving address.
Exploding each row into its two legs lets one aggregation compute
per-address statistics for both roles with a single shuffle, instead of two
aggregations and a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import PERSONAL_MAX_PAYMENTS, PERSONAL_MAX_RECEIPTS, SMALL_MAX_SATOSHIS


def legs(t: DataFrame, **carry: Column) -> DataFrame:
    """One row per (transfer, side): ``address``, ``side`` ('pay'/'receipt'), carried columns.

    ``carry`` maps output names to expressions evaluated on the transfer row,
    such as its date or amount.
    """
    def leg(addr: str, side: str) -> Column:
        return F.struct(F.col(addr).alias("address"), F.lit(side).alias("side"),
                        *[expr.alias(name) for name, expr in carry.items()])
    return t.select(F.inline(F.array(leg("pay_address", "pay"), leg("receipt_address", "receipt"))))


def all_addresses(t: DataFrame) -> DataFrame:
    """Distinct values among payers and receivers together; NULL appears once if present."""
    return legs(t).select("address").distinct()


def address_count(t: DataFrame) -> DataFrame:
    """Exact number of distinct addresses, NULL counted as one value: ``(count)``."""
    return all_addresses(t).agg(F.count(F.lit(1)).alias("count"))


def endpoint_ids(e: DataFrame) -> DataFrame:
    """Distinct sources followed by distinct destinations, not merged: ``(id)``.

    An address that both pays and receives appears twice.
    """
    srcs = e.select(F.col("src").alias("id")).distinct()
    dsts = e.select(F.col("dst").alias("id")).distinct()
    return srcs.unionByName(dsts)


def merge_address_sets(*sets: DataFrame, column: str = "address") -> DataFrame:
    """UNION DISTINCT of several one-column address sets."""
    if not sets:
        raise ValueError("need at least one set")
    cols = [s.select(F.col(s.columns[0]).alias(column)) for s in sets]
    return reduce(lambda a, b: a.unionByName(b), cols).distinct()


def exclude_addresses(addresses: DataFrame, other: DataFrame, column: str = "address") -> DataFrame:
    """EXCEPT DISTINCT: addresses not in ``other`` (NULL matches NULL)."""
    left = addresses.select(F.col(addresses.columns[0]).alias(column))
    right = other.select(F.col(other.columns[0]).alias(column))
    return left.subtract(right)


def personal_candidates(t: DataFrame, max_satoshis: int = SMALL_MAX_SATOSHIS,
                        max_payments: int = PERSONAL_MAX_PAYMENTS,
                        max_receipts: int = PERSONAL_MAX_RECEIPTS) -> DataFrame:
    """Addresses with 1..max_payments small payments and 1..max_receipts small receipts.

    Equivalent to intersecting the low-activity payers and receivers, but
    computed as one aggregation over the legs of the small transfers.  NULL
    is a value and appears if it qualifies on both sides.
    """
    small = t.where(F.col("satoshis") <= F.lit(max_satoshis))
    counts = legs(small).groupBy("address").agg(
        F.count_if(F.col("side") == "pay").alias("payments"),
        F.count_if(F.col("side") == "receipt").alias("receipts"))
    return (counts.where(F.col("payments").between(1, max_payments)
                         & F.col("receipts").between(1, max_receipts))
            .select("address"))
