"""Approximate statistics with bounded memory per group.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task
  keeps a fixed-size register array per group and the shuffle carries
  registers, not addresses.
* Quantiles use Greenwald-Khanna summaries (``percentile_approx``) whose size
  depends on the accuracy, not on the number of rows.
* Heavy hitters are found from per-address counts, which partial
  aggregation reduces to one row per address per task before the shuffle;
  the threshold is a fraction of the total row count, computed as a scalar
  subquery in the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.addresses import legs

# Relative standard deviation of the HyperLogLog++ estimates.
ADDRESS_COUNT_RSD = 0.0075
DAILY_ACTIVE_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_address_count(t: DataFrame, rsd: float = ADDRESS_COUNT_RSD) -> DataFrame:
    """Estimated number of distinct addresses, NULL counted once: ``(approx_count)``."""
    addr = legs(t).select("address")
    return addr.agg(
        (F.approx_count_distinct("address", rsd)
         + F.max(F.col("address").isNull()).cast("int")).cast("double").alias("approx_count"))


def approx_daily_active_addresses(t: DataFrame, rsd: float = DAILY_ACTIVE_RSD) -> DataFrame:
    """Estimated distinct non-NULL addresses per day: ``(date, approx_active)``."""
    rows = legs(t.where(F.col("date").isNotNull()), date=F.col("date"))
    return rows.groupBy("date").agg(
        F.approx_count_distinct("address", rsd).cast("double").alias("approx_active"))


def approx_daily_amount_quantiles(t: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile of amounts per day: ``(date, p50, p99)``."""
    rows = t.where(F.col("date").isNotNull() & F.col("satoshis").isNotNull())
    q = F.percentile_approx("satoshis", [0.5, 0.99], accuracy)
    return (rows.groupBy("date").agg(q.alias("_q"))
            .select("date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def heavy_hitter_receivers(t: DataFrame, share: float = 0.0075) -> DataFrame:
    """Receivers taking at least ``share`` of all rows: ``(address, approx_rows)``.

    The default share sits between the 0.5% below which an address must
    not be reported and the 1% above which it must be.
    """
    total = t.select(F.count(F.lit(1))).scalar()
    counts = (t.where(F.col("receipt_address").isNotNull())
              .groupBy(F.col("receipt_address").alias("address"))
              .agg(F.count(F.lit(1)).alias("_rows")))
    return (counts.where(F.col("_rows") >= total * F.lit(share))
            .select("address", F.col("_rows").cast("double").alias("approx_rows")))
