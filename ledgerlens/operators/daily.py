"""Daily reports over canonical transfers.

Days are few (one row per calendar day), so each report is one aggregate
whose shuffle carries one partial row per day per task.  Rows whose day did
not parse (NULL date) are quarantined: they never count towards a day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import CASINO_PREFIXES, EXCLUDED_REPORT_DATES
from ledgerlens.functions.parsing import to_btc
from ledgerlens.functions.predicates import has_prefix
from ledgerlens.operators.addresses import legs
from ledgerlens.operators.filters import exclude_dates


def _wide_sum(amount: str) -> Column:
    """Sum of 64-bit amounts that may itself pass 64 bits."""
    return F.sum(F.col(amount).cast("decimal(38,0)"))


def daily_count(t: DataFrame, exclude: Sequence[str] = EXCLUDED_REPORT_DATES) -> DataFrame:
    """Rows per day, NULL amounts and repeated rows included: ``(date, count)``."""
    return (exclude_dates(t, exclude).groupBy("date")
            .agg(F.count(F.lit(1)).alias("count")).orderBy("date"))


def daily_max(t: DataFrame, exclude: Sequence[str] = EXCLUDED_REPORT_DATES) -> DataFrame:
    """Largest amount per day, NULL if the day has none: ``(date, max_satoshis)``."""
    return (exclude_dates(t, exclude).groupBy("date")
            .agg(F.max("satoshis").alias("max_satoshis")).orderBy("date"))


def daily_sum(t: DataFrame, exclude: Sequence[str] = EXCLUDED_REPORT_DATES) -> DataFrame:
    """Total amount per day, NULL if the day has none: ``(date, Sum_satoshis)``."""
    return (exclude_dates(t, exclude).groupBy("date")
            .agg(_wide_sum("satoshis").alias("Sum_satoshis")).orderBy("date"))


def daily_summary(t: DataFrame, exclude: Sequence[str] = EXCLUDED_REPORT_DATES) -> DataFrame:
    """The daily volume report: ``(date, count, Sum_BTC)`` ordered by date.

    Count and volume come from one aggregate (the per-day count and per-day
    sum are not computed separately and joined).
    """
    return (exclude_dates(t, exclude).groupBy("date")
            .agg(F.count(F.lit(1)).alias("count"), _wide_sum("satoshis").alias("_sum"))
            .select("date", "count", to_btc(F.col("_sum").cast("double")).alias("Sum_BTC"))
            .orderBy("date"))


def daily_report(t: DataFrame, exclude: Sequence[str] = EXCLUDED_REPORT_DATES) -> DataFrame:
    """Daily count, largest amount and volume: ``(date, count, max_satoshis, Sum_BTC)``."""
    return (exclude_dates(t, exclude).groupBy("date")
            .agg(F.count(F.lit(1)).alias("count"), F.max("satoshis").alias("max_satoshis"),
                 _wide_sum("satoshis").alias("_sum"))
            .select("date", "count", "max_satoshis", to_btc(F.col("_sum").cast("double")).alias("Sum_BTC"))
            .orderBy("date"))


def casino_daily_flows(t: DataFrame, prefixes: tuple[str, ...] = CASINO_PREFIXES) -> DataFrame:
    """Daily rows and satoshis into and out of casino-prefixed addresses.

    ``(date, in_rows, in_satoshis, out_rows, out_satoshis)`` for days with any
    casino row; sums are 0 when no row qualifies and NULL when rows qualify
    but every amount is NULL.
    """
    into = has_prefix("receipt_address", prefixes)
    out = has_prefix("pay_address", prefixes)
    rows = t.where(F.col("date").isNotNull() & (into | out)).select(
        "date", "satoshis", into.alias("_in"), out.alias("_out"))
    agg = rows.groupBy("date").agg(
        F.count_if("_in").alias("in_rows"),
        F.sum(F.when(F.col("_in"), F.col("satoshis"))).alias("_in_sum"),
        F.count_if("_out").alias("out_rows"),
        F.sum(F.when(F.col("_out"), F.col("satoshis"))).alias("_out_sum"))
    return agg.select(
        "date", "in_rows",
        F.when(F.col("in_rows") == 0, F.lit(0).cast("bigint")).otherwise(F.col("_in_sum"))
        .alias("in_satoshis"),
        "out_rows",
        F.when(F.col("out_rows") == 0, F.lit(0).cast("bigint")).otherwise(F.col("_out_sum"))
        .alias("out_satoshis"))


def active_addresses_daily(t: DataFrame) -> DataFrame:
    """Distinct active payers, receivers and addresses per day.

    Two aggregates: (date, address) pairs first, with partial aggregation
    collapsing a busy address's rows per task, then per day.  Days whose
    rows have no address still appear, with zeros.
    """
    pairs = (legs(t.where(F.col("date").isNotNull()), date=F.col("date"))
             .groupBy("date", "address")
             .agg(F.max(F.col("side") == "pay").alias("_pays"),
                  F.max(F.col("side") == "receipt").alias("_receives")))
    known = F.col("address").isNotNull()
    return pairs.groupBy("date").agg(
        F.count_if(known & F.col("_pays")).alias("active_payers"),
        F.count_if(known & F.col("_receives")).alias("active_receivers"),
        F.count_if(known).alias("active_addresses"))


def new_addresses_daily(t: DataFrame) -> DataFrame:
    """Addresses whose first day (earliest row on either side) is each date."""
    first = (legs(t.where(F.col("date").isNotNull()), date=F.col("date"))
             .where(F.col("address").isNotNull())
             .groupBy("address").agg(F.min("date").alias("date")))
    return first.groupBy("date").agg(F.count(F.lit(1)).alias("new_addresses"))


def address_retention(t: DataFrame) -> DataFrame:
    """How many of the addresses new on a day are active again on each later day.

    Returns ``(first_date, days_after, addresses, share)``.  An address has at
    most one entry per day, however busy it is.
    """
    active = (legs(t.where(F.col("date").isNotNull()), date=F.col("date")).where(F.col("address").isNotNull())
              .groupBy("address").agg(F.collect_set("date").alias("days")))
    days = active.select(F.array_min("days").alias("first_date"), F.explode("days").alias("day"))
    counts = days.groupBy("first_date", F.date_diff("day", "first_date").alias("days_after")).agg(
        F.count(F.lit(1)).alias("addresses"))
    # One row per pair of days, so windows over first days are small.
    everyone = F.max("addresses").over(Window.partitionBy("first_date"))
    return counts.withColumn("share", F.col("addresses") / everyone)


def class_daily_volume(t: DataFrame, labels: DataFrame,
                       exclude: Sequence[str] = EXCLUDED_REPORT_DATES) -> DataFrame:
    """Daily transfers and BTC volume by class of the receiving address.

    Rows are first reduced to (date, receiver) totals, so the join with the
    label table carries one row per receiver per day rather than every
    transfer; the join key is the address.
    """
    per_receiver = (exclude_dates(t, exclude).where(F.col("receipt_address").isNotNull())
                    .groupBy("date", F.col("receipt_address").alias("address"))
                    .agg(F.count(F.lit(1)).alias("_rows"), _wide_sum("satoshis").alias("_sum")))
    joined = per_receiver.join(labels, "address", "inner")
    return (joined.groupBy("date", "class")
            .agg(F.sum("_rows").alias("transfers"), F.sum("_sum").alias("_total"))
            .select("date", "class", "transfers", to_btc(F.col("_total").cast("double")).alias("Sum_BTC")))
