"""Data-quality checks over raw export rows.

Raw rows carry six text columns: ``DTime``, ``transaction_id``, the payer,
the receiver, the amount and ``source_file`` (the shard the line came
from, ``btc-export-YYYYMMDD-...``).  The checks reuse the canonical parsers,
so a row counted as a bad day here is exactly a row whose date is NULL in
the canonical table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import HEADER_MARKER
from ledgerlens.functions.parsing import export_day, parse_amount, parse_date
from ledgerlens.functions.predicates import is_missing_payer_text, is_missing_receiver_text
from ledgerlens.sources.ledger import RAW_AMOUNT, RAW_DAY, RAW_PAYER, RAW_RECEIVER

# Rows exported at least this many days after their day count as late.
LATE_AFTER_DAYS = 2


def _is_header() -> Column:
    return F.col(RAW_DAY).eqNullSafe(HEADER_MARKER)


def repeated_export_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with ``copies``; NULL equals NULL."""
    cols = raw.columns
    return (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Non-header rows failing validation, with the first failing ``reason``.

    'bad_day' (the day does not parse), 'missing_amount' (no amount text) or
    'bad_amount' (amount text that is not an integer).  Addresses are not
    checked.  Repeated rows appear each time.
    """
    amount_text = F.col(RAW_AMOUNT)
    reason = (F.when(parse_date(RAW_DAY).isNull(), F.lit("bad_day"))
              .when(amount_text.isNull() | (amount_text == ""), F.lit("missing_amount"))
              .when(parse_amount(RAW_AMOUNT).isNull(), F.lit("bad_amount")))
    return (raw.where(~_is_header()).select(*raw.columns, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def export_quality_report(raw: DataFrame) -> DataFrame:
    """Per export shard: rows, headers, repeats, bad days and amounts, missing addresses, late rows.

    Every measure is a function of the row's own columns, so rows are first
    collapsed to distinct rows with their multiplicity (partial aggregation
    absorbs the repeats before the shuffle), then the multiplicities are
    summed per shard.
    """
    cols = raw.columns
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    data = ~_is_header()
    date = parse_date(RAW_DAY)
    amount_text = F.col(RAW_AMOUNT)
    late = data & date.isNotNull() & (
        F.date_diff(export_day("source_file"), date) >= F.lit(LATE_AFTER_DAYS))

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    return distinct.groupBy("source_file").agg(
        F.sum(n).cast("bigint").alias("rows"),
        total(_is_header()).alias("header_rows"),
        F.sum(n - 1).cast("bigint").alias("repeated_rows"),
        total(data & date.isNull()).alias("bad_days"),
        total(data & amount_text.isNotNull() & (amount_text != "")
              & parse_amount(RAW_AMOUNT).isNull()).alias("bad_amounts"),
        total(data & is_missing_payer_text(RAW_PAYER)).alias("missing_payers"),
        total(data & is_missing_receiver_text(RAW_RECEIVER)).alias("missing_receivers"),
        total(F.coalesce(late, F.lit(False))).alias("late_rows"))


def late_arrivals(t: DataFrame, min_lag_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows exported ``min_lag_days`` or more after their day, per (source_file, date).

    ``t`` holds canonical rows with their ``source_file``.
    """
    lag = F.date_diff(export_day("source_file"), F.col("date"))
    rows = t.where(F.col("date").isNotNull()).select("source_file", "date", lag.alias("lag_days"))
    return (rows.where(F.col("lag_days") >= min_lag_days)
            .groupBy("source_file", "date", F.col("lag_days").cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("rows")))
