"""Daily reports: counts, largest amounts, volume and address activity per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import daily, stats
from ledgerlens.sources.ledger import CANONICAL_SQL, read_transfers


def daily_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day, leaving out 31 July 2018."""
    return daily.daily_count(read_transfers(spark, tables_dir))


def daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest single amount per day, leaving out 31 July 2018."""
    return daily.daily_max(read_transfers(spark, tables_dir))


def daily_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total satoshis per day, leaving out 31 July 2018."""
    return daily.daily_sum(read_transfers(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and BTC volume per day, leaving out 31 July 2018."""
    return daily.daily_summary(read_transfers(spark, tables_dir))


def daily_volume_legacy_int32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report with amounts read as 32-bit integers, so large amounts drop out."""
    return daily.daily_report(read_transfers(spark, tables_dir, int32=True))


def daily_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 days of the daily report."""
    return stats.preview(daily.daily_summary(read_transfers(spark, tables_dir)), ["date"], 20)


def casino_daily_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows and satoshis into and out of casino addresses."""
    return daily.casino_daily_flows(read_transfers(spark, tables_dir))


def active_addresses_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active payers, receivers and addresses per day."""
    return daily.active_addresses_daily(read_transfers(spark, tables_dir))


def address_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's new addresses that is active again on each later day."""
    return daily.address_retention(read_transfers(spark, tables_dir))


def new_addresses_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses seen for the first time on each day."""
    return daily.new_addresses_daily(read_transfers(spark, tables_dir))


_REPORT_ROWS = "FROM canonical WHERE date IS NOT NULL AND date <> DATE '2018-07-31' GROUP BY date"

DAILY_COUNT_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, CAST(count(*) AS BIGINT) AS count {_REPORT_ROWS}"""

DAILY_MAX_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, max(satoshis) AS max_satoshis {_REPORT_ROWS}"""

DAILY_SUM_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, CAST(sum(satoshis) AS BIGINT) AS Sum_satoshis {_REPORT_ROWS}"""

DAILY_SUMMARY_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, CAST(count(*) AS BIGINT) AS count,
       CAST(sum(satoshis) AS DOUBLE) / 100000000 AS Sum_BTC {_REPORT_ROWS}"""

DAILY_VOLUME_LEGACY_INT32_SQL = f"""WITH {CANONICAL_SQL},
narrow AS (SELECT date, CASE WHEN satoshis BETWEEN -2147483648 AND 2147483647
                             THEN satoshis END AS satoshis FROM canonical)
SELECT date, CAST(count(*) AS BIGINT) AS count, max(satoshis) AS max_satoshis,
       CAST(sum(satoshis) AS DOUBLE) / 100000000 AS Sum_BTC
FROM narrow WHERE date IS NOT NULL AND date <> DATE '2018-07-31' GROUP BY date"""

DAILY_PREVIEW_SQL = f"""{DAILY_SUMMARY_SQL} ORDER BY date LIMIT 20"""

CASINO_DAILY_FLOWS_SQL = f"""WITH {CANONICAL_SQL},
flagged AS (
  SELECT date, satoshis,
    coalesce(starts_with(lower(receipt_address), '1dice')
             OR starts_with(lower(receipt_address), '1lucky'), false) AS into_casino,
    coalesce(starts_with(lower(pay_address), '1dice')
             OR starts_with(lower(pay_address), '1lucky'), false) AS out_of_casino
  FROM canonical WHERE date IS NOT NULL)
SELECT date,
  CAST(count(*) FILTER (WHERE into_casino) AS BIGINT) AS in_rows,
  CASE WHEN count(*) FILTER (WHERE into_casino) = 0 THEN 0
       ELSE CAST(sum(satoshis) FILTER (WHERE into_casino) AS BIGINT) END AS in_satoshis,
  CAST(count(*) FILTER (WHERE out_of_casino) AS BIGINT) AS out_rows,
  CASE WHEN count(*) FILTER (WHERE out_of_casino) = 0 THEN 0
       ELSE CAST(sum(satoshis) FILTER (WHERE out_of_casino) AS BIGINT) END AS out_satoshis
FROM flagged WHERE into_casino OR out_of_casino GROUP BY date"""

ACTIVE_ADDRESSES_DAILY_SQL = f"""WITH {CANONICAL_SQL},
legs_ AS (SELECT date, pay_address AS address, true AS is_pay FROM canonical WHERE date IS NOT NULL
          UNION ALL
          SELECT date, receipt_address, false FROM canonical WHERE date IS NOT NULL)
SELECT date,
  CAST(count(DISTINCT address) FILTER (WHERE is_pay) AS BIGINT) AS active_payers,
  CAST(count(DISTINCT address) FILTER (WHERE NOT is_pay) AS BIGINT) AS active_receivers,
  CAST(count(DISTINCT address) AS BIGINT) AS active_addresses
FROM legs_ GROUP BY date"""

NEW_ADDRESSES_DAILY_SQL = f"""WITH {CANONICAL_SQL},
firsts AS (
  SELECT address, min(date) AS date FROM (
    SELECT pay_address AS address, date FROM canonical
    UNION ALL SELECT receipt_address, date FROM canonical)
  WHERE address IS NOT NULL AND date IS NOT NULL GROUP BY address)
SELECT date, CAST(count(*) AS BIGINT) AS new_addresses FROM firsts GROUP BY date"""


ADDRESS_RETENTION_SQL = f"""WITH {CANONICAL_SQL},
active AS (SELECT pay_address AS address, date FROM canonical UNION SELECT receipt_address, date FROM canonical),
days AS (SELECT date, min(date) OVER (PARTITION BY address) AS first_date
         FROM active WHERE address IS NOT NULL AND date IS NOT NULL),
counts AS (SELECT first_date, CAST(date - first_date AS INTEGER) AS days_after, count(*) AS n FROM days GROUP BY 1, 2)
SELECT first_date, days_after, CAST(n AS BIGINT) AS addresses, n / max(n) OVER (PARTITION BY first_date) AS share
FROM counts"""
