"""Quality reports over the raw export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality
from ledgerlens.sources.ledger import CANONICAL_SQL, canonical_transfers, read_ledger


def export_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: header, repeated, bad-day, bad-amount, missing-address and late rows."""
    return quality.export_quality_report(read_ledger(spark, tables_dir))


def rejected_ledger_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows failing validation, with the first reason."""
    return quality.rejected_rows(read_ledger(spark, tables_dir))


def repeated_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows occurring more than once, with their number of copies."""
    return quality.repeated_export_rows(read_ledger(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows exported two or more days after their day, per shard and day."""
    t = canonical_transfers(read_ledger(spark, tables_dir), keep=("source_file",))
    return quality.late_arrivals(t)


_RAW_PARSED = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(DTime, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(DTime, '%d/%m/%Y') AS DATE) END AS date_,
    CASE WHEN regexp_full_match(trim(outputs_output_satoshis, ' '), '-?[0-9]+')
         THEN try_cast(trim(outputs_output_satoshis, ' ') AS BIGINT) END AS satoshis_,
    CAST(try_strptime(regexp_extract(source_file, 'btc-export-([0-9]{8})', 1), '%Y%m%d') AS DATE)
      AS export_day_
  FROM ledger_rows)"""

EXPORT_QUALITY_REPORT_SQL = f"""WITH {_RAW_PARSED},
distinct_rows AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM ledger_rows)
                  GROUP BY source_file)
SELECT p.source_file,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE DTime = 'DTime') AS BIGINT) AS header_rows,
  CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows,
  CAST(count(*) FILTER (WHERE DTime <> 'DTime' AND date_ IS NULL) AS BIGINT) AS bad_days,
  CAST(count(*) FILTER (WHERE DTime <> 'DTime' AND outputs_output_satoshis IS NOT NULL
                          AND outputs_output_satoshis <> '' AND satoshis_ IS NULL) AS BIGINT)
       AS bad_amounts,
  CAST(count(*) FILTER (WHERE DTime <> 'DTime' AND (inputs_input_pubkey_base58 IS NULL
       OR inputs_input_pubkey_base58 IN ('', 'null', 'NaN'))) AS BIGINT) AS missing_payers,
  CAST(count(*) FILTER (WHERE DTime <> 'DTime' AND (outputs_output_pubkey_base58 IS NULL
       OR outputs_output_pubkey_base58 IN ('', 'null'))) AS BIGINT) AS missing_receivers,
  CAST(count(*) FILTER (WHERE DTime <> 'DTime' AND date_ IS NOT NULL
                          AND export_day_ - date_ >= 2) AS BIGINT) AS late_rows
FROM parsed p JOIN distinct_rows d ON d.source_file IS NOT DISTINCT FROM p.source_file
GROUP BY p.source_file"""

REJECTED_LEDGER_ROWS_SQL = f"""WITH {_RAW_PARSED}
SELECT DTime, transaction_id, inputs_input_pubkey_base58, outputs_output_pubkey_base58,
       outputs_output_satoshis, source_file,
       CASE WHEN date_ IS NULL THEN 'bad_day'
            WHEN outputs_output_satoshis IS NULL OR outputs_output_satoshis = '' THEN 'missing_amount'
            ELSE 'bad_amount' END AS reason
FROM parsed
WHERE DTime <> 'DTime' AND (date_ IS NULL OR satoshis_ IS NULL)"""

REPEATED_EXPORT_ROWS_SQL = """SELECT DTime, transaction_id, inputs_input_pubkey_base58,
       outputs_output_pubkey_base58, outputs_output_satoshis, source_file,
       CAST(count(*) AS BIGINT) AS copies
FROM ledger_rows GROUP BY ALL HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = f"""WITH {CANONICAL_SQL},
lagged AS (
  SELECT source_file, date,
    CAST(CAST(try_strptime(regexp_extract(source_file, 'btc-export-([0-9]{{8}})', 1), '%Y%m%d') AS DATE)
         - date AS INTEGER) AS lag_days
  FROM canonical WHERE date IS NOT NULL)
SELECT source_file, date, lag_days, CAST(count(*) AS BIGINT) AS rows
FROM lagged WHERE lag_days >= 2 GROUP BY ALL"""
