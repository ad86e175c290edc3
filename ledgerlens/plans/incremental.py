"""Incremental jobs: merge export shards one at a time into running tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import shared_dir
from ledgerlens.plans.classes import CLASSIFY_ADDRESSES_SQL
from ledgerlens.sources.ledger import CANONICAL_SQL, read_ledger
from ledgerlens.streaming import incremental


def daily_volume_incremental(spark: SparkSession, tables_dir: str,
                             table_path: str | None = None) -> DataFrame:
    """Keep the daily volume table current shard by shard; returns ``(date, count, Sum_BTC)``."""
    target = table_path or shared_dir(spark, "daily-volume-table")
    return incremental.run_daily_incremental(spark, read_ledger(spark, tables_dir), target)


def address_activity_upsert(spark: SparkSession, tables_dir: str,
                            table_path: str | None = None) -> DataFrame:
    """Keep per-address counters and class current shard by shard."""
    target = table_path or shared_dir(spark, "address-activity-table")
    return incremental.run_activity_upsert(spark, read_ledger(spark, tables_dir), target)


ADDRESS_ACTIVITY_UPSERT_SQL = f"""WITH labels_ AS ({CLASSIFY_ADDRESSES_SQL}), {CANONICAL_SQL},
legs_ AS (
  SELECT pay_address AS address, true AS is_pay, satoshis, false AS reward FROM canonical
  WHERE pay_address IS NOT NULL
  UNION ALL
  SELECT receipt_address, false, satoshis,
         (pay_address IS NULL OR pay_address = 'NaN') AND satoshis BETWEEN 1250000000 AND 1450000000
  FROM canonical WHERE receipt_address IS NOT NULL)
SELECT l.address,
  CAST(count(*) FILTER (WHERE is_pay) AS BIGINT) AS payments,
  CAST(count(*) FILTER (WHERE NOT is_pay) AS BIGINT) AS receipts,
  CAST(count(*) FILTER (WHERE is_pay AND satoshis <= 56839628) AS BIGINT) AS small_payments,
  CAST(count(*) FILTER (WHERE NOT is_pay AND satoshis <= 56839628) AS BIGINT) AS small_receipts,
  CAST(count(*) FILTER (WHERE reward) AS BIGINT) AS reward_receipts,
  any_value(l.class) AS class
FROM legs_ JOIN labels_ l ON l.address = legs_.address GROUP BY l.address"""
