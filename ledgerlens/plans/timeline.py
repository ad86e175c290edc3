"""Queries that follow transfers through the chain: arrivals, holding times, sessions, first sights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import timeline
from ledgerlens.sources.ledger import CANONICAL_SQL, read_table, read_transfers


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Transfers with their transaction ids, and the blocks that hold the transactions."""
    return (read_transfers(spark, tables_dir, keep=["transaction_id"]),
            read_table(spark, tables_dir, "transaction_blocks"))


def casino_coin_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest transaction in which casino coin can have reached each address."""
    return timeline.coin_arrival(*_tables(spark, tables_dir))


def coin_holding_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks between each receipt of an address and its next payment."""
    return timeline.coin_holding_times(*_tables(spark, tables_dir))


def peel_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where chains of payments through one-time addresses began."""
    return timeline.peel_chains(*_tables(spark, tables_dir))


def payer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address's payments in bursts parted by more than six quiet hours."""
    return timeline.payer_sessions(*_tables(spark, tables_dir))


def address_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day, first counterparty and first amount per address."""
    return timeline.address_first_seen(*_tables(spark, tables_dir))


def chain_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that the export or the chain lacks, or that they date differently."""
    return timeline.reconcile_with_blocks(*_tables(spark, tables_dir))


_EVENTS_SQL = f"""{CANONICAL_SQL},
events AS (
  SELECT address, transaction_id, bool_or(pays) AS pays, bool_or(NOT pays) AS receives,
         any_value(block_height) AS h, any_value(block_position) AS p
  FROM (SELECT pay_address AS address, transaction_id, true AS pays FROM canonical
        UNION ALL SELECT receipt_address, transaction_id, false FROM canonical)
  JOIN transaction_blocks USING (transaction_id)
  WHERE address NOT IN ('null', 'NaN') GROUP BY 1, 2)"""

COIN_HOLDING_TIMES_SQL = f"""WITH {_EVENTS_SQL},
following AS (
  SELECT address, transaction_id, receives, h,
         lead(CASE WHEN pays THEN struct_pack(h := h, t := transaction_id) END IGNORE NULLS)
           OVER (PARTITION BY address ORDER BY h, p, transaction_id) AS next
  FROM events)
SELECT address, transaction_id, next.t AS next_payment, CAST(next.h - h AS BIGINT) AS blocks_held
FROM following WHERE receives"""

PEEL_CHAINS_SQL = f"""WITH RECURSIVE {CANONICAL_SQL},
placed AS (SELECT transaction_id AS t, pay_address, receipt_address, block_height AS h, block_position AS p
           FROM canonical JOIN transaction_blocks USING (transaction_id)),
single AS (SELECT t, min(pay_address) AS address FROM placed GROUP BY t
           HAVING count(pay_address) = count(*) AND count(DISTINCT pay_address) = 1),
payers AS (SELECT pay_address AS address, min(t) AS t, min((h, p, t)) AS spent FROM placed
           WHERE pay_address NOT IN ('null', 'NaN') GROUP BY 1 HAVING count(DISTINCT t) = 1),
receivers AS (SELECT receipt_address AS address, min(t) AS parent, min((h, p, t)) AS since FROM placed
              GROUP BY 1 HAVING count(DISTINCT t) = 1),
steps AS (SELECT t, parent FROM single JOIN payers USING (t, address) JOIN receivers USING (address) WHERE since < spent),
walk AS (SELECT t, parent AS origin, 1 AS hops FROM steps
         UNION ALL SELECT w.t, s.parent, hops + 1 FROM walk w JOIN steps s ON s.t = w.origin)
SELECT t AS transaction_id, arg_max(origin, hops) AS origin, CAST(max(hops) AS BIGINT) AS hops FROM walk GROUP BY t"""

PAYER_SESSIONS_SQL = f"""WITH {CANONICAL_SQL},
payments AS (
  SELECT DISTINCT pay_address AS address, transaction_id, block_time
  FROM canonical JOIN transaction_blocks USING (transaction_id) WHERE pay_address NOT IN ('null', 'NaN')),
opened AS (
  SELECT *, CASE WHEN epoch(block_time) - epoch(lag(block_time) OVER w) <= 21600 THEN 0 ELSE 1 END AS opens
  FROM payments WINDOW w AS (PARTITION BY address ORDER BY block_time, transaction_id)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY address ORDER BY block_time, transaction_id) AS session FROM opened)
SELECT address, CAST(min(block_time) AS TIMESTAMP) AS session_start, CAST(max(block_time) AS TIMESTAMP) AS session_end,
       CAST(count(*) AS BIGINT) AS payments
FROM numbered GROUP BY address, session"""

ADDRESS_FIRST_SEEN_SQL = f"""WITH {CANONICAL_SQL},
sides AS (
  SELECT pay_address AS address, receipt_address AS counterparty, date, satoshis, transaction_id FROM canonical
  UNION ALL SELECT receipt_address, pay_address, date, satoshis, transaction_id FROM canonical),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY address ORDER BY date NULLS LAST, block_height NULLS LAST,
    block_position NULLS LAST, counterparty NULLS LAST, satoshis NULLS LAST) AS place
  FROM sides s LEFT JOIN transaction_blocks USING (transaction_id) WHERE address IS NOT NULL)
SELECT address, min(date) AS first_date, max(date) AS last_date,
       max(counterparty) FILTER (place = 1) AS first_counterparty, max(satoshis) FILTER (place = 1) AS first_satoshis
FROM ranked GROUP BY address"""

CHAIN_RECONCILIATION_JOB_SQL = f"""WITH {CANONICAL_SQL},
held AS (SELECT transaction_id, count(*) AS n, min(date) AS a, max(date) AS b FROM canonical GROUP BY 1),
faults AS (
  SELECT coalesce(h.transaction_id, b.transaction_id) AS transaction_id,
    CASE WHEN b.transaction_id IS NULL THEN 'not_in_blocks' WHEN h.transaction_id IS NULL THEN 'not_in_ledger'
         WHEN h.a <> CAST(b.block_time AS DATE) OR h.b <> CAST(b.block_time AS DATE) THEN 'other_day' END AS fault,
    CAST(coalesce(n, 0) AS BIGINT) AS rows, block_height
  FROM held h FULL JOIN transaction_blocks b ON h.transaction_id = b.transaction_id)
SELECT * FROM faults WHERE fault IS NOT NULL"""
