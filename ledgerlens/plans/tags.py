"""Queries over outside address tags and their agreement with the rule classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import shared_dir
from ledgerlens.operators import classify, tags
from ledgerlens.plans.classes import CLASSIFY_ADDRESSES_SQL
from ledgerlens.sources.ledger import CANONICAL_SQL, read_table, read_transfers


def _tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "address_tags")


def tag_label_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kind each outside tag's free-text label means."""
    return tags.tag_kinds(_tags(spark, tables_dir))


def tag_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One kind per tagged address from possibly conflicting tags."""
    return tags.tag_consensus(_tags(spark, tables_dir))


def tag_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose tags disagree about their kind."""
    return tags.tag_conflicts(_tags(spark, tables_dir))


def exchange_flow_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows and satoshis into and out of addresses the tags agree are exchanges."""
    consensus = tags.tag_consensus(_tags(spark, tables_dir))
    exchanges = consensus.where(F.col("kind") == "exchange").select("address")
    return tags.tagged_daily_flows(read_transfers(spark, tables_dir), exchanges)


def rule_vs_tag_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule classes cross-tabulated against the tag consensus."""
    labels = classify.classify_addresses(read_transfers(spark, tables_dir))
    return tags.rule_vs_tag_agreement(labels, tags.tag_consensus(_tags(spark, tables_dir)))


def counterparty_screening_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screen the parties of every transaction against the tags of its time.

    Writes ``screening``, which is returned, and ``changed``: its rows whose
    party is judged differently today.
    """
    target = out_dir or shared_dir(spark, "counterparty-screening")
    screened = tags.screen_counterparties(
        read_transfers(spark, tables_dir, keep=["transaction_id"]),
        read_table(spark, tables_dir, "transaction_blocks"), _tags(spark, tables_dir))
    screened.write.mode("errorifexists").parquet(f"{target}/screening")
    written = spark.read.parquet(f"{target}/screening")
    (written.where(~F.col("kind_then").eqNullSafe(F.col("kind_now")))
     .write.mode("errorifexists").parquet(f"{target}/changed"))
    return written


_KINDS_SQL = r"""
kinds AS (
  SELECT tag_id, address, source, tagged_at,
    CASE lower(regexp_replace(label, '^\s+|\s+$', '', 'g'))
      WHEN 'casino' THEN 'casino' WHEN 'gambling' THEN 'casino'
      WHEN 'mining_pool' THEN 'mining_pool' WHEN 'mining pool' THEN 'mining_pool'
      WHEN 'pool' THEN 'mining_pool'
      WHEN 'exchange' THEN 'exchange'
      WHEN 'service' THEN 'service' WHEN 'services' THEN 'service'
      WHEN 'personal' THEN 'personal' WHEN 'wallet' THEN 'personal'
    END AS kind
  FROM address_tags)"""

TAG_LABEL_NORMALIZATION_SQL = f"""WITH {_KINDS_SQL} SELECT tag_id, address, kind FROM kinds"""

TAG_CONSENSUS_SQL = f"""WITH {_KINDS_SQL},
per_kind AS (SELECT address, kind, count(*) AS n, max(tagged_at) AS latest
             FROM kinds WHERE kind IS NOT NULL GROUP BY address, kind),
ranked AS (SELECT *, row_number() OVER (PARTITION BY address ORDER BY n DESC, latest DESC, kind)
                  AS r, sum(n) OVER (PARTITION BY address) AS total FROM per_kind)
SELECT address, kind, CAST(total AS BIGINT) AS tags, CAST(n AS BIGINT) AS agreeing
FROM ranked WHERE r = 1"""

TAG_CONFLICTS_SQL = f"""WITH {_KINDS_SQL}
SELECT address, CAST(count(DISTINCT kind) AS BIGINT) AS kinds,
       CAST(count(DISTINCT source) AS BIGINT) AS sources
FROM kinds WHERE kind IS NOT NULL GROUP BY address HAVING count(DISTINCT kind) >= 2"""

RULE_VS_TAG_AGREEMENT_SQL = f"""WITH labels_ AS ({CLASSIFY_ADDRESSES_SQL}),
consensus AS ({TAG_CONSENSUS_SQL})
SELECT l.class, c.kind, CAST(count(*) AS BIGINT) AS addresses
FROM labels_ l JOIN consensus c ON c.address = l.address GROUP BY 1, 2"""

EXCHANGE_FLOW_DAILY_SQL = f"""WITH consensus AS ({TAG_CONSENSUS_SQL}), {CANONICAL_SQL},
exchanges AS (SELECT address FROM consensus WHERE kind = 'exchange'),
flows AS (
  SELECT date, true AS into_, satoshis FROM canonical
  WHERE date IS NOT NULL AND receipt_address IN (SELECT address FROM exchanges)
  UNION ALL
  SELECT date, false, satoshis FROM canonical
  WHERE date IS NOT NULL AND pay_address IN (SELECT address FROM exchanges))
SELECT date,
  CAST(count(*) FILTER (WHERE into_) AS BIGINT) AS in_rows,
  CAST(sum(satoshis) FILTER (WHERE into_) AS BIGINT) AS in_satoshis,
  CAST(count(*) FILTER (WHERE NOT into_) AS BIGINT) AS out_rows,
  CAST(sum(satoshis) FILTER (WHERE NOT into_) AS BIGINT) AS out_satoshis
FROM flows GROUP BY date"""

COUNTERPARTY_SCREENING_JOB_SQL = f"""WITH {_KINDS_SQL}, {CANONICAL_SQL},
known AS (SELECT * FROM kinds WHERE kind IS NOT NULL),
parties AS (
  SELECT DISTINCT transaction_id, address, block_time
  FROM (SELECT transaction_id, pay_address AS address FROM canonical
        UNION ALL SELECT transaction_id, receipt_address FROM canonical)
  JOIN transaction_blocks USING (transaction_id))
SELECT transaction_id, address,
       arg_max(kind, (tagged_at, tag_id)) FILTER (tagged_at <= block_time) AS kind_then,
       arg_max(kind, (tagged_at, tag_id)) AS kind_now
FROM parties JOIN known USING (address) GROUP BY 1, 2"""
