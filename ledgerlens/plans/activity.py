"""Per-address activity statistics and address sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import CASINO
from ledgerlens.operators import addresses, classify, filters, stats
from ledgerlens.sources.ledger import CANONICAL_SQL, read_transfers


def payer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per paying address, the missing payer as one group."""
    return stats.payer_counts(read_transfers(spark, tables_dir))


def receiver_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per receiving address, the missing receiver as one group."""
    return stats.receiver_counts(read_transfers(spark, tables_dir))


def avg_payer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rows per paying address."""
    return stats.avg_payer_count(read_transfers(spark, tables_dir))


def avg_receiver_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rows per receiving address."""
    return stats.avg_receiver_count(read_transfers(spark, tables_dir))


def low_activity_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payers with one to six small payments."""
    return stats.low_activity_payers(read_transfers(spark, tables_dir))


def low_activity_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivers with one to four small receipts."""
    return stats.low_activity_receivers(read_transfers(spark, tables_dir))


def avg_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean amount in satoshis."""
    return stats.avg_amount(read_transfers(spark, tables_dir))


def payer_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest, smallest, mean and total amount per payer."""
    return stats.payer_amount_stats(read_transfers(spark, tables_dir))


def payer_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount per payer."""
    return stats.payer_amount_totals(read_transfers(spark, tables_dir))


def all_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct address on either side, the missing address once."""
    return addresses.all_addresses(read_transfers(spark, tables_dir))


def address_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct addresses, the missing address counted once."""
    return addresses.address_count(read_transfers(spark, tables_dir))


def casino_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per casino-prefixed address, as payer and as receiver."""
    return stats.casino_activity(read_transfers(spark, tables_dir))


def pool_reward_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block-reward rows per receiving address."""
    return stats.pool_reward_counts(read_transfers(spark, tables_dir))


def personal_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses with few small payments and few small receipts."""
    return addresses.personal_candidates(read_transfers(spark, tables_dir))


def drop_blank_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All addresses without the missing one."""
    return filters.drop_blank_addresses(addresses.all_addresses(read_transfers(spark, tables_dir)))


def with_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Casino addresses labelled with their class."""
    return filters.with_class(classify.casino_addresses(read_transfers(spark, tables_dir)), CASINO)


def merge_address_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mining pools and casinos as one set."""
    t = read_transfers(spark, tables_dir)
    return addresses.merge_address_sets(classify.mining_pool_addresses(t),
                                        classify.casino_addresses(t))


def exclude_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal candidates that are neither pools nor casinos."""
    t = read_transfers(spark, tables_dir)
    merged = addresses.merge_address_sets(classify.mining_pool_addresses(t),
                                          classify.casino_addresses(t))
    return addresses.exclude_addresses(addresses.personal_candidates(t), merged)


PAYER_COUNTS_SQL = f"""WITH {CANONICAL_SQL}
SELECT pay_address AS address, CAST(count(*) AS BIGINT) AS count FROM canonical GROUP BY 1"""

RECEIVER_COUNTS_SQL = f"""WITH {CANONICAL_SQL}
SELECT receipt_address AS address, CAST(count(*) AS BIGINT) AS count FROM canonical GROUP BY 1"""

AVG_PAYER_COUNT_SQL = f"""WITH {CANONICAL_SQL}
SELECT CAST(count(*) AS DOUBLE) / count(DISTINCT coalesce(pay_address, chr(0) || 'missing'))
       AS avg_count FROM canonical"""

AVG_RECEIVER_COUNT_SQL = f"""WITH {CANONICAL_SQL}
SELECT CAST(count(*) AS DOUBLE) / count(DISTINCT coalesce(receipt_address, chr(0) || 'missing'))
       AS avg_count FROM canonical"""

LOW_ACTIVITY_PAYERS_SQL = f"""WITH {CANONICAL_SQL}
SELECT pay_address AS address, CAST(count(*) AS BIGINT) AS incount
FROM canonical WHERE satoshis <= 56839628 GROUP BY 1 HAVING count(*) <= 6"""

LOW_ACTIVITY_RECEIVERS_SQL = f"""WITH {CANONICAL_SQL}
SELECT receipt_address AS address, CAST(count(*) AS BIGINT) AS outcount
FROM canonical WHERE satoshis <= 56839628 GROUP BY 1 HAVING count(*) <= 4"""

AVG_AMOUNT_SQL = f"""WITH {CANONICAL_SQL}
SELECT CAST(sum(satoshis) AS DOUBLE) / count(satoshis) AS avg_satoshis FROM canonical"""

PAYER_AMOUNT_STATS_SQL = f"""WITH {CANONICAL_SQL}
SELECT pay_address AS address, max(satoshis) AS max_satoshis, min(satoshis) AS min_satoshis,
       CAST(sum(satoshis) AS DOUBLE) / count(satoshis) AS avg_satoshis,
       CAST(sum(satoshis) AS BIGINT) AS sum_satoshis
FROM canonical GROUP BY 1"""

PAYER_AMOUNT_TOTALS_SQL = f"""WITH {CANONICAL_SQL}
SELECT pay_address AS address, CAST(sum(satoshis) AS BIGINT) AS sum_satoshis
FROM canonical GROUP BY 1"""

ALL_ADDRESSES_SQL = f"""WITH {CANONICAL_SQL}
SELECT pay_address AS address FROM canonical
UNION
SELECT receipt_address FROM canonical"""

ADDRESS_COUNT_SQL = f"""WITH {CANONICAL_SQL}
SELECT CAST(count(*) AS BIGINT) AS count FROM (
  SELECT pay_address AS address FROM canonical UNION SELECT receipt_address FROM canonical)"""

CASINO_ACTIVITY_SQL = f"""WITH {CANONICAL_SQL}
SELECT 'pay' AS side, pay_address AS address, CAST(count(*) AS BIGINT) AS count FROM canonical
WHERE starts_with(lower(pay_address), '1dice') OR starts_with(lower(pay_address), '1lucky')
GROUP BY 2
UNION ALL
SELECT 'receipt', receipt_address, CAST(count(*) AS BIGINT) FROM canonical
WHERE starts_with(lower(receipt_address), '1dice') OR starts_with(lower(receipt_address), '1lucky')
GROUP BY 2"""

POOL_REWARD_COUNTS_SQL = f"""WITH {CANONICAL_SQL}
SELECT receipt_address AS address, CAST(count(*) AS BIGINT) AS count FROM canonical
WHERE (pay_address IS NULL OR pay_address = 'NaN') AND satoshis BETWEEN 1250000000 AND 1450000000
GROUP BY 1"""

PERSONAL_CANDIDATES_SQL = f"""WITH {CANONICAL_SQL},
small AS (SELECT * FROM canonical WHERE satoshis <= 56839628)
SELECT pay_address AS address FROM small GROUP BY 1 HAVING count(*) <= 6
INTERSECT
SELECT receipt_address FROM small GROUP BY 1 HAVING count(*) <= 4"""

DROP_BLANK_ADDRESSES_SQL = f"""WITH {CANONICAL_SQL}
SELECT address FROM (
  SELECT pay_address AS address FROM canonical UNION SELECT receipt_address FROM canonical)
WHERE address IS NOT NULL AND address <> ''"""
