"""Address classes and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import classify, daily
from ledgerlens.operators.joins import hot_by_count, hot_key_join
from ledgerlens.operators import graph as graph_ops
from ledgerlens.sources.ledger import CANONICAL_SQL, read_table, read_transfers


def classify_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One class per address by the published rules."""
    return classify.classify_addresses(read_transfers(spark, tables_dir))


def casino_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose text marks them as casinos."""
    return classify.casino_addresses(read_transfers(spark, tables_dir))


def mining_pool_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivers of block rewards that are not casinos."""
    return classify.mining_pool_addresses(read_transfers(spark, tables_dir))


def personal_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses classified as personal wallets."""
    return classify.personal_addresses(read_transfers(spark, tables_dir))


def service_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses classified as services and exchanges."""
    return classify.service_addresses(read_transfers(spark, tables_dir))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of addresses per class, all four classes present."""
    return classify.class_counts(classify.classify_addresses(read_transfers(spark, tables_dir)))


def classify_with_rule_set(spark: SparkSession, tables_dir: str,
                           rule_set: str = "wide_reward_band") -> DataFrame:
    """One class per address by a named rule set of the ``class_rules`` table."""
    rules = classify.rules_from_table(spark, read_table(spark, tables_dir, "class_rules"), rule_set)
    return classify.classify_addresses(read_transfers(spark, tables_dir), rules)


def class_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and satoshis from each payer class to each receiver class.

    Rows are first reduced to (payer, receiver) totals; both class lookups
    then join a pair table instead of the transfer table.  An address with
    a large share of all transfer legs (an exchange paying many receivers)
    is joined through a broadcast of its label rather than in one task; the
    per-address leg counts come with the labels, so finding such addresses
    costs no extra pass over the pairs.
    """
    t = read_transfers(spark, tables_dir)
    features = classify.address_features(t)
    labels = features.select("address", classify.class_expression().alias("class"), "legs")
    hot = hot_by_count(labels, "address", "legs")
    pairs = (t.where(F.col("pay_address").isNotNull() & F.col("receipt_address").isNotNull())
             .groupBy("pay_address", "receipt_address")
             .agg(F.count(F.lit(1)).alias("_rows"), F.sum("satoshis").alias("_sum")))
    payer = labels.select(F.col("address").alias("pay_address"), F.col("class").alias("payer_class"))
    receiver = labels.select(F.col("address").alias("receipt_address"),
                             F.col("class").alias("receiver_class"))
    with_payer = hot_key_join(pairs, payer, "pay_address",
                              hot=hot.withColumnRenamed("address", "pay_address"))
    # At most one row per payer class and receiver is left, so no receiver is hot.
    by_payer_class = with_payer.groupBy("payer_class", "receipt_address").agg(
        F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"))
    joined = by_payer_class.join(receiver, "receipt_address")
    return (joined.groupBy("payer_class", "receiver_class")
            .agg(F.sum("_rows").alias("transfers"), F.sum("_sum").alias("sum_satoshis")))


def class_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily transfers and BTC volume by class of the receiving address."""
    t = read_transfers(spark, tables_dir)
    return daily.class_daily_volume(t, classify.classify_addresses(t))


def pool_payout_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and satoshis from each mining pool to each other receiver."""
    t = read_transfers(spark, tables_dir)
    return graph_ops.pool_payout_destinations(t, classify.mining_pool_addresses(t))


def address_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per address: class, activity, amounts, active days, degrees.

    The rule counters and the profile columns are aggregates over the same
    exploded legs, so the whole profile is one scan and one shuffle keyed by
    address; the class is then evaluated on the aggregated row.
    """
    t = read_transfers(spark, tables_dir)
    edge = _known("pay_address") & _known("receipt_address")
    is_pay = F.col("side") == "pay"
    is_recv = ~is_pay
    profile = [
        F.count_if(is_pay).alias("payments"),
        F.count_if(is_recv).alias("receipts"),
        F.sum(F.when(is_pay, F.col("satoshis"))).alias("paid_satoshis"),
        F.sum(F.when(is_recv, F.col("satoshis"))).alias("received_satoshis"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(is_recv & F.col("edge")).alias("in_degree"),
        F.count_if(is_pay & F.col("edge")).alias("out_degree"),
    ]
    features = classify.address_features(t, carry={"date": F.col("date"), "edge": edge},
                                         extra=profile)
    return features.select(
        "address", classify.class_expression().alias("class"), "payments", "receipts",
        "paid_satoshis", "received_satoshis", "first_date", "last_date", "in_degree", "out_degree")


def _known(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "null")


CLASSIFY_ADDRESSES_SQL = f"""WITH {CANONICAL_SQL},
addr AS (SELECT address FROM (SELECT pay_address AS address FROM canonical
                              UNION SELECT receipt_address FROM canonical)
         WHERE address IS NOT NULL),
casino AS (SELECT address FROM addr
           WHERE starts_with(lower(address), '1dice') OR starts_with(lower(address), '1lucky')),
pool AS (SELECT receipt_address AS address FROM canonical
         WHERE (pay_address IS NULL OR pay_address = 'NaN')
           AND satoshis BETWEEN 1250000000 AND 1450000000 AND receipt_address IS NOT NULL
         EXCEPT SELECT address FROM casino),
small AS (SELECT * FROM canonical WHERE satoshis <= 56839628),
candidates AS (SELECT pay_address AS address FROM small GROUP BY 1 HAVING count(*) <= 6
               INTERSECT
               SELECT receipt_address FROM small GROUP BY 1 HAVING count(*) <= 4),
personal AS (SELECT address FROM candidates WHERE address IS NOT NULL
             EXCEPT SELECT address FROM casino
             EXCEPT SELECT address FROM pool),
services AS (SELECT address FROM addr
             EXCEPT SELECT address FROM casino
             EXCEPT SELECT address FROM pool
             EXCEPT SELECT address FROM personal)
SELECT address, 'casino' AS class FROM casino
UNION ALL SELECT address, 'mining_pool' FROM pool
UNION ALL SELECT address, 'personal' FROM personal
UNION ALL SELECT address, 'services_and_exchange' FROM services"""

CASINO_ADDRESSES_SQL = f"""WITH {CANONICAL_SQL}
SELECT address FROM (SELECT pay_address AS address FROM canonical
                     UNION SELECT receipt_address FROM canonical)
WHERE starts_with(lower(address), '1dice') OR starts_with(lower(address), '1lucky')"""

MINING_POOL_ADDRESSES_SQL = f"""WITH {CANONICAL_SQL}
SELECT DISTINCT receipt_address AS address FROM canonical
WHERE (pay_address IS NULL OR pay_address = 'NaN')
  AND satoshis BETWEEN 1250000000 AND 1450000000 AND receipt_address IS NOT NULL
  AND NOT (starts_with(lower(receipt_address), '1dice')
           OR starts_with(lower(receipt_address), '1lucky'))"""

CLASS_COUNTS_SQL = f"""WITH labels_ AS ({CLASSIFY_ADDRESSES_SQL}),
classes AS (SELECT * FROM (VALUES ('casino'), ('mining_pool'), ('personal'),
                                  ('services_and_exchange')) AS c(class))
SELECT classes.class, CAST(count(labels_.address) AS BIGINT) AS count
FROM classes LEFT JOIN labels_ ON labels_.class = classes.class GROUP BY classes.class"""

CLASS_FLOW_MATRIX_SQL = f"""WITH labels_ AS ({CLASSIFY_ADDRESSES_SQL}), {CANONICAL_SQL}
SELECT p.class AS payer_class, r.class AS receiver_class, CAST(count(*) AS BIGINT) AS transfers,
       CAST(sum(satoshis) AS BIGINT) AS sum_satoshis
FROM canonical c JOIN labels_ p ON p.address = c.pay_address
JOIN labels_ r ON r.address = c.receipt_address
GROUP BY 1, 2"""

CLASS_DAILY_VOLUME_SQL = f"""WITH labels_ AS ({CLASSIFY_ADDRESSES_SQL}), {CANONICAL_SQL}
SELECT date, r.class, CAST(count(*) AS BIGINT) AS transfers,
       CAST(sum(satoshis) AS DOUBLE) / 100000000 AS Sum_BTC
FROM canonical c JOIN labels_ r ON r.address = c.receipt_address
WHERE date IS NOT NULL AND date <> DATE '2018-07-31'
GROUP BY 1, 2"""

POOL_PAYOUT_DESTINATIONS_SQL = f"""WITH pools AS ({MINING_POOL_ADDRESSES_SQL}), {CANONICAL_SQL}
SELECT pay_address AS pool, receipt_address AS receiver, CAST(count(*) AS BIGINT) AS transfers,
       CAST(sum(satoshis) AS BIGINT) AS sum_satoshis
FROM canonical WHERE pay_address IN (SELECT address FROM pools)
  AND receipt_address IS NOT NULL AND receipt_address <> pay_address
GROUP BY 1, 2"""

ADDRESS_PROFILE_SQL = f"""WITH labels_ AS ({CLASSIFY_ADDRESSES_SQL}), {CANONICAL_SQL},
legs_ AS (
  SELECT pay_address AS address, true AS is_pay, satoshis, date,
         receipt_address IS NOT NULL AND receipt_address <> 'null' AND pay_address <> 'null' AS edge
  FROM canonical WHERE pay_address IS NOT NULL
  UNION ALL
  SELECT receipt_address, false, satoshis, date,
         pay_address IS NOT NULL AND pay_address <> 'null' AND receipt_address <> 'null'
  FROM canonical WHERE receipt_address IS NOT NULL)
SELECT l.address, l.class,
  CAST(count(*) FILTER (WHERE is_pay) AS BIGINT) AS payments,
  CAST(count(*) FILTER (WHERE NOT is_pay) AS BIGINT) AS receipts,
  CAST(sum(satoshis) FILTER (WHERE is_pay) AS BIGINT) AS paid_satoshis,
  CAST(sum(satoshis) FILTER (WHERE NOT is_pay) AS BIGINT) AS received_satoshis,
  min(date) AS first_date, max(date) AS last_date,
  CAST(count(*) FILTER (WHERE NOT is_pay AND edge) AS BIGINT) AS in_degree,
  CAST(count(*) FILTER (WHERE is_pay AND edge) AS BIGINT) AS out_degree
FROM legs_ JOIN labels_ l ON l.address = legs_.address
GROUP BY l.address, l.class"""
