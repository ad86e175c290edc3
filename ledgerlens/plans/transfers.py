"""Queries that keep, parse or rank individual transfer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import amount_bucket, parse_amount, parse_date, to_btc
from ledgerlens.operators import filters, stats
from ledgerlens.config import shared_dir
from ledgerlens.sources.ledger import (
    CANONICAL_SQL,
    RAW_AMOUNT,
    RAW_DAY,
    canonical_transfers as to_canonical,
    drop_repeated_headers as drop_headers,
    read_ledger,
    read_transfers,
    read_transfers_by_day,
    write_transfers_by_day,
)


def canonical_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transfers ``(date, pay_address, receipt_address, satoshis)`` of the export."""
    return to_canonical(read_ledger(spark, tables_dir))


def canonical_transfers_by_day(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Write the typed transfers partitioned by day and return the written table.

    Later reports over a range of days read only those days' folders.
    """
    target = out_dir or shared_dir(spark, "transfers-by-day")
    write_transfers_by_day(read_ledger(spark, tables_dir), target)
    return read_transfers_by_day(spark, target)


def drop_repeated_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export rows without the header rows repeated inside the table."""
    return drop_headers(read_ledger(spark, tables_dir))


def small_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers of at most 56,839,628 satoshis (the personal-wallet amount limit)."""
    return filters.small_transfers(read_transfers(spark, tables_dir))


def exclude_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers on every parsed day except 31 July 2018."""
    return filters.exclude_dates(read_transfers(spark, tables_dir))


def known_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers whose payer and receiver are both known addresses."""
    return filters.known_endpoints(read_transfers(spark, tables_dir))


def casino_prefix_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers whose receiver carries a casino prefix."""
    return filters.prefix_transfers(read_transfers(spark, tables_dir), side="receipt")


def casino_payer_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers whose payer carries a casino prefix."""
    return filters.prefix_transfers(read_transfers(spark, tables_dir), side="pay")


def coinbase_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers of newly mined coin (payer missing or 'NaN')."""
    return filters.coinbase_transfers(read_transfers(spark, tables_dir))


def block_reward_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly mined coin of 12.5 to 14.5 BTC, the block reward band."""
    return filters.block_reward_transfers(read_transfers(spark, tables_dir))


def largest_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest single transfers."""
    return stats.largest_transfers(read_transfers(spark, tables_dir), n=20)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of canonical transfer rows."""
    return stats.row_count(read_transfers(spark, tables_dir))


def self_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses paying themselves, with the number and total of such transfers."""
    return stats.self_transfers(read_transfers(spark, tables_dir))


def parse_amount_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw amount text next to its parsed satoshis."""
    raw = drop_headers(read_ledger(spark, tables_dir))
    return raw.select(F.col(RAW_AMOUNT), parse_amount(RAW_AMOUNT).alias("satoshis"))


def parse_date_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw day text next to its parsed date (NULL when it is not a real day)."""
    raw = drop_headers(read_ledger(spark, tables_dir))
    return raw.select(F.col(RAW_DAY), parse_date(RAW_DAY).alias("date"))


def to_btc_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed amount next to its value in bitcoin."""
    t = read_transfers(spark, tables_dir)
    return t.select("satoshis", to_btc("satoshis").alias("btc"))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and satoshis per order of magnitude of the amount."""
    t = read_transfers(spark, tables_dir).where(F.col("satoshis").isNotNull())
    return (t.groupBy(amount_bucket("satoshis").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("satoshis").alias("sum_satoshis")))


def transaction_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-transaction totals rebuilt from the flattened input x output rows.

    An export row is one (input, output) pair, so within one export shard an
    output repeats once per input and an input address once per output.
    Rows are reduced in three aggregates, each partial before its shuffle,
    so a transaction with a very large fan-out never lands whole in one task:

    1. per (transaction, shard, receiver, amount): how often the output repeats;
    2. per (transaction, shard): the inputs, the most common number of repeats
       of an output (a damaged row forms a spurious output seen once);
    3. per transaction, over all shards (overlapping exports repeat a
       transaction in two shards, so inputs take the largest shard count and
       outputs are counted once):

    * ``rows``: export rows of the transaction, repeats included;
    * ``input_addresses``: distinct paying addresses (missing payer excluded);
    * ``inputs``: inputs the transaction spends;
    * ``outputs``: distinct (receiver, amount) outputs;
    * ``output_satoshis``: value of those outputs;
    * ``coinbase``: whether it creates new coin (payer missing or 'NaN');
    * ``first_date``/``last_date``: parsed days of its rows.
    """
    t = to_canonical(read_ledger(spark, tables_dir), keep=("transaction_id", "source_file"))
    per_output = t.groupBy("transaction_id", "source_file", "receipt_address", "satoshis").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("date").alias("_first"), F.max("date").alias("_last"),
        F.max(F.col("pay_address").isNull() | (F.col("pay_address") == "NaN")).alias("_coinbase"))
    inputs = (per_output.groupBy("transaction_id", "source_file")
              .agg(F.sum("_rows").alias("_rows"),
                   F.mode("_rows", deterministic=True).alias("_inputs"))
              .groupBy("transaction_id")
              .agg(F.sum("_rows").alias("rows"), F.max("_inputs").alias("inputs")))
    outputs = (per_output.groupBy("transaction_id", "receipt_address", "satoshis")
               .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                    F.max("_coinbase").alias("_coinbase"))
               .groupBy("transaction_id")
               .agg(F.count(F.lit(1)).alias("outputs"), F.sum("satoshis").alias("output_satoshis"),
                    F.max("_coinbase").alias("coinbase"),
                    F.min("_first").alias("first_date"), F.max("_last").alias("last_date")))
    payers = (t.where(F.col("pay_address").isNotNull())
              .groupBy("transaction_id").agg(F.count_distinct("pay_address").alias("_payers")))
    return (inputs.join(outputs, "transaction_id").join(payers, "transaction_id", "left")
            .select("transaction_id", "rows",
                    F.coalesce("_payers", F.lit(0).cast("bigint")).alias("input_addresses"),
                    "inputs", "outputs", "output_satoshis", "coinbase", "first_date", "last_date"))


# SQL statements stating the same results.

CANONICAL_TRANSFERS_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, pay_address, receipt_address, satoshis FROM canonical"""

CANONICAL_TRANSFERS_BY_DAY_SQL = CANONICAL_TRANSFERS_SQL

DROP_REPEATED_HEADERS_SQL = """SELECT * FROM ledger_rows WHERE DTime <> 'DTime'"""

SMALL_TRANSFERS_SQL = f"""WITH {CANONICAL_SQL}
SELECT pay_address, receipt_address, satoshis FROM canonical WHERE satoshis <= 56839628"""

EXCLUDE_DATES_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, pay_address, receipt_address, satoshis FROM canonical
WHERE date IS NOT NULL AND date <> DATE '2018-07-31'"""

KNOWN_ENDPOINTS_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, pay_address, receipt_address, satoshis FROM canonical
WHERE pay_address IS NOT NULL AND pay_address <> 'null'
  AND receipt_address IS NOT NULL AND receipt_address <> 'null'"""

CASINO_PREFIX_TRANSFERS_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, pay_address, receipt_address, satoshis FROM canonical
WHERE starts_with(lower(receipt_address), '1dice') OR starts_with(lower(receipt_address), '1lucky')"""

CASINO_PAYER_TRANSFERS_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, pay_address, receipt_address, satoshis FROM canonical
WHERE starts_with(lower(pay_address), '1dice') OR starts_with(lower(pay_address), '1lucky')"""

COINBASE_TRANSFERS_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, pay_address, receipt_address, satoshis FROM canonical
WHERE pay_address IS NULL OR pay_address = 'NaN'"""

BLOCK_REWARD_TRANSFERS_SQL = f"""WITH {CANONICAL_SQL}
SELECT date, pay_address, receipt_address, satoshis FROM canonical
WHERE (pay_address IS NULL OR pay_address = 'NaN')
  AND satoshis BETWEEN 1250000000 AND 1450000000"""

LARGEST_TRANSFERS_SQL = f"""WITH {CANONICAL_SQL}
SELECT CAST(row_number() OVER (ORDER BY satoshis DESC, pay_address ASC NULLS LAST,
                                   receipt_address ASC NULLS LAST) AS INTEGER) AS rank,
       pay_address, receipt_address, satoshis
FROM canonical WHERE satoshis IS NOT NULL
ORDER BY rank LIMIT 20"""

ROW_COUNT_SQL = f"""WITH {CANONICAL_SQL}
SELECT CAST(count(*) AS BIGINT) AS count FROM canonical"""

SELF_TRANSFERS_SQL = f"""WITH {CANONICAL_SQL}
SELECT pay_address AS address, CAST(count(*) AS BIGINT) AS transfers,
       CAST(sum(satoshis) AS BIGINT) AS sum_satoshis
FROM canonical WHERE pay_address IS NOT NULL AND pay_address = receipt_address
GROUP BY pay_address"""

PARSE_AMOUNT_VALUES_SQL = """SELECT outputs_output_satoshis,
  CASE WHEN regexp_full_match(trim(outputs_output_satoshis, ' '), '-?[0-9]+')
       THEN try_cast(trim(outputs_output_satoshis, ' ') AS BIGINT) END AS satoshis
FROM ledger_rows WHERE DTime <> 'DTime'"""

PARSE_DATE_VALUES_SQL = """SELECT DTime,
  CASE WHEN regexp_full_match(DTime, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(try_strptime(DTime, '%d/%m/%Y') AS DATE) END AS date
FROM ledger_rows WHERE DTime <> 'DTime'"""

TO_BTC_VALUES_SQL = f"""WITH {CANONICAL_SQL}
SELECT satoshis, CAST(satoshis AS DOUBLE) / 100000000 AS btc FROM canonical"""

AMOUNT_HISTOGRAM_SQL = f"""WITH {CANONICAL_SQL}
SELECT CAST(CASE WHEN satoshis < 0 THEN -1 WHEN satoshis = 0 THEN 0
                 ELSE length(CAST(satoshis AS VARCHAR)) END AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(satoshis) AS BIGINT) AS sum_satoshis
FROM canonical WHERE satoshis IS NOT NULL GROUP BY 1"""
