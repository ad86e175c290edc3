"""The raw export table and its typed, canonical form.

A raw export row holds text fields named after the export's header:
``DTime`` (day/month/year), ``inputs_input_pubkey_base58`` (payer),
``outputs_output_pubkey_base58`` (receiver) and ``outputs_output_satoshis``
(amount), plus whatever other columns the export carries.  Concatenated shards
repeat their header line as a data row; those rows are dropped.

The canonical table is ``(date DATE, pay_address STRING, receipt_address
STRING, satoshis BIGINT)``: one row per raw data row, repeated rows included,
with '' read as a missing (NULL) address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import HEADER_MARKER
from ledgerlens.functions.parsing import parse_amount, parse_date

RAW_DAY = "DTime"
RAW_PAYER = "inputs_input_pubkey_base58"
RAW_RECEIVER = "outputs_output_pubkey_base58"
RAW_AMOUNT = "outputs_output_satoshis"
RAW_COLUMNS = (RAW_DAY, RAW_PAYER, RAW_RECEIVER, RAW_AMOUNT)

CANONICAL_COLUMNS = ("date", "pay_address", "receipt_address", "satoshis")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw export rows (``ledger_rows``), every field as text."""
    return read_table(spark, tables_dir, "ledger_rows")


def drop_repeated_headers(raw: DataFrame, marker: str = HEADER_MARKER,
                          column: str | None = None) -> DataFrame:
    """Drop every row whose first field is the header marker, wherever it occurs.

    Reading concatenated shards with ``header=True`` only skips the first
    header; the others arrive as data rows.  The filter is a plain
    comparison, so it is pushed into the Parquet scan.
    """
    first = column or raw.columns[0]
    return raw.where(~F.col(first).eqNullSafe(F.lit(marker)))


def canonical_transfers(raw: DataFrame, int32: bool = False, strict_dates: bool = False,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Typed transfers from raw export rows, repeated headers dropped.

    * ``date``: DTime as day/month/year (1- or 2-digit day and month, 4-digit
      year, a real calendar day); anything else is NULL, or an error with
      ``strict_dates=True``.
    * ``pay_address`` / ``receipt_address``: the texts unchanged except that
      '' becomes NULL; case, spaces and the texts 'null' and 'NaN' are kept.
    * ``satoshis``: the amount as a 64-bit integer (see ``parse_amount``);
      with ``int32=True`` amounts beyond 32 bits become NULL.

    ``keep`` names raw columns (such as ``source_file``) carried along.
    Columns a later step does not use are pruned by Catalyst, parse
    included.
    """
    rows = drop_repeated_headers(raw, column=RAW_DAY)
    return rows.select(
        parse_date(F.col(RAW_DAY), strict=strict_dates).alias("date"),
        F.nullif(F.col(RAW_PAYER), F.lit("")).alias("pay_address"),
        F.nullif(F.col(RAW_RECEIVER), F.lit("")).alias("receipt_address"),
        parse_amount(F.col(RAW_AMOUNT), int32=int32).alias("satoshis"),
        *[F.col(k) for k in keep],
    )


def read_transfers(spark: SparkSession, tables_dir: str, int32: bool = False,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Canonical transfers of the ``ledger_rows`` table in a folder of tables."""
    return canonical_transfers(read_ledger(spark, tables_dir), int32=int32, keep=keep)


# The same canonical rows in portable SQL (DuckDB dialect), used as the first
# common table expression of the SQL statements that check the queries.
CANONICAL_SQL = r"""
canonical AS (
  SELECT
    CASE WHEN regexp_full_match(DTime, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(DTime, '%d/%m/%Y') AS DATE) END AS date,
    nullif(inputs_input_pubkey_base58, '') AS pay_address,
    nullif(outputs_output_pubkey_base58, '') AS receipt_address,
    CASE WHEN regexp_full_match(trim(outputs_output_satoshis, ' '), '-?[0-9]+')
         THEN try_cast(trim(outputs_output_satoshis, ' ') AS BIGINT) END AS satoshis,
    source_file, transaction_id
  FROM ledger_rows
  WHERE DTime <> 'DTime'
)"""


def write_transfers_by_day(raw: DataFrame, path: str, keep: Sequence[str] = ()) -> None:
    """Write the canonical transfers as Parquet partitioned by ``date``.

    Reports that filter on days then read only those days' folders
    (partition pruning), and a day's rows sit together.  Rows whose day does
    not parse land in the NULL-date partition, which reads back as NULL.
    Rows are clustered by day before the write so each task writes few
    folders; a very busy day is spread over several tasks by its row
    position rather than sent to one.
    """
    t = canonical_transfers(raw, keep=keep)
    (t.repartitionByRange(F.col("date").asc_nulls_last(), F.monotonically_increasing_id())
     .write.mode("errorifexists").partitionBy("date").parquet(path))


def read_transfers_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Canonical transfers written by ``write_transfers_by_day``, in canonical column order."""
    df = spark.read.parquet(path)
    rest = [c for c in df.columns if c not in CANONICAL_COLUMNS]
    return df.select(*CANONICAL_COLUMNS, *rest)
