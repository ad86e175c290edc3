"""Queries over export files: ingesting raw lines, header checks, ordered chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import shared_dir
from ledgerlens.sources import chunks, export_lines
from ledgerlens.sources.ledger import read_ledger, read_table

# Order of the export rows for chunking: every raw column, ascending, NULLs last.
LEDGER_ORDER = ("DTime", "transaction_id", "inputs_input_pubkey_base58",
                "outputs_output_pubkey_base58", "outputs_output_satoshis", "source_file")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def run_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Ingest raw export lines: write typed transfers and malformed lines under ``out_dir``.

    ``transfers`` holds the typed rows ``(file_name, line_no, date,
    pay_address, receipt_address, satoshis)``; ``quarantine`` the malformed
    lines with file, line number, text and reason; ``counted`` the transfers
    together with lines whose only fault is their day.  All lines are parsed
    and written once, in one folder per ``reason``.
    """
    path = f"{out_dir}/lines"
    parsed = export_lines.parse_export_lines(lines)
    (parsed.withColumns({"line": F.when(F.col("reason").isNotNull(), F.col("line")),
                         "reason": F.coalesce("reason", F.lit("none"))})
     .write.mode("errorifexists").partitionBy("reason").parquet(path))
    written = spark.read.schema(parsed.schema).parquet(path)
    transfers = written.select("file_name", "line_no", "date", "pay_address", "receipt_address", "satoshis")
    return {"transfers": transfers.where(F.col("reason") == "none"),
            "quarantine": written.where(F.col("reason") != "none").select("file_name", "line_no", "line", "reason"),
            "counted": transfers.where(F.col("reason") != "field_count")}


def ingest_export_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw export files into the typed transfer table; returns the written table."""
    target = out_dir or shared_dir(spark, "ingest")
    return run_ingest(spark, _lines(spark, tables_dir), target)["transfers"]


def export_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines of the raw export files, with the reason."""
    _, bad = export_lines.ingest_export_lines(_lines(spark, tables_dir))
    return bad


def header_mismatch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files whose header differs from the standard one, and how."""
    return export_lines.header_mismatches(_lines(spark, tables_dir))


def assign_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with its chunk of 5,000,000 consecutive rows in a fixed order."""
    return chunks.assign_chunks(read_ledger(spark, tables_dir), LEDGER_ORDER, chunks.CHUNK_ROWS)


def split_export_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       rows: int = chunks.CHUNK_ROWS) -> DataFrame:
    """Write the export as ordered CSV files of at most ``rows`` rows; report rows per file.

    Files go to ``out_dir`` (default: a new folder under the session's
    checkpoint folder).  The returned ``(chunk, rows)`` is read back from the
    written files, so it reports what was actually written.
    """
    target = out_dir or shared_dir(spark, "split-export")
    chunks.write_csv_chunks(read_ledger(spark, tables_dir), target, rows, LEDGER_ORDER)
    written = spark.read.option("header", True).csv(target)
    return (written.groupBy(F.col("chunk").cast("int").alias("chunk"))
            .agg(F.count(F.lit(1)).alias("rows")))


HEADER_MISMATCH_FILES_SQL = r"""WITH h AS (
  SELECT file_name,
    list_transform(
      string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ','),
      lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS header
  FROM export_lines WHERE line_no = 1)
SELECT file_name, array_to_string(header, ',') AS header,
  CASE WHEN len(header) = 4 AND list_sort(header) = list_sort(['DTime', 'inputs_input_pubkey_base58',
              'outputs_output_pubkey_base58', 'outputs_output_satoshis']) THEN 'reordered'
       WHEN len(header) > 4 AND header[1:4] = ['DTime', 'inputs_input_pubkey_base58',
              'outputs_output_pubkey_base58', 'outputs_output_satoshis'] THEN 'extra_columns'
       ELSE 'other' END AS problem
FROM h
WHERE header <> ['DTime', 'inputs_input_pubkey_base58', 'outputs_output_pubkey_base58',
                 'outputs_output_satoshis']"""

ASSIGN_CHUNKS_SQL = """SELECT *, CAST(ceil(row_number() OVER (ORDER BY DTime ASC NULLS LAST,
    transaction_id ASC NULLS LAST, inputs_input_pubkey_base58 ASC NULLS LAST,
    outputs_output_pubkey_base58 ASC NULLS LAST, outputs_output_satoshis ASC NULLS LAST,
    source_file ASC NULLS LAST) / 5000000.0) AS INTEGER) AS chunk
FROM ledger_rows"""


def read_export_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines bound by header name, each column typed by what its values parse as."""
    return export_lines.read_lines_inferred(_lines(spark, tables_dir))
