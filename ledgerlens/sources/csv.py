"""CSV export shards: reading as text or with inferred types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def csv_scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV shards with a header; every value is text.

    Real CSV quoting applies (a quoted comma stays in its field, a doubled
    quote is a quote).  Each shard's header is checked against the first
    one by name, so shards whose columns are in another order fail instead
    of silently swapping payer and receiver; a row with too few or too many
    fields fails the read.  Headers repeated inside a shard arrive as data
    rows; drop them with ``drop_repeated_headers``.
    """
    return (spark.read.option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(list(paths) if not isinstance(paths, str) else paths))


def csv_scan_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV shards with a header and column types inferred from their contents.

    Inference reads the data once more before the query runs; prefer
    ``csv_scan`` plus ``canonical_transfers`` for production reads.  Shards
    whose columns are in another order and rows with too few or too many
    fields fail the read, as in ``csv_scan``.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("enforceSchema", False).option("mode", "FAILFAST").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(list(paths) if not isinstance(paths, str) else paths))
