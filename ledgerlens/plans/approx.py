"""Approximate queries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import sketches
from ledgerlens.sources.ledger import read_transfers


def approx_address_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct addresses."""
    return sketches.approx_address_count(read_transfers(spark, tables_dir))


def approx_daily_active_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active addresses per day."""
    return sketches.approx_daily_active_addresses(read_transfers(spark, tables_dir))


def approx_daily_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of amounts per day."""
    return sketches.approx_daily_amount_quantiles(read_transfers(spark, tables_dir))


def heavy_hitter_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receivers taking a large share of all rows."""
    return sketches.heavy_hitter_receivers(read_transfers(spark, tables_dir))
