"""Queries on wallets: who owns which addresses, and what coin moves between owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import shared_dir
from ledgerlens.operators import wallets
from ledgerlens.operators.tags import normalize_label
from ledgerlens.sources.ledger import read_table, read_transfers


def _transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transfers(spark, tables_dir, keep=["transaction_id"])


def _written_wallets(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The wallet table, written once for all joins that need it."""
    wallets.wallet_clusters(_transfers(spark, tables_dir)).write.mode("errorifexists").parquet(f"{out_dir}/wallets")
    return spark.read.parquet(f"{out_dir}/wallets")


def wallet_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wallet of every paying address, told by addresses that pay together."""
    return wallets.wallet_clusters(_transfers(spark, tables_dir))


def wallet_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions from each wallet to each other wallet."""
    known = _written_wallets(spark, tables_dir, shared_dir(spark, "wallet-flows"))
    return wallets.wallet_flows(_transfers(spark, tables_dir), known)


def economic_volume_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the daily volume of minted, returned and moved coin."""
    target = out_dir or shared_dir(spark, "economic-volume")
    known = _written_wallets(spark, tables_dir, target)
    report = wallets.economic_volume(_transfers(spark, tables_dir), known)
    report.coalesce(1).write.mode("errorifexists").parquet(f"{target}/report")
    return spark.read.parquet(f"{target}/report").orderBy("date")


def wallet_attribution_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the kind of every address in a tagged wallet, and the wallets whose tags disagree."""
    target = out_dir or shared_dir(spark, "wallet-attribution")
    known = _written_wallets(spark, tables_dir, target)
    tags = read_table(spark, tables_dir, "address_tags").select(
        "address", "tagged_at", normalize_label(F.col("label")).alias("kind"))
    attributed, disputed = wallets.attribute_wallets(tags, known)
    attributed.write.mode("errorifexists").parquet(f"{target}/addresses")
    disputed.write.mode("errorifexists").parquet(f"{target}/disputed")
    return spark.read.parquet(f"{target}/addresses")
