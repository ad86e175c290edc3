"""Predicting address kinds from outside tags and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import model, tags
from ledgerlens.sources.ledger import read_table, read_transfers


def address_kind_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A kind (casino, mining_pool, exchange, service, personal) for every untagged address."""
    consensus = tags.tag_consensus(read_table(spark, tables_dir, "address_tags"))
    return model.address_kind_model(read_transfers(spark, tables_dir), consensus)
