"""One query per operator: each reads its whole table and returns one row per result.

Every function takes ``(spark, tables_dir)``.  Tokenizer files come from the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import shared_dir
from ledgerlens.llm import (
    backtrack_bpe,
    configuration_packing,
    exact_dedup,
    grammar,
    language_spans,
    lexical_search,
    license_scan,
    nearest,
    packing,
    repeated_text as repeated_text_operator,
    weighted_minhash,
)
from ledgerlens.llm.pieces import default_tokenizer


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_grammar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids as grammar-compressed blocks and read their places back."""
    path = shared_dir(spark, "token-blocks")
    grammar.write_token_blocks(_table(spark, tables_dir, "documents"), path, default_tokenizer())
    return grammar.read_documents(spark.read.parquet(path))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 1,024 ids."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer())


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return backtrack_bpe.round_trip(_table(spark, tables_dir, "documents"), default_tokenizer())


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts each document belongs to, and whether it stays."""
    return exact_dedup.copy_groups(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_spans.learn_languages(docs.filter(~held_out))
    return language_spans.language_spans(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates each document belongs to, and whether it stays."""
    return weighted_minhash.near_duplicates(_table(spark, tables_dir, "documents"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return license_scan.licence_notices(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur twice are removed."""
    return repeated_text_operator.repeat_digests(_table(spark, tables_dir, "documents"))


def fewest_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in as few sequences of 2,048 ids as can be."""
    return configuration_packing.pack_whole_documents(_table(spark, tables_dir, "documents"), default_tokenizer())


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.rank_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
