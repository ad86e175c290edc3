"""Structured Streaming jobs over export shards arriving as files in a folder.

Each job reads the shard folder with ``readStream``, oldest files first, and
takes as many files into a micro-batch as fit its size, so thousands of small
shards cost no more rounds than a few large ones.  It keeps its running state in
Spark's checkpointed state store.  The aggregating jobs add each micro-batch
to a ``StepTable``; a replayed batch that is already committed is skipped, and
one that a crash left half written is written again, so nothing is lost or
counted twice.  The quarantine uses Spark's Parquet file sink, whose metadata
log makes it exactly-once.  After a stop, starting the same job with the same
checkpoint resumes where it left off: no file is counted twice or skipped.

* ``daily volume`` - a running aggregate per day with no watermark, so late
  rows for an old day always revise that day (days are few, so the state
  stays small); the sink keeps the latest row per day.  A companion stream
  quarantines the rows whose day does not parse.
* ``address labels`` - running per-address counters in state; each
  micro-batch emits the addresses whose counters changed with their
  re-derived class, appended to a log whose latest row per address is the
  current label.
* ``large transfer alerts`` - every alert raised so far is kept in state with
  its first shard, so a re-exported row raises nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.config import LARGE_EDGE_SATOSHIS, PUBLISHED_RULES
from ledgerlens.functions.parsing import parse_amount, parse_date, to_btc
from ledgerlens.operators import classify
from ledgerlens.operators.filters import exclude_dates
from ledgerlens.sources.ledger import canonical_transfers, drop_repeated_headers
from ledgerlens.streaming.incremental import DAILY_SCHEMA
from ledgerlens.streaming.tables import StepTable, latest_rows

# The raw export shard: every field as text.
RAW_SHARD_SCHEMA = StructType([StructField(c, StringType()) for c in (
    "DTime", "transaction_id", "inputs_input_pubkey_base58", "outputs_output_pubkey_base58",
    "outputs_output_satoshis", "source_file")])
# Shard files that one micro-batch reads together.  Tasks read them in parts, so this
# bounds no memory, while every micro-batch passes over the running state once.
BYTES_PER_BATCH = 1 << 30


def read_shards(spark: SparkSession, input_dir: str, files_per_batch: int | None = None,
                schema: StructType = RAW_SHARD_SCHEMA, file_format: str = "parquet",
                bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Stream the shard files of ``input_dir``, oldest first.

    A micro-batch takes files of up to ``bytes_per_batch`` together, and at
    least one; with ``files_per_batch`` it takes that many instead.
    """
    stream = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is None:
        return stream.option("maxBytesPerTrigger", bytes_per_batch).load(input_dir)
    return stream.option("maxFilesPerTrigger", files_per_batch).load(input_dir)


class _BatchWriter:
    """foreachBatch sink adding micro-batch N to a ``StepTable`` as step N, exactly once.

    Only the first micro-batch after a start can be a replay (of a batch
    whose output was committed but not yet recorded in the checkpoint); it is
    looked up and skipped if the table has it.
    """

    def __init__(self, table_dir: str):
        self.table_dir = table_dir
        self.first = True

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        table = StepTable(batch.sparkSession, self.table_dir)
        replayed = self.first and not table.commits().where(F.col("number") == batch_id).isEmpty()
        self.first = False
        if not replayed:
            self.write(table, batch.withColumn("place", F.lit(0).cast("long")), batch_id)

    def write(self, table: StepTable, rows: DataFrame, batch_id: int) -> None:
        table.add(batch_id, _named(table.spark, batch_id), rows=rows)


def _named(spark: SparkSession, batch_id: int) -> DataFrame:
    return spark.range(1).select(F.lit(str(batch_id)).alias("batch"))


def _start(stream: DataFrame, checkpoint: str, mode: str, sink, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Daily volume.

def daily_volume_stream(shards: DataFrame) -> DataFrame:
    """Running ``(date, count, sum_satoshis)`` over streamed raw shards."""
    t = exclude_dates(canonical_transfers(shards))
    return t.groupBy("date").agg(F.count(F.lit(1)).alias("count"),
                                 F.sum(F.col("satoshis").cast("decimal(38,0)")).alias("sum_satoshis"))


def start_daily_volume(spark: SparkSession, input_dir: str, checkpoint: str, table_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the daily volume stream; updated days go to the ``StepTable`` in ``table_dir``."""
    stream = daily_volume_stream(read_shards(spark, input_dir))
    return _start(stream, checkpoint, "update", _BatchWriter(table_dir), available_now,
                  "daily_volume")


def start_day_quarantine(spark: SparkSession, input_dir: str, checkpoint: str, table_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the companion stream that quarantines rows whose day does not parse.

    The raw rows go to the Parquet table ``table_dir`` through Spark's file
    sink, exactly once.
    """
    shards = drop_repeated_headers(read_shards(spark, input_dir), column="DTime")
    bad = shards.where(parse_date(F.col("DTime")).isNull())
    writer = (bad.writeStream.outputMode("append").format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint).queryName("day_quarantine"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current daily report from the stream's table: latest row per day."""
    latest = StepTable(spark, table_dir).latest(DAILY_SCHEMA, "date")
    return latest.select("date", "count", to_btc("sum_satoshis").alias("Sum_BTC"))


# Address labels.

def address_counter_stream(shards: DataFrame) -> DataFrame:
    """Running per-address rule counters over streamed raw shards."""
    return classify.address_features(canonical_transfers(shards), PUBLISHED_RULES)


_LABELS = "address string, class string"
# More than there are classes.
_CLASS_SLOTS = 1024


class _LabelWriter(_BatchWriter):
    """Label sink: a step holds the changed labels, and every few steps all labels."""

    def __init__(self, table_dir: str, compact_every: int):
        super().__init__(table_dir)
        self.compact_every = compact_every

    def write(self, table: StepTable, rows: DataFrame, batch_id: int) -> None:
        labels = rows.select("address", classify.class_expression(PUBLISHED_RULES).alias("class"), "place")
        whole = (batch_id + 1) % self.compact_every == 0
        if whole:
            before = table.latest(_LABELS, "address").withColumn("place", F.lit(-1).cast("long"))
            both = before.unionByName(labels).withColumn("number", F.lit(batch_id))
            labels = latest_rows(both, "address").withColumn("place", F.lit(0).cast("long"))
        table.add(batch_id, _named(table.spark, batch_id), whole, rows=labels)


def start_address_labels(spark: SparkSession, input_dir: str, checkpoint: str, table_dir: str,
                         available_now: bool = True, compact_every: int = 16) -> StreamingQuery:
    """Start the label stream.

    Each micro-batch adds its changed labels to the table in ``table_dir``;
    every ``compact_every`` batches the latest label of every address is
    written instead, so reading the current labels needs no earlier step.
    """
    stream = address_counter_stream(read_shards(spark, input_dir))
    return _start(stream, checkpoint, "update", _LabelWriter(table_dir, compact_every),
                  available_now, "address_labels")


def read_address_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current labels: the latest class of each address.

    A step has one label per address.  Step and class fit in one number, whose
    maximum is found without sorting the log.
    """
    classes = F.array(*(F.lit(c) for c in dict.fromkeys(rule.cls for rule in PUBLISHED_RULES.rules)))
    log = StepTable(spark, table_dir).since_whole(_LABELS)
    latest = log.groupBy("address").agg(
        F.max(F.col("number") * _CLASS_SLOTS + F.array_position(classes, F.col("class"))).alias("latest"))
    return latest.select("address", F.element_at(classes, (F.col("latest") % _CLASS_SLOTS).cast("int")).alias("class"))


# Large transfer alerts.

ALERT_KEY = ("transaction_id", "pay_address", "receipt_address", "satoshis")


_ALERTS = "transaction_id string, pay_address string, receipt_address string, satoshis long, first_file string"


def alert_stream(shards: DataFrame, min_satoshis: int = LARGE_EDGE_SATOSHIS) -> DataFrame:
    """One row per transfer identity of at least ``min_satoshis``, with the smallest shard holding it.

    State keeps each alert's first shard and the time of the micro-batch that
    brought it.  Only alerts whose first shard came with the current
    micro-batch are returned, so a re-exported row raises nothing new.
    """
    rows = drop_repeated_headers(shards, column="DTime").select(
        "transaction_id",
        F.nullif(F.col("inputs_input_pubkey_base58"), F.lit("")).alias("pay_address"),
        F.nullif(F.col("outputs_output_pubkey_base58"), F.lit("")).alias("receipt_address"),
        parse_amount(F.col("outputs_output_satoshis")).alias("satoshis"),
        F.col("source_file").alias("file"), F.current_timestamp().alias("now"))
    seen = rows.where(F.col("satoshis") >= F.lit(min_satoshis)).groupBy(*ALERT_KEY).agg(
        F.min(F.struct("file", "now")).alias("first"), F.max("now").alias("latest"))
    return seen.where(F.col("first.now") == F.col("latest")).select(*ALERT_KEY, F.col("first.file").alias("first_file"))


def start_large_transfer_alerts(spark: SparkSession, input_dir: str, checkpoint: str,
                                table_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the alert stream; new alerts are added to the ``StepTable`` in ``table_dir``."""
    stream = alert_stream(read_shards(spark, input_dir))
    return _start(stream, checkpoint, "update", _BatchWriter(table_dir), available_now, "large_transfer_alerts")


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every alert raised so far; a shard that arrives out of order may have moved its first file back."""
    return StepTable(spark, table_dir).read(_ALERTS).groupBy(*ALERT_KEY).agg(F.min("first_file").alias("first_file"))
