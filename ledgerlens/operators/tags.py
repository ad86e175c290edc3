"""Outside address tags: normalising free-text labels, consensus and conflicts.

Tags are ``(tag_id, address, label, source, tagged_at, confidence)``; the
same address may be tagged many times, by several sources, with
conflicting labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.addresses import legs
from ledgerlens.operators.joins import hot_key_join

# Free-text labels (trimmed, lower-cased) and the kind each one means.
LABEL_KINDS = {
    "casino": "casino",
    "gambling": "casino",
    "mining_pool": "mining_pool",
    "mining pool": "mining_pool",
    "pool": "mining_pool",
    "exchange": "exchange",
    "service": "service",
    "services": "service",
    "personal": "personal",
    "wallet": "personal",
}


def normalize_label(label):
    """Column expression mapping a free-text label to its kind, NULL if unknown."""
    cleaned = F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))
    mapping = F.create_map(*[F.lit(x) for pair in LABEL_KINDS.items() for x in pair])
    return F.when(cleaned.isNotNull(), F.try_element_at(mapping, cleaned))


def tag_kinds(tags: DataFrame) -> DataFrame:
    """One row per tag: ``(tag_id, address, kind)``; unknown or NULL labels give NULL."""
    return tags.select("tag_id", "address", normalize_label(F.col("label")).alias("kind"))


def tag_consensus(tags: DataFrame) -> DataFrame:
    """One kind per tagged address: ``(address, kind, tags, agreeing)``.

    The kind carried by most tags wins; ties go to the kind with the latest
    tag, then to the alphabetically first kind.  Tags with no kind are
    ignored.  Two aggregates, no window: (address, kind) counts, then a
    ``min_by`` per address over the tie-break key.
    """
    kinds = (tags.select("address", "tagged_at", normalize_label(F.col("label")).alias("kind"))
             .where(F.col("kind").isNotNull()))
    per_kind = kinds.groupBy("address", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.max("tagged_at").alias("latest"))
    key = F.struct((-F.col("n")).alias("a"), (-F.unix_micros("latest")).alias("b"),
                   F.col("kind").alias("c"))
    best = per_kind.groupBy("address").agg(
        F.min_by(F.struct("kind", "n"), key).alias("best"), F.sum("n").alias("tags"))
    return best.select("address", F.col("best.kind").alias("kind"),
                       F.col("tags").cast("bigint").alias("tags"),
                       F.col("best.n").cast("bigint").alias("agreeing"))


def tag_conflicts(tags: DataFrame) -> DataFrame:
    """Addresses whose tags name at least two kinds: ``(address, kinds, sources)``."""
    kinds = (tags.select("address", "source", normalize_label(F.col("label")).alias("kind"))
             .where(F.col("kind").isNotNull()))
    per = kinds.groupBy("address").agg(F.count_distinct("kind").alias("kinds"),
                                       F.count_distinct("source").alias("sources"))
    return per.where(F.col("kinds") >= 2)


def rule_vs_tag_agreement(labels: DataFrame, consensus: DataFrame) -> DataFrame:
    """Addresses per (rule class, tag kind) among addresses having both."""
    return (labels.join(consensus.select("address", "kind"), "address")
            .groupBy("class", "kind").agg(F.count(F.lit(1)).alias("addresses")))


def tagged_daily_flows(t: DataFrame, tagged: DataFrame) -> DataFrame:
    """Daily rows and satoshis into and out of a set of tagged addresses.

    ``(date, in_rows, in_satoshis, out_rows, out_satoshis)`` for days with any
    such row.  The transfer legs are first reduced to (day, address, side)
    totals, so the semi join with the tagged set sees one row per address
    per day and side rather than every transfer.
    """
    per_address = (legs(t.where(F.col("date").isNotNull()), date=F.col("date"),
                        satoshis=F.col("satoshis"))
                   .where(F.col("address").isNotNull())
                   .groupBy("date", "address", "side")
                   .agg(F.count(F.lit(1)).alias("_rows"), F.sum("satoshis").alias("_sum")))
    hits = per_address.join(tagged.select(F.col(tagged.columns[0]).alias("address")),
                            "address", "left_semi")
    into, out = F.col("side") == "receipt", F.col("side") == "pay"
    return hits.groupBy("date").agg(
        F.sum(F.when(into, F.col("_rows")).otherwise(0)).cast("bigint").alias("in_rows"),
        F.sum(F.when(into, F.col("_sum"))).alias("in_satoshis"),
        F.sum(F.when(out, F.col("_rows")).otherwise(0)).cast("bigint").alias("out_rows"),
        F.sum(F.when(out, F.col("_sum"))).alias("out_satoshis"))


def screen_counterparties(t: DataFrame, blocks: DataFrame, tags: DataFrame) -> DataFrame:
    """What was known of the parties of every transaction when it happened, and what is known now.

    Returns ``(transaction_id, address, kind_then, kind_now)`` for every tagged
    address that pays or receives in a transaction with a block time.
    ``kind_then`` is the kind of its latest tag up to that time, NULL if there
    was none; ``kind_now`` that of its latest tag of all.  Tags of the same time
    go by ``tag_id``; tags without a kind are ignored, and tags without a time
    count as older than all others and never as known then.

    An exchange takes part in a large share of all transactions, so tags and
    transactions of an address are put in order hour by hour; across hours one
    row each is looked at.
    """
    hour = F.floor(F.unix_seconds("time") / 3600).alias("hour")
    newest = F.max(F.struct("tag_id", "kind"))
    known = (tags.select("address", F.col("tagged_at").alias("time"), "tag_id", normalize_label(F.col("label")).alias("kind"))
             .where(F.col("address").isNotNull() & F.col("kind").isNotNull())
             .groupBy("address", "time").agg(newest["kind"].alias("kind")))
    times = blocks.where("block_time is not null").groupBy("transaction_id").agg(F.min("block_time").alias("time"))
    parties = legs(t, transaction_id=F.col("transaction_id")).select("address", "transaction_id").distinct()
    parties = hot_key_join(parties, known.select("address").distinct(), "address", "left_semi").join(times, "transaction_id")
    events = (parties.select("address", hour, "time", "transaction_id", F.lit(None).cast("string").alias("kind"))
              .unionByName(known.select("address", hour, "time", F.lit(None).cast("string").alias("transaction_id"), "kind")))
    # A tag of the very second of a block comes before the block's transactions.
    within = (Window.partitionBy("address", "hour").orderBy("time", F.col("kind").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    everything = Window.partitionBy("address").orderBy("hour")
    hours = (events.groupBy("address", "hour")
             .agg(F.max(F.when(F.col("kind").isNotNull(), F.struct("time", "kind")))["kind"].alias("kind"))
             .select("address", "hour",
                     F.last(F.when(F.col("hour").isNotNull(), F.col("kind")), ignorenulls=True)
                     .over(everything.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                     F.last("kind", ignorenulls=True)
                     .over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("kind_now")))
    return (events.withColumn("own", F.last("kind", ignorenulls=True).over(within)).where("transaction_id is not null")
            .join(hours, ["address", "hour"])
            .select("transaction_id", "address", F.coalesce("own", "before").alias("kind_then"), "kind_now"))
