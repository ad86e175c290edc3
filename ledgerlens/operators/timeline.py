"""Transfers in the order of the chain: arrivals, holding times, sessions and first sights.

The export dates transfers by day only.  The blocks table places each
transaction: blocks follow by height, and transactions within a block by
position.  ``at`` is that place as one comparable value.

A busy address can hold a large share of all events, so no window spans all
events of an address.  Its events are cut into spans of time that are small
however busy it is, and only one row per span is looked at across spans.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import CASINO_PREFIXES, ensure_checkpoint_dir
from ledgerlens.functions.predicates import has_prefix
from ledgerlens.operators.addresses import legs
from ledgerlens.operators.filters import known_endpoints
from ledgerlens.operators.joins import Outgoing, fingerprint, hot_key_join, hot_keys

# Quiet time in seconds that ends a payer's session.
SESSION_GAP = 6 * 3600
# Blocks whose events of one address are ordered together, about an hour.
SPAN_BLOCKS = 6


def names_owner(address: Column | str) -> Column:
    """Whether an address text names an owner: not NULL, 'null' or 'NaN'."""
    column = F.col(address) if isinstance(address, str) else address
    return column.isNotNull() & ~column.isin("null", "NaN")


def _placed(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Adds ``at`` to rows with a ``transaction_id``; those without a block are left out.

    A transaction fits in one block, which bounds the rows of this join's keys.
    """
    at = F.struct("block_height", "block_position", "transaction_id").alias("at")
    return rows.join(blocks.select("transaction_id", at), "transaction_id")


def coin_arrival(t: DataFrame, blocks: DataFrame, prefixes: tuple[str, ...] = CASINO_PREFIXES) -> DataFrame:
    """When casino coin first reached each address: ``(id, arrival_height, arrival_transaction)``.

    Coin reaches a receiver if the payer is a casino, or if it had reached the
    payer in an earlier transaction.  It is never used up.  Casino addresses
    themselves have no row.

    Each round follows the payments of the addresses whose arrival has just
    been found or moved forward, so the rounds are as many as the payments on
    the longest first path.  Every round's news are written once.  Fingerprints
    stand for addresses, and numbers for places; the texts return at the end.
    """
    ensure_checkpoint_dir(t.sparkSession)
    known = known_endpoints(t).select(F.col("pay_address").alias("src"), F.col("receipt_address").alias("id"), "transaction_id")
    known = known.where((F.col("src") != F.col("id")) & ~has_prefix("id", prefixes))
    places = _numbered_places(blocks)
    payments = known.select(
        F.when(~has_prefix("src", prefixes), fingerprint("src")).alias("src"), fingerprint("id").alias("id"),
        fingerprint("transaction_id").alias("transaction")).join(
        places.select(fingerprint("transaction_id").alias("transaction"), "at"), "transaction").select("src", "id", "at")
    payments = payments.persist(StorageLevel.MEMORY_AND_DISK)
    # Payments of casinos have no ``src``.
    news = payments.where("src is null").groupBy("id").agg(F.min("at").alias("at")).checkpoint(eager=True)
    onward = Outgoing(payments.where("src is not null"))
    payments.unpersist()
    arrivals = news
    while not news.isEmpty():
        reached = news.select(F.col("id").alias("src"), F.col("at").alias("since"))
        found = onward.follow(reached).where(F.col("since") < F.col("at")).groupBy("id").agg(F.min("at").alias("at"))
        before = arrivals.groupBy("id").agg(F.min("at").alias("before"))
        news = (found.join(before, "id", "left").where(F.col("before").isNull() | (F.col("at") < F.col("before")))
                .select("id", "at").checkpoint(eager=True))
        arrivals = arrivals.unionByName(news)
    onward.close()
    first = arrivals.groupBy("id").agg(F.min("at").alias("at"))
    names = known.select(F.col("id").alias("name")).distinct().withColumn("id", fingerprint("name"))
    # Many addresses can be reached in one transaction, though no more than fit in a block.
    return names.join(first, "id").join(places, "at").select(
        F.col("name").alias("id"), F.col("at.block_height").alias("arrival_height"), F.col("transaction_id").alias("arrival_transaction"))


def _numbered_places(blocks: DataFrame) -> DataFrame:
    """``(transaction_id, at)`` with ``at`` made of numbers only, in the order of the chain.

    Transactions that share a position are numbered by their ids; repeated rows are dropped.
    """
    same = Window.partitionBy("block_height", "block_position").orderBy("transaction_id")
    at = F.struct("block_height", "block_position", F.dense_rank().over(same).alias("turn"))
    repeated = F.col("transaction_id").eqNullSafe(F.lag("transaction_id").over(same))
    return blocks.select("transaction_id", at.alias("at"), repeated.alias("repeated")).where(~F.col("repeated")).drop("repeated")


def coin_holding_times(t: DataFrame, blocks: DataFrame) -> DataFrame:
    """The next payment after each receipt: ``(address, transaction_id, next_payment, blocks_held)``.

    One row per address and transaction that pays it.  A payment counts only
    in a later transaction; both last columns are NULL if there is none.

    Each transaction is gathered first, as the export repeats its inputs for
    every output.  Only the events of hot addresses are cut into spans.
    """
    def owners(column: str) -> Column:
        return F.collect_set(F.when(names_owner(column), F.col(column)))

    gathered = t.groupBy("transaction_id").agg(owners("pay_address").alias("payers"), owners("receipt_address").alias("receivers"))
    only_pays = F.transform(F.array_except("payers", "receivers"), lambda a: F.struct(
        a.alias("address"), F.lit(True).alias("pays"), F.lit(False).alias("receives")))
    receives = F.transform("receivers", lambda a: F.struct(
        a.alias("address"), F.array_contains("payers", a).alias("pays"), F.lit(True).alias("receives")))
    events = _placed(gathered, blocks).select("at", F.inline(F.concat(only_pays, receives)))
    hot = F.broadcast(hot_keys(legs(t).where(names_owner("address")), "address").withColumn("hot", F.lit(True)))
    span = F.when(F.col("hot"), F.floor(F.col("at.block_height") / SPAN_BLOCKS)).otherwise(0).alias("span")
    events = events.join(hot, "address", "left").select("address", span, "hot", "at", "pays", "receives")
    # Rows run backwards in time, so the last payment seen is the next one.
    within = Window.partitionBy("address", "span").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("address").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    paid = F.when(F.col("pays"), F.col("at"))
    spans = events.where("hot").groupBy("address", "span").agg(F.min(paid).alias("paid")).select(
        "address", "span", F.last("paid", ignorenulls=True).over(across).alias("later"))
    own = events.withColumn("next", F.last(paid, ignorenulls=True).over(within)).where("receives")
    following = F.coalesce("next", "later")
    return own.join(spans, ["address", "span"], "left").select(
        "address", F.col("at.transaction_id").alias("transaction_id"),
        following["transaction_id"].alias("next_payment"),
        (following["block_height"] - F.col("at.block_height")).alias("blocks_held"))


def peel_chains(t: DataFrame, blocks: DataFrame) -> DataFrame:
    """Coin passed on through one-time addresses: ``(transaction_id, origin, hops)``.

    A transaction continues an earlier one if it has a single payer that was
    paid there, and that pays and is paid nowhere else.  ``origin`` is where
    going back ends, ``hops`` steps away.  Transactions that continue none have
    no row.

    Each round doubles the steps taken back, so a chain of a million
    transactions takes 20 rounds.
    """
    ensure_checkpoint_dir(t.sparkSession)
    rows = _placed(t.select("transaction_id", "pay_address", "receipt_address").distinct(), blocks)
    sides = rows.select("at", F.inline(F.array(
        F.struct(F.col("pay_address").alias("address"), F.lit(True).alias("pays")),
        F.struct(F.col("receipt_address").alias("address"), F.lit(False).alias("pays")))))
    paid, received = F.when(F.col("pays"), F.col("at")), F.when(~F.col("pays"), F.col("at"))
    # The only payment and the only receipt of an address are its first and its last.
    once = (sides.where(names_owner("address")).groupBy("address")
            .agg(F.min(paid).alias("at"), F.max(paid).alias("last_paid"),
                 F.min(received).alias("since"), F.max(received).alias("last_received"))
            .where((F.col("at") == F.col("last_paid")) & (F.col("since") == F.col("last_received"))
                   & (F.col("since") < F.col("at"))))
    # A missing payer counts as one more, so it never leaves a single payer.
    payer = F.coalesce("pay_address", F.lit(""))
    single = (rows.groupBy("at").agg(F.min(payer).alias("address"), F.max(payer).alias("other"))
              .where(F.col("address") == F.col("other")).select("at", "address"))
    steps = once.join(single, ["at", "address"]).select(
        F.col("at.transaction_id").alias("transaction_id"), F.col("since.transaction_id").alias("origin"),
        F.lit(1).cast("long").alias("hops")).checkpoint(eager=True)
    while True:
        further = steps.select(F.col("transaction_id").alias("origin"), F.col("origin").alias("up"), F.col("hops").alias("more"))
        # Many transactions can continue the same one.
        walked = hot_key_join(steps, further, "origin", "left").checkpoint(eager=True)
        steps = walked.select("transaction_id", F.coalesce("up", "origin").alias("origin"),
                              (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"))
        if walked.where("up is not null").isEmpty():
            return steps


def payer_sessions(t: DataFrame, blocks: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Runs of payments without a quiet spell of more than ``gap`` seconds.

    Returns ``(address, session_start, session_end, payments)``; a payment is a
    transaction that the address pays in.  Payments in the same ``gap``
    seconds of the clock always share a session, so they are counted first and
    an address has at most one row per such period when periods are linked.
    """
    payments = t.where(names_owner("pay_address")).select(F.col("pay_address").alias("address"), "transaction_id")
    timed = payments.distinct().join(blocks.select("transaction_id", "block_time"), "transaction_id")
    periods = (timed.groupBy("address", F.floor(F.unix_seconds("block_time") / gap).alias("period"))
               .agg(F.min("block_time").alias("first"), F.max("block_time").alias("last"),
                    F.count(F.lit(1)).alias("payments")))
    order = Window.partitionBy("address").orderBy("period")
    quiet = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(order)) > gap
    return (periods.withColumn("opens", F.coalesce(quiet, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("opens").over(order))
            .groupBy("address", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("payments").alias("payments")).drop("session"))


def address_first_seen(t: DataFrame, blocks: DataFrame) -> DataFrame:
    """First and last day, first counterparty and first amount of every address.

    Returns ``(address, first_date, last_date, first_counterparty,
    first_satoshis)``.  The first transfer is the earliest by day, then by its
    place in the chain, then by counterparty and amount; missing values come
    last.  It is a minimum, so a busy address costs one row per task.
    """
    order = ["date", "block_height", "block_position", "counterparty", "satoshis"]
    rows = t.join(blocks.select("transaction_id", "block_height", "block_position"), "transaction_id", "left")
    sides = rows.select("date", "block_height", "block_position", "satoshis", F.inline(F.array(
        F.struct(F.col("pay_address").alias("address"), F.col("receipt_address").alias("counterparty")),
        F.struct(F.col("receipt_address").alias("address"), F.col("pay_address").alias("counterparty")))))
    place = F.struct(*(x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    return (sides.where(F.col("address").isNotNull()).groupBy("address")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.min(place).alias("first"))
            .select("address", "first_date", "last_date", F.col("first.counterparty").alias("first_counterparty"),
                    F.col("first.satoshis").alias("first_satoshis")))


def reconcile_with_blocks(t: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transactions that the export or the chain lacks, or that they date differently.

    Returns ``(transaction_id, fault, rows, block_height)`` with the faults
    'not_in_blocks', 'not_in_ledger' and 'other_day'.  Days are compared in UTC;
    rows without a valid day never count as another day.
    """
    rows = t.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first"), F.max("date").alias("last"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("block_time") / 86_400).cast("int"))
    both = rows.join(blocks.select("transaction_id", "block_height", day.alias("day")), "transaction_id", "full")
    fault = (F.when(F.col("block_height").isNull(), "not_in_blocks").when(F.col("rows").isNull(), "not_in_ledger")
             .when((F.col("first") != F.col("day")) | (F.col("last") != F.col("day")), "other_day"))
    return both.withColumn("fault", fault).where("fault is not null").select(
        "transaction_id", "fault", F.coalesce("rows", F.lit(0)).alias("rows"), "block_height")
