"""Wallets: addresses that one owner holds, told by paying together.

The inputs of a transaction are signed by whoever owns them, so addresses
that pay in one transaction share an owner.  Wallets are the groups that
such links connect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import EXCLUDED_REPORT_DATES, ensure_checkpoint_dir
from ledgerlens.functions.parsing import to_btc
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.joins import hot_by_count, hot_key_join
from ledgerlens.operators.timeline import names_owner


def wallet_clusters(t: DataFrame) -> DataFrame:
    """The wallet of every paying address: ``(address, wallet, size)``.

    ``wallet`` is the smallest address of the wallet.  ``t`` has
    ``transaction_id`` and ``pay_address``; texts that name no owner are left
    out.  Each payer of a transaction is linked to the smallest one only, so a
    transaction with many payers gives as many links, not all their pairs.
    """
    paid = t.where(names_owner("pay_address")).select("transaction_id", F.col("pay_address").alias("id"))
    # A transaction fits in one block, which bounds its payers.
    together = paid.groupBy("transaction_id").agg(F.collect_set("id").alias("payers")).where(F.size("payers") > 1)
    links = (together.select(F.array_min("payers").alias("dst"), F.explode("payers").alias("src"))
             .where(F.col("src") != F.col("dst")).select("src", "dst"))
    found = connected_components(links, paid.select("id").distinct())
    return found.select(F.col("id").alias("address"), F.col("component").alias("wallet"), "size")


def with_wallet(rows: DataFrame, wallets: DataFrame, address: str, name: str) -> DataFrame:
    """Adds column ``name``: the wallet of each row's ``address``, NULL if it has none."""
    own = wallets.select(F.col("address").alias(address), F.col("wallet").alias(name))
    return hot_key_join(rows, own, address, "left")


def wallet_flows(t: DataFrame, wallets: DataFrame) -> DataFrame:
    """Transactions between different wallets: ``(from_wallet, to_wallet, transactions)``.

    A receiver that never pays is a wallet of its own.  Change, which returns
    to the payer's wallet, is left out.
    """
    ensure_checkpoint_dir(t.sparkSession)
    # All payers of a transaction share a wallet, so any of them tells it.  A number
    # stands for the transaction from here on; it is kept, since it would change if computed again.
    paid = (t.where(names_owner("pay_address") & names_owner("receipt_address")).groupBy("transaction_id")
            .agg(F.min("pay_address").alias("payer"), F.collect_set("receipt_address").alias("receivers"))
            .select(F.monotonically_increasing_id().alias("transaction"), "payer", "receivers").checkpoint(eager=True))
    received = with_wallet(paid, wallets, "payer", "from_wallet").select(
        "transaction", "from_wallet", F.explode("receivers").alias("receipt_address"))
    both = with_wallet(received, wallets, "receipt_address", "own")
    return (both.withColumn("to_wallet", F.coalesce("own", "receipt_address"))
            .where(F.col("from_wallet") != F.col("to_wallet"))
            .select("from_wallet", "to_wallet", "transaction").distinct()
            .groupBy("from_wallet", "to_wallet").agg(F.count(F.lit(1)).alias("transactions")))


def economic_volume(t: DataFrame, wallets: DataFrame) -> DataFrame:
    """Coin per day by what became of it: ``(date, minted_BTC, change_BTC, moved_BTC)``, ordered by day.

    An output counts once, though the export repeats it for every input.  It
    is minted if nobody paid for it, change if it returns to the payers' own
    wallet, and moved otherwise.
    """
    # All payers of a transaction share a wallet, so any of them tells it.
    counted = F.col("date").isNotNull() & ~F.col("date").cast("string").isin(*EXCLUDED_REPORT_DATES) & F.col("satoshis").isNotNull()
    payer = F.when(names_owner("pay_address"), F.col("pay_address"))
    paid = t.groupBy("transaction_id").agg(
        F.min(payer).alias("payer"),
        F.collect_set(F.when(counted, F.struct("date", "receipt_address", "satoshis"))).alias("outputs"))
    outputs = with_wallet(paid, wallets, "payer", "from_wallet").select("from_wallet", F.inline("outputs"))
    known = with_wallet(outputs, wallets, "receipt_address", "to_wallet")
    minted = F.col("from_wallet").isNull()
    change = F.coalesce(F.col("from_wallet") == F.col("to_wallet"), F.lit(False))

    def volume(sort, name: str):
        total = F.sum(F.when(sort, F.col("satoshis").cast("decimal(38,0)")))
        return to_btc(F.coalesce(total, F.lit(0)).cast("double")).alias(name)

    return known.groupBy("date").agg(
        volume(minted, "minted_BTC"), volume(~minted & change, "change_BTC"),
        volume(~minted & ~change, "moved_BTC")).orderBy("date")


def attribute_wallets(tags: DataFrame, wallets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tags spread over whole wallets, and the wallets whose tags disagree.

    ``tags`` has ``address``, ``kind`` and ``tagged_at``; those without a kind
    are ignored.  Returns ``(address, wallet, kind, own_tags)`` for every
    address of a tagged wallet, and ``(wallet, kinds)`` for wallets with more
    than one kind.  The kind with the most tags wins, then the one tagged
    last, then the first by name.  A tagged address that never pays is a
    wallet of its own.
    """
    own = tags.where("kind is not null").groupBy("address", "kind").agg(
        F.count(F.lit(1)).alias("n"), F.max("tagged_at").alias("latest"))
    named = own.join(wallets.select("address", "wallet"), "address", "left").withColumn(
        "wallet", F.coalesce("wallet", "address"))
    kinds = named.groupBy("wallet", "kind").agg(F.sum("n").alias("n"), F.max("latest").alias("latest"))
    best = Window.partitionBy("wallet").orderBy(F.desc("n"), F.desc("latest"), "kind")
    chosen = kinds.withColumn("place", F.row_number().over(best)).where("place = 1").select("wallet", "kind")
    counts = named.groupBy("address", "wallet").agg(F.sum("n").alias("own_tags"))
    # Tagged addresses outside the wallet table stand for themselves.
    members = (wallets.select("address", "wallet", F.lit(0).cast("long").alias("own_tags")).unionByName(counts)
               .groupBy("address", "wallet").agg(F.sum("own_tags").alias("own_tags")))
    sizes = members.groupBy("wallet").agg(F.count(F.lit(1)).alias("n"))
    attributed = hot_key_join(members, chosen, "wallet", hot=hot_by_count(sizes, "wallet", "n"))
    disputed = kinds.groupBy("wallet").agg(F.sort_array(F.collect_set("kind")).alias("kinds")).where(F.size("kinds") > 1)
    return attributed.select("address", "wallet", "kind", "own_tags"), disputed
