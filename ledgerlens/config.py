"""Thresholds of the address classifier and helpers for shared storage.

The published rule set is the one the classification jobs use by default.
Its values are heuristics fitted to one month of 2018 data; other periods may
need other values, which is why every job also accepts a ``RuleSet``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Conversion factor between satoshis and bitcoin.
SATOSHIS_PER_BTC = 100_000_000

# The four address classes, in the order the published rules try them.
CASINO = "casino"
MINING_POOL = "mining_pool"
PERSONAL = "personal"
SERVICES = "services_and_exchange"
CLASSES = (CASINO, MINING_POOL, PERSONAL, SERVICES)

# Published thresholds: casino address prefixes (matched lower-cased), the
# block reward band in satoshis (12.5 to 14.5 BTC, both ends included), and
# the personal-wallet limits (amount limit in satoshis, at most 6 small
# payments and at most 4 small receipts).
CASINO_PREFIXES = ("1dice", "1lucky")
REWARD_MIN_SATOSHIS = 1_250_000_000
REWARD_MAX_SATOSHIS = 1_450_000_000
SMALL_MAX_SATOSHIS = 56_839_628
PERSONAL_MAX_PAYMENTS = 6
PERSONAL_MAX_RECEIPTS = 4

# The daily reports leave out this day (the export's partial first day).
EXCLUDED_REPORT_DATES = ("2018-07-31",)

# Edges of at least this many satoshis (1 BTC) form the high-value subgraph.
LARGE_EDGE_SATOSHIS = 100_000_000

# Header name of the first export column; a row holding it is a repeated header.
HEADER_MARKER = "DTime"


@dataclass(frozen=True)
class ClassRule:
    """One rule of a rule set; the first rule an address meets gives its class.

    A rule with ``prefixes`` tests the address text; a rule with
    ``payer_blank`` tests whether the address received newly mined coin in
    the amount band; a rule with ``max_payments``/``max_receipts`` tests the
    number of payments and receipts among rows in the amount band.  A rule
    with no condition is the fallback.  ``None`` bounds are open.
    """

    cls: str
    prefixes: tuple[str, ...] = ()
    payer_blank: bool = False
    min_satoshis: int | None = None
    max_satoshis: int | None = None
    max_payments: int | None = None
    max_receipts: int | None = None

    @property
    def counts_activity(self) -> bool:
        """Whether the rule tests payments and receipts; a personal rule does even without caps."""
        capped = self.max_payments is not None or self.max_receipts is not None
        return capped or (self.cls == PERSONAL and not self.prefixes and not self.payer_blank)

    @property
    def kind(self) -> str:
        if self.prefixes:
            return "prefix"
        if self.payer_blank:
            return "reward"
        if self.counts_activity:
            return "activity"
        return "fallback"


@dataclass(frozen=True)
class RuleSet:
    """An ordered list of class rules."""

    name: str
    rules: tuple[ClassRule, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        if not self.rules:
            raise ValueError(f"rule set {self.name!r} has no rules")


PUBLISHED_RULES = RuleSet(
    "published",
    (
        ClassRule(CASINO, prefixes=CASINO_PREFIXES),
        ClassRule(MINING_POOL, payer_blank=True, min_satoshis=REWARD_MIN_SATOSHIS,
                  max_satoshis=REWARD_MAX_SATOSHIS),
        ClassRule(PERSONAL, max_satoshis=SMALL_MAX_SATOSHIS,
                  max_payments=PERSONAL_MAX_PAYMENTS, max_receipts=PERSONAL_MAX_RECEIPTS),
        ClassRule(SERVICES),
    ),
)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` so that every executor can
    read what another wrote; a job never falls back to a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/ledgerlens/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has the session's shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(root)


# Session settings these jobs are designed for on a large cluster.  The
# library never changes a caller's session; apply them when building it.
RECOMMENDED_SPARK_CONF = {
    # Re-plan at run time from measured shuffle sizes: coalesce small
    # partitions, turn joins whose measured side is small into broadcast
    # joins, and split a partition holding a hot key into several tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Parquet splits of about 256 MB keep a task's input well inside executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (per-address counters, seen alerts) in RocksDB, off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Day and timestamp arithmetic in UTC.
    "spark.sql.session.timeZone": "UTC",
}
