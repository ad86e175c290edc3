"""Address classification: casino, mining_pool, personal or services_and_exchange.

Rules are tried in order and the first one an address meets gives its
class (see ``ledgerlens.config.PUBLISHED_RULES``):

1. casino - the address, lower-cased, starts with '1dice' or '1lucky';
2. mining_pool - it received newly mined coin (payer missing or 'NaN') of
   12.5 to 14.5 BTC;
3. personal - among rows of at most 56,839,628 satoshis it paid 1 to 6
   times and received 1 to 4 times;
4. services_and_exchange - everything else.

``classify_addresses`` evaluates the whole rule set with one scan and one
shuffle: each transfer is exploded into its paying and receiving leg, the
legs are grouped by address while counting what each rule needs, and the
rules become one ``CASE WHEN`` over those counts.  Partial aggregation
bounds what a busy address contributes to the shuffle.  The set-algebra
operators (``casino_addresses`` ... ``service_addresses``) give the same
classes one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import (
    CASINO,
    CASINO_PREFIXES,
    CLASSES,
    MINING_POOL,
    PERSONAL,
    PUBLISHED_RULES,
    SERVICES,
    ClassRule,
    RuleSet,
)
from ledgerlens.functions.predicates import has_prefix, is_coinbase_payer
from ledgerlens.operators.addresses import legs
from ledgerlens.operators.filters import block_reward_transfers


def _band(amount: Column, low: int | None, high: int | None) -> Column:
    cond = amount.isNotNull()
    if low is not None:
        cond = cond & (amount >= F.lit(low))
    if high is not None:
        cond = cond & (amount <= F.lit(high))
    return cond


def address_features(t: DataFrame, rules: RuleSet = PUBLISHED_RULES,
                     keep_blank: bool = False, activity: bool = False,
                     by: tuple[str, ...] = (), carry: dict[str, Column] | None = None,
                     extra: list[Column] | None = None) -> DataFrame:
    """Per address, the counts the rules of ``rules`` look at.

    Columns: ``address`` plus, for rule ``i``, ``r{i}_reward`` (rows received
    in its band from newly mined coin), ``r{i}_pay`` and ``r{i}_recv`` (rows
    paid and received within its amount band), as the rule needs them.
    With ``activity=True`` also ``payments``, ``receipts`` (all rows) and
    ``paid_sum``/``paid_amounts`` (sum and count of non-NULL amounts paid).
    The NULL address is dropped unless ``keep_blank``.  ``by`` names extra
    grouping columns of ``t`` (such as the export shard) kept in the result.
    ``carry`` adds per-transfer expressions to each leg and ``extra`` adds
    aggregates over the legs, so other per-address statistics share the
    same scan and shuffle.
    """
    leg_rows = legs(t, satoshis=F.col("satoshis"), coinbase=is_coinbase_payer("pay_address"),
                    **{c: F.col(c) for c in by}, **(carry or {}))
    if not keep_blank:
        leg_rows = leg_rows.where(F.col("address").isNotNull())
    is_pay = F.col("side") == "pay"
    is_recv = F.col("side") == "receipt"
    aggs: list[Column] = [F.count(F.lit(1)).alias("legs")]
    if activity:
        aggs += [F.count_if(is_pay).alias("payments"), F.count_if(is_recv).alias("receipts"),
                 F.sum(F.when(is_pay, F.col("satoshis").cast("decimal(38,0)"))).alias("paid_sum"),
                 F.count_if(is_pay & F.col("satoshis").isNotNull()).alias("paid_amounts")]
    for i, rule in enumerate(rules.rules):
        band = _band(F.col("satoshis"), rule.min_satoshis, rule.max_satoshis)
        if rule.payer_blank:
            aggs.append(F.count_if(is_recv & F.col("coinbase") & band).alias(f"r{i}_reward"))
        if rule.counts_activity:
            aggs.append(F.count_if(is_pay & band).alias(f"r{i}_pay"))
            aggs.append(F.count_if(is_recv & band).alias(f"r{i}_recv"))
    return leg_rows.groupBy(*by, "address").agg(*aggs, *(extra or []))


def _rule_condition(i: int, rule: ClassRule) -> Column:
    cond = F.lit(True)
    if rule.prefixes:
        cond = cond & has_prefix("address", rule.prefixes)
    if rule.payer_blank:
        cond = cond & (F.col(f"r{i}_reward") > 0)
    if rule.counts_activity:
        pay, recv = F.col(f"r{i}_pay"), F.col(f"r{i}_recv")
        cond = cond & (pay >= 1) & (recv >= 1)
        if rule.max_payments is not None:
            cond = cond & (pay <= F.lit(rule.max_payments))
        if rule.max_receipts is not None:
            cond = cond & (recv <= F.lit(rule.max_receipts))
    return cond


def class_expression(rules: RuleSet = PUBLISHED_RULES) -> Column:
    """The rule set as one CASE WHEN over the columns of ``address_features``.

    Addresses that meet no rule get the last rule's class.
    """
    expr = None
    for i, rule in enumerate(rules.rules):
        cond = _rule_condition(i, rule)
        expr = F.when(cond, F.lit(rule.cls)) if expr is None else expr.when(cond, F.lit(rule.cls))
    return expr.otherwise(F.lit(rules.rules[-1].cls))


def classify_addresses(t: DataFrame, rules: RuleSet = PUBLISHED_RULES) -> DataFrame:
    """One row per non-NULL address with the first class its rules give: ``(address, class)``."""
    return address_features(t, rules).select("address", class_expression(rules).alias("class"))


def rules_from_table(spark: SparkSession, class_rules: DataFrame, rule_set: str) -> RuleSet:
    """Load one rule set from a rules table, ordered by priority.

    The table has one row per (rule_set, priority) with the columns class,
    payer_blank, address_prefixes, min_satoshis, max_satoshis,
    max_payments and max_receipts.  A rule set is a handful of rows of
    configuration, read once on the driver to build the rule expression.
    """
    rows = (class_rules.where(F.col("rule_set") == rule_set).dropDuplicates(["priority"])
            .select("priority", "class", "payer_blank", "address_prefixes", "min_satoshis",
                    "max_satoshis", "max_payments", "max_receipts")
            .orderBy("priority").collect())
    if not rows:
        raise ValueError(f"no rules in rule set {rule_set!r}")
    rules = tuple(
        ClassRule(
            cls=r["class"],
            prefixes=tuple(p for p in (r["address_prefixes"] or ()) if p is not None),
            payer_blank=bool(r["payer_blank"]),
            min_satoshis=r["min_satoshis"],
            max_satoshis=r["max_satoshis"],
            max_payments=r["max_payments"],
            max_receipts=r["max_receipts"],
        )
        for r in rows
    )
    return RuleSet(rule_set, rules)


def class_counts(labels: DataFrame, classes: tuple[str, ...] = CLASSES) -> DataFrame:
    """Addresses per class, exactly one row per class, 0 for an empty class."""
    wide = labels.agg(*[F.count_if(F.col("class") == c).alias(c) for c in classes])
    return wide.unpivot([], list(classes), "class", "count")


def class_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Addresses per pair of classes in two label tables: ``(old_class, new_class, addresses)``.

    An address missing from one table has a NULL class there.  Both tables
    meet in one aggregate keyed by address.
    """
    none = F.lit(None).cast("string")
    both = (old.select("address", F.col("class").alias("old_class"), none.alias("new_class"))
            .unionByName(new.select("address", none.alias("old_class"), F.col("class").alias("new_class")))
            .groupBy("address").agg(F.max("old_class").alias("old_class"), F.max("new_class").alias("new_class")))
    return both.groupBy("old_class", "new_class").agg(F.count(F.lit(1)).alias("addresses"))


# Set-algebra operators, one class at a time.

def casino_addresses(t: DataFrame, prefixes: tuple[str, ...] = CASINO_PREFIXES) -> DataFrame:
    """Distinct non-NULL addresses on either side that carry a casino prefix."""
    return (legs(t).where(F.col("address").isNotNull() & has_prefix("address", prefixes))
            .select("address").distinct())


def mining_pool_addresses(t: DataFrame, prefixes: tuple[str, ...] = CASINO_PREFIXES) -> DataFrame:
    """Distinct non-NULL receivers of block rewards that are not casino addresses."""
    rewards = block_reward_transfers(t)
    return (rewards.where(F.col("receipt_address").isNotNull()
                          & ~has_prefix("receipt_address", prefixes))
            .select(F.col("receipt_address").alias("address")).distinct())


def personal_addresses(t: DataFrame, rules: RuleSet = PUBLISHED_RULES) -> DataFrame:
    """Addresses classified personal."""
    return classify_addresses(t, rules).where(F.col("class") == PERSONAL).select("address")


def service_addresses(t: DataFrame, rules: RuleSet = PUBLISHED_RULES) -> DataFrame:
    """Addresses classified services_and_exchange."""
    return classify_addresses(t, rules).where(F.col("class") == SERVICES).select("address")


__all__ = [
    "CASINO",
    "MINING_POOL",
    "PERSONAL",
    "SERVICES",
    "address_features",
    "casino_addresses",
    "class_counts",
    "class_expression",
    "classify_addresses",
    "mining_pool_addresses",
    "personal_addresses",
    "rules_from_table",
    "service_addresses",
]
