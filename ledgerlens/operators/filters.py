"""Row filters over canonical transfers ``(date, pay_address, receipt_address, satoshis)``.

Each filter is a plain predicate, so Catalyst pushes what it can into the
scan and fuses the rest into the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import (
    CASINO_PREFIXES,
    EXCLUDED_REPORT_DATES,
    REWARD_MAX_SATOSHIS,
    REWARD_MIN_SATOSHIS,
    SMALL_MAX_SATOSHIS,
)
from ledgerlens.functions.predicates import has_prefix, is_coinbase_payer

_SIDES = {"pay": "pay_address", "receipt": "receipt_address"}


def small_transfers(t: DataFrame, max_satoshis: int = SMALL_MAX_SATOSHIS) -> DataFrame:
    """Transfers of at most ``max_satoshis`` (bound included, negatives too).

    NULL amounts drop out; NULL addresses stay.  Returns
    ``(pay_address, receipt_address, satoshis)``.
    """
    return (t.where(F.col("satoshis") <= F.lit(max_satoshis))
            .select("pay_address", "receipt_address", "satoshis"))


def exclude_dates(t: DataFrame, dates: Sequence[str] = EXCLUDED_REPORT_DATES) -> DataFrame:
    """Drop rows on the listed days (ISO text); rows with a NULL date drop too."""
    keep = F.col("date").isNotNull()
    if dates:
        keep = keep & ~F.col("date").isin([F.lit(d).cast("date") for d in dates])
    return t.where(keep)


def known_endpoints(t: DataFrame) -> DataFrame:
    """Rows whose payer and receiver are both present and not the text 'null'.

    The text 'NaN' is kept as an ordinary address.
    """
    return t.where(_known("pay_address") & _known("receipt_address"))


def _known(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "null")


def prefix_transfers(t: DataFrame, side: str = "receipt",
                     prefixes: Iterable[str] = CASINO_PREFIXES) -> DataFrame:
    """Rows whose address on ``side`` ('pay' or 'receipt') starts with a prefix.

    The test ignores case; any character before the prefix, a space
    included, means no match, and a NULL address never matches.
    """
    if side not in _SIDES:
        raise ValueError(f"side must be 'pay' or 'receipt', not {side!r}")
    return t.where(has_prefix(_SIDES[side], prefixes))


def coinbase_transfers(t: DataFrame) -> DataFrame:
    """Transfers of newly mined coin: payer missing (NULL) or the text 'NaN'."""
    return t.where(is_coinbase_payer("pay_address"))


def block_reward_transfers(t: DataFrame, low: int = REWARD_MIN_SATOSHIS,
                           high: int = REWARD_MAX_SATOSHIS) -> DataFrame:
    """Newly mined coin worth ``low`` to ``high`` satoshis, both ends included."""
    return coinbase_transfers(t).where(F.col("satoshis").between(low, high))


def drop_blank_addresses(addresses: DataFrame, column: str = "address") -> DataFrame:
    """Remove the blank (NULL or '') address from a set of addresses."""
    c = F.col(column)
    return addresses.where(c.isNotNull() & (c != ""))


def with_class(addresses: DataFrame, label: str, column: str = "address") -> DataFrame:
    """Attach a constant class label: ``(address, class)``."""
    return addresses.select(F.col(column).alias("address"), F.lit(label).alias("class"))
