"""Reusable predicates over address columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import CASINO_PREFIXES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_prefix(c: Column | str, prefixes: Iterable[str]) -> Column:
    """True if the lower-cased text starts with any lower-cased prefix.

    Case is ignored only in this test; the address keeps its text.  A
    leading space or any other character before the prefix means no match.
    NULL text gives false.
    """
    lowered = F.lower(_col(c))
    tests = [lowered.startswith(p.lower()) for p in prefixes]
    if not tests:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def is_casino(c: Column | str, prefixes: Iterable[str] = CASINO_PREFIXES) -> Column:
    """Casino vanity address test: lower-cased text starts with a prefix."""
    return has_prefix(c, prefixes)


def is_coinbase_payer(pay_address: Column | str) -> Column:
    """Newly mined coin: the payer is missing (NULL after '' became NULL) or 'NaN'.

    The text 'null' is an ordinary address here.
    """
    c = _col(pay_address)
    return c.isNull() | (c == "NaN")


def is_missing_payer_text(raw_payer: Column | str) -> Column:
    """Raw payer text that marks a missing payer: NULL, '', 'null' or 'NaN'."""
    c = _col(raw_payer)
    return c.isNull() | c.isin("", "null", "NaN")


def is_missing_receiver_text(raw_receiver: Column | str) -> Column:
    """Raw receiver text that marks a missing receiver: NULL, '' or 'null'."""
    c = _col(raw_receiver)
    return c.isNull() | c.isin("", "null")
