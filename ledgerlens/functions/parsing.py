"""Parsers from export text to typed values, all JVM-side expressions.

Spark 4 runs with ANSI mode on, where a plain cast of bad text raises.  Every
parser here returns NULL for text it does not accept, so one malformed value
never fails a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import SATOSHIS_PER_BTC

# Day/month/year with a 1- or 2-digit day and month and a 4-digit year.
_DAY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# An integer amount: optional leading minus, digits only.
_AMOUNT_TEXT = r"^-?[0-9]+\z"
# Export day inside a shard name such as btc-export-20180801-000-00.csv.
_EXPORT_DAY = r"btc-export-([0-9]{8})"

_INT32_MIN = -(2**31)
_INT32_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, strict: bool = False) -> Column:
    """Day/month/year text to a DATE; NULL unless it is a real calendar day.

    ``1/8/2018`` and ``01/08/2018`` both give 2018-08-01; ``31/02/2018``,
    ``2018-08-15``, ``15/08/2018 10:00`` and empty text give NULL.  With
    ``strict=True`` a non-NULL text that does not parse raises an error
    instead, for jobs that must stop on bad input.
    """
    c = _col(c)
    parsed = F.when(c.rlike(_DAY_TEXT), F.try_to_date(c, "d/M/yyyy"))
    if not strict:
        return parsed
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable day: "), c)).cast("date"))


def parse_amount(c: Column | str, int32: bool = False) -> Column:
    """Amount text to BIGINT satoshis; NULL for anything but an integer.

    Surrounding spaces are ignored and a leading minus is allowed; decimals,
    exponents, thousands separators, words, empty text and values beyond 64
    bits give NULL.  With ``int32=True`` values outside the 32-bit range also
    give NULL, which reproduces exports read with a 32-bit integer cast.
    """
    text = F.trim(_col(c))
    value = F.when(text.rlike(_AMOUNT_TEXT), text.try_cast("bigint"))
    if int32:
        value = F.when(value.between(_INT32_MIN, _INT32_MAX), value)
    return value


def to_btc(c: Column | str) -> Column:
    """Satoshis to bitcoin as a double (divide by 100,000,000)."""
    return _col(c).cast("double") / F.lit(SATOSHIS_PER_BTC).cast("double")


def export_day(source_file: Column | str) -> Column:
    """The export day encoded in a shard name ``btc-export-YYYYMMDD-...``."""
    digits = F.regexp_extract(_col(source_file), _EXPORT_DAY, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def amount_bucket(c: Column | str) -> Column:
    """Order of magnitude of an amount: its number of decimal digits.

    1 for 1 to 9, 2 for 10 to 99 and so on; 0 for zero, -1 for negative
    amounts, NULL for NULL.
    """
    c = _col(c)
    return (F.when(c < 0, F.lit(-1))
            .when(c == 0, F.lit(0))
            .when(c > 0, F.length(c.cast("string"))).cast("int"))
