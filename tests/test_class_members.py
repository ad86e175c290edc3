"""Addresses of one class, from a small ledger made up for the tests."""

from __future__ import annotations

import pytest

from ledgerlens.config import SMALL_MAX_SATOSHIS
from ledgerlens.operators.classify import casino_addresses, personal_addresses, service_addresses
from ledgerlens.operators.filters import with_class


@pytest.fixture(scope="module")
def transfers(spark):
    small = SMALL_MAX_SATOSHIS
    rows = ([("wallet", "shop", small)] * 6 + [("shop", "wallet", small)] * 4      # at both limits
            + [("payer", "shop", 1)] * 7 + [("shop", "payer", 1)]                  # one payment too many
            + [("receiver", "shop", 1)] + [("shop", "receiver", 1)] * 5            # one receipt too many
            + [("large", "shop", small + 1), ("shop", "large", small + 1)]         # no small amounts
            + [("1DiceA", None, 1), (None, None, 1)])
    return spark.createDataFrame(rows, "pay_address string, receipt_address string, satoshis long")


def members(df) -> list[str]:
    return sorted(row.address for row in df.collect())


def test_personal_addresses(transfers):
    assert members(personal_addresses(transfers)) == ["wallet"]


def test_service_addresses(transfers):
    assert members(service_addresses(transfers)) == ["large", "payer", "receiver", "shop"]


def test_with_class(transfers):
    labelled = with_class(casino_addresses(transfers), "casino")
    assert [tuple(row) for row in labelled.collect()] == [("1DiceA", "casino")]
