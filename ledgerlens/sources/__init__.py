"""Readers and writers for transfer exports."""

from ledgerlens.sources.ledger import (
    RAW_AMOUNT,
    RAW_DAY,
    RAW_PAYER,
    RAW_RECEIVER,
    canonical_transfers,
    drop_repeated_headers,
    read_table,
    read_transfers_by_day,
    write_transfers_by_day,
)

__all__ = [
    "RAW_AMOUNT",
    "RAW_DAY",
    "RAW_PAYER",
    "RAW_RECEIVER",
    "canonical_transfers",
    "drop_repeated_headers",
    "read_table",
    "read_transfers_by_day",
    "write_transfers_by_day",
]
