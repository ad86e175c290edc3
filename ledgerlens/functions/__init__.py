"""Column expressions: parsers for export text and reusable predicates."""

from ledgerlens.functions.parsing import (
    amount_bucket,
    export_day,
    parse_amount,
    parse_date,
    to_btc,
)
from ledgerlens.functions.predicates import (
    has_prefix,
    is_casino,
    is_coinbase_payer,
    is_missing_payer_text,
    is_missing_receiver_text,
)

__all__ = [
    "amount_bucket",
    "export_day",
    "parse_amount",
    "parse_date",
    "to_btc",
    "has_prefix",
    "is_casino",
    "is_coinbase_payer",
    "is_missing_payer_text",
    "is_missing_receiver_text",
]
