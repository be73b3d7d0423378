"""Column expressions: JSON decoding and encoding, text coercion, dates."""

from storeledger.functions.dates import utc_date
from storeledger.functions.json_codec import (
    FULL_REASONS,
    USABLE_REASONS,
    encode_receipt,
    items_total,
    parse_value,
    reason,
)
from storeledger.functions.text_numbers import coerce_bigint, coerce_int, coerce_price

__all__ = [
    "FULL_REASONS",
    "USABLE_REASONS",
    "coerce_bigint",
    "coerce_int",
    "coerce_price",
    "encode_receipt",
    "items_total",
    "parse_value",
    "reason",
    "utc_date",
]
