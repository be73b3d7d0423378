"""Unusable messages whose store or prices merely have the wrong JSON type.

The receipt is parsed again with every field as a VARIANT, which keeps the type
it was written in. A store number may then be a text of digits or a number with a
fraction, which it loses; a price may be a text that holds a finite decimal number.
All other fields are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.json_codec import STRICT_JSON_OPTIONS, encode_receipt, items_total, value_text
from storeledger.functions.text_numbers import coerce_int, coerce_price
from storeledger.schemas import MESSAGE_NAME

REPAIRABLE_REASONS = ["bad_store_id", "bad_price"]

ANY_TYPE_SCHEMA = (
    "store_id VARIANT, customer_id VARIANT, receipt_id VARIANT, "
    "items ARRAY<STRUCT<item_id: VARIANT, quantity: VARIANT, total_price_paid: VARIANT>>"
)


def _as_type(value: Column, number_type: str, from_text) -> Column:
    """A JSON number as ``number_type``, a JSON text through ``from_text``, anything else as null."""
    kind = F.schema_of_variant(value)
    return F.when(kind == "STRING", from_text(F.try_variant_get(value, "$", "string"))).when(
        (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL"),
        F.try_variant_get(value, "$", number_type),
    )


def repaired_messages(quarantined: DataFrame) -> DataFrame:
    """The messages that can be repaired: name, timestamp, store_id, receipt_total and the new ``value``.

    ``quarantined`` has each message's name, timestamp, reason and bytes.
    """
    parsed = quarantined.where(F.col("reason").isin(REPAIRABLE_REASONS)).select(
        *MESSAGE_NAME, "timestamp", F.from_json(value_text(F.col("value")), ANY_TYPE_SCHEMA, STRICT_JSON_OPTIONS).alias("p")
    )
    items = F.transform(
        "p.items",
        lambda item: F.when(
            item.isNotNull(),
            F.struct(
                item["item_id"].alias("item_id"),
                item["quantity"].alias("quantity"),
                _as_type(item["total_price_paid"], "double", coerce_price).alias("total_price_paid"),
            ),
        ),
    )
    # A decimal keeps the digits of every store number, and drops its fraction when cast.
    store = _as_type(F.col("p.store_id"), "decimal(38,18)", lambda text: coerce_int(text).cast("decimal(38,18)"))
    coerced = parsed.select(*MESSAGE_NAME, "timestamp", "p", store.try_cast("int").alias("store_id"), items.alias("items"))
    whole = F.col("store_id").isNotNull() & F.forall(
        "items", lambda item: item.isNotNull() & item["total_price_paid"].isNotNull()
    )
    return coerced.where(whole).select(
        *MESSAGE_NAME,
        "timestamp",
        "store_id",
        items_total(F.col("items")).alias("receipt_total"),
        encode_receipt(F.col("store_id"), F.col("p.customer_id"), F.col("p.receipt_id"), F.col("items")).alias("value"),
    )
