"""Decode and encode receipt messages with Spark's JSON functions.

A message value is UTF-8 JSON. Validity is decided by Spark's JSON parser in
strict mode (no single quotes, no NaN/Infinity tokens, no leading zeros, no
comments), which follows RFC 8259 for the object at the start of the text; any
text after that object is ignored.

Two validation levels exist:

* **usable** - what the totals jobs need: ``store_id`` a JSON integer within
  32 bits, ``items`` an array of objects each with a numeric
  ``total_price_paid``. Other fields are not looked at.
* **full** - also ``customer_id`` and ``receipt_id`` integers within 64 bits and
  every item with a 64-bit ``item_id`` and a 32-bit ``quantity``.

Each message is parsed once with a typed schema. A typed parse turns a leaf of
the wrong JSON type into null and flags the record, so the first rule a message
breaks can be read off the parsed struct. Only for flagged records is the text
parsed a second time, with an empty schema, to tell a syntax error (not a JSON
object) from a field of the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"

# Parser options that make Spark's JSON reader accept only RFC 8259 JSON.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# What the totals jobs read from a message: nothing else is parsed, so a bad
# customer_id or a missing quantity never makes a message unusable.
USABLE_SCHEMA = (
    "store_id INT, items ARRAY<STRUCT<total_price_paid: DOUBLE>>, "
    f"{CORRUPT} STRING"
)

# The whole receipt, for full validation, decoding and re-encoding.
FULL_SCHEMA = (
    "store_id INT, customer_id BIGINT, receipt_id BIGINT, "
    "items ARRAY<STRUCT<item_id: BIGINT, quantity: INT, total_price_paid: DOUBLE>>, "
    f"{CORRUPT} STRING"
)

# No fields: the parse only reports whether the text starts with a JSON object.
OBJECT_ONLY_SCHEMA = f"{CORRUPT} STRING"

# Validation outcomes, in the order they are checked. The first six decide
# whether the totals jobs can use a message; the last four complete full
# validation.
USABLE_REASONS = (
    "null_value",
    "not_utf8",
    "not_json_object",
    "bad_store_id",
    "bad_items",
    "bad_price",
)
FULL_REASONS = USABLE_REASONS + (
    "bad_customer_id",
    "bad_receipt_id",
    "bad_item_id",
    "bad_quantity",
)

LEVELS = {"usable": USABLE_SCHEMA, "full": FULL_SCHEMA}


def value_text(value: Column) -> Column:
    """The message bytes as a string (bytes kept as they are)."""
    return value.cast("string")


def parse_value(value: Column, level: str = "usable") -> Column:
    """Parse message bytes with the typed schema of ``level``."""
    return F.from_json(value_text(value), LEVELS[level], STRICT_JSON_OPTIONS)


def _starts_with_object(value: Column) -> Column:
    return F.from_json(value_text(value), OBJECT_ONLY_SCHEMA, STRICT_JSON_OPTIONS)[
        CORRUPT
    ].isNull()


def reason(value: Column, parsed: Column, level: str = "usable") -> Column:
    """The first rule the message breaks at ``level``, or null when none.

    ``parsed`` must be ``parse_value(value, level)`` already projected as a
    column, so the text is parsed once per row; the second, schema-less parse
    runs only for records the typed parse flagged.
    """
    items = parsed["items"]
    text = value_text(value)
    out = (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(parsed.isNull(), F.lit("not_json_object"))
        .when(
            parsed[CORRUPT].isNotNull() & ~_starts_with_object(value),
            F.lit("not_json_object"),
        )
        .when(parsed["store_id"].isNull(), F.lit("bad_store_id"))
        .when(
            items.isNull() | F.exists(items, lambda x: x.isNull()),
            F.lit("bad_items"),
        )
        .when(
            F.exists(
                items,
                lambda x: x["total_price_paid"].isNull() | F.isnan(x["total_price_paid"]),
            ),
            F.lit("bad_price"),
        )
    )
    if level == "full":
        out = (
            out.when(parsed["customer_id"].isNull(), F.lit("bad_customer_id"))
            .when(parsed["receipt_id"].isNull(), F.lit("bad_receipt_id"))
            .when(F.exists(items, lambda x: x["item_id"].isNull()), F.lit("bad_item_id"))
            .when(F.exists(items, lambda x: x["quantity"].isNull()), F.lit("bad_quantity"))
        )
    return out


def items_total(items: Column, amount_type: str = "double") -> Column:
    """Sum of the items' ``total_price_paid``; 0 for an empty array.

    ``amount_type`` is the type prices are summed in: ``double`` (default, as
    the prices arrive) or a decimal such as ``decimal(18,2)`` for sums exact to
    the cent. Each step is cast back to the accumulator's type.
    """
    if amount_type == "double":
        return F.aggregate(
            items, F.lit(0.0).cast("double"), lambda acc, x: acc + x["total_price_paid"]
        )
    return F.aggregate(
        items,
        F.lit(0).cast(amount_type),
        lambda acc, x: (acc + x["total_price_paid"].cast(amount_type)).cast(amount_type),
    )


def encode_receipt(
    store_id: Column, customer_id: Column, receipt_id: Column, items: Column
) -> Column:
    """Receipt columns to UTF-8 JSON bytes holding exactly the receipt fields."""
    item_struct = F.transform(
        items,
        lambda x: F.struct(
            x["item_id"].alias("item_id"),
            x["quantity"].alias("quantity"),
            x["total_price_paid"].alias("total_price_paid"),
        ),
    )
    return F.to_json(
        F.struct(
            store_id.alias("store_id"),
            customer_id.alias("customer_id"),
            receipt_id.alias("receipt_id"),
            item_struct.alias("items"),
        )
    ).cast("binary")
