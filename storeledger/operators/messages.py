"""Per-message operators over the receipt log.

A message is named by (topic, partition, offset). The log may hold the same
message more than once (a landing that happened twice); such copies count once.
A receipt resent by a producer has the same bytes at a new offset and is a new
message that counts again.

Parsing is a narrow transformation; ``distinct_messages`` shuffles on the
message name. Callers dedupe *after* reducing each message to a few columns, so
that shuffle moves compact rows rather than JSON payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.dates import utc_date
from storeledger.functions.json_codec import FULL_REASONS, items_total, parse_value, reason
from storeledger.schemas import MESSAGE_NAME

PARSED = "_parsed"


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message name (copies of a name collapse to one).

    A ``reason`` travels as its number: with columns of fixed width only, Spark
    collapses the copies by hashing instead of sorting the log.
    """
    if "reason" not in df.columns:
        return df.dropDuplicates(MESSAGE_NAME)
    names = F.array(*map(F.lit, FULL_REASONS))
    numbered = df.withColumn("reason", F.array_position(names, F.col("reason")).cast("int"))
    return numbered.dropDuplicates(MESSAGE_NAME).withColumn("reason", F.get(names, F.col("reason") - 1))


def parse_messages(log: DataFrame, level: str = "usable", keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message once and name the first rule it breaks.

    Returns the envelope name, ``timestamp``, the sales ``date`` (UTC),
    ``reason`` (null when the message passes ``level``), and the parsed fields:
    ``store_id`` and ``items`` always; ``customer_id`` and ``receipt_id`` at the
    ``full`` level. Fields of a message that fails are not meaningful. ``keep``
    names further columns of the log to return, such as ``value``.
    """
    parsed = log.select(
        *MESSAGE_NAME,
        "timestamp",
        *dict.fromkeys(["value", *keep]),
        parse_value(F.col("value"), level).alias(PARSED),
    )
    p = F.col(PARSED)
    fields = [p["store_id"].alias("store_id")]
    if level == "full":
        fields += [p["customer_id"].alias("customer_id"), p["receipt_id"].alias("receipt_id")]
    fields.append(p["items"].alias("items"))
    return parsed.select(
        *MESSAGE_NAME,
        "timestamp",
        *keep,
        utc_date(F.col("timestamp")).alias("date"),
        reason(F.col("value"), p, level).alias("reason"),
        *fields,
    )


def keep_messages(df: DataFrame, keep: str, names_unique: bool = False) -> DataFrame:
    """Collapse copies of a name, then keep usable (``keep='ok'``) or failing rows.

    The filter on ``reason`` is applied after the name shuffle on purpose: a
    filter directly over the parse would be pushed below it by the optimizer and
    repeat the JSON parse once per validation rule.

    ``names_unique=True`` is for logs known to hold every name once (a landed
    table written by ``streaming.landing``, or a broker stream): the name
    shuffle is skipped. Message counts are observed instead (metric
    ``message_outcomes``: messages, unusable), which also keeps the filter above
    the parse.
    """
    if names_unique:
        named = df.observe(
            "message_outcomes",
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("reason").isNotNull()).alias("unusable"),
        )
    else:
        named = distinct_messages(df)
    cond = F.col("reason").isNull() if keep == "ok" else F.col("reason").isNotNull()
    return named.where(cond)


def usable_receipts(
    log: DataFrame, amount_type: str = "double", names_unique: bool = False
) -> DataFrame:
    """Usable messages reduced to what the totals need, one row per name.

    Columns: topic, partition, offset, date, store_id, receipt_total, n_items.
    ``receipt_total`` is summed in ``amount_type`` (see ``items_total``).
    """
    compact = parse_messages(log, "usable").select(
        *MESSAGE_NAME,
        "date",
        "reason",
        "store_id",
        items_total(F.col("items"), amount_type).alias("receipt_total"),
        F.size("items").alias("n_items"),
    )
    return keep_messages(compact, "ok", names_unique).drop("reason")


def valid_receipts(log: DataFrame, names_unique: bool = False) -> DataFrame:
    """Fully valid messages decoded into typed receipt columns, one per name."""
    decoded = parse_messages(log, "full").select(
        *MESSAGE_NAME,
        "timestamp",
        "date",
        "reason",
        "store_id",
        "customer_id",
        "receipt_id",
        F.transform(
            "items",
            lambda x: F.struct(
                x["item_id"].alias("item_id"),
                x["quantity"].alias("quantity"),
                x["total_price_paid"].alias("total_price_paid"),
            ),
        ).alias("items"),
    )
    return keep_messages(decoded, "ok", names_unique).drop("reason")


def flatten_items(log: DataFrame, names_unique: bool = False) -> DataFrame:
    """One row per line item of each usable message, with its store and price.

    ``pos`` is the item's 0-based place in ``items``; a message without items
    gives no row.
    """
    parsed = parse_messages(log, "usable").select(*MESSAGE_NAME, "reason", "store_id", "items")
    named = keep_messages(parsed, "ok", names_unique)
    return named.select(
        *MESSAGE_NAME,
        F.posexplode("items").alias("pos", "item"),
        "store_id",
    ).select(
        *MESSAGE_NAME,
        F.col("pos").cast("int").alias("pos"),
        "store_id",
        F.col("item.total_price_paid").alias("total_price_paid"),
    )


def receipt_totals(log: DataFrame, names_unique: bool = False) -> DataFrame:
    """Total of every usable message: the sum of its item prices, 0.0 when empty."""
    return usable_receipts(log, names_unique=names_unique).select(
        *MESSAGE_NAME, "store_id", F.col("receipt_total")
    )


def validate_messages(log: DataFrame, level: str = "full") -> DataFrame:
    """One row per message with the first rule it breaks at ``level`` (or null)."""
    checked = parse_messages(log, level).select(*MESSAGE_NAME, "reason")
    return distinct_messages(checked)


def quarantined_messages(log: DataFrame) -> DataFrame:
    """Messages the totals jobs cannot use, with their reason and bytes."""
    # Bytes travel through the name shuffle only for failing messages.
    bad = parse_messages(log, "usable", keep=["value"]).select(
        *MESSAGE_NAME,
        "timestamp",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    )
    return keep_messages(bad, "failing")


def invalid_message_counts(log: DataFrame) -> DataFrame:
    """Messages per topic and full-validation outcome ('valid' when none)."""
    checked = validate_messages(log, "full")
    return checked.groupBy(
        "topic", F.coalesce(F.col("reason"), F.lit("valid")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("messages"))
