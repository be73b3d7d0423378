"""Removing customers from old receipts without changing what was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.json_codec import STRICT_JSON_OPTIONS, encode_receipt, value_text
from storeledger.operators.articles import WALK_IN_CUSTOMER
from storeledger.operators.messages import parse_messages
from storeledger.operators.repairs import ANY_TYPE_SCHEMA
from storeledger.schemas import MESSAGE_NAME


def anonymise_old_receipts(log: DataFrame, keep_from: str) -> DataFrame:
    """Every message once; those dated before ``keep_from`` lose their customer.

    An old receipt keeps its store, number and items, and becomes a walk-in sale.
    All other fields go, as any of them may name a customer, and so does the
    whole value of an old message that the totals can't use. Fields keep the JSON
    type they were written in. A second run changes nothing.
    """
    checked = parse_messages(log, "usable", keep=["key", "value"]).drop("store_id", "items")
    read = F.from_json(value_text(F.col("value")), ANY_TYPE_SCHEMA, STRICT_JSON_OPTIONS)
    old = F.col("date") < F.lit(keep_from).cast("date")
    opened = checked.withColumn("p", F.when(old & F.col("reason").isNull(), read))
    bare = encode_receipt(F.col("p.store_id"), F.lit(WALK_IN_CUSTOMER), F.col("p.receipt_id"), F.col("p.items"))
    value = F.when(~old, F.col("value")).when(F.col("p").isNotNull(), bare)
    return opened.select(*MESSAGE_NAME, "timestamp", "key", value.alias("value")).dropDuplicates(MESSAGE_NAME)
