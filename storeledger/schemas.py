"""Column layouts used across the library.

The log envelope is the subset of a streaming topic source's columns the jobs
need; receipts are the JSON payload of one message. Stored tables follow the
daily-totals job: ``sales`` keyed by (store_id, date) and ``offsets`` keyed by
(topic, partition), where ``offset`` is the next offset to read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A message is named by these columns; rows equal on them are copies.
MESSAGE_NAME = ["topic", "partition", "offset"]

ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_price_paid", T.DoubleType()),
    ]
)

RECEIPT = T.StructType(
    [
        T.StructField("store_id", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("receipt_id", T.LongType()),
        T.StructField("items", T.ArrayType(ITEM)),
    ]
)

SALES = T.StructType(
    [
        T.StructField("store_id", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_sales_price", T.DoubleType()),
    ]
)

OFFSETS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# Topics the jobs subscribe to by default.
DEFAULT_TOPICS = ("sales_receipts", "kiosk_receipts")
