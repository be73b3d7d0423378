"""Sales totals over usable receipt messages.

All totals start from ``usable_receipts``: one compact row per message (store,
sales date, receipt total, item count). The group-bys below then aggregate in
two steps (partial per task, final after the shuffle), so a store holding a
large share of the sales costs no more than any other.

``names_unique=True`` skips collapsing copies of a message name for logs known
to hold each name once (see ``messages.keep_messages``), saving the name shuffle.

Quantity is never applied: ``total_price_paid`` is already the line total.
Negative and zero prices count; unusable messages add nothing.

``amount_type`` (default ``double``) is the type prices are summed in; a
decimal such as ``decimal(18,2)`` makes sums exact to the cent and independent
of summation order. Results are returned as double either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.operators.messages import usable_receipts


def store_totals(
    log: DataFrame, amount_type: str = "double", names_unique: bool = False
) -> DataFrame:
    """Total sales per store. A store whose receipts have no items gets no row."""
    return (
        usable_receipts(log, amount_type, names_unique)
        .where(F.col("n_items") > 0)
        .groupBy("store_id")
        .agg(F.sum("receipt_total").cast("double").alias("total_sales_price"))
    )


def daily_totals(
    log: DataFrame, amount_type: str = "double", names_unique: bool = False
) -> DataFrame:
    """Sales per store and UTC sales date; receipts without items make 0.0 rows."""
    return (
        usable_receipts(log, amount_type, names_unique)
        .groupBy("store_id", "date")
        .agg(F.sum("receipt_total").cast("double").alias("total_sales_price"))
    )


def partition_store_totals(
    log: DataFrame, amount_type: str = "double", names_unique: bool = False
) -> DataFrame:
    """Partial daily totals per source partition and store.

    This is the unit the exactly-once commit writes: each source partition's
    totals travel with that partition's offset.
    """
    return (
        usable_receipts(log, amount_type, names_unique)
        .groupBy("topic", "partition", "store_id", "date")
        .agg(F.sum("receipt_total").cast("double").alias("total_sales_price"))
    )


def store_totals_by_topic(
    log: DataFrame, amount_type: str = "double", names_unique: bool = False
) -> DataFrame:
    """Sales per topic and store; summed over topics they give ``store_totals``."""
    return (
        usable_receipts(log, amount_type, names_unique)
        .where(F.col("n_items") > 0)
        .groupBy("topic", "store_id")
        .agg(F.sum("receipt_total").cast("double").alias("total_sales_price"))
    )


def store_day_receipt_counts(log: DataFrame, names_unique: bool = False) -> DataFrame:
    """Receipts, items and empty receipts per store and sales date."""
    return (
        usable_receipts(log, names_unique=names_unique)
        .groupBy("store_id", "date")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.sum("n_items").cast("bigint").alias("items"),
            F.count_if(F.col("n_items") == 0).alias("empty_receipts"),
        )
    )


def batch_write_counts(log: DataFrame) -> DataFrame:
    """Store-and-date totals each source partition writes when the log is one batch."""
    return (
        partition_store_totals(log)
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("upserts"))
    )


def _json_number(col: F.Column) -> F.Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def totals_json_report(totals: DataFrame) -> DataFrame:
    """A store-totals table as one JSON document, ordered by store, 2-space indented.

    Laid out as ``[``, one indented ``{"store_id": .., "total_sales_price": ..}``
    object per store, ``]`` (``[]`` when there are none). The totals are computed
    distributed; only the finished report - one entry per store - is gathered
    into a single row, so use it for reports whose size is the number of stores,
    not the number of messages.
    """
    entry = F.format_string(
        '  {\n    "store_id": %s,\n    "total_sales_price": %s\n  }',
        _json_number(F.col("store_id")),
        _json_number(F.col("total_sales_price")),
    )
    ordered = F.sort_array(F.collect_list(F.struct(F.col("store_id"), entry.alias("text"))))
    body = F.concat_ws(",\n", F.transform(ordered, lambda e: e["text"]))
    return totals.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit("[]"))
        .otherwise(F.concat(F.lit("[\n"), body, F.lit("\n]")))
        .alias("report")
    )


def store_totals_json(log: DataFrame) -> DataFrame:
    """The store-totals report as one JSON array of {store_id, total_sales_price}."""
    return totals_json_report(store_totals(log))
