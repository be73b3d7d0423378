"""Receipts exported from store tills: assembling, coercing, validating, encoding.

Headers and lines arrive as separate tables with text-typed numbers. A receipt
is a distinct (store_id, receipt_id) header; its lines are the distinct
(store_id, receipt_id, line_no) rows under it, and lines without a header are
dropped. Copies of a row are exact, so ``collect_set`` both gathers and
dedupes a receipt's lines in one grouping; the header dedupe groups on the same
keys, so the join that follows needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.json_codec import encode_receipt
from storeledger.functions.text_numbers import coerce_bigint, coerce_int, coerce_price

RECEIPT_KEY = ["store_id", "receipt_id"]
LINE_KEY = ["store_id", "receipt_id", "line_no"]

# Reasons an exported receipt is not published, in the order they are checked.
EXPORT_REJECT_REASONS = ("bad_customer_id", "missing_item_id", "bad_quantity", "bad_price")

RAW_ITEM_TYPE = "array<struct<line_no:int,item_id:bigint,quantity:string,total_price_paid:string>>"


def distinct_heads(heads: DataFrame) -> DataFrame:
    return heads.dropDuplicates(RECEIPT_KEY)


def coerce_receipt_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line with quantity and price turned into numbers (null when not one)."""
    return lines.dropDuplicates(LINE_KEY).select(
        *LINE_KEY,
        "item_id",
        coerce_int(F.col("quantity")).alias("quantity"),
        coerce_price(F.col("total_price_paid")).alias("total_price_paid"),
    )


def assemble_receipts(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Each receipt's lines, as stored and in line order, nested under its header."""
    nested = lines.groupBy(*RECEIPT_KEY).agg(
        F.sort_array(
            F.collect_set(F.struct("line_no", "item_id", "quantity", "total_price_paid"))
        ).alias("items")
    )
    joined = distinct_heads(heads).join(nested, RECEIPT_KEY, "left")
    return joined.select(
        *RECEIPT_KEY,
        "customer_id",
        "sold_at",
        F.coalesce(F.col("items"), F.array().cast(RAW_ITEM_TYPE)).alias("items"),
    )


def _line_flags(lines: DataFrame, with_items: bool) -> DataFrame:
    coerced = lines.select(
        *RECEIPT_KEY,
        "line_no",
        "item_id",
        coerce_int(F.col("quantity")).alias("quantity"),
        coerce_price(F.col("total_price_paid")).alias("total_price_paid"),
    )
    aggs = [
        F.max(F.col("item_id").isNull()).alias("_missing_item"),
        F.max(F.col("quantity").isNull()).alias("_bad_quantity"),
        F.max(F.col("total_price_paid").isNull()).alias("_bad_price"),
    ]
    if with_items:
        aggs.append(
            F.sort_array(
                F.collect_set(F.struct("line_no", "item_id", "quantity", "total_price_paid"))
            ).alias("_lines")
        )
    return coerced.groupBy(*RECEIPT_KEY).agg(*aggs)


def _checked(heads: DataFrame, lines: DataFrame, with_items: bool) -> DataFrame:
    flags = _line_flags(lines, with_items)
    receipts = distinct_heads(heads).select(
        *RECEIPT_KEY, coerce_bigint(F.col("customer_id")).alias("customer_id"), "sold_at"
    )
    joined = receipts.join(flags, RECEIPT_KEY, "left")
    reject = (
        F.when(F.col("customer_id").isNull(), F.lit("bad_customer_id"))
        .when(F.coalesce(F.col("_missing_item"), F.lit(False)), F.lit("missing_item_id"))
        .when(F.coalesce(F.col("_bad_quantity"), F.lit(False)), F.lit("bad_quantity"))
        .when(F.coalesce(F.col("_bad_price"), F.lit(False)), F.lit("bad_price"))
    )
    return joined.withColumn("reject_reason", reject)


def validate_export_receipts(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Every exported receipt with the first reason it is rejected, or null."""
    return _checked(heads, lines, with_items=False).select(*RECEIPT_KEY, "reject_reason")


def coerced_receipts(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts with typed fields and items in line order, plus ``reject_reason``.

    Columns: store_id, receipt_id, customer_id, sold_at, items, reject_reason.
    ``items`` is ``[]`` for a receipt without lines.
    """
    checked = _checked(heads, lines, with_items=True)
    items = F.transform(
        F.coalesce(
            F.col("_lines"),
            F.array().cast(
                "array<struct<line_no:int,item_id:bigint,quantity:int,total_price_paid:double>>"
            ),
        ),
        lambda x: F.struct(
            x["item_id"].alias("item_id"),
            x["quantity"].alias("quantity"),
            x["total_price_paid"].alias("total_price_paid"),
        ),
    )
    return checked.select(
        *RECEIPT_KEY, "customer_id", "sold_at", items.alias("items"), "reject_reason"
    )


def encoded_receipts(receipts: DataFrame) -> DataFrame:
    """Valid coerced receipts as JSON message values (store_id, receipt_id and sold_at kept)."""
    return receipts.where(F.col("reject_reason").isNull()).select(
        *RECEIPT_KEY,
        "sold_at",
        encode_receipt(
            F.col("store_id"), F.col("customer_id"), F.col("receipt_id"), F.col("items")
        ).alias("value"),
    )


# Equivalent SQL for DuckDB over the same tables; tests compare the jobs above with it.
COERCE_RECEIPT_LINES_SQL = r"""
WITH l AS (SELECT DISTINCT store_id, receipt_id, line_no, item_id,
                  regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') AS q,
                  regexp_replace(total_price_paid, '^[ \t]+|[ \t]+$', '', 'g') AS p
           FROM receipt_lines)
SELECT store_id, receipt_id, line_no, item_id,
       CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(p AS DOUBLE)) THEN TRY_CAST(p AS DOUBLE) END AS total_price_paid
FROM l
"""

VALIDATE_EXPORT_RECEIPTS_SQL = r"""
WITH h AS (SELECT DISTINCT store_id, receipt_id,
                  regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS c FROM receipt_heads),
l AS (SELECT store_id, receipt_id, item_id,
             regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') AS q,
             regexp_replace(total_price_paid, '^[ \t]+|[ \t]+$', '', 'g') AS p FROM receipt_lines),
f AS (SELECT store_id, receipt_id,
             bool_or(item_id IS NULL) AS missing_item,
             bool_or(NOT coalesce(regexp_full_match(q, '[+-]?[0-9]+') AND TRY_CAST(q AS INTEGER) IS NOT NULL, false)) AS bad_q,
             bool_or(NOT coalesce(regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  AND isfinite(TRY_CAST(p AS DOUBLE)), false)) AS bad_p
      FROM l GROUP BY store_id, receipt_id)
SELECT h.store_id, h.receipt_id,
       CASE WHEN NOT coalesce(regexp_full_match(h.c, '[+-]?[0-9]+') AND TRY_CAST(h.c AS BIGINT) IS NOT NULL, false)
                 THEN 'bad_customer_id'
            WHEN coalesce(f.missing_item, false) THEN 'missing_item_id'
            WHEN coalesce(f.bad_q, false) THEN 'bad_quantity'
            WHEN coalesce(f.bad_p, false) THEN 'bad_price' END AS reject_reason
FROM h LEFT JOIN f USING (store_id, receipt_id)
"""
