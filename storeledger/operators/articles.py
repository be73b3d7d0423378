"""Fully validated receipts: decoding, re-encoding, and totals by article and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.json_codec import encode_receipt, items_total
from storeledger.operators.messages import keep_messages, parse_messages, valid_receipts
from storeledger.schemas import MESSAGE_NAME
from storeledger.session import checkpointed

WALK_IN_CUSTOMER = 0


def decode_receipts(log: DataFrame, names_unique: bool = False) -> DataFrame:
    """Every fully valid message as typed receipt columns, items in their order."""
    return valid_receipts(log, names_unique).select(
        *MESSAGE_NAME, "store_id", "customer_id", "receipt_id", "items"
    )


def encode_receipts(receipts: DataFrame) -> DataFrame:
    """Decoded receipts back to JSON message values holding exactly the receipt fields."""
    return receipts.select(
        *MESSAGE_NAME,
        encode_receipt(
            F.col("store_id"), F.col("customer_id"), F.col("receipt_id"), F.col("items")
        ).alias("value"),
    )


def item_sales_totals(log: DataFrame, names_unique: bool = False) -> DataFrame:
    """Units, sales and receipts per article over fully valid messages.

    Each receipt also yields one row without amounts for each of its distinct
    articles, so ``receipts`` is a plain count. What a task holds grows with the
    number of articles, not with the messages.
    """

    def line(article: Column, quantity: Column, price: Column, holds: Column) -> Column:
        return F.struct(
            article.alias("item_id"),
            quantity.cast("long").alias("quantity"),
            price.cast("double").alias("price"),
            holds.cast("long").alias("receipt"),
        )

    none = F.lit(None)
    sold = F.transform("items", lambda i: line(i["item_id"], i["quantity"], i["total_price_paid"], none))
    articles = F.array_distinct(F.transform("items", lambda i: i["item_id"]))
    held = F.transform(articles, lambda article: line(article, none, none, F.lit(1)))
    return (
        valid_receipts(log, names_unique)
        .select(F.inline(F.concat(sold, held)))
        .groupBy("item_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("price").alias("sales"),
            F.count("receipt").alias("receipts"),
        )
    )


def customer_spend(log: DataFrame, names_unique: bool = False) -> DataFrame:
    """Receipts and spend per identified customer; walk-in sales (customer 0) are left out."""
    receipts = parse_messages(log, "full").select(
        *MESSAGE_NAME, "reason", "customer_id", items_total(F.col("items")).alias("spend")
    )
    return (
        keep_messages(receipts, "ok", names_unique)
        .where(F.col("customer_id") != WALK_IN_CUSTOMER)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("spend").alias("spend"))
    )


def customer_retention(log: DataFrame, names_unique: bool = False) -> DataFrame:
    """Customers and spend per cohort and week since; weeks begin on Monday (UTC).

    A customer's cohort is the week of their first receipt. Walk-in sales are
    left out. Receipts are summed per customer and week first, so a customer
    counts once a week without a distinct count.
    """
    receipts = parse_messages(log, "full").select(
        *MESSAGE_NAME,
        "reason",
        "customer_id",
        F.trunc("date", "week").alias("week"),
        items_total(F.col("items")).alias("spend"),
    )
    weekly = (
        keep_messages(receipts, "ok", names_unique)
        .where(F.col("customer_id") != WALK_IN_CUSTOMER)
        .groupBy("customer_id", "week")
        .agg(F.sum("spend").alias("spend"))
    )
    first = F.min("week").over(Window.partitionBy("customer_id"))
    return (
        weekly.withColumn("cohort", first)
        .groupBy("cohort", F.floor(F.datediff("week", "cohort") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("spend").alias("spend"))
    )


def items_bought_together(log: DataFrame, names_unique: bool = False) -> DataFrame:
    """Receipts that hold both of two articles, and the lift over chance, for every such pair.

    Pairs are formed inside each receipt, from its distinct articles in order,
    and counted partially on every task.
    """
    baskets = checkpointed(
        valid_receipts(log, names_unique).select(
            F.array_sort(F.array_distinct(F.transform("items", lambda x: x["item_id"]))).alias("articles")
        )
    )
    sold = baskets.select(F.explode("articles").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    following = F.slice("articles", F.col("at") + 2, F.size("articles"))
    pairs = (
        baskets.select("articles", F.posexplode("articles").alias("at", "item_a"))
        .select("item_a", F.explode(following).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    # A single row with the number of receipts.
    total = F.broadcast(baskets.agg(F.count(F.lit(1)).alias("all")))
    return (
        pairs.join(sold.select(F.col("item").alias("item_a"), F.col("n").alias("n_a")), "item_a")
        .join(sold.select(F.col("item").alias("item_b"), F.col("n").alias("n_b")), "item_b")
        .join(total)
        .select("item_a", "item_b", "receipts", (F.col("receipts") * F.col("all") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
    )
