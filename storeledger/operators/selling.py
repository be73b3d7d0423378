"""What sold receipts tell about stock, refunds and the week to come.

Articles and customers may have any number of receipts. What depends on their order
is worked out within each day first, so that no task orders more than a day of a
group; one row per group and day then joins the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.articles import WALK_IN_CUSTOMER
from storeledger.operators.messages import keep_messages, parse_messages, usable_receipts, valid_receipts
from storeledger.schemas import MESSAGE_NAME
from storeledger.session import checkpointed

MIN_SALES = 10
FORECAST_DAYS = 7
PAST_DAYS = 28
# Smaller amounts of money come from adding up doubles.
HALF_A_CENT = 0.005


def articles_sold(log: DataFrame) -> DataFrame:
    """store_id, date, time ``at`` in microseconds and the articles sold, once each, of every fully valid message.

    Lines are reduced to their articles before copies of a message meet, as that
    sorts the whole log.
    """
    sold = F.filter("items", lambda i: (i["quantity"] > 0) & (i["total_price_paid"] > 0))
    receipts = parse_messages(log, "full").select(
        *MESSAGE_NAME,
        "reason",
        "store_id",
        "date",
        F.unix_micros("timestamp").alias("at"),
        F.array_distinct(F.transform(sold, lambda i: i["item_id"])).alias("articles"),
    )
    return keep_messages(receipts, "ok").select("store_id", "date", "at", "articles")


def articles_run_out(log: DataFrame, min_sales: int = MIN_SALES) -> DataFrame:
    """Articles a store sold at least ``min_sales`` times, silent for longer than ever before.

    An article sells with each receipt that has a line of it with a positive
    quantity and price; equal times are one sale. Silence lasts from the last
    sale to the store's latest receipt.
    """
    receipts = checkpointed(articles_sold(log))
    sales = receipts.select("store_id", "date", "at", F.explode("articles").alias("item_id"))
    article = ["store_id", "item_id"]
    pause = F.col("at") - F.lag("at").over(Window.partitionBy(*article, "date").orderBy("at"))
    days = (
        sales.withColumn("pause", pause)
        .groupBy(*article, "date")
        .agg(
            F.count_if(F.col("pause").isNull() | (F.col("pause") > 0)).alias("sales"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.max("pause").alias("pause"),
        )
    )
    overnight = F.col("first") - F.lag("last").over(Window.partitionBy(*article).orderBy("date"))
    latest = receipts.groupBy("store_id").agg(F.max("at").alias("latest"))
    return (
        days.withColumn("pause", F.greatest("pause", overnight))
        .groupBy(*article)
        .agg(F.sum("sales").alias("sales"), F.max("last").alias("last"), F.max("pause").alias("longest_pause_us"))
        .where(F.col("sales") >= min_sales)
        .join(latest, "store_id")
        .withColumn("silent_us", F.col("latest") - F.col("last"))
        .where(F.col("silent_us") > F.coalesce("longest_pause_us", F.lit(0)))
        .select(*article, "sales", F.timestamp_micros("last").alias("last_sale"), "longest_pause_us", "silent_us")
    )


def refunds_beyond_purchases(log: DataFrame) -> DataFrame:
    """Refunds that leave a customer with more money back for an article than was paid for it, in any store.

    Walk-in sales are left out. ``uncovered`` is the part of a refund that no
    earlier purchase covers.
    """
    receipts = valid_receipts(log).where(F.col("customer_id") != WALK_IN_CUSTOMER)
    lines = receipts.select(*MESSAGE_NAME, "timestamp", "date", "store_id", "customer_id", F.inline("items"))
    account = ["customer_id", "item_id"]
    nets = checkpointed(
        lines.groupBy(*MESSAGE_NAME, "item_id").agg(
            *(F.first(c).alias(c) for c in ("timestamp", "date", "store_id", "customer_id")),
            F.sum("total_price_paid").alias("net"),
        )
    )
    before = Window.partitionBy(*account).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = nets.groupBy(*account, "date").agg(F.sum("net").alias("net"), F.min("net").alias("least"))
    opened = days.select(*account, "date", F.coalesce(F.sum("net").over(before), F.lit(0.0)).alias("opening"), "least")
    # Only days with a refund can hold an uncovered one.
    opened = opened.where(F.col("least") < -HALF_A_CENT).drop("least")
    in_day = Window.partitionBy(*account, "date").orderBy("timestamp", *MESSAGE_NAME)
    in_day = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.col("opening") + F.sum("net").over(in_day)
    return (
        nets.join(opened, [*account, "date"])
        .withColumn("balance", balance)
        .where((F.col("net") < -HALF_A_CENT) & (F.col("balance") < -HALF_A_CENT))
        .select(
            *MESSAGE_NAME,
            "item_id",
            "store_id",
            "customer_id",
            (-F.col("net")).alias("refund"),
            F.least(-F.col("net"), -F.col("balance")).alias("uncovered"),
        )
    )


def sales_forecast(log: DataFrame, first_day: str, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected sales of each store for ``days`` days from ``first_day``, from what was sold before.

    A store's usual day is the median of its last ``PAST_DAYS`` days, those without
    sales included, as a few very large receipts would distort a mean. It is
    scaled by how much all stores together sell on that day of the week.
    """
    start = F.lit(first_day).cast("date")
    age = F.datediff(start, F.col("date"))
    daily = checkpointed(
        usable_receipts(log).where(F.col("date") < start).groupBy("store_id", "date").agg(F.sum("receipt_total").alias("sold"))
    )
    recent = age <= PAST_DAYS
    # At most PAST_DAYS entries a store.
    stores = daily.groupBy("store_id").agg(
        F.least(F.max(age), F.lit(PAST_DAYS)).alias("known"), F.collect_list(F.when(recent, F.col("sold"))).alias("sold")
    )
    idle = F.array_repeat(F.lit(0.0), F.col("known") - F.size("sold"))
    ranked = F.array_sort(F.concat("sold", idle))
    usual = (F.get(ranked, F.floor((F.col("known") - 1) / 2).cast("int")) + F.get(ranked, F.floor(F.col("known") / 2).cast("int"))) / 2
    weekdays = daily.where(recent).groupBy(F.weekday("date").alias("weekday")).agg(F.sum("sold").alias("sold"))
    share = F.col("sold") / F.sum("sold").over(Window.partitionBy())
    scales = F.broadcast(weekdays.select("weekday", (7 * share).alias("scale")))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add(start, i))).alias("date")
    return (
        stores.select("store_id", usual.alias("usual"), ahead)
        .withColumn("weekday", F.weekday("date"))
        .join(scales, "weekday", "left")
        .select("store_id", "date", (F.col("usual") * F.coalesce("scale", F.lit(1.0))).alias("expected_sales"))
    )
