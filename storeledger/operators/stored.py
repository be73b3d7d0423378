"""Operations on stored daily totals: additive merge, reconciliation, one day's report.

Stored totals are keyed by (store_id, date). Merging is additive, as the daily
job's upsert is: a key present on both sides gets stored + delta, a key on one
side keeps its value, and a null stored total stays null (null plus anything is
null, as in SQL).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.dates import today_in_session
from storeledger.operators.totals import daily_totals

SALES_COLUMNS = ["store_id", "date", "total_sales_price"]


def null_propagating_sum(col: str) -> Column:
    """``sum`` that is null when any input is null (SQL addition semantics)."""
    return F.when(F.count_if(F.col(col).isNull()) > 0, F.lit(None).cast("double")).otherwise(
        F.sum(col)
    )


def additive_merge(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored totals plus a delta of (store_id, date, total_sales_price)."""
    both = stored.select(*SALES_COLUMNS).unionByName(delta.select(*SALES_COLUMNS))
    return both.groupBy("store_id", "date").agg(
        null_propagating_sum("total_sales_price").alias("total_sales_price")
    )


def additive_upsert(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge the log's daily totals into stored totals."""
    return additive_merge(stored, daily_totals(log))


def reconcile_stored_totals(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored and recomputed totals side by side per (store_id, date), with the difference."""
    recomputed = daily_totals(log).withColumnRenamed("total_sales_price", "log_total")
    kept = stored.select(
        "store_id", "date", F.col("total_sales_price").alias("stored_total")
    )
    joined = kept.join(recomputed, ["store_id", "date"], "full_outer")
    return joined.select(
        "store_id",
        "date",
        "stored_total",
        "log_total",
        (F.col("stored_total") - F.col("log_total")).alias("difference"),
    )


def sales_for_date(stored: DataFrame, day: dt.date | str | Column | None = None) -> DataFrame:
    """Stored totals of one date (default: today in the session time zone)."""
    if day is None:
        target = today_in_session()
    elif isinstance(day, Column):
        target = day
    else:
        target = F.lit(str(day)).cast("date")
    return stored.where(F.col("date") == target).select("store_id", "total_sales_price")


# Equivalent SQL for DuckDB over the same tables; tests compare the job above with it.
# ``{day}`` is the report date, as YYYY-MM-DD.
SALES_FOR_DATE_SQL = """
SELECT store_id, total_sales_price FROM store_day_totals WHERE "date" = DATE '{day}'
"""
