"""Report handlers: console JSON, and a heartbeat that reports while no data arrives.

A handler is any callable ``(DataFrame, batch_id)``; the same signature serves
running totals (``foreachBatch``) and daily totals (after each commit).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storeledger.operators.stored import sales_for_date
from storeledger.operators.totals import totals_json_report


def console_handler(report: DataFrame, batch_id: int, printer=print) -> None:
    """Print a report as 2-space indented JSON, ordered by store; nothing when empty.

    Only the finished report (one entry per store) reaches the driver.
    """
    if report.isEmpty():
        return
    text = totals_json_report(report).first()["report"]
    printer(text)


def start_heartbeat(
    spark: SparkSession,
    stored_totals: Callable[[], DataFrame],
    handler,
    interval: str = "5 seconds",
    day=None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Every ``interval``, hand ``handler`` the stored totals of ``day`` (default today).

    A ``rate`` stream is the clock, so reports keep coming while the log is idle.
    ``stored_totals`` is called on every tick so each report reads the current
    table.
    """

    def tick(_clock: DataFrame, batch_id: int) -> None:
        handler(sales_for_date(stored_totals(), day), batch_id)

    writer = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", "1")
        .load()
        .writeStream.foreachBatch(tick)
        .trigger(processingTime=interval)
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
