"""Running totals: sums carried across batches under the checkpoint folder.

Each batch goes into a journal of totals per key and consumed offset ranges, kept
in ``totals`` under the stream's checkpoint. A restart on the same checkpoint
resumes both the totals and the read position; a new checkpoint starts from the
source's first offsets. What is kept grows with the keys and with the gaps
between consumed offsets, not with the messages. Copies of a message count once,
however late they come, as their offset lies in a consumed range. Unusable
messages are set aside in the same journal with their reason and bytes.

Reports in ``complete`` mode hand the handler the totals of every key seen so far
(stores absent from the batch included). With very many keys, ``update`` mode
(only changed keys) is the scalable choice.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeledger.session import stream_partitions
from storeledger.sinks.journal import RunningItemTotals, RunningStoreTotals, TotalsJournal

Handler = Callable[[DataFrame, int], None]


@dataclass
class RunningTotals:
    """A log stream and the journal that totals it."""

    log_stream: DataFrame
    kind: type[TotalsJournal]
    names_unique: bool = False

    def journal(self, checkpoint: str) -> TotalsJournal:
        """The totals, offsets and quarantined messages kept under a checkpoint."""
        spark = self.log_stream.sparkSession
        return self.kind(spark, os.path.join(checkpoint, "totals"), names_unique=self.names_unique)


def running_store_totals(log_stream: DataFrame, names_unique: bool = False) -> RunningTotals:
    """Running total per store over usable messages.

    Receipts without items add no store. Set ``names_unique`` for a source that
    never delivers a message twice in a batch, such as a topic broker.
    """
    return RunningTotals(log_stream, RunningStoreTotals, names_unique)


def running_item_totals(log_stream: DataFrame, names_unique: bool = False) -> RunningTotals:
    """Running sales per article over fully valid messages."""
    return RunningTotals(log_stream, RunningItemTotals, names_unique)


def start_running_report(
    totals: RunningTotals,
    checkpoint: str,
    handler: Handler,
    trigger: dict | None = None,
    output_mode: str = "complete",
    query_name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Run a running-totals stream, handing every batch's report to ``handler``.

    ``handler(report, batch_id)``; anything not callable falls back to printing
    the report as JSON on the console. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (for example ``{"processingTime": "30 seconds"}``
    or ``{"availableNow": True}``). ``output_mode`` is ``complete`` or ``update``.
    ``partitions`` sets the shuffle partitions of the stream's batches, leaving
    the session's own setting untouched. A batch that is replayed adds nothing
    again, and its report is handed over again.
    """
    if output_mode not in ("complete", "update"):
        raise ValueError(f"output_mode must be 'complete' or 'update', not {output_mode!r}")
    if not callable(handler):
        from storeledger.streaming.reports import console_handler

        handler = console_handler
    journal = totals.journal(checkpoint)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        journal.commit(batch, batch_id)
        handler(journal.totals() if output_mode == "complete" else journal.changed_totals(batch_id), batch_id)

    writer = (
        totals.log_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    with stream_partitions(totals.log_stream.sparkSession, partitions):
        return writer.start()


class ReportTable:
    """A handler that appends each batch's report, tagged with its batch id, to a table.

    Every write also carries its write time. A batch replayed after a failure is
    written again; readers keep only the newest write of each batch, so a
    replay never doubles a report and nothing has to be deleted.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, report: DataFrame, batch_id: int) -> None:
        report.select(
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.lit(time.time_ns()).cast("long").alias("_written_ns"),
            "*",
        ).write.mode("append").parquet(self.folder)

    def reports(self, spark: SparkSession) -> DataFrame:
        """Every batch's report: batch_id plus the report columns."""
        written = spark.read.parquet(self.folder)
        newest = written.groupBy("batch_id").agg(F.max("_written_ns").alias("_newest"))
        return (
            written.join(newest, "batch_id")
            .where(F.col("_written_ns") == F.col("_newest"))
            .drop("_written_ns", "_newest")
        )

    def last_report(self, spark: SparkSession) -> DataFrame:
        """The report of the newest batch, without the batch id."""
        reports = self.reports(spark)
        newest = reports.agg(F.max("batch_id").alias("_last"))
        return reports.join(newest, reports["batch_id"] == newest["_last"]).drop(
            "batch_id", "_last"
        )
