"""Daily totals per store, committed exactly once together with consumed offsets.

Each micro-batch goes through ``foreachBatch`` into a ``DailyTotalsJournal``:
messages below the journal's stored offsets are dropped, unusable ones are
quarantined (their offsets still advance), and the batch's per-partition totals
are appended together with each partition's next offset. The stream checkpoint
only drives scheduling; correctness rests on the offsets stored in the sink, so
a lost checkpoint replays the log without adding anything twice.

Restart policies (the at-most-once / at-least-once / exactly-once choice):

* ``earliest`` (default): a new checkpoint reads the log from its start; the
  journal's offsets skip what it already holds. With a reset journal this
  rebuilds all totals (at least once).
* ``latest``: with no stored position, messages already in the log when the job
  starts are skipped (``skip_existing``, at most once); on a cluster also run
  with ``session.AT_MOST_ONCE_CONF`` (no task retries, no speculation).
* A broker restart can begin at ``DailyTotalsJournal.starting_offsets()`` to
  avoid re-reading consumed messages.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeledger.functions.dates import BATCH_TIME
from storeledger.session import stream_partitions
from storeledger.sinks.journal import DailyTotalsJournal

CommitHook = Callable[[DailyTotalsJournal, int], None]


def skip_existing(journal: DailyTotalsJournal, log: DataFrame) -> None:
    """Record the log's current end as the stored position of partitions without one.

    This is how a ``latest`` start works for a source that cannot start at its
    end: the next read skips every message already present.
    """
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"))
    known = journal.offsets().where(F.col("offset").isNotNull()).select("topic", "partition")
    journal.initialize(offsets=ends.join(known, ["topic", "partition"], "left_anti"))


class DailyTotalsJob:
    """The exactly-once daily-totals stream.

    ``after_commit(journal, batch_id)`` runs after every successful commit - the
    place for reports, so a report never sees a half-written batch. Errors it
    raises fail the query.
    """

    def __init__(self, journal: DailyTotalsJournal, after_commit: CommitHook | None = None):
        self.journal = journal
        self.after_commit = after_commit

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.journal.commit(batch, batch_id)
        if self.after_commit is not None:
            self.after_commit(self.journal, batch_id)

    def start(
        self,
        log_stream: DataFrame,
        checkpoint: str,
        trigger: dict | None = None,
        query_name: str | None = None,
        partitions: int | None = None,
        clock: Column | None = None,
    ) -> StreamingQuery:
        """Start the stream; ``partitions`` sets the shuffle partitions of its batches.

        ``clock`` gives the time a batch counts as begun, by default the time at
        which it first began. Spark stores that time, as ``current_timestamp``,
        with the batch; an expression of it is the same again on a replay.
        """
        # A run starts from the positions stored in the sink, never from memory.
        self.journal.refresh()
        writer = (
            log_stream.withColumn(BATCH_TIME, F.current_timestamp() if clock is None else clock)
            .writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(self.process_batch)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
        )
        if query_name:
            writer = writer.queryName(query_name)
        with stream_partitions(log_stream.sparkSession, partitions):
            return writer.start()


def report_after_commit(handler, day=None) -> CommitHook:
    """A commit hook handing the stored totals of ``day`` to ``handler(df, batch_id)``."""

    def hook(journal: DailyTotalsJournal, batch_id: int) -> None:
        handler(journal.sales_for(day), batch_id)

    return hook
