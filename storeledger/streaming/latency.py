"""How long the batches of streaming jobs take, and how many messages they handle.

A ``BatchTimes`` listens to all streaming queries of its session while it is used
as a context. Queries are told apart by their name, or by their id without one.
"""

from __future__ import annotations

import threading
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

SCHEMA = "job string, batch_id long, receipts long, seconds double, receipts_per_second double"


class BatchTimes(StreamingQueryListener):
    def __init__(self, spark: SparkSession, keep: int = 100_000):
        """``keep`` bounds how many of the latest batches are held in memory."""
        self.spark = spark
        self.batches: deque = deque(maxlen=keep)
        self.running: set[str] = set()
        self.ended = threading.Condition()

    def __enter__(self) -> BatchTimes:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        """Stop listening once the events of all ended queries have come in."""
        with self.ended:
            self.ended.wait_for(lambda: not self.running - {q.runId for q in self.spark.streams.active}, timeout=60)
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        self.running.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.numInputRows:
            seconds = progress.durationMs["triggerExecution"] / 1000
            speed = progress.numInputRows / seconds if seconds else None
            name = progress.name or str(progress.id)
            self.batches.append((name, progress.batchId, progress.numInputRows, seconds, speed))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.ended:
            self.running.discard(str(event.runId))
            self.ended.notify_all()

    def table(self) -> DataFrame:
        """One row per job and batch that had input."""
        return self.spark.createDataFrame(list(self.batches), SCHEMA)
