"""Publishing receipts to topics in use, each receipt once.

A ``TopicPublisher`` keeps a ledger of its exports beside the topics. An export is
numbered and done in three steps:

1. Receipts that no earlier export holds are given offsets that go on from the
   topic's end, and are written to the ledger with their messages.
2. A small file closes the list of receipts and holds the new ends of the topics.
   From here on these receipts count as published.
3. The messages are written to the topic, and a second small file says so.

A run that dies before step 2 leaves nothing that counts. One that dies later is
finished by the next run: it may write a message a second time, under the same
name and with the same bytes, which consumers take for a copy. So an export
that is repeated, whole or in part, adds nothing.

One publisher writes to a topic. A broker gives offsets itself: there, send the
ledger's new messages with ``log_files.for_kafka``.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.schemas import ENVELOPE, MESSAGE_NAME
from storeledger.session import checkpointed
from storeledger.sinks.log_files import assign_dense_offsets, write_log_files
from storeledger.sources.files import exists, names_in, read_text, write_text

# What names an exported receipt.
RECEIPT_KEY = [T.StructField("store_id", T.IntegerType()), T.StructField("receipt_id", T.LongType())]


def topic_folder(out: str, topic: str) -> str:
    return os.path.join(out, "topics", topic)


class TopicPublisher:
    def __init__(
        self,
        spark: SparkSession,
        out: str,
        topics,
        partitions: int = 4,
        held: DataFrame | None = None,
        key: list[T.StructField] = RECEIPT_KEY,
    ):
        """``held`` are messages that the topics hold from elsewhere; offsets go on after them.

        ``key`` are the columns that name a receipt.
        """
        self.spark = spark
        self.out = out
        self.topics = list(topics)
        self.partitions = partitions
        self.held = held
        self.key = [field.name for field in key]
        self.schema = T.StructType([T.StructField("export", T.IntegerType()), *key, *ENVELOPE.fields])

    def _note(self, export: int, step: str) -> str:
        return os.path.join(self.out, "exports", f"{export:08d}.{step}")

    def _closed(self) -> dict[int, dict]:
        """The folder and the topics' ends of every export whose receipts count as published."""
        names = names_in(self.spark, os.path.join(self.out, "exports"))
        numbers = [int(name.removesuffix(".closed")) for name in names if name.endswith(".closed")]
        return {n: json.loads(read_text(self.spark, self._note(n, "closed"))) for n in numbers}

    def _held_ends(self) -> dict[str, dict[str, int]]:
        """The next offset of the partitions that hold messages from elsewhere."""
        ends: dict[str, dict[str, int]] = {}
        if self.held is not None:
            held = self.held.where(F.col("topic").isin(self.topics)).groupBy("topic", "partition")
            for topic, partition, last in held.agg(F.max("offset")).collect():
                ends.setdefault(topic, {})[str(partition)] = last + 1
        return ends

    def _rows(self, folders: list[str]) -> DataFrame:
        paths = [os.path.join(self.out, "ledger", folder) for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def published(self) -> DataFrame:
        """Every published receipt: its export and key, and the topic, partition and offset of its message."""
        rows = self._rows([noted["folder"] for noted in self._closed().values()])
        return rows.select("export", *self.key, *MESSAGE_NAME)

    def _send(self, export: int, folder: str, slices: int) -> None:
        """Write an export's messages to their topics, and note that it is done."""
        for topic in self.topics:
            messages = self._rows([folder]).where(F.col("topic") == topic)
            write_log_files(messages, topic_folder(self.out, topic), slices=slices)
        write_text(self.spark, self._note(export, "sent"), "")

    def publish(self, receipts: DataFrame, slices: int = 1) -> int:
        """Publish receipts that no earlier export holds; returns the number of the export.

        ``receipts`` have the columns of the key, the ``topic`` they go to, a message
        ``value`` and its ``timestamp``. Topics exist afterwards, even without messages.
        """
        for topic in self.topics:
            if not exists(self.spark, topic_folder(self.out, topic)):
                self.spark.createDataFrame([], ENVELOPE).write.parquet(topic_folder(self.out, topic))
        closed = self._closed()
        for number, noted in closed.items():
            if not exists(self.spark, self._note(number, "sent")):
                self._send(number, noted["folder"], slices)
        export = 1 + max(closed, default=0)
        ends = closed[export - 1]["ends"] if closed else self._held_ends()
        if closed:
            receipts = receipts.join(self.published().select(*self.key), self.key, "left_anti")
        new = checkpointed(receipts)
        folder = uuid.uuid4().hex
        path = os.path.join(self.out, "ledger", folder)
        for topic in self.topics:
            numbered = assign_dense_offsets(new.where(F.col("topic") == topic), self.partitions)
            before = F.lit(0)
            for partition, end in ends.setdefault(topic, {}).items():
                before = F.when(F.col("partition") == int(partition), end).otherwise(before)
            given = {"export": F.lit(export), "offset": F.col("offset") + before, "key": F.lit(None)}
            columns = [given.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in self.schema.fields]
            numbered.select(*columns).write.mode("append").parquet(path)
        reached = self._rows([folder]).groupBy("topic", "partition").agg(F.max("offset"))
        for topic, partition, last in reached.collect():
            ends[topic][str(partition)] = last + 1
        write_text(self.spark, self._note(export, "closed"), json.dumps({"folder": folder, "ends": ends}))
        self._send(export, folder, slices)
        return export
