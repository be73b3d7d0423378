"""Publishing exported receipts as JSON messages to receipt topics.

Headers and lines are assembled, coerced and validated; rejected receipts are
written apart with their reason; valid ones are encoded as JSON (exactly
store_id, customer_id, receipt_id and items) and published unkeyed, each to a
topic partition with gap-free offsets, in offset order per partition. A topic
takes any number of exports: offsets go on from its end, and a receipt that an
earlier export held is not published again.

Offline, a topic is a folder of Parquet envelopes under ``out``:
``out/topics/<topic>/`` holds the messages and ``out/rejected/`` the rejected
receipts of each export. ``publish_and_read_back`` reads the topics back as one
stream, ``export_to_daily_totals`` takes them to the stored daily sales.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions.json_codec import items_total
from storeledger.operators import exports
from storeledger.operators.messages import keep_messages, parse_messages, quarantined_messages
from storeledger.operators.repairs import repaired_messages
from storeledger.schemas import DEFAULT_TOPICS, ENVELOPE, MESSAGE_NAME
from storeledger.session import checkpointed, fresh_folder
from storeledger.sinks.journal import DailyTotalsJournal
from storeledger.sinks.topics import TopicPublisher, topic_folder
from storeledger.sources.log_stream import read_log_stream
from storeledger.sources.tables import read_heads, read_lines, read_log, read_stored_totals
from storeledger.streaming.daily import DailyTotalsJob

DEFAULT_TOPIC = "sales_receipts"
PARITY_TOPICS = {1: "sales_receipts", 0: "kiosk_receipts"}


def checked_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported receipt with typed fields and the reason it is rejected for, if any."""
    return exports.coerced_receipts(read_heads(spark, folder), read_lines(spark, folder))


def publish(
    checked: DataFrame, publisher: TopicPublisher, topic: Column | None = None, timestamp: Column | None = None
) -> int:
    """Write rejected receipts apart and publish the valid ones; returns the export's number.

    ``topic`` chooses each receipt's topic (default: the publisher's only one), and
    ``timestamp`` the time its message is stamped with (default: now).
    """
    checked = checkpointed(checked)
    valid = exports.encoded_receipts(checked).select(
        *exports.RECEIPT_KEY,
        "value",
        (F.lit(publisher.topics[0]) if topic is None else topic).alias("topic"),
        (F.current_timestamp() if timestamp is None else timestamp).alias("timestamp"),
    )
    export = publisher.publish(valid)
    rejected = checked.where(F.col("reject_reason").isNotNull())
    rejected.select(F.lit(export).alias("export"), *exports.RECEIPT_KEY, "reject_reason").write.mode(
        "append"
    ).parquet(os.path.join(publisher.out, "rejected"))
    return export


def publish_receipts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every valid exported receipt to the receipt topic; return the topic's messages."""
    out = out or fresh_folder(spark, "publish")
    publish(checked_receipts(spark, folder), TopicPublisher(spark, out, [DEFAULT_TOPIC]))
    return spark.read.parquet(topic_folder(out, DEFAULT_TOPIC)).select(*MESSAGE_NAME, "value")


def publish_further_exports(
    spark: SparkSession, folder: str, out: str | None = None, first_until: str = "2026-12-01"
) -> DataFrame:
    """Publish an early export, then all receipts, then all again, to a topic that holds the log.

    Returns each published receipt with the export that added it, the place of its
    message and its total.
    """
    publisher = TopicPublisher(
        spark, out or fresh_folder(spark, "further-exports"), [DEFAULT_TOPIC], held=read_log(spark, folder)
    )
    receipts = checkpointed(checked_receipts(spark, folder))
    publish(receipts.where(F.col("sold_at") < F.lit(f"{first_until} 00:00:00+00:00").cast("timestamp")), publisher)
    publish(receipts, publisher)
    publish(receipts, publisher)
    totals = receipts.select(*exports.RECEIPT_KEY, items_total(F.col("items")).alias("receipt_total"))
    return publisher.published().join(totals, exports.RECEIPT_KEY).select(
        *exports.RECEIPT_KEY, "export", "partition", "offset", "receipt_total"
    )


def export_to_daily_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish valid exported receipts, consume them exactly once and add them to the stored daily totals.

    Messages are stamped with the time of sale, so they count on its UTC date;
    receipts without one are rejected. Run again with the same ``out`` it adds
    only receipts that are new.
    """
    out = out or fresh_folder(spark, "export-to-totals")
    late = F.when(F.col("sold_at").isNull(), "missing_sold_at")
    checked = checked_receipts(spark, folder).withColumn("reject_reason", F.coalesce("reject_reason", late))
    publish(checked, TopicPublisher(spark, out, [DEFAULT_TOPIC]), timestamp=F.col("sold_at"))
    journal = DailyTotalsJournal(spark, os.path.join(out, "totals"), topics=[DEFAULT_TOPIC])
    if not journal.exists():
        journal.initialize(totals=read_stored_totals(spark, folder))
    DailyTotalsJob(journal).start(
        read_log_stream(spark, topic_folder(out, DEFAULT_TOPIC)),
        os.path.join(out, "checkpoint"),
        trigger={"availableNow": True},
    ).awaitTermination()
    return journal.sales()


def recover_quarantined_receipts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repair unusable messages whose store or prices have the wrong type, and publish them again.

    Under ``out`` the topics get the repaired messages, after the end of the log and
    each only once, and ``quarantine`` keeps the others with their bytes. Returns
    the original name, store and total of every repaired message.
    """
    out = out or fresh_folder(spark, "recovered")
    log = read_log(spark, folder)
    bad = checkpointed(quarantined_messages(log))
    repaired = checkpointed(repaired_messages(bad))
    bad.join(repaired.select(*MESSAGE_NAME), MESSAGE_NAME, "left_anti").write.mode("append").parquet(
        os.path.join(out, "quarantine")
    )
    original = [T.StructField(f"from_{name}", ENVELOPE[name].dataType) for name in MESSAGE_NAME]
    publisher = TopicPublisher(spark, out, DEFAULT_TOPICS, held=log, key=original)
    named = [F.col(name).alias(f"from_{name}") for name in MESSAGE_NAME]
    publisher.publish(repaired.select(*named, "topic", "value", "timestamp"))
    return repaired.select(*MESSAGE_NAME, "store_id", "receipt_total")


def receipt_summaries(log: DataFrame) -> DataFrame:
    """Per fully valid message: store_id, receipt_id, item count and receipt total."""
    parsed = parse_messages(log, "full").select(
        *MESSAGE_NAME, "reason", "store_id", "receipt_id", "items"
    )
    return keep_messages(parsed, "ok", names_unique=True).select(
        "store_id",
        "receipt_id",
        F.size("items").alias("item_count"),
        items_total(F.col("items")).alias("receipt_total"),
    )


def publish_and_read_back(
    spark: SparkSession, folder: str, out: str | None = None, partitions: int = 4
) -> DataFrame:
    """Publish valid receipts to two topics by store parity and read both back as one stream.

    Odd stores go to ``sales_receipts``, even ones to ``kiosk_receipts``. The
    stream over both topic folders runs until it has read everything, into a
    Parquet sink (exactly once across restarts through its own log). Published
    offsets are assigned densely, so no message name repeats and the stream
    keeps no dedupe state.
    """
    out = out or fresh_folder(spark, "publish-both")
    parity = F.pmod(F.col("store_id"), F.lit(2))
    topic = F.when(parity == 1, PARITY_TOPICS[1]).otherwise(PARITY_TOPICS[0])
    publisher = TopicPublisher(spark, out, PARITY_TOPICS.values(), partitions)
    publish(checked_receipts(spark, folder), publisher, topic)
    stream = read_log_stream(spark, [topic_folder(out, t) for t in publisher.topics])
    sink = os.path.join(out, "read_back")
    query = (
        stream.transform(receipt_summaries)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", os.path.join(out, "read_back_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)


# Equivalent SQL for DuckDB over the same tables; tests compare publish_and_read_back with it.
PUBLISH_AND_READ_BACK_SQL = r"""
WITH h AS (SELECT DISTINCT store_id, receipt_id,
                  regexp_replace(customer_id, '^[ \t]+|[ \t]+$', '', 'g') AS c FROM receipt_heads),
l AS (SELECT DISTINCT store_id, receipt_id, line_no, item_id,
             regexp_replace(quantity, '^[ \t]+|[ \t]+$', '', 'g') AS q,
             regexp_replace(total_price_paid, '^[ \t]+|[ \t]+$', '', 'g') AS p FROM receipt_lines),
v AS (SELECT *,
             coalesce(regexp_full_match(q, '[+-]?[0-9]+') AND TRY_CAST(q AS INTEGER) IS NOT NULL, false) AS q_ok,
             coalesce(regexp_full_match(p, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(p AS DOUBLE)), false) AS p_ok
      FROM l),
f AS (SELECT store_id, receipt_id, count(*) AS n,
             sum(CASE WHEN p_ok THEN TRY_CAST(p AS DOUBLE) END) AS total,
             bool_or(item_id IS NULL OR NOT q_ok OR NOT p_ok) AS bad_line
      FROM v GROUP BY store_id, receipt_id)
SELECT h.store_id, h.receipt_id, CAST(coalesce(f.n, 0) AS INTEGER) AS item_count,
       coalesce(f.total, 0.0) AS receipt_total
FROM h LEFT JOIN f USING (store_id, receipt_id)
WHERE coalesce(regexp_full_match(h.c, '[+-]?[0-9]+') AND TRY_CAST(h.c AS BIGINT) IS NOT NULL, false)
  AND NOT coalesce(f.bad_line, false)
"""
