"""Read positions: offset ranges, gaps, consumer lag and resuming from stored offsets.

Stored offsets (``topic, partition, offset``) name the *next* offset to read.
A partition with no stored row, or a null offset, is read from its start.

Per-partition ordered scans (gaps) are split into fixed-size offset blocks: a
window runs inside each block, and a small per-block table stitches blocks
together. One topic partition may hold a large share of the log, so no task
ever has to hold a whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.schemas import DEFAULT_TOPICS, MESSAGE_NAME

# Offsets per block in ordered per-partition scans.
DEFAULT_BLOCK = 1 << 20


def offset_ranges(log: DataFrame) -> DataFrame:
    """First offset, exclusive end and distinct message count per topic partition."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("messages"),
    )


def stored_positions(stored_offsets: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Stored next offsets of the subscribed topics, as ``committed``."""
    return stored_offsets.where(F.col("topic").isin(list(topics))).select(
        "topic", "partition", F.col("offset").alias("committed")
    )


def _with_position(log: DataFrame, stored_offsets: DataFrame, topics, subscribed_only=True) -> DataFrame:
    names = log.where(F.col("topic").isin(list(topics))) if subscribed_only else log
    return names.join(stored_positions(stored_offsets, topics), ["topic", "partition"], "left")


def _is_unread() -> F.Column:
    return F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))


def unread_messages(log: DataFrame, stored_offsets: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Log rows a restarted job reads: at or past the stored offset of their partition.

    Keeps all log columns; copies of a name are not collapsed here.
    """
    return _with_position(log, stored_offsets, topics).where(_is_unread()).drop("committed")


def consumed_messages(log: DataFrame, stored_offsets: DataFrame) -> DataFrame:
    """Log rows below the stored offset of their partition; none where that is missing."""
    stored = stored_offsets.select("topic", "partition", F.col("offset").alias("committed"))
    return log.join(stored, ["topic", "partition"]).where(F.col("offset") < F.col("committed")).drop("committed")


def resume_from_offsets(log: DataFrame, stored_offsets: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Names of the messages a restarted job reads, one row each."""
    return unread_messages(log.select(*MESSAGE_NAME), stored_offsets, topics).dropDuplicates(
        MESSAGE_NAME
    )


def consumer_lag(log: DataFrame, stored_offsets: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """End of log, stored position and unread message count per topic partition."""
    positioned = _with_position(
        log.select(*MESSAGE_NAME), stored_offsets, topics, subscribed_only=False
    )
    return positioned.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.first("committed").alias("committed"),
        F.count_distinct(F.when(_is_unread(), F.col("offset"))).alias("lag"),
    )


def committed_offsets_after_run(
    log: DataFrame, stored_offsets: DataFrame, topics=DEFAULT_TOPICS
) -> DataFrame:
    """Stored positions after consuming every unread message.

    A partition with unread messages moves to its greatest offset plus one; every
    other stored row - null offsets and unsubscribed topics included - is kept.
    """
    advanced = (
        unread_messages(log.select(*MESSAGE_NAME), stored_offsets, topics)
        .groupBy("topic", "partition")
        .agg((F.max("offset") + 1).alias("new_offset"))
    )
    kept = stored_offsets.select("topic", "partition", F.col("offset").alias("old_offset"))
    return kept.join(advanced, ["topic", "partition"], "full_outer").select(
        "topic",
        "partition",
        F.coalesce(F.col("new_offset"), F.col("old_offset")).alias("offset"),
    )


def _blocks(df: DataFrame, block: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("offset") / F.lit(block)).cast("long"))


def offset_gaps(log: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between each partition's least and greatest.

    ``gap_start`` is the first absent offset and ``gap_end`` the next present one.
    """
    keys = ["topic", "partition", "_block"]
    # Copies collapse before the windows (partially, on every task), so a message
    # landed many times cannot crowd one block's task.
    offs = _blocks(log.select("topic", "partition", "offset").distinct(), block)
    in_block = Window.partitionBy(*keys).orderBy("offset")
    nexts = offs.withColumn("_next", F.lead("offset").over(in_block))
    starts = offs.groupBy(*keys).agg(F.min("offset").alias("_start"))
    following = starts.select(
        *keys,
        F.lead("_start").over(Window.partitionBy("topic", "partition").orderBy("_block")).alias(
            "_next_block_start"
        ),
    )
    stitched = nexts.join(following, keys, "left").withColumn(
        "_next", F.coalesce(F.col("_next"), F.col("_next_block_start"))
    )
    return stitched.where(F.col("_next") > F.col("offset") + 1).select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        F.col("_next").alias("gap_end"),
    )


# Equivalent SQL for DuckDB over the same tables; tests compare the jobs above with it.
OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS messages
FROM receipt_log GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM receipt_log),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt AS gap_end FROM n WHERE nxt > "offset" + 1
"""

RESUME_FROM_OFFSETS_SQL = """
SELECT DISTINCT l.topic, l."partition", l."offset"
FROM receipt_log l LEFT JOIN consumer_offsets c ON l.topic = c.topic AND l."partition" = c."partition"
WHERE l.topic IN ('sales_receipts', 'kiosk_receipts') AND (c."offset" IS NULL OR l."offset" >= c."offset")
"""

CONSUMER_LAG_SQL = """
SELECT l.topic, l."partition", max(l."offset") + 1 AS end_offset, any_value(c."offset") AS committed,
       count(DISTINCT CASE WHEN c."offset" IS NULL OR l."offset" >= c."offset" THEN l."offset" END) AS lag
FROM receipt_log l LEFT JOIN consumer_offsets c ON l.topic = c.topic AND l."partition" = c."partition"
GROUP BY l.topic, l."partition"
"""

COMMITTED_OFFSETS_AFTER_RUN_SQL = """
WITH unread AS (
  SELECT l.topic, l."partition", max(l."offset") + 1 AS new_offset
  FROM receipt_log l LEFT JOIN consumer_offsets c ON l.topic = c.topic AND l."partition" = c."partition"
  WHERE l.topic IN ('sales_receipts', 'kiosk_receipts') AND (c."offset" IS NULL OR l."offset" >= c."offset")
  GROUP BY l.topic, l."partition")
SELECT coalesce(c.topic, u.topic) AS topic, coalesce(c."partition", u."partition") AS "partition",
       coalesce(u.new_offset, c."offset") AS "offset"
FROM consumer_offsets c FULL OUTER JOIN unread u ON c.topic = u.topic AND c."partition" = u."partition"
"""
