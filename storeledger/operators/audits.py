"""Delivery audits of the log: copies, producer resends and late stamps.

Each audit is a join, grouping or blocked window over compact columns; none
decodes JSON. Resends are matched by a SHA-256 digest of the bytes, so the
shuffle moves 32 bytes per message instead of the payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.operators.offsets import DEFAULT_BLOCK
from storeledger.schemas import MESSAGE_NAME

LATE_AFTER_SECONDS = 3600


def duplicate_landings(log: DataFrame) -> DataFrame:
    """Names held by two or more log rows, with their number of copies."""
    return (
        log.groupBy(*MESSAGE_NAME)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def resent_receipts(log: DataFrame) -> DataFrame:
    """Messages whose bytes repeat an earlier message (by topic, partition, offset).

    ``first_*`` name the earliest message holding the same bytes. Copies of one
    name are not resends. The earliest holder of each digest is found with a
    grouped ``min`` (partial per task, so a value repeated very often stays
    cheap), and only digests held by two names or more are joined back; the join back is split by AQE when one digest is hot.
    """
    digests = log.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        *MESSAGE_NAME, F.sha2(F.col("value"), 256).alias("_digest")
    )
    name = F.struct(*MESSAGE_NAME)
    repeated = F.col("_first") != F.col("_last")
    firsts = (
        digests.groupBy("_digest")
        .agg(F.min(name).alias("_first"), F.max(name).alias("_last"))
        .where(repeated)
        .drop("_last")
    )
    matched = digests.join(firsts, "_digest").where(
        F.struct(*MESSAGE_NAME) != F.col("_first")
    )
    return matched.select(
        *MESSAGE_NAME,
        F.col("_first.topic").alias("first_topic"),
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    ).dropDuplicates(MESSAGE_NAME)


def late_messages(
    log: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Messages stamped more than ``late_after_seconds`` before an earlier-offset message.

    For each message the greatest timestamp among lower offsets of its partition
    is the running maximum within its offset block combined with the maximum of
    all earlier blocks. ``lateness_us`` is the difference in microseconds.
    """
    keys = ["topic", "partition", "_block"]
    # Copies of a name are identical; collapsing them first (partially, on every
    # task) keeps a message landed many times from crowding one block's task.
    rows = (
        log.groupBy(*MESSAGE_NAME)
        .agg(F.max("timestamp").alias("timestamp"))
        .withColumn("_block", F.floor(F.col("offset") / F.lit(block)).cast("long"))
    )
    lower = (
        Window.partitionBy(*keys)
        .orderBy("offset")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    running = rows.withColumn("_prior", F.max("timestamp").over(lower))
    block_max = rows.groupBy(*keys).agg(F.max("timestamp").alias("_block_max"))
    before = block_max.select(
        *keys,
        F.max("_block_max")
        .over(
            Window.partitionBy("topic", "partition")
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_before"),
    )
    stitched = running.join(before, keys, "left").withColumn(
        "_prior", F.greatest("_prior", "_before")
    )
    lateness = F.unix_micros(F.col("_prior")) - F.unix_micros(F.col("timestamp"))
    return stitched.where(lateness > F.lit(late_after_seconds * 1_000_000)).select(
        *MESSAGE_NAME, "timestamp", lateness.alias("lateness_us")
    )


# Equivalent SQL for DuckDB over the same tables; tests compare the jobs above with it.
DUPLICATE_LANDINGS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM receipt_log GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""

RESENT_RECEIPTS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM receipt_log
           WHERE value IS NOT NULL AND octet_length(value) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY topic, "partition", "offset") AS rn,
             first_value(topic) OVER w AS first_topic, first_value("partition") OVER w AS first_partition,
             first_value("offset") OVER w AS first_offset
      FROM m WINDOW w AS (PARTITION BY value ORDER BY topic, "partition", "offset"))
SELECT topic, "partition", "offset", first_topic, first_partition, first_offset FROM r WHERE rn > 1
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM receipt_log),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM m)
SELECT topic, "partition", "offset", "timestamp",
       epoch_us(prior) - epoch_us("timestamp") AS lateness_us
FROM p WHERE epoch_us(prior) - epoch_us("timestamp") > 3600000000
"""
