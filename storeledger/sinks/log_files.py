"""Publishing envelopes to a topic, and its offline stand-in: a folder of Parquet files.

On a cluster with a topic broker, ``kafka_write_options`` gives the options for
``df.write.format("kafka")``. Offline, a topic is a folder of Parquet envelope
files that ``sources.log_stream`` reads as a stream. Files are written so that a
file stream sees each topic partition's messages in offset order:

* a topic partition's messages of one *slice* (an offset range) sit in exactly
  one file, sorted by offset;
* slices are written one after another, so file modification times follow
  offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.schemas import ENVELOPE
from storeledger.session import session_setting

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Files are split between tasks at row groups. Small ones let all cores read a
# batch of few files.
ROW_GROUP_BYTES = 8 << 20

# Shuffled bytes that make one file. Every batch of a stream has a fixed cost, so
# the number of files follows the size of the log and not the number of cores.
FILE_BYTES = 128 << 20


def as_envelopes(df: DataFrame) -> DataFrame:
    """Select the envelope columns, adding null ``timestamp``/``key`` when absent."""
    cols = []
    for field in ENVELOPE.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def assign_dense_offsets(df: DataFrame, partitions: int) -> DataFrame:
    """Give every row a topic partition in ``[0, partitions)`` and gap-free offsets.

    Rows are numbered 0..n-1 as ``zipWithIndex`` would: each task's row count is
    gathered (one small row per task), prefix-summed, and added to the row's
    position inside its task. Row ``i`` goes to partition ``i % partitions`` at
    offset ``i // partitions``, so every partition's offsets run from 0 without
    gaps. ``df`` must be read from files or a checkpoint without a shuffle, so that
    task ids and row order are the same in every pass.
    """
    pid = F.spark_partition_id().cast("long")
    located = df.select(
        "*",
        pid.alias("_task"),
        (F.monotonically_increasing_id() - F.shiftleft(pid, 33)).alias("_pos"),
    )
    counts = located.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    # One row per task: a window over it without partitioning is cheap.
    bases = counts.select(
        "_task",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_base"),
    )
    numbered = located.join(bases, "_task").withColumn(
        "_rank", F.col("_base") + F.col("_pos")
    )
    return numbered.select(
        *[c for c in df.columns],
        F.pmod(F.col("_rank"), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col("_rank") / F.lit(partitions)).cast("long").alias("offset"),
    )


def write_log_files(
    envelopes: DataFrame,
    folder: str,
    slices: int = 1,
    files_per_slice: int | None = None,
    only_slices=None,
) -> int:
    """Append envelopes to a topic folder in offset order; returns the number of slices.

    Each (topic, partition)'s offsets are cut into ``slices`` equal ranges,
    written one after another. Within a slice, files of about ``FILE_BYTES`` hold
    separate ranges of offsets, sorted. ``only_slices`` writes a subset of the slices, so a
    caller can publish the log in steps. Each slice reads ``envelopes`` again
    instead of keeping a copy of all payloads, so pass a table or a checkpoint.
    """
    env = as_envelopes(envelopes)
    # One row per topic partition, so the messages need no shuffle for it.
    bounds = F.broadcast(
        env.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    )
    sliced = env.join(bounds, ["topic", "partition"]).withColumn(
        "_slice",
        F.floor(
            (F.col("offset") - F.col("_lo")) * F.lit(slices) / (F.col("_hi") - F.col("_lo") + 1)
        ).cast("int"),
    )
    spark = env.sparkSession
    with (
        session_setting(spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(FILE_BYTES)),
    ):
        for i in range(slices) if only_slices is None else only_slices:
            part = sliced.where(F.col("_slice") == i).select(*ENVELOPE_COLUMNS)
            # Ranges of offsets, so several tasks share a large topic partition.
            files = [files_per_slice] if files_per_slice else []
            part = part.repartitionByRange(*files, "topic", "partition", "offset")
            part.sortWithinPartitions("topic", "partition", "offset").write.mode("append").option(
                "parquet.block.size", ROW_GROUP_BYTES
            ).parquet(folder)
    return slices


def kafka_write_options(bootstrap_servers: str, topic: str | None = None) -> dict:
    """Options for ``df.write.format("kafka")``; messages are never keyed."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topic:
        opts["topic"] = topic
    return opts


def for_kafka(envelopes: DataFrame) -> DataFrame:
    """Envelopes reduced to the columns a topic writer accepts: topic, value (no key)."""
    return envelopes.select("topic", F.col("value").cast(T.BinaryType()))
