"""The receipt log as a stream.

Two sources give the same envelope columns (topic, partition, offset,
timestamp, key, value):

* ``kafka`` - a topic broker; several topics are one subscription, so they are
  read as one stream (a union of topics). ``starting`` is ``earliest``,
  ``latest`` or a per-partition offsets JSON and applies only to a new
  checkpoint.
* ``parquet`` - one folder of landed envelope files per topic, read with the
  file stream source and a declared schema (no inference). Folders are unioned,
  like a multi-topic subscription. A new checkpoint reads from the first file;
  ``latest`` is applied through stored offsets instead (see
  ``streaming.daily``), since a file stream has no such option.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from storeledger.schemas import ENVELOPE


def kafka_source_options(
    bootstrap_servers: str,
    topics,
    starting: str | dict = "latest",
    max_offsets_per_trigger: int | None = None,
    extra: dict | None = None,
) -> dict:
    """Options for ``spark.readStream.format("kafka")``.

    ``starting`` may be a mapping ``{topic: {partition: offset}}`` of stored next
    offsets; it must list every partition of a topic it names.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": json.dumps(
            {t: {str(p): o for p, o in parts.items()} for t, parts in starting.items()}
        )
        if isinstance(starting, dict)
        else starting,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    for key, value in (extra or {}).items():
        opts[key if key.startswith("kafka.") else f"kafka.{key}"] = value
    return opts


def read_kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    """Envelope columns from a topic broker stream."""
    return (
        spark.readStream.format("kafka")
        .options(**options)
        .load()
        .select("topic", "partition", "offset", "timestamp", "key", "value")
    )


def read_log_stream(
    spark: SparkSession, folders, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed envelope folders (one per topic, or one for all) as a single stream."""
    if isinstance(folders, str):
        folders = [folders]
    streams = []
    for folder in folders:
        reader = spark.readStream.schema(ENVELOPE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams.append(reader.parquet(folder))
    out = streams[0]
    for other in streams[1:]:
        out = out.unionByName(other)
    return out
