"""Batch reads of the log and the stored tables from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table. Reads declare no schema beyond
what Parquet stores; column pruning and filter pushdown happen at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storeledger.sources.files import exists

LOG = "receipt_log"
HEADS = "receipt_heads"
LINES = "receipt_lines"
STORED_TOTALS = "store_day_totals"
STORED_OFFSETS = "consumer_offsets"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The receipt message log: topic, partition, offset, timestamp, key, value."""
    return read_table(spark, folder, LOG)


def read_stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_TOTALS)


def read_stored_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_OFFSETS)


def read_heads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HEADS)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet folder read with a declared schema; an empty table if it does not exist yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
