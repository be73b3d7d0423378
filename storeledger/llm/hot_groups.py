"""Joins and gapless numbers that spread a group of any size over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 1 << 12
PARTS = 16


def spread_join(rows: DataFrame, values: DataFrame, key: str, by: str) -> DataFrame:
    """Left join of ``rows`` with one row of ``values`` per ``key``.

    The rows of a key are spread over ``PARTS`` tasks by a hash of column
    ``by``, and ``values`` is repeated for each of them.
    """
    part = F.pmod(F.xxhash64(by), F.lit(PARTS))
    copies = values.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("part", part).join(copies, [key, "part"], "left").drop("part")


def numbered(rows: DataFrame, group: str, keys: list[str], name: str) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each value of ``group``.

    Rows are numbered block by block, in the order of ``keys``, so that no task
    sorts a whole group. ``group`` must have few values, none of them null.
    """
    rows = rows.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(BLOCKS)).cast("int"))
    before = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(group, "block").count().select(
        group, "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    in_block = Window.partitionBy(group, "block").orderBy(*keys)
    return (
        rows.join(blocks, [group, "block"])
        .withColumn(name, F.col("before") + F.row_number().over(in_block) - 1)
        .drop("block", "before")
    )
