"""Even shards of whole groups of equal texts.

Documents with equal texts stay together. Groups are ordered by a hash of the
text and the order is cut into contiguous shards so that the largest shard is
as small as possible: a binary search finds the smallest capacity with which a
greedy pass needs no more than the wanted number of shards.

The order is held as a histogram of hash ranges (``ATOMS`` of them, whatever
the number of documents), each of which is cut nowhere. Only this histogram
reaches Spark's driver.

Null texts count as empty. Repeated rows each get a slot. An empty table gives
an empty result.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.hot_groups import numbered
from storeledger.sources.tables import read_table

SHARDS = 40
ATOMS = 1 << 16
ROW_OVERHEAD = 16


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which ``sizes``, in order, fit into ``shards`` contiguous parts."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            if at == len(sizes):
                return True
        return False

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each shard after the first begins.

    No shard exceeds the smallest capacity. Below it, each cut lies as near as
    it can to an equal share of what is left, so that one large group does not
    leave the last shards empty.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = [0, *accumulate(sizes)]
    needed = [0] * (len(sizes) + 1)
    for at in range(len(sizes) - 1, -1, -1):
        needed[at] = 1 + needed[bisect_right(ends, ends[at] + capacity) - 1]
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        target = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        furthest = bisect_right(ends, ends[at] + capacity) - 1
        near = bisect_right(ends, target) - 1
        if near < furthest and ends[near + 1] - target < target - ends[near]:
            near += 1
        near = max(near, min(at + 1, furthest))
        while needed[near] > left:
            near += 1
        cuts.append(at := near)
    return cuts


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (gapless from 0 in its shard) of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom"),
    )
    filled = rows.groupBy("atom").agg(F.sum("size").alias("size")).collect()
    sizes = [0] * ATOMS
    for row in filled:
        sizes[row["atom"]] = row["size"]
    shard = sum(((F.col("atom") >= cut).cast("int") for cut in contiguous_cuts(sizes, shards)), F.lit(0))
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"))
    return numbered(placed, "shard", ["doc_id", "text_crc32"], "slot")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the ``documents`` table in one of 40 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
