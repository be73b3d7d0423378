"""Removal of passages that occur more than once in a corpus.

Every window of 35 consecutive words that also starts anywhere else, in the
same document or another, is a repeat, and all words it covers are removed.

Windows are compared in buckets. The bucket of a window is the smallest hash
among its runs of four words; neighbouring windows mostly share it, so a whole
stretch of them travels as one packed string. In the bucket the windows are
sorted by hash and neighbours are compared word for word.

A stretch that occurs twice within one block of a task's input is known to be a
repeat at once: the bucket gets it a single time, however many copies there
are. Runs of words so common that their bucket would hold more than a
``BUSY_SHARE`` of all stretches are found beforehand, and their windows are
spread by the hash of the whole window.

Null texts have no words. Repeated rows are repeats of each other. Texts under
35 words are never touched. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from storeledger.llm.text_arrays import BLOCK_BYTES, TextBlock, covered, repeated, text_slices
from storeledger.sources.tables import read_table

WINDOW = 35
MINIMIZER_WORDS = 4
BUSY_SHARE = 1e-4

GROUPS_PER_PARTITION = 8

_STRETCHES = "bucket long, words binary, size long, id array<long>, first array<long>, windows array<long>"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _stretches(block: TextBlock, window: int, busy: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows and bucket of each run of windows that share a bucket."""
    starts = block.window_starts(window)
    if not len(starts):
        return starts, starts, starts.astype(np.uint64)
    runs, hashes = block.windows(MINIMIZER_WORDS)
    by_word = np.full(len(block.starts), 2**64 - 1, np.uint64)
    by_word[runs] = hashes
    bucket = _sliding_min(by_word, window - MINIMIZER_WORDS + 1)[starts]
    if len(busy):
        common = busy[np.minimum(np.searchsorted(busy, bucket), len(busy) - 1)] == bucket
        bucket[common] = block.phrase_hashes(starts[common], starts[common] + window)
    new = np.ones(len(starts), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    return starts[at], np.diff(np.append(at, len(starts))), bucket[at]


def _busy_buckets(docs: DataFrame, window: int) -> np.ndarray:
    """Buckets with more than ``BUSY_SHARE`` of all stretches; there are at most 1 / BUSY_SHARE."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            block = TextBlock(part.column("text"))
            first, windows, buckets = _stretches(block, window, np.zeros(0, np.uint64))
            spans = block.phrase_hashes(first, first + windows + window - 1)
            buckets = buckets[np.unique(spans, return_index=True)[1]]
            values, counts = np.unique(buckets, return_counts=True)
            # A bucket over the share must be over half of it in blocks that hold most of its stretches.
            often = counts > max(1, len(buckets) * BUSY_SHARE / 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None, *values[often].view(np.int64).tolist()], pa.int64()),
                    pa.array([len(buckets), *counts[often].tolist()], pa.int64()),
                ],
                names=["bucket", "n"],
            )

    top = (
        docs.select("text")
        .mapInArrow(count, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"))
        .limit(int(2 / BUSY_SHARE) + 1)
        .collect()
    )
    total = sum(r["n"] for r in top if r["bucket"] is None)
    busy = [r["bucket"] for r in top if r["bucket"] is not None and r["n"] > total * BUSY_SHARE / 2 and r["n"] > 100]
    return np.sort(np.array(busy, np.int64).view(np.uint64))


def _pack(part: pa.RecordBatch, window: int, busy: np.ndarray, groups: int) -> pa.RecordBatch:
    """The stretches of some texts, one row for each group of buckets.

    A row's texts are separated by line breaks and compressed together.
    Stretches seen twice here are sent without their text, as decided ranges,
    plus one copy of the text that belongs to no document (``first`` is -1).
    """
    block = TextBlock(part.column("text"))
    first, windows, buckets = _stretches(block, window, busy)
    last = first + windows + window - 2
    joined, begins, ends = block.joined_words()
    packed = [joined[a:b] for a, b in zip(begins[first].tolist(), ends[last].tolist())]
    owner = block.text_of_word()[first]
    ids = part.column("id").to_numpy()[owner]
    twice = np.flatnonzero(repeated(block.phrase_hashes(first, last + 1))).tolist()
    copies = Counter(packed[i] for i in twice)
    shared: dict[bytes, int] = {}
    for i in twice:
        if copies[packed[i]] > 1:
            shared.setdefault(packed[i], i)
            packed[i] = b""
    kept = list(shared.values())
    decided = np.array([not p for p in packed], bool)
    route = np.concatenate([np.where(decided, ids.view(np.uint64), buckets), buckets[kept]])
    route = (route % np.uint64(groups)).astype(np.int64)
    order = np.argsort(route, kind="stable")
    packed += shared
    cuts = np.flatnonzero(np.diff(route[order], prepend=-1))
    bounds = pa.array(np.append(cuts, len(order)), pa.int32())
    texts = [b"\n".join([packed[i] for i in rows]) for rows in map(np.ndarray.tolist, np.split(order, cuts)[1:])]
    lists = (
        np.concatenate([ids, np.zeros(len(kept), np.int64)]),
        np.concatenate([first - block.first[owner], np.full(len(kept), -1)]),
        np.concatenate([windows, windows[kept]]),
    )
    codec = pa.Codec("zstd", compression_level=6)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(route[order][cuts], pa.int64()),
            pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()),
            pa.array([len(t) for t in texts], pa.int64()),
            *(pa.ListArray.from_arrays(bounds, pa.array(v[order], pa.int64())) for v in lists),
        ],
        names=["bucket", "words", "size", "id", "first", "windows"],
    )


def _repeated_windows(block: TextBlock, starts: np.ndarray, hashes: np.ndarray, window: int) -> np.ndarray:
    """Which windows occur twice; windows with equal hashes are compared as text."""
    twice = repeated(hashes)
    at = np.flatnonzero(twice)
    at = at[np.argsort(hashes[at], kind="stable")]
    data = block.data.tobytes()
    spans = zip(block.starts[starts[at]].tolist(), block.ends[starts[at] + window - 1].tolist())
    texts = [data[a:b] for a, b in spans]
    ranked = hashes[at]
    if any(a != b for a, b, same in zip(texts, texts[1:], (ranked[1:] == ranked[:-1]).tolist()) if same):
        counts = Counter(texts)
        twice[at] = [counts[t] > 1 for t in texts]
    return twice


def _judge(part: pa.Table, window: int) -> pa.RecordBatch:
    """Word ranges of documents that are covered by repeated windows of whole buckets."""
    codec = pa.Codec("zstd")
    data = b"".join(
        codec.decompress(words.as_buffer(), size.as_py(), asbytes=True) + b"\n"
        for words, size in zip(part["words"], part["size"])
    )
    ids, first, windows = (pc.list_flatten(part[c]).to_numpy() for c in ("id", "first", "windows"))
    bounds = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1)
    block = TextBlock(
        pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    )
    starts, hashes = block.windows(window)
    row = block.text_of_word()[starts]
    hit = _repeated_windows(block, starts, hashes, window) & (first[row] >= 0)
    starts, row = starts[hit], row[hit]
    new = np.ones(len(starts), bool)
    new[1:] = (row[1:] != row[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    found = row[at]
    known = np.flatnonzero(block.counts == 0)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([ids[found], ids[known]])),
            pa.array(np.concatenate([first[found] + starts[at] - block.first[found], first[known]])),
            pa.array(np.concatenate([np.diff(np.append(at, len(starts))), windows[known]]) + window - 1),
        ],
        names=["id", "first", "length"],
    )


def _whole_buckets(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by bucket into tables of about ``limit`` bytes that split no bucket."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for at in range(batch.num_rows):
            part = batch.slice(at, 1)
            if size >= limit and part.column("bucket")[0] != held[-1].column("bucket")[0]:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(part)
            size += part.column("size")[0].as_py()
    if held:
        yield pa.Table.from_batches(held)


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """id, first word and length in words of every repeated passage; docs has ``id`` and ``text``."""
    busy = _busy_buckets(docs, window)
    groups = GROUPS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield _pack(part, window, busy, groups)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_buckets(batches, BLOCK_BYTES):
            yield _judge(part, window)

    return (
        docs.select("id", "text")
        .mapInArrow(pack, _STRETCHES)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(judge, "id long, first long, length long")
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document as struct ``doc`` with ``n_words``, ``n_removed`` and its ``kept_words``.

    ``kept_words`` are the words left after removal, joined by one space.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("id"))
    ranges = (
        repeated_ranges(docs.select(F.xxhash64("doc_id", "text").alias("id"), "text"), window)
        .groupBy("id")
        # Repeated rows share an id and have the same ranges: each is kept once.
        .agg(F.collect_set(F.struct("first", "length")).alias("ranges"))
        .select("id", "ranges.first", "ranges.length")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            texts = pc.struct_field(batch.column("doc"), "text").cast(pa.large_binary())
            for text, first, length in zip(texts, batch.column("first"), batch.column("length")):
                words = (text.as_py() or b"").split()
                totals.append(len(words))
                if first.is_valid:
                    gone = covered(len(words), first.values.to_numpy(), length.values.to_numpy())
                    words = [words[i] for i in np.flatnonzero(~gone).tolist()]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    pa.array(totals, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=["doc", "n_words", "n_removed", "kept_words"],
            )

    result = StructType(
        [
            StructField("doc", docs.schema),
            StructField("n_words", LongType()),
            StructField("n_removed", LongType()),
            StructField("kept_words", StringType()),
        ]
    )
    # A hash join: texts are never sorted, only the short ranges are held in memory.
    joined = rows.join(ranges.hint("shuffle_hash"), "id", "left")
    return joined.select("doc", "first", "length").mapInArrow(cut, result)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words repeat elsewhere and a digest of the words left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256")
    )
