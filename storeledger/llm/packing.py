"""Documents packed into training sequences of a fixed number of tokens with little padding.

Documents are tokenised and cut into whole sequences plus one shorter piece
each. How the shorter pieces share sequences is a cutting-stock problem over
the histogram of their lengths: a linear program chooses how often each pattern
of lengths is used, and a knapsack search prices new patterns until none helps.
Rounded-down patterns take most pieces, largest-first filling takes the rest.
Pieces are numbered within their length class and take the slots of the
patterns in that order.

Lengths are counted in classes of ``STEP`` tokens, so the program's size does
not depend on the corpus, and only the histogram reaches Spark's driver.

A null text counts as empty; an empty document is its end token alone. Repeated
rows are packed each. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.hot_groups import numbered
from storeledger.llm.text_arrays import TextBlock, text_slices
from storeledger.session import checkpointed
from storeledger.sources.tables import read_table

CAPACITY = 2048
STEP = 8
END_TOKEN = 1
CACHED_WORDS = 3_000_000
MAX_PIVOTS = 10_000

Pattern = tuple[dict[int, int], int]


class WordTokens:
    """Token ids of words, for tokenizers that never join words across white space.

    Each distinct word is encoded once and kept, by its 64-bit hash, until
    ``CACHED_WORDS`` are held.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(flat)] = flat
        at = np.searchsorted(self.hashes, hashes)
        self.begins = np.insert(self.begins, at, self.used + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(flat)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words of the texts, and where each text begins among them."""
        if not len(block.starts):
            return np.zeros(0, np.uint32), np.zeros(len(block.counts) + 1, np.int64)
        hashes, first, word = np.unique(block.word_hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            data = block.data.tobytes()
            spans = zip(block.starts[first[new]].tolist(), block.ends[first[new]].tolist())
            self._learn(hashes[new], [data[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, hashes)
        lengths = self.sizes[at][word]
        ends = np.cumsum(lengths, dtype=np.int64)
        gather = np.arange(ends[-1]) + np.repeat(self.begins[at][word] - (ends - lengths), lengths)
        return self.ids[gather], np.append(0, ends)[block.first]


@cache
def _word_tokens(definition: str) -> WordTokens:
    """One per Python worker, which outlives its tasks."""
    return WordTokens(definition)


def cut_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, start, length, ids_crc32 and doc_tokens of every piece of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(shared.value)
        for part in text_slices(batches):
            ids, bounds = tokens.encode(TextBlock(part.column("text")))
            texts = len(bounds) - 1
            ids = np.insert(ids, bounds[1:], END_TOKEN).astype("<u4")
            bounds = bounds + np.arange(texts + 1)
            totals = np.diff(bounds)
            pieces = -(-totals // capacity)
            owner = np.repeat(np.arange(texts), pieces)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, totals[owner] - start)
            begin = bounds[owner] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), *map(pa.array, (start, length, sums, totals[owner]))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    )


def _best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of widths 1, 2, ... that fits; ``values[w - 1]`` is that of width w."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        options = values[:room] + best[room - 1 :: -1][: len(values)]
        last[room] = int(options.argmax()) + 1
        best[room] = options[last[room] - 1]
        if best[room] <= best[room - 1]:
            best[room], last[room] = best[room - 1], 0
    pattern, room = np.zeros(len(values)), capacity
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
        room -= max(last[room], 1)
    return best[capacity], pattern


def cutting_patterns(demand: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns (how many pieces of each width) and how often to use them, for exactly the demand.

    ``demand[w - 1]`` pieces have width w. Column generation by the revised
    simplex method; every pivot leaves a valid plan, so stopping early is safe.
    """
    used = np.flatnonzero(demand)
    widths = used + 1
    columns = np.diag((capacity // widths).astype(float))
    inverse = np.diag(1 / np.maximum(np.diag(columns), 1))
    need = demand[used].astype(float)
    for _ in range(MAX_PIVOTS if len(used) else 0):
        prices = np.full(capacity, -1.0)
        prices[used] = inverse.sum(0)
        value, pattern = _best_pattern(prices, capacity)
        if value <= 1 + 1e-6:
            break
        entering = inverse @ pattern[used]
        amounts = inverse @ need
        ratios = np.where(entering > 1e-9, np.maximum(amounts, 0) / np.maximum(entering, 1e-9), np.inf)
        leaving = int(ratios.argmin())
        columns[:, leaving] = pattern[used]
        inverse[leaving] /= entering[leaving]
        others = np.arange(len(used)) != leaving
        inverse[others] -= np.outer(entering[others], inverse[leaving])
    left, plan = demand.astype(np.int64).copy(), []

    def use(pattern: np.ndarray, times: int) -> None:
        fits = [left[w] // n for w, n in zip(used, pattern) if n]
        if times := min([times, *map(int, fits)]):
            left[used] -= times * pattern
            plan.append(({int(w): int(n) for w, n in zip(widths, pattern) if n}, times))

    for column, amount in zip(columns.T.round().astype(np.int64), np.floor(inverse @ need + 1e-6)):
        use(column, max(0, int(amount)))
    while left.any():
        room, pattern = capacity, np.zeros(len(used), np.int64)
        for i in range(len(used) - 1, -1, -1):
            pattern[i] = min(left[used[i]], room // widths[i])
            room -= pattern[i] * widths[i]
        use(pattern, int(left.sum()))
    return plan


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents with the sequence that holds each and its offset there."""
    pieces = cut_documents(docs, definition, capacity).withColumn(
        "width", F.ceil(F.col("length") / STEP).cast("int")
    ).transform(checkpointed)
    counts = {r["width"]: r["count"] for r in pieces.groupBy("width").count().collect()}
    widest = capacity // STEP
    demand = np.array([counts.get(w, 0) for w in range(1, widest + 1)], np.int64)
    slots, taken, sequences = [], dict.fromkeys(counts, 0), 0
    for pattern, times in cutting_patterns(demand, widest):
        for width, each in pattern.items():
            slots.append((width, taken[width], taken[width] + each * times, each, sequences))
            taken[width] += each * times
        sequences += times
    table = docs.sparkSession.createDataFrame(
        slots, "width int, from_number long, to_number long, each long, from_sequence long"
    )
    # A row for each width in each pattern: bounded by the capacity, not by the corpus.
    in_slot = (F.col("number") >= F.col("from_number")) & (F.col("number") < F.col("to_number"))
    placed = numbered(pieces, "width", ["doc_id", "start", "ids_crc32"], "number").join(F.broadcast(table), "width").where(in_slot)
    sequence = F.col("from_sequence") + F.floor((F.col("number") - F.col("from_number")) / F.col("each"))
    before = Window.partitionBy("sequence_id").orderBy("number", "width").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("sequence_id", sequence.cast("long")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )


def word_tokenizer(folder: str | None = None) -> str:
    """The definition of the word tokenizer in ``folder``, by default that named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of the ``documents`` table lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer())
