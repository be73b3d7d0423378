"""Stretches of a text that repeat with a period, such as looping output or tiled lines.

A run is a stretch of words with smallest period p, at least three periods and
``MIN_WORDS`` words long, that can't be made longer on either side.

Every run holds a Lyndon word of length p, in the order of the words or in the
reverse one, that is the longest one to start where it starts. So each position
gives one candidate for each order, which is extended to both sides by the
longest common extensions of its two ends. These come in constant time from the
suffix trees of the words and of their reversal: the common start of two
suffixes is as long as their lowest common ancestor is deep, and that is the
shallowest turn between their leaves on a tour around the tree.

A run of three periods repeats each of its sequences of ``MIN_WORDS // 3`` words,
so only stretches made of repeated sequences get a tree: no run lies outside them
or reaches over their ends. Short stretches share a tree of about
``TREE_WORDS`` words.

A null text has no words. Repeated rows are searched each; an empty table gives an
empty result. A text is held whole by one task, with some 500 bytes for each
word of its longest repeating stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from storeledger.llm.text_arrays import TextBlock, covered, mix, repeated, text_slices
from storeledger.sources.tables import read_table

MIN_WORDS = 24
PERIODS = 3
TREE_WORDS = 50_000

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


class SuffixTree:
    """Ukkonen's tree of a sequence of small numbers whose last one occurs nowhere else."""

    def __init__(self, symbols: np.ndarray):
        text, size = symbols.tolist(), len(symbols)
        self.width = int(symbols.max()) + 1
        width = self.width
        begins, ends, links, leaves = [0], [0], [0], []
        edges: dict[int, int] = {}
        node = edge = length = pending = 0
        for i, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begins)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    begin = begins[child]
                    reach = ends[child] - begin
                    if length >= reach:
                        edge += reach
                        length -= reach
                        node = child
                        continue
                    if text[begin + length] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    inner = len(begins)
                    begins.append(begin)
                    ends.append(begin + length)
                    links.append(0)
                    begins[child] = begin + length
                    edges[key] = inner
                    edges[inner * width + text[begin + length]] = child
                    edges[inner * width + symbol] = inner + 1
                    if unlinked:
                        links[unlinked] = inner
                    unlinked = inner
                leaves.append(len(begins))
                begins.append(i)
                ends.append(size)
                links.append(0)
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        self.lengths = np.array(ends) - np.array(begins)
        self.leaves = np.array(leaves)
        self.parents, self.symbols = np.divmod(np.fromiter(edges.keys(), np.int64, len(edges)), width)
        self.children = np.fromiter(edges.values(), np.int64, len(edges))

    def tour(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each suffix among all, and the depth of the turn before each leaf.

        ``places`` orders the symbols.
        """
        order = np.lexsort((-places[self.symbols], self.parents))
        below = self.children[order].tolist()
        first = np.searchsorted(self.parents[order], np.arange(len(self.lengths) + 1)).tolist()
        above = np.zeros(len(self.lengths), np.int64)
        above[self.children] = self.parents
        above, lengths = above.tolist(), self.lengths.tolist()
        depth = [0] * len(lengths)
        stack, turn, met, turns = [0], 0, [], []
        while stack:
            node = stack.pop()
            a, b = first[node], first[node + 1]
            if a == b:
                met.append(node)
                turns.append(turn)
                if stack:
                    turn = depth[above[stack[-1]]]
            else:
                depth[node] = depth[above[node]] + lengths[node]
                stack += below[a:b]
        place = np.zeros(len(lengths), np.int64)
        place[met] = np.arange(len(met))
        return place[self.leaves], np.array(turns)


class CommonStarts:
    """How many symbols two suffixes share at their start, for many pairs at once."""

    def __init__(self, ranks: np.ndarray, turns: np.ndarray):
        self.ranks = ranks
        self.least = [turns.astype(np.int32)]
        while 2 << len(self.least) <= len(turns) * 2:
            half, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.append(np.minimum(last[:-half], last[half:]), last[-half:]))
        self.least = np.array(self.least)

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For different suffixes."""
        a, b = self.ranks[one], self.ranks[other]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.least[level, low], self.least[level, high - (1 << level)]).astype(np.int64)


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each suffix the next one that is smaller; the last one is taken to be followed by one."""
    values = [*ranks.tolist(), -1]
    after = [0] * len(values)
    for i in range(len(ranks) - 1, -1, -1):
        value, j = values[i], i + 1
        while values[j] > value:
            j = after[j]
        after[i] = j
    return np.array(after[:-1])


def runs_in(words: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, length and period of every run, for stretches of word numbers between ``bounds``.

    Rows are sorted by start, then period; starts count from the first stretch.
    """
    # A mark of its own before, between and after the stretches, smaller than all words.
    marks = len(bounds)
    at = np.arange(len(words)) + np.repeat(np.arange(1, marks), np.diff(bounds))
    text = np.zeros(len(words) + marks, np.int64)
    text[bounds + np.arange(marks)] = np.arange(marks)
    _, text[at] = np.unique(words, return_inverse=True)
    text[at] += marks
    size, places = len(text), np.arange(int(text.max()) + 1)

    tree = SuffixTree(text)
    upward, turns = tree.tour(places)
    places[marks:] = places[marks:][::-1]
    downward, _ = tree.tour(places)
    forward = CommonStarts(upward, turns)
    del tree
    backward = CommonStarts(*SuffixTree(text[::-1]).tour(places))

    roots = np.concatenate([np.stack([at, _next_smaller(r)[at] - at]) for r in (upward, downward)], axis=1)
    start, period = np.unique(roots, axis=1)
    end = start + period
    right = forward(start, end)
    left = backward(size - start, size - end)
    found = np.stack([start - left, left + period + right, period])
    found = found[:, found[1] >= np.maximum(min_words, PERIODS * period)]
    found[0] -= np.searchsorted(bounds + np.arange(marks), found[0])
    return np.unique(found[[0, 2, 1]], axis=1)[[0, 2, 1]].T


def _repeating_stretches(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each stretch in which every sequence of ``size`` words is repeated in its text."""
    starts, hashes = block.windows(size)
    texts = block.text_of_word()[starts]
    same = repeated(hashes + mix(texts.astype(np.uint64)))
    again, texts = starts[same], texts[same]
    if not len(again):
        return again, again
    new = np.flatnonzero(np.append(True, (np.diff(again) > 1) | (np.diff(texts) > 0)))
    return again[new], again[np.append(new[1:], len(again)) - 1] + size


def _block_runs(block: TextBlock, min_words: int) -> np.ndarray:
    """The runs of all texts of a block, by the numbers of their words in the block."""
    starts, ends = _repeating_stretches(block, min_words // PERIODS)
    long = ends - starts >= min_words
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return np.zeros((0, 3), np.int64)
    hashes, out = block.word_hashes(), []
    trees = np.cumsum(ends - starts) // TREE_WORDS
    for tree in np.unique(trees):
        first, last = starts[trees == tree], ends[trees == tree]
        bounds = np.append(0, np.cumsum(last - first))
        words = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], last - first)
        runs = runs_in(hashes[words], bounds, min_words)
        runs[:, 0] = words[runs[:, 0]]
        out.append(runs)
    return np.concatenate(out)


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, n_words, ``runs`` and ``kept_words`` of every row.

    ``runs`` is sorted by start, then period. ``kept_words`` are the words left
    when each run is cut to its first period, joined by one space.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            block = TextBlock(part.column("text"))
            runs = _block_runs(block, min_words)
            per_text = np.searchsorted(runs[:, 0], block.first)
            gone = covered(len(block.starts), runs[:, 0] + runs[:, 2], runs[:, 1] - runs[:, 2])
            kept = []
            for text, first, count in zip(part.column("text").cast(pa.large_binary()), block.first, block.counts):
                words = (text.as_py() or b"").split()
                dropped = gone[first : first + count]
                if dropped.any():
                    words = [words[i] for i in np.flatnonzero(~dropped).tolist()]
                kept.append(b" ".join(words))
            runs[:, 0] -= np.repeat(block.first[:-1], np.diff(per_text))
            fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(block.counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), fields),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "runs", "kept_words"],
            )

    columns = StructType(
        [
            docs.schema["doc_id"],
            StructField("n_words", LongType()),
            StructField("runs", ArrayType(RUN)),
            StructField("kept_words", StringType()),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(search, columns)


def _greatest(runs: Column) -> Column:
    """The run with the most periods, exactly; the first of equal ones."""
    return F.aggregate(
        runs,
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """For every row its number of runs, its greatest run and digests of all runs and of the words kept."""
    found = find_runs(docs).withColumn("best", _greatest(F.col("runs")))
    lines = F.transform(
        "runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    )
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("kept_words", 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The periodic runs of every document, summarised."""
    return summarize_runs(read_table(spark, folder, "documents"))
