"""The best documents for each of many queries, by exact integer scores over shared words.

A term is a run of letters, digits and characters beyond ASCII; only A-Z are
lower-cased. A document's score for an item sums, over the item's terms with
repeats, the term's weight (rarer is higher) times its impact in the document
(more frequent in a shorter text is higher).

Scores are inner products of an item's vector with the document's vector of
impacts, both scaled by the square root of the weights. Tasks go through
their documents in buckets of similar vector length, the longest first:

* the product of both lengths bounds a score, which passes over whole buckets;
* in a bucket, the impacts of an item's heaviest terms and the lengths of what
  is left of both vectors bound each document's score;
* what survives both is scored again in integers, and only that decides.

The longest hundredth of all vectors is searched first. The scores it gives for
the last rank are the bar for all others, so that tasks pass on few rows.

Texts are read once for each block of about ``ITEM_BYTES`` of items; only a
block's items and counts of their terms ever reach Spark's driver.

A null text has no terms, and items without terms find nothing. Items with equal
item_id and text count as one; repeated documents count and rank each. Equal
scores rank by doc_id, null first. Terms are compared by 64-bit hashes. An empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from storeledger.llm.text_arrays import TextBlock, text_slices
from storeledger.session import checkpointed
from storeledger.sources.tables import read_table

RANKS = 10
ITEM_BYTES = 1 << 18
BUCKET = 256
HEAVIEST = 4
FIRST_SHARE = 0.01
SLACK = 1 + 1e-9

_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    _TERM_BYTES[_first : _last + 1] = np.arange(_first, _last + 1) + _shift


def term_block(texts: pa.Array) -> TextBlock:
    """The terms of the texts as the words of a block."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = pa.concat_arrays([texts]).buffers()
    plain = _TERM_BYTES[np.frombuffer(data or b"", np.uint8)]
    return TextBlock(pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, pa.py_buffer(plain)]))


class Items:
    """A block of items: ids, the terms of each with their number, and all terms in order of their hash."""

    def __init__(self, table: pa.Table):
        block = term_block(table["text"].combine_chunks())
        self.ids = table["item_id"].combine_chunks()
        self.vocabulary, terms = np.unique(block.word_hashes(), return_inverse=True)
        self.terms = [np.unique(terms[a:b], return_counts=True) for a, b in pairwise(block.first)]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def _vectors(docs: DataFrame, *fields: StructField) -> StructType:
    numbers = ArrayType(IntegerType())
    return StructType([docs.schema["doc_id"], *fields, StructField("terms", numbers), StructField("values", numbers)])


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, the number ``n`` of all terms, and how often each term of the vocabulary occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in text_slices(batches):
            block = term_block(part.column("text"))
            hashes = block.word_hashes()
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            keys, times = np.unique(block.text_of_word()[hit] * len(known) + at[hit], return_counts=True)
            texts, terms = np.divmod(keys, len(known))
            sizes = np.bincount(texts, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(block.counts, pa.int64()), _lists(terms, sizes), _lists(times, sizes)],
                names=["doc_id", "n", "terms", "values"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, _vectors(docs, StructField("n", LongType())))


def term_weights(counted: DataFrame, size: int, documents: int) -> np.ndarray:
    """The weight of each of ``size`` terms, by how many of the documents hold it."""
    held = np.zeros(size, np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)


def impact_vectors(counted: DataFrame, weights: np.ndarray, documents: int, all_terms: int) -> DataFrame:
    """doc_id, vector length and the impact of each term, for documents that hold any."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)
            terms = pc.list_flatten(batch.column("terms")).to_numpy()
            times = pc.list_flatten(batch.column("values")).to_numpy().astype(np.int64)
            # Python's integers, as the product may pass 64 bits in a very large table.
            lengths = [25 + 75 * n * documents // all_terms for n in batch.column("n").to_pylist()]
            impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(np.array(lengths, np.int64), sizes))
            text = np.repeat(np.arange(len(sizes)), sizes)
            norms = np.sqrt(np.bincount(text, weights[terms] * impacts.astype(float) ** 2, len(sizes)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(norms), batch.column("terms"), _lists(impacts, sizes)],
                names=["doc_id", "norm", "terms", "values"],
            )

    return counted.where(F.size("terms") > 0).mapInArrow(measure, _vectors(counted, StructField("norm", DoubleType())))


class Ranking:
    """The best documents found so far for one item, and the score that a further one must reach."""

    def __init__(self, bar: int, ranks: int):
        self.bar, self.ranks, self.best = bar, ranks, []

    def add(self, scores: np.ndarray, doc_ids: list) -> None:
        found = [(-score, i is not None, i) for score, i in zip(scores.tolist(), doc_ids)]
        self.best = sorted([*self.best, *found])[: self.ranks]
        if len(self.best) == self.ranks:
            self.bar = max(self.bar, -self.best[-1][0])


def best_in_task(vectors: DataFrame, items: Items, weights: np.ndarray, bars: list[int], ranks: int) -> DataFrame:
    """The number of an item in its block, doc_id and score of each task's best documents that reach the item's bar."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights, bars))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, bars = shared.value
        rankings = [Ranking(bar, ranks) for bar in bars]
        factors = [times * weights[terms] for terms, times in items.terms]
        # Squared coordinates of the items' vectors; the heaviest terms bound scores one by one.
        squares = [times**2 * weights[terms] for terms, times in items.terms]
        norms = np.sqrt([float(s.sum()) for s in squares])
        heavy = [np.argsort(-s, kind="stable")[:HEAVIEST] for s in squares]
        others = [math.sqrt(max(float(s.sum() - s[h].sum()), 0)) for s, h in zip(squares, heavy)]
        bucket = np.zeros((BUCKET, len(weights)), np.int32)
        for batch in batches:
            sizes = pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            terms = pc.list_flatten(batch.column("terms")).to_numpy()
            impacts = pc.list_flatten(batch.column("values")).to_numpy()
            lengths = batch.column("norm").to_numpy()
            order = np.argsort(-lengths, kind="stable")
            for at in range(0, len(order), BUCKET):
                rows = order[at : at + BUCKET]
                row = np.repeat(np.arange(len(rows)), sizes[rows])
                entry = np.arange(len(row)) + np.repeat(ends[rows] - np.cumsum(sizes[rows]), sizes[rows])
                bucket[row, terms[entry]] = impacts[entry]
                reach, squared = norms * lengths[rows[0]] * SLACK, lengths[rows] ** 2
                for i in np.flatnonzero(reach >= [r.bar for r in rankings]).tolist():
                    ranking, h = rankings[i], heavy[i]
                    known = bucket[: len(rows), items.terms[i][0][h]].astype(float)
                    left = np.sqrt(np.maximum(squared - known**2 @ weights[items.terms[i][0][h]], 0))
                    bound = (known @ factors[i][h] + left * others[i]) * SLACK + 1e-3
                    alive = np.flatnonzero(bound >= ranking.bar)
                    if len(alive):
                        scores = bucket[alive[:, None], items.terms[i][0]].astype(np.int64) @ factors[i]
                        good = scores >= ranking.bar
                        ids = batch.column("doc_id").take(pa.array(rows[alive[good]])).to_pylist()
                        ranking.add(scores[good], ids)
                bucket[row, terms[entry]] = 0
        found = [(i, doc_id, -score) for i, r in enumerate(rankings) for score, _, doc_id in r.best]
        if found:
            numbers, doc_ids, scores = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), pa.array(doc_ids, batch.column("doc_id").type), pa.array(scores)],
                names=["item", "doc_id", "score"],
            )

    columns = StructType([StructField("item", LongType()), vectors.schema["doc_id"], StructField("score", LongType())])
    return vectors.mapInArrow(search, columns)


def _ranked(found: DataFrame, ranks: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks)


def _rank_for_block(docs: DataFrame, items: Items, ranks: int) -> DataFrame:
    """The ranking of all documents for a block of items that has some terms."""
    counted = checkpointed(count_terms(docs, items.vocabulary))
    documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = term_weights(counted, len(items.vocabulary), documents)
    vectors = checkpointed(impact_vectors(counted, weights, documents, all_terms))
    long = vectors.agg(F.percentile_approx("norm", 1 - FIRST_SHARE)).first()[0]
    bars = [1] * len(items.terms)
    first = checkpointed(best_in_task(vectors.where(F.col("norm") >= long), items, weights, bars, ranks))
    for item, score in _ranked(first, ranks).where(F.col("rank") == ranks).select("item", "score").collect():
        bars[item] = score
    others = best_in_task(vectors.where(F.col("norm") < long), items, weights, bars, ranks)
    return _ranked(first.unionAll(others), ranks)


def rank_documents(docs: DataFrame, items: DataFrame, ranks: int = RANKS) -> DataFrame:
    """item_id, rank, doc_id and score of the ``ranks`` best documents for each item."""
    spark = docs.sparkSession
    items = items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    columns = StructType(
        [items.schema["item_id"], StructField("rank", IntegerType()), docs.schema["doc_id"], StructField("score", LongType())]
    )
    results = [spark.createDataFrame([], columns)]
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        part = Items(block)
        if len(part.vocabulary):
            numbered = StructType([StructField("item", LongType()), items.schema["item_id"]])
            names = spark.createDataFrame(list(enumerate(part.ids.to_pylist())), numbered)
            results.append(_rank_for_block(docs, part, ranks).join(names, "item").select(*columns.names))
    return reduce(DataFrame.unionAll, results)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
