"""Quality rules per document, and verdicts on the hosts that keep breaking them.

Each document gets counts of words, symbols, repeated lines and repeated
phrases. A document fails on its own if it is too short or repeats itself too
much. A host (``source``) that fails far more often than others is judged as a
whole: its failure rate is shrunk towards the rate of all hosts by a beta prior
fitted to them, so that a host with few documents is not condemned by chance.

Null texts count as empty and fail. Documents without a source have no host
verdict. Repeated rows are judged like any others; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.hot_groups import spread_join
from storeledger.llm.text_arrays import TextBlock, covered, mix, repeated, text_slices
from storeledger.session import checkpointed
from storeledger.sources.tables import read_table

PHRASE_WORDS = 8
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_RATE = 0.5

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count_block(block: TextBlock) -> list[np.ndarray]:
    texts = len(block.counts)
    characters = block.inside & ((block.data & 0xC0) != 0x80)
    breaks = np.flatnonzero(block.data == 10)
    begins = np.unique(np.concatenate([block.bounds[:-1], breaks + 1]))
    begins = begins[begins < len(block.data)]
    of_text = np.searchsorted(block.bounds, begins, "right") - 1
    stops = np.append(begins[1:], len(block.data))
    stops = np.minimum(stops, block.bounds[of_text + 1])
    stops = stops - (block.data[stops - 1] == 10)
    worded = np.searchsorted(block.starts, stops) > np.searchsorted(block.starts, begins)
    lines = block.byte_hashes(begins[worded], stops[worded]) ^ mix(of_text[worded].astype(np.uint64))
    _, earliest = np.unique(lines, return_index=True)
    line_texts = of_text[worded]
    dup_lines = np.bincount(line_texts, minlength=texts) - np.bincount(line_texts[earliest], minlength=texts)
    starts, phrases = block.windows(PHRASE_WORDS)
    twice = repeated(phrases ^ mix(block.text_of_word()[starts].astype(np.uint64)))
    in_repeat = covered(len(block.starts), starts[twice], PHRASE_WORDS)
    return [
        block.counts,
        block.sums(characters, block.bounds),
        block.sums(_IS_SYMBOL[block.data], block.bounds),
        dup_lines,
        block.sums(in_repeat, block.first),
    ]


def rule_counts(docs: DataFrame) -> DataFrame:
    """doc_id, source and the rule counts of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts = _count_block(TextBlock(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("source"), *(pa.array(c, pa.int64()) for c in counts)],
                names=["doc_id", "source", *_COUNTS],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), "text").mapInArrow(
        count, f"doc_id {kind}, source string, " + ", ".join(f"{c} long" for c in _COUNTS)
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """source and its shrunk failure rate, from rows with ``source`` and ``base_failed``.

    The prior is the beta distribution with the mean and variance of the hosts'
    own rates, less the variance that sampling alone gives them.
    """
    hosts = (
        judged.where("source is not null")
        .groupBy("source")
        .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("double")).alias("failed"))
    )
    prior = hosts.agg(
        ((F.sum("failed") + 0.5) / (F.sum("n") + 1)).alias("mean"),
        F.coalesce(F.var_pop(F.col("failed") / F.col("n")), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n")).alias("per_doc"),
    ).select(
        "mean",
        F.greatest(
            F.col("spread") - F.col("mean") * (1 - F.col("mean")) * F.col("per_doc"), F.lit(1e-4)
        ).alias("between"),
    ).select("mean", F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("between") - 1, F.lit(1.0)).alias("weight"))
    # The prior is a single row, so this join adds one value to each host.
    return hosts.join(F.broadcast(prior)).select(
        "source",
        ((F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate"),
    )


def judge_quality(docs: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The rule counts, ``base_failed``, ``host_rate`` and ``kept`` of every document."""
    judged = rule_counts(docs).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    ).transform(checkpointed)
    return spread_join(judged, host_rates(judged), "source", "doc_id").select(
        "doc_id",
        *_COUNTS,
        "base_failed",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"),
        "source",
        "host_rate",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and the verdict on every document of the ``documents`` table."""
    return judge_quality(read_table(spark, folder, "documents"))
