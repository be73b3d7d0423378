"""Documents that hold passages of a benchmark, even with some words replaced.

Spaced seeds find them: a mask picks some of the words of a short span and
ignores the others, so a seed still matches when an ignored word was replaced.
The seeds of all documents are joined with those of the benchmark. Around each
match the words of both sides are compared one by one. A document leaks an item
if any stretch of it has ``MIN_MATCHES`` agreeing words or more, or all words of a
shorter item, and they are a share of at least ``MIN_SHARE``, however short a part
of the item that is.

The benchmark's seeds are broadcast in blocks of at most ``SEEDS_PER_BLOCK``
rows, one pass over the documents for each, so no broadcast grows with the
benchmark. Everything runs on Spark's own functions.

Items shorter than a mask are searched for as whole phrases, without any
replaced word; for each of their lengths, documents get one more seed a word.

Words are compared in lower case and without punctuation. Characters of scripts
that put no space between words, such as Chinese, Japanese and Thai, are words of
their own. Null and empty texts hold no leak. Repeated rows are reported once.
Without documents or items the result is empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.session import checkpointed
from storeledger.sources.tables import read_table

MASKS = ("11011011", "11101101")
MIN_SHARE = 0.6
MIN_MATCHES = 8
SEEDS_PER_BLOCK = 200_000

SPAN = len(MASKS[0])

#: Thai, Lao, Burmese, Khmer, kana, Han and its later extensions.
UNSPACED = r"([\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}])"


def _word_hashes(text: Column) -> Column:
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    words = F.split(spaced, r"[\s\p{Punct}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(words: Column, masks: list[str]) -> Column:
    """One seed for each mask at each position; that of mask m at position p is element p * masks + m."""

    def at(position: Column) -> Column:
        return F.array(
            *(
                F.xxhash64(F.lit(mask), *(F.get(words, position + i) for i, used in enumerate(mask) if used == "1"))
                for mask in masks
            )
        )

    shortest = min(map(len, masks))
    positions = F.sequence(F.lit(0), F.size(words) - shortest)
    return F.when(F.size(words) >= shortest, F.flatten(F.transform(positions, at)))


def _placed_seeds(rows: DataFrame, key: str, masks: list[str]) -> DataFrame:
    """key, word position and seed of every seed of the rows' ``words``."""
    seeds = rows.select(key, _seeds(F.col("words"), masks).alias("seeds"))
    # The outer form spares Spark a second computation of the seeds to filter out empty lists.
    return seeds.select(key, F.posexplode_outer("seeds").alias("at", "seed")).select(
        key, F.floor(F.col("at") / len(masks)).cast("int").alias("at"), "seed"
    )


def _best_stretch(same: Column) -> Column:
    """Agreeing and compared words of the stretch with the most agreeing words among those with ``MIN_SHARE``.

    ``level`` rises by ``1 - MIN_SHARE`` for a word that agrees and falls by
    ``MIN_SHARE`` for another, here in whole fifths. A stretch has the share if it
    ends no lower than it began, so the longest one that ends at a word begins
    where the level first fell as low: ``lows[k]`` is that place for level -k.
    """
    up, down = round(5 * (1 - MIN_SHARE)), round(5 * MIN_SHARE)
    place = lambda at, agreeing: F.struct(agreeing.alias("agreeing"), at.alias("at"))
    zero = place(F.lit(0), F.lit(0))
    start = F.struct(F.lit(0).alias("level"), zero.alias("here"), F.array(zero).alias("lows"), zero.alias("best"))

    def step(state: Column, agrees: Column) -> Column:
        level = state["level"] + F.when(agrees, up).otherwise(-down)
        here = place(state["here"]["at"] + 1, state["here"]["agreeing"] + F.when(agrees, 1).otherwise(0))
        new = F.greatest(-level - F.size(state["lows"]) + 1, F.lit(0))
        low = F.get(state["lows"], F.greatest(-level, F.lit(0)))
        # The stretch's length is negative, so that of two equally good ones the shorter is greater.
        stretch = place(low["at"] - here["at"], here["agreeing"] - low["agreeing"])
        return F.struct(
            level.alias("level"),
            here.alias("here"),
            F.concat(state["lows"], F.array_repeat(here, new)).alias("lows"),
            F.greatest(state["best"], F.coalesce(stretch, zero)).alias("best"),
        )

    return F.aggregate(same, start, step, lambda state: state["best"])


def _aligned_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """id, item, shift and number of matching seeds, per alignment of both texts' ``words``."""
    size = F.size("words")
    # At most one row for each length below that of a mask.
    short = [n for (n,) in items.where((size > 0) & (size < SPAN)).select(size).distinct().collect()]
    phrases = {n: "1" * n for n in sorted(short)}
    parts = [_placed_seeds(items.where(size >= SPAN), "item", list(MASKS))]
    parts += [_placed_seeds(items.where(size == n), "item", [mask]) for n, mask in phrases.items()]
    seeds = (
        reduce(DataFrame.unionAll, parts)
        .where("seed is not null")
        .select("item", "seed", F.col("at").alias("item_at"))
        .distinct()
        .transform(checkpointed)
    )
    blocks = -(-seeds.count() // SEEDS_PER_BLOCK) or 1
    placed = _placed_seeds(docs, "id", [*MASKS, *phrases.values()])

    def matches(block: int) -> DataFrame:
        part = seeds.where(F.pmod(F.xxhash64("seed"), F.lit(blocks)) == block)
        return placed.join(F.broadcast(part), "seed")

    return (
        reduce(DataFrame.unionAll, map(matches, range(blocks)))
        .groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.count("*").alias("n_seeds"))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest: int = 1) -> DataFrame:
    """doc_id, item_id, number of matching seeds and the best overlap for every leak.

    Items of fewer than ``shortest`` words are left out: clean texts hold them too.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("id"))
    benchmark = benchmark.select("item_id", "text", F.xxhash64("item_id", "text").alias("item")).distinct()
    items = benchmark.select("item", "item_id", _word_hashes(F.col("text")).alias("words"))
    items = items.where(F.size("words") >= shortest).transform(checkpointed)
    passages = (
        _aligned_passages(keyed.select("id", _word_hashes(F.col("text")).alias("words")), items)
        .join(items, "item")
        .select("id", F.struct("item_id", "n_seeds", "shift", "words").alias("p"))
        .groupBy("id")
        .agg(F.collect_list("p").alias("passages"))
    )
    # A hash join: texts are never sorted, only the few aligned passages are held in memory.
    found = keyed.join(passages.hint("shuffle_hash"), "id").select(
        "doc_id", "passages", _word_hashes(F.col("text")).alias("doc_words")
    )

    def compare(passage: Column) -> Column:
        same = F.transform(passage["words"], lambda w, i: F.coalesce(F.get("doc_words", passage["shift"] + i) == w, F.lit(False)))
        return F.struct(
            passage["item_id"].alias("item_id"),
            passage["n_seeds"].alias("n_seeds"),
            F.least(F.size(passage["words"]), F.lit(MIN_MATCHES)).alias("needed"),
            _best_stretch(same).alias("best"),
        )

    return (
        found.select("doc_id", F.explode_outer(F.transform("passages", compare)).alias("p"))
        .select("doc_id", "p.item_id", "p.n_seeds", "p.needed", "p.best.agreeing", (-F.col("p.best.at")).alias("compared"))
        .where(F.col("agreeing") >= F.col("needed"))
        .groupBy("doc_id", "item_id")
        .agg(F.sum("n_seeds").alias("n_seeds"), F.max(F.col("agreeing") / F.col("compared")).alias("overlap"))
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the ``benchmark`` table, with the item it holds."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
