"""Classes of documents whose sets of five-word shingles overlap by three quarters or more.

Documents with equal sets are collapsed first. Each distinct set has a MinHash
signature of ``COORDINATES`` values, and is posted under every pair of
coordinate and value. Two sets that overlap enough agree in at least
``MIN_MATCHES`` coordinates (all but about one pair in 10,000 at the very
limit), so they must meet in one of their ``COORDINATES - MIN_MATCHES + 1``
rarest postings. The longer postings, such as those of a passage that half the
corpus shares, are skipped. Pairs that meet are kept if enough coordinates
agree, and are then confirmed on the full sets.

A posting of many copies never yields all of its pairs. Each set is compared
with one other first. Only sets that are still apart after that, and share one
of their rarest shingles, are all compared, in blocks of bounded size: pairs
inside one class cannot change any class.

Words are taken in lower case (A-Z). A text of fewer than five words is one
shingle. Texts without words, and null texts, belong to no class but their own.
A class is named by its smallest doc_id, and that document is kept; repeated
rows of that document are all kept. If no document of a class has an id, all
are kept. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.hot_groups import spread_join
from storeledger.llm.text_arrays import TextBlock, mix, text_slices
from storeledger.session import checkpointed
from storeledger.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
COORDINATES = 32
MIN_MATCHES = 13
BLOCK_SETS = 1000

_MULTIPLIERS = np.random.RandomState(77).randint(1, 2**62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in a row, and where each text begins among them."""
    block = TextBlock(texts, lower=True)
    starts, hashes = block.windows(SHINGLE_WORDS)
    short = np.flatnonzero((block.counts > 0) & (block.counts < SHINGLE_WORDS))
    owner = np.concatenate([block.text_of_word()[starts], short])
    hashes = np.concatenate([hashes, block.phrase_hashes(block.first[short], block.first[short + 1])])
    _, at = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)
    at = at[np.argsort(owner[at], kind="stable")]
    return hashes[at], np.searchsorted(owner[at], np.arange(len(block.counts) + 1))


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, id, n_shingles, set_id (equal for equal sets) and signature; docs has ``id`` and ``text``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, bounds = _shingles(part.column("text"))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            begins = bounds[full]
            set_ids, signature = np.zeros(0, np.uint64), np.zeros((0, COORDINATES), np.uint64)
            if len(full):
                set_ids = mix(np.add.reduceat(mix(hashes), begins) + sizes[full].astype(np.uint64))
                signature = np.stack(
                    [mix(np.minimum.reduceat(hashes * m, begins) ^ m) for m in _MULTIPLIERS], axis=1
                )
            where = np.full(len(sizes), -1)
            where[full] = np.arange(len(full))
            where = pa.array(where, mask=where < 0)
            ends = pa.array(np.arange(len(full) + 1) * COORDINATES, pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(signature.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("id"),
                    pa.array(sizes),
                    pa.array(set_ids.view(np.int64)).take(where),
                    lists.take(where),
                ],
                names=["doc_id", "id", "n_shingles", "set_id", "signature"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "id", "text").mapInArrow(
        read, f"doc_id {kind}, id long, n_shingles long, set_id long, signature array<long>"
    )


def shingle_sets(docs: DataFrame) -> DataFrame:
    """set_id and the distinct shingle hashes of each text; docs has ``set_id`` and ``text``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, bounds = _shingles(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("set_id"), lists], names=["set_id", "shingles"])

    return docs.select("set_id", "text").mapInArrow(read, "set_id long, shingles array<long>")


def rare_postings(sets: DataFrame) -> DataFrame:
    """posting and set_id: where each set must meet every set that agrees in ``MIN_MATCHES`` coordinates."""
    postings = sets.select("set_id", F.explode("signature").alias("posting"))
    shared = postings.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1")
    rarest_first = Window.partitionBy("set_id").orderBy("n", "posting")
    # A set's postings that no other set has come before these in the order of rarity.
    alone = COORDINATES - F.count("*").over(Window.partitionBy("set_id"))
    return (
        postings.join(shared, "posting")
        .withColumn("rank", alone + F.row_number().over(rarest_first))
        .where(F.col("rank") <= COORDINATES - MIN_MATCHES + 1)
        .select("posting", "set_id")
    )


def rare_shingles(full: DataFrame) -> DataFrame:
    """posting and set_id: the rarest shingles of each set, enough to meet every set that overlaps enough.

    Two sets of which ``MIN_PERCENT`` overlap can't both have all of their
    common shingles outside their rarest quarter.
    """
    shingles = full.select("set_id", F.size("shingles").alias("size"), F.explode("shingles").alias("posting"))
    counts = shingles.groupBy("posting").agg(F.count("*").alias("n"))
    rarest_first = Window.partitionBy("set_id").orderBy("n", "posting")
    least_common = F.ceil(F.col("size") * MIN_PERCENT / 100)
    return (
        shingles.join(counts, "posting")
        .withColumn("rank", F.row_number().over(rarest_first))
        .where((F.col("n") > 1) & (F.col("rank") <= F.col("size") - least_common + 1))
        .select("posting", "set_id")
    )


def _still_apart(postings: DataFrame, classes: DataFrame) -> DataFrame:
    """The postings whose sets are in more than one class, with one chosen set ``a`` for each posting."""
    rows = spread_join(postings, classes, "set_id", "posting")
    rows = rows.withColumn("class", F.coalesce("class", "set_id")).transform(checkpointed)
    apart = rows.groupBy("posting").agg(
        F.min("class").alias("low"),
        F.max("class").alias("high"),
        F.min("set_id").alias("a"),
    )
    return rows.join(apart.where("low != high").drop("low", "high"), "posting")


def connected(links: DataFrame) -> DataFrame:
    """set_id and class (its smallest set_id) of every linked set but the smallest itself; links has ``a`` and ``b``.

    Each round hangs the neighbours of every set under the smallest of them,
    until every class is a star. A round is one job of two shuffles, so that the
    driver has few tasks to keep account of.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("set_id"), F.least("a", "b").alias("class"))
    of_middle, of_set = Window.partitionBy("middle"), Window.partitionBy("set_id")
    while True:
        news = Observation()
        both = stars.select(F.col("class").alias("middle"), "set_id").union(stars.select("set_id", "class"))
        lowered = (
            both.withColumn("class", F.least("middle", F.min("set_id").over(of_middle)))
            .where("set_id > middle")
            .select("set_id", "class", (F.col("class") != F.col("middle")).alias("moved"))
        )
        smallest = F.col("smallest")
        stars = (
            lowered.select("set_id", "class", F.min("class").over(of_set).alias("smallest"), F.max("moved").over(of_set).alias("moved"))
            .distinct()
            .select(
                F.when(F.col("class") == smallest, F.col("set_id")).otherwise(F.col("class")).alias("set_id"),
                smallest.alias("class"),
                (F.col("moved") | (F.col("class") != smallest)).alias("moved"),
            )
            .observe(news, F.max("moved").alias("moved"))
            .drop("moved")
            .transform(checkpointed)
        )
        if not news.get["moved"]:
            return stars


def _new_links(group: pa.Table) -> pa.Table:
    """Enough links between classes to join all that belong together.

    The group has set_id, class and shingles. Each set is compared with all
    others at once, through the lists of sets that hold each of its shingles.
    """
    sets = group["shingles"].combine_chunks()
    owner = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())
    _, shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    holders = owner[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(np.bincount(shingle))
    sizes = np.bincount(owner, minlength=len(sets))
    _, label = np.unique(group["class"].to_numpy(), return_inverse=True)
    links = []
    for one, own in enumerate(np.split(shingle, np.cumsum(sizes)[:-1])):
        lists = [holders[ends[k - 1] if k else 0 : ends[k]] for k in own.tolist()]
        common = np.bincount(np.concatenate(lists), minlength=len(sets))
        alike = 100 * common >= MIN_PERCENT * (sizes + sizes[one] - common)
        for other in np.flatnonzero(alike & (label != label[one])).tolist():
            if label[other] != label[one]:
                label[label == label[other]] = label[one]
                links.append((one, other))
    classes = group["class"].to_numpy()
    one, other = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": classes[one], "b": classes[other]})


def _compared_in_blocks(met: DataFrame, full: DataFrame) -> DataFrame:
    """Links between the classes of sets that share a posting; met has posting, set_id, class and a.

    Sets that can be linked, directly or through others, form a group. A group
    is cut into blocks of about ``BLOCK_SETS``, and each two of its blocks are
    compared in one task, so no task holds a whole group and no pair becomes a row.
    """
    groups = connected(met.select("a", F.col("set_id").alias("b"))).withColumnRenamed("class", "group")
    # The smallest set of each group is not among its rows.
    blocks = groups.groupBy("group").agg(F.ceil((F.count("*") + 1) / BLOCK_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return checkpointed(
        met.select("set_id", "class")
        .distinct()
        .join(full, "set_id")
        .join(groups, "set_id", "left")
        .withColumn("group", F.coalesce("group", "set_id"))
        .join(blocks, "group")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "group", F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"), "set_id", "class", "shingles"
        )
        .groupBy("group", "low", "high")
        .applyInArrow(_new_links, "a long, b long")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, full: DataFrame) -> DataFrame:
    """The pairs whose signatures agree often enough and whose full sets overlap enough."""

    def beside(rows: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(table.select(F.col("set_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return rows

    matches = F.size(F.array_intersect("signature_a", "signature_b"))
    likely = beside(pairs, sets, "signature").where(matches >= MIN_MATCHES).select("a", "b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return beside(likely, full, "shingles").where(100 * common >= MIN_PERCENT * union).select("a", "b").transform(checkpointed)


def link_sets(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """set_id and class of every set that overlaps enough with another, but the one that names the class.

    ``sets`` has set_id and signature, ``texts`` one text or more for each set_id.
    """
    postings = rare_postings(sets).transform(checkpointed)
    met = postings.select("set_id").distinct()
    # Repeated rows bring the same set again, and copies would crowd out its other rare shingles.
    full = shingle_sets(texts.join(met.hint("shuffle_hash"), "set_id", "left_semi")).dropDuplicates(["set_id"]).transform(checkpointed)

    # First one partner for each set, then all sets that are still apart.
    first = postings.groupBy("posting").agg(F.min("set_id").alias("a"))
    nearest = postings.join(first, "posting").groupBy("set_id").agg(F.min("a").alias("a"))
    links = _confirmed(nearest.select("a", F.col("set_id").alias("b")).where("a != b"), sets, full)
    classes = connected(links)
    left = _still_apart(postings, classes).select("set_id").distinct()
    met = _still_apart(rare_shingles(full.join(left, "set_id", "left_semi")), classes)
    joined = connected(_compared_in_blocks(met, full))
    wider = joined.select(F.col("set_id").alias("class"), F.col("class").alias("wider"))
    return classes.join(wider, "class", "left").select("set_id", F.coalesce("wider", "class").alias("class")).union(joined)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document."""
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("id"))
    sketches = sketch(keyed).transform(checkpointed)
    sets = sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature")
    ).transform(checkpointed)
    texts = keyed.join(sets.select("id", "set_id").hint("shuffle_hash"), "id").select("set_id", "text")
    classes = link_sets(sets, texts)
    rows = spread_join(sketches.select("doc_id", "n_shingles", "set_id"), classes, "set_id", "doc_id")
    rows = rows.withColumn("class", F.coalesce("class", "set_id")).transform(checkpointed)
    names = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id")).transform(checkpointed)
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return spread_join(rows, names, "class", "doc_id").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-equal texts of every document of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
