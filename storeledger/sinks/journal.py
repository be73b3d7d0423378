"""Exactly-once stores for totals and the offsets they were made of.

A plain Parquet folder has no transactions, so a journal makes the *file* the
unit of commit:

* Every batch appends rows of three kinds: deltas ``(topic, partition, key,
  total_sales_price)``, the ranges of offsets it consumed ``(topic, partition,
  first_offset, next_offset)``, and one position per source partition ``(topic,
  partition, next_offset)``.
* Rows are shuffled by ``(topic, partition)`` before the write, so all rows of a
  source partition - its totals and its new position - land in one file, which
  becomes visible whole or not at all. Files are sorted by key.
* Before adding, each batch drops messages whose offsets lie in a consumed range.
  A batch replayed after a crash (before, during or after the write) or a full
  replay with a lost stream checkpoint therefore adds only what was not
  committed, and messages that arrive out of order are not taken for read ones.

Stored totals are the deltas summed per key with SQL addition semantics (a null
stored total stays null); stored offsets are the greatest ``next_offset`` per
partition. ``initialize`` loads existing totals and offsets as a baseline.

The writer keeps reads small while it runs. Batches go to an open folder. After
``MERGE_BATCHES`` of them it is merged into a snapshot of level 1, together with
the snapshots of each level that holds ``MERGE_SNAPSHOTS - 1`` already; these then
make one of the next level. So a journal of any age has few folders, and old days
are rarely written again. A *generation* is a small file that lists the folders to
read, and the newest one counts. It is written last, so a merge that dies changes
nothing. ``reset`` starts a generation without any rows: totals and offsets are
truncated together. ``drop`` does the same and removes the data.

A journal removes only folders that it made itself in the same run, one merge
after they were replaced, so that reports which still read them can end.

Conditions: one writer; files become visible atomically (the Hadoop output
committer renames whole files). Ranges are few when each batch brings whole
stretches of offsets; scattered offsets stay right but take a row for each run.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions.dates import BATCH_TIME
from storeledger.functions.json_codec import items_total
from storeledger.operators.messages import distinct_messages, parse_messages
from storeledger.operators.stored import null_propagating_sum, sales_for_date
from storeledger.schemas import DEFAULT_TOPICS, MESSAGE_NAME
from storeledger.session import session_setting
from storeledger.sources.files import exists, names_in, read_text, remove_own, write_text
from storeledger.sources.tables import read_parquet_or_empty

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Consumed ranges end at multiples of this, so they can be joined by block.
OFFSET_BLOCK = 1 << 20

MERGE_BATCHES = 16
MERGE_SNAPSHOTS = 8

# A generation before any was written: one open folder, at level 0.
FIRST_GENERATION = {"folders": [[0, "generation=1"]], "quarantine": "generation=1"}


class TotalsJournal:
    """Totals per key and next offsets per (topic, partition).

    Subclasses name the ``KEYS`` of their totals, decode messages and say which
    amounts a message adds to which key.
    """

    KEYS: list[T.StructField]
    LEVEL = "usable"
    # Whether merges keep a row for each batch, with its counts.
    KEEPS_BATCHES = False

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        topics=None,
        write_partitions: int | None = None,
        on_invalid: str = "quarantine",
        names_unique: bool = False,
    ):
        """``topics`` limits what is read (default: all). ``on_invalid`` is ``quarantine`` (set
        unusable messages aside and advance past them) or ``fail`` (fail the
        batch, committing nothing, on the first unusable message). Set
        ``names_unique`` when the source never delivers a message name twice in a
        batch (a topic broker) to skip collapsing copies."""
        if on_invalid not in ("quarantine", "fail"):
            raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
        self.on_invalid = on_invalid
        self.names_unique = names_unique
        self.spark = spark
        self.root = root.rstrip("/")
        self.topics = topics and tuple(topics)
        self.write_partitions = write_partitions
        self.keys = [field.name for field in self.KEYS]
        self.schema = T.StructType(
            [
                T.StructField("topic", T.StringType()),
                T.StructField("partition", T.IntegerType()),
                T.StructField("first_offset", T.LongType()),
                T.StructField("next_offset", T.LongType()),
                *self.KEYS,
                T.StructField("total_sales_price", T.DoubleType()),
                T.StructField("batch_id", T.LongType()),
                # Only of merged batches: how many rows and positions each had.
                T.StructField("upserts", T.LongType()),
                T.StructField("partitions", T.LongType()),
            ]
        )
        # Metrics of the last commit: totals rows written, partitions advanced.
        self.last_commit: dict = {}
        self._made: set[str] = set()
        self._replaced: list[str] = []
        self.refresh()

    # -- layout ---------------------------------------------------------------
    def _generations_path(self) -> str:
        return os.path.join(self.root, "generations")

    def _data_path(self, folder: str) -> str:
        return os.path.join(self.root, "data", folder)

    def _quarantine_path(self) -> str:
        return os.path.join(self.root, "quarantine", self._current()["quarantine"])

    def refresh(self) -> None:
        """Forget the cached generation; the next call reads it from the sink again."""
        self._generation: dict | None = None
        self._open_batches: int | None = None
        self._has_floors: bool | None = None

    def _current(self) -> dict:
        if self._generation is None:
            written = names_in(self.spark, self._generations_path())
            newest = max((name for name in written if name.endswith(".json")), default=None)
            self._generation = {"number": 1, **FIRST_GENERATION}
            if newest:
                stored = json.loads(read_text(self.spark, os.path.join(self._generations_path(), newest)))
                self._generation = {"number": int(newest.removesuffix(".json")), **stored}
        return self._generation

    def generation(self) -> int:
        """The number of the current generation; a journal that never merged or reset is in its first."""
        return self._current()["number"]

    def _open_folder(self) -> str:
        return next(name for level, name in self._current()["folders"] if level == 0)

    def _publish_generation(self, folders: list, quarantine: str) -> None:
        """Make these the folders to read, with a new open one; what they replace goes one publishing later."""
        opened = uuid.uuid4().hex
        previous, number = self._current(), self.generation() + 1
        path = os.path.join(self._generations_path(), f"{number:012d}.json")
        kept = [*folders, [0, opened]]
        write_text(self.spark, path, json.dumps({"folders": kept, "quarantine": quarantine}))
        for old in self._replaced:
            remove_own(self.spark, old)
        names = {name for _, name in previous["folders"]} - {name for _, name in kept}
        superseded = [self._data_path(name) for name in sorted(names)]
        superseded.append(os.path.join(self._generations_path(), f"{previous['number']:012d}.json"))
        self._replaced = [old for old in superseded if old in self._made]
        self._made.difference_update(self._replaced)
        self._made.add(path)
        self.refresh()
        self._open_batches = 0

    # -- reads ----------------------------------------------------------------
    def rows(self) -> DataFrame:
        paths = [self._data_path(name) for _, name in self._current()["folders"]]
        there = [path for path in paths if exists(self.spark, path)]
        if not there:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*there)

    def _is_total(self) -> Column:
        return F.col(self.keys[0]).isNotNull()

    def totals(self) -> DataFrame:
        """Stored totals: the keys and total_sales_price."""
        stored = self.rows().where(self._is_total()).groupBy(*self.keys)
        return stored.agg(null_propagating_sum("total_sales_price").alias("total_sales_price"))

    def changed_totals(self, batch_id: int) -> DataFrame:
        """Stored totals of the keys that a batch since the last merge added to."""
        changed = self.rows().where(self._is_total() & (F.col("batch_id") == batch_id)).select(*self.keys)
        return self.totals().join(changed.distinct(), self.keys, "left_semi")

    def offsets(self) -> DataFrame:
        """Stored next offsets: topic, partition, offset (all topics)."""
        return (
            self.rows()
            .where(~self._is_total() & F.col("topic").isNotNull())
            .groupBy("topic", "partition")
            .agg(F.max("next_offset").alias("offset"))
        )

    def batch_counts(self) -> DataFrame:
        """Per committed batch: totals rows written and source partitions advanced.

        Journals that don't keep batches lack those merged since.
        """
        return self._batch_counts(self.rows())

    def _batch_counts(self, rows: DataFrame) -> DataFrame:
        single = self._is_total().cast("long")
        return (
            rows.where((F.col("batch_id") >= 0) & F.col("first_offset").isNull())
            .groupBy("batch_id")
            .agg(
                F.sum(F.coalesce("upserts", single)).alias("upserts"),
                F.sum(F.coalesce("partitions", 1 - single)).alias("partitions"),
            )
        )

    def quarantine(self) -> DataFrame:
        """Messages set aside as unusable, one row per message."""
        return distinct_messages(read_parquet_or_empty(self.spark, self._quarantine_path(), QUARANTINE_SCHEMA))

    # -- writes ---------------------------------------------------------------
    def _append(self, rows: DataFrame, by=("topic", "partition"), folder: str | None = None) -> None:
        path = self._data_path(folder or self._open_folder())
        if not exists(self.spark, path):
            self._made.add(path)
        shuffled = (
            rows.repartition(self.write_partitions, *by)
            if self.write_partitions
            else rows.repartition(*by)
        )
        # Counted while writing, not by a second pass over the rows.
        metrics = Observation("journal_commit")
        shuffled.sortWithinPartitions("topic", "partition", *self.keys).select(*self.schema.names).observe(
            metrics,
            F.count_if(self._is_total()).alias("upserts"),
            F.count_if(~self._is_total() & F.col("topic").isNotNull() & F.col("first_offset").isNull()).alias(
                "partitions"
            ),
            # A row limit per file would split a partition's totals from its offsets.
        ).write.mode("append").option("maxRecordsPerFile", 0).parquet(path)
        self.last_commit = dict(metrics.get)

    def _complete(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Rows with every journal column, null where they have none."""
        have = {"batch_id": F.lit(batch_id), **{c: F.col(c) for c in rows.columns}}
        return rows.select(
            *(have.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in self.schema.fields)
        )

    def initialize(self, totals: DataFrame | None = None, offsets: DataFrame | None = None) -> None:
        """Load stored totals and offsets as the journal's starting state.

        Everything below a stored offset counts as consumed.
        """
        parts = []
        if totals is not None:
            parts.append(totals.select(*self.keys, "total_sales_price"))
        if offsets is not None:
            parts.append(offsets.select("topic", "partition", F.col("offset").alias("next_offset")))
        if parts:
            rows = reduce(DataFrame.unionByName, [self._complete(part, -1) for part in parts])
            # Baseline totals carry no source partition; spread them by key.
            self._append(rows, by=(*self.keys, "topic", "partition"))
            self._has_floors = None

    def reset(self) -> None:
        """Truncate totals and offsets together by starting a new generation."""
        self._publish_generation([], uuid.uuid4().hex)

    def compact(self) -> None:
        """Merge everything into one snapshot, between batches."""
        self._merge(self._current()["folders"])

    def merge_when_due(self) -> None:
        """Merge the open folder, and the snapshots whose level is full, if enough batches were added."""
        if self._open_batches is None:
            path = self._data_path(self._open_folder())
            if exists(self.spark, path):
                opened = self.spark.read.schema(self.schema).parquet(path)
                self._open_batches = opened.where("batch_id >= 0").select("batch_id").distinct().count()
            else:
                self._open_batches = 0
        if self._open_batches < MERGE_BATCHES:
            return
        folders = self._current()["folders"]
        merged, level = [f for f in folders if f[0] == 0], 1
        while len(full := [f for f in folders if f[0] == level]) >= MERGE_SNAPSHOTS - 1:
            merged, level = merged + full, level + 1
        self._merge(merged)

    def _merge(self, folders: list, totals: DataFrame | None = None) -> None:
        """Publish a generation in which one snapshot stands for these folders.

        ``totals`` take the place of those stored, in a merge of all folders.
        """
        snapshot, current = uuid.uuid4().hex, self._current()
        paths = [self._data_path(name) for _, name in folders]
        there = [path for path in paths if exists(self.spark, path)]
        kept = [f for f in current["folders"] if f not in folders]
        if there:
            rows = self.spark.read.schema(self.schema).parquet(*there)
            self._append(self._merged(rows, totals), by=(*self.keys, "topic", "partition"), folder=snapshot)
            kept.append([1 + max(level for level, _ in folders), snapshot])
        self._publish_generation(kept, current["quarantine"])

    def _merged(self, rows: DataFrame, totals: DataFrame | None) -> DataFrame:
        """The totals, consumed offsets and batch counts of journal rows, in as few rows as they need."""
        if totals is None:
            totals = rows.where(self._is_total()).groupBy(*self.keys)
            totals = totals.agg(null_propagating_sum("total_sales_price").alias("total_sales_price"))
        block = Window.partitionBy("topic", "partition", "block").orderBy("first_offset", "next_offset")
        reached = F.max("next_offset").over(block.rowsBetween(Window.unboundedPreceding, -1))
        ranges = (
            rows.where("first_offset is not null")
            .withColumn("block", F.floor(F.col("first_offset") / OFFSET_BLOCK))
            .withColumn("new", F.coalesce(F.col("first_offset") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(block))
            .groupBy("topic", "partition", "block", "run")
            .agg(F.min("first_offset").alias("first_offset"), F.max("next_offset").alias("next_offset"))
            .drop("block", "run")
        )
        floors = self._floors(rows).select("topic", "partition", "next_offset").distinct()
        parts = [totals, ranges, floors, *([self._batch_counts(rows)] if self.KEEPS_BATCHES else [])]
        return reduce(DataFrame.unionByName, [self._complete(part, -1) for part in parts])

    def _floors(self, rows: DataFrame) -> DataFrame:
        """Offsets below which everything counts as consumed."""
        return rows.where(
            ~self._is_total() & F.col("topic").isNotNull() & F.expr("first_offset is null and batch_id < 0")
        )

    def exists(self) -> bool:
        """Whether any totals or offsets are stored."""
        return any(exists(self.spark, self._data_path(name)) for _, name in self._current()["folders"])

    def drop(self) -> list[str]:
        """Drop totals and offsets together; returns the data folders that are left to remove by hand.

        A new generation hides both at once. Data that this run wrote is then
        removed; what earlier runs wrote stays in place, but nothing reads it.
        """
        dropped = [self._data_path(name) for _, name in self._current()["folders"]]
        self.reset()
        own = [*self._replaced, *(path for path in dropped if path in self._made)]
        for path in own:
            remove_own(self.spark, path)
        self._replaced = []
        return [path for path in dropped if path not in own and exists(self.spark, path)]

    # -- the commit -----------------------------------------------------------
    def _subscribed(self, rows: DataFrame) -> DataFrame:
        return rows if self.topics is None else rows.where(F.col("topic").isin(list(self.topics)))

    def stored_positions(self) -> dict[tuple[str, int], int]:
        """Next offset per subscribed (topic, partition): one row each, whatever the data volume."""
        stored = self._subscribed(self.offsets()).where(F.col("offset").isNotNull())
        return {(r["topic"], r["partition"]): r["offset"] for r in stored.collect()}

    def starting_offsets(self, partitions: dict[str, list[int]] | None = None) -> dict:
        """Stored positions as a broker ``startingOffsets`` mapping ``{topic: {partition: offset}}``.

        ``partitions`` lists each subscribed topic's partitions; those without a
        stored position start at their earliest offset (-2). A broker delivers a
        partition in order, so nothing unread lies below its position. Starting
        from here only saves re-reading the log: the batch guard skips consumed
        messages whatever the start.
        """
        out: dict[str, dict[int, int]] = {}
        for (topic, partition), offset in self.stored_positions().items():
            out.setdefault(topic, {})[partition] = offset
        for topic, parts in (partitions or {}).items():
            for partition in parts:
                out.setdefault(topic, {}).setdefault(partition, -2)
        return out

    def unread(self, batch: DataFrame) -> DataFrame:
        """Batch rows of subscribed topics whose offset was not consumed before."""
        fresh = self._subscribed(batch)
        if not self.exists():
            return fresh
        keys = ["topic", "partition"]
        stored = self._subscribed(self.rows().where(~self._is_total()))
        # Only ``initialize`` adds floors, so most journals never need this join.
        if self._has_floors is None:
            self._has_floors = not self._floors(self.rows()).isEmpty()
        if self._has_floors:
            floors = self._floors(stored).groupBy(*keys).agg(F.max("next_offset").alias("_floor"))
            fresh = fresh.join(floors, keys, "left").where("_floor is null or offset >= _floor")
        fresh = fresh.withColumn("_block", F.floor(F.col("offset") / OFFSET_BLOCK))
        ranges = stored.where("first_offset is not null").select(
            *keys,
            F.floor(F.col("first_offset") / OFFSET_BLOCK).alias("_block"),
            F.col("first_offset").alias("_first"),
            F.col("next_offset").alias("_next"),
        )
        same = reduce(and_, (fresh[k] == ranges[k] for k in [*keys, "_block"]))
        inside = (fresh["offset"] >= ranges["_first"]) & (fresh["offset"] < ranges["_next"])
        return fresh.join(ranges, same & inside, "left_anti").select(*batch.columns)

    def decoded_columns(self) -> list[Column]:
        """What a journal keeps of each parsed message, besides its name, time and reason."""
        raise NotImplementedError

    def amounts(self, usable: DataFrame) -> DataFrame:
        """topic, partition, the keys and the ``amount`` that decoded usable messages add."""
        raise NotImplementedError

    def decode_unread(self, batch: DataFrame) -> DataFrame:
        """The unread part of a batch, one compact row per message with its reason."""
        if BATCH_TIME not in batch.columns:
            batch = batch.withColumn(BATCH_TIME, F.current_timestamp())
        compact = parse_messages(self.unread(batch), self.LEVEL, keep=["value", BATCH_TIME]).select(
            *MESSAGE_NAME,
            "timestamp",
            "reason",
            *self.decoded_columns(),
            F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        )
        # The result is persisted by ``commit`` before any filter, so filters on
        # ``reason`` never reach the parse.
        return compact if self.names_unique else distinct_messages(compact)

    def journal_rows(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        """Deltas per (source partition, key), consumed ranges and positions.

        Every message read counts as consumed, usable or not.
        """
        keys = ["topic", "partition"]
        deltas = (
            self.amounts(decoded.where(F.col("reason").isNull()))
            .groupBy(*keys, *self.keys)
            .agg(F.sum("amount").alias("total_sales_price"))
        )
        # Offsets without a gap keep the same distance from their rank.
        block = [*keys, F.floor(F.col("offset") / OFFSET_BLOCK).alias("block")]
        in_block = Window.partitionBy(*keys, "block").orderBy("offset")
        ranges = (
            decoded.select(*block, "offset")
            .withColumn("run", F.col("offset") - F.row_number().over(in_block))
            .groupBy(*keys, "block", "run")
            .agg(F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("next_offset"))
            .drop("block", "run")
        )
        positions = decoded.groupBy(*keys).agg((F.max("offset") + 1).alias("next_offset"))
        return reduce(
            DataFrame.unionByName, [self._complete(part, batch_id) for part in (deltas, ranges, positions)]
        )

    @staticmethod
    def quarantine_rows(decoded: DataFrame, batch_id: int) -> DataFrame:
        return decoded.where(F.col("reason").isNotNull()).select(
            *MESSAGE_NAME,
            "timestamp",
            "reason",
            "value",
            F.lit(batch_id).cast("long").alias("batch_id"),
        )

    def write_quarantine(self, quarantined: DataFrame) -> None:
        # Unusable messages are few: spread by name, AQE packs them into a few files.
        quarantined.repartition(*MESSAGE_NAME).write.mode("append").parquet(self._quarantine_path())

    def append_rows(self, rows: DataFrame) -> None:
        """Append journal rows; one file per source partition, in key order."""
        self._append(rows)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch: quarantine unusable messages, then append totals with offsets."""
        self.merge_when_due()
        decoded = self.decode_unread(batch)
        # Let AQE coalesce the cached batch: otherwise it keeps every shuffle
        # partition and each later step runs that many tasks.
        with session_setting(
            decoded.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        ):
            decoded = decoded.persist()
        try:
            quarantined = self.quarantine_rows(decoded, batch_id)
            if self.on_invalid == "fail":
                bad = quarantined.select(*MESSAGE_NAME, "reason").first()
                if bad is not None:
                    raise ValueError(f"unusable message {tuple(bad)}; batch {batch_id} not committed")
            # Quarantine first: a replay may write a message again, and readers
            # collapse copies, so the journal append stays the commit point.
            self.write_quarantine(quarantined)
            self.append_rows(self.journal_rows(decoded, batch_id))
            self._open_batches += 1
        finally:
            decoded.unpersist()


class DailyTotalsJournal(TotalsJournal):
    """Daily totals per (store_id, date); a receipt without items counts as 0.0."""

    KEYS = [T.StructField("store_id", T.IntegerType()), T.StructField("date", T.DateType())]
    KEEPS_BATCHES = True

    def __init__(self, spark: SparkSession, root: str, topics=DEFAULT_TOPICS, sales_date: Column | None = None, **options):
        """``sales_date`` chooses the date a message counts on: by default the UTC
        date of its timestamp; ``functions.dates.processing_date()`` counts it on
        the day its batch first began instead."""
        super().__init__(spark, root, topics, **options)
        self.sales_date = sales_date

    def decoded_columns(self) -> list[Column]:
        date = F.col("date") if self.sales_date is None else self.sales_date.alias("date")
        return [date, F.col("store_id"), items_total(F.col("items")).alias("amount")]

    def amounts(self, usable: DataFrame) -> DataFrame:
        return usable

    def sales(self) -> DataFrame:
        """Stored totals: store_id, date, total_sales_price."""
        return self.totals()

    def sales_for(self, day=None) -> DataFrame:
        """Stored totals of one date (default: today in the session time zone)."""
        return sales_for_date(self.sales(), day)

    def restate(self, totals: DataFrame, first_day, last_day) -> None:
        """Replace the stored totals of the days from ``first_day`` to ``last_day``, all at once.

        ``totals`` has store_id, date and total_sales_price; stored rows of the
        span that it lacks are gone. Offsets stay as they are.
        """
        in_span = F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
        kept = self.sales().where(F.coalesce(~in_span, F.lit(True)))
        restated = kept.unionByName(totals.where(in_span).select(*kept.columns))
        self._merge(self._current()["folders"], restated)


class RunningStoreTotals(TotalsJournal):
    """Running totals per store; a receipt without items adds no store."""

    KEYS = [T.StructField("store_id", T.IntegerType())]

    def decoded_columns(self) -> list[Column]:
        return [F.col("store_id"), items_total(F.col("items")).alias("amount"), F.size("items").alias("n_items")]

    def amounts(self, usable: DataFrame) -> DataFrame:
        return usable.where("n_items > 0")


class RunningItemTotals(TotalsJournal):
    """Running totals per article, over fully valid messages."""

    KEYS = [T.StructField("item_id", T.LongType())]
    LEVEL = "full"

    def decoded_columns(self) -> list[Column]:
        return [F.col("items")]

    def amounts(self, usable: DataFrame) -> DataFrame:
        items = usable.select("topic", "partition", F.explode("items").alias("item"))
        return items.select("topic", "partition", "item.item_id", F.col("item.total_price_paid").alias("amount"))
