"""Journals that merge while they run: few folders, the same state, whatever dies."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, keyed
from storeledger.functions.dates import BATCH_TIME, processing_date
from storeledger.plans import batch
from storeledger.schemas import ENVELOPE
from storeledger.sinks import journal as journals
from storeledger.sinks.journal import DailyTotalsJournal, RunningItemTotals, RunningStoreTotals
from storeledger.sources.tables import read_log

DAY = dt.datetime(2026, 11, 2, 10)


def messages(spark, offsets, partition=0, store=1):
    rows = [
        ("t", partition, o, DAY + dt.timedelta(days=o % 3), None, b'{"store_id": %d, "items": [{"total_price_paid": %d}]}' % (store, o))
        for o in offsets
    ]
    return spark.createDataFrame(rows, ENVELOPE).coalesce(1)


def state(journal):
    return (
        keyed(journal.totals().collect(), journal.keys, ["total_sales_price"]),
        keyed(journal.offsets().collect(), ["topic", "partition"], ["offset"]),
        keyed(journal.batch_counts().collect(), ["batch_id"], ["upserts", "partitions"]),
    )


@pytest.fixture()
def small_levels(monkeypatch):
    monkeypatch.setattr(journals, "MERGE_BATCHES", 2)
    monkeypatch.setattr(journals, "MERGE_SNAPSHOTS", 2)


def test_folders_stay_few_and_nothing_is_lost(spark, scratch, small_levels):
    merging = DailyTotalsJournal(spark, os.path.join(scratch, "merging"), topics=["t"])
    stored = spark.createDataFrame([(1, DAY.date(), 100.0), (2, DAY.date(), None)], "store_id int, date date, total_sales_price double")
    merging.initialize(totals=stored)
    levels = []
    for number in range(13):
        merging.commit(messages(spark, range(number * 3, number * 3 + 4), store=1 + number % 2), number)
        levels.append([level for level, _ in merging._current()["folders"]])
    assert max(map(len, levels)) <= 4 and max(map(max, levels)) >= 2
    # Replaced folders are gone but for those of the last merge, which reports may still read.
    assert len(os.listdir(os.path.join(scratch, "merging", "data"))) <= 8
    assert len([f for f in os.listdir(os.path.join(scratch, "merging", "generations")) if f.endswith(".json")]) <= 2
    want = {(1, DAY.date()): 100.0, (2, DAY.date()): None}
    for offset in range(40):
        number = max(0, (offset - 1) // 3)
        key = (1 + number % 2, (DAY + dt.timedelta(days=offset % 3)).date())
        want[key] = None if want.get(key, 0) is None else want.get(key, 0) + offset
    again = DailyTotalsJournal(spark, merging.root, topics=["t"])
    assert state(merging) == state(again)
    assert state(again)[0] == want and state(again)[1] == {("t", 0): 40}
    again.commit(messages(spark, range(40)), 99)
    assert state(again)[0] == want


@pytest.mark.parametrize("step", ["_append", "_publish_generation", "write_text", "remove_own"])
def test_a_merge_that_dies_changes_nothing(spark, scratch, small_levels, monkeypatch, step):
    journal = DailyTotalsJournal(spark, os.path.join(scratch, "journal"), topics=["t"])
    for number in range(4):
        journal.commit(messages(spark, [number]), number)
    before = state(journal)

    def die(*args, **kwargs):
        raise RuntimeError("drill")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="drill"):
        patch.setattr(*((journal, step, die) if step.startswith("_") else (journals, step, die)))
        journal.merge_when_due()
    assert state(DailyTotalsJournal(spark, journal.root, topics=["t"])) == before
    journal.refresh()
    journal.commit(messages(spark, range(6)), 4)
    assert state(journal)[0] == {(1, (DAY + dt.timedelta(days=d)).date()): float(d + d + 3) for d in range(3)}


def test_running_state_grows_with_keys_and_gaps_only(spark, scratch, small_levels):
    journal = RunningStoreTotals(spark, os.path.join(scratch, "running"))
    for number, offsets in enumerate([range(0, 50), range(50, 100), range(120, 150), range(90, 121), range(0, 3)]):
        journal.commit(messages(spark, offsets), number)
    journal.compact()
    assert state(journal)[0] == {1: float(sum(range(150)))}
    # One total and one range of consumed offsets.
    assert journal.rows().count() == 2


def test_changed_totals_and_articles(spark, scratch):
    journal = RunningStoreTotals(spark, os.path.join(scratch, "stores"))
    journal.commit(messages(spark, [5]), 0)
    journal.commit(messages(spark, [7], partition=1, store=2), 1)
    assert keyed(journal.changed_totals(1).collect(), ["store_id"], ["total_sales_price"]) == {2: 7.0}
    receipt = b'{"store_id": 1, "customer_id": 0, "receipt_id": 1, "items": [{"item_id": 8, "quantity": 1, "total_price_paid": 2}, {"item_id": 8, "quantity": 1, "total_price_paid": 3}]}'
    articles = RunningItemTotals(spark, os.path.join(scratch, "articles"))
    articles.commit(spark.createDataFrame([("t", 0, 0, DAY, None, receipt)], ENVELOPE), 0)
    assert state(articles)[0] == {8: 5.0}


def test_totals_and_offsets_are_dropped_together(spark, scratch):
    first = DailyTotalsJournal(spark, os.path.join(scratch, "first"), topics=["t"])
    other = DailyTotalsJournal(spark, os.path.join(scratch, "other"), topics=["t"])
    for journal in (first, other):
        journal.commit(messages(spark, range(4)), 0)
    kept = state(other)
    assert first.drop() == [] and not first.exists() and os.listdir(os.path.join(first.root, "data")) == []
    assert state(DailyTotalsJournal(spark, first.root, topics=["t"])) == ({}, {}, {})
    assert state(other) == kept
    # What another run wrote is hidden, but left in place.
    later = DailyTotalsJournal(spark, other.root, topics=["t"])
    assert [os.path.exists(path) for path in later.drop()] == [True]
    assert not later.exists() and state(later) == ({}, {}, {})


def test_processing_date_is_that_of_the_batch(spark, scratch):
    journal = DailyTotalsJournal(spark, os.path.join(scratch, "journal"), topics=["t"], sales_date=processing_date())
    begun = F.lit("2026-12-31T23:59:00Z").cast("timestamp")
    journal.commit(messages(spark, [1, 2]).withColumn(BATCH_TIME, begun), 0)
    assert state(journal)[0] == {(1, dt.date(2026, 12, 31)): 3.0}


def test_quarantined_messages_count_as_consumed(spark, scratch):
    log = read_log(spark, data_dir("sf0.001"))
    bad = batch.quarantine_bad_messages(spark, data_dir("sf0.001"), out=scratch).count()
    later = DailyTotalsJournal(spark, scratch, topics=None)
    assert bad and later.unread(log).count() == 0
    later.commit(log, 1)
    rows = later.quarantine().collect()
    assert len(rows) == bad and {r.batch_id for r in rows} == {0}
