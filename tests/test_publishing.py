"""Exports published to a topic in use: nothing is lost, repeated or renamed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from helpers import assert_keyed_close, data_dir, keyed
from storeledger.plans import publishing
from storeledger.schemas import ENVELOPE
from storeledger.sinks.topics import TopicPublisher, topic_folder
from storeledger.sources.tables import read_heads, read_lines, read_log, read_stored_totals

TOPIC = "t"


def receipts(spark, keys):
    rows = [(s, r, TOPIC, f"{s}/{r}".encode(), dt.datetime(2026, 11, 2)) for s, r in keys]
    return spark.createDataFrame(rows, "store_id int, receipt_id long, topic string, value binary, timestamp timestamp")


def names(spark, out):
    """Bytes by message name; copies of a name hold the same bytes."""
    rows = {tuple(r) for r in spark.read.parquet(topic_folder(out, TOPIC)).select("partition", "offset", "value").collect()}
    got = {(p, o): bytes(v).decode() for p, o, v in rows}
    assert len(got) == len(rows)
    return got


def gap_free(got, ends):
    parts = {p for p, _ in got} | set(ends)
    return all(
        sorted(o for q, o in got if q == p) == list(range(ends.get(p, 0), ends.get(p, 0) + sum(q == p for q, _ in got)))
        for p in parts
    )


def test_offsets_go_on_and_repeated_exports_add_nothing(spark, scratch):
    held = spark.createDataFrame([(TOPIC, 1, 41, None, None, b"x"), ("u", 0, 9, None, None, b"x")], ENVELOPE)
    publisher = TopicPublisher(spark, scratch, [TOPIC], partitions=2, held=held)
    first, more = [(1, i) for i in range(7)], [(1, i) for i in range(5, 12)] + [(2, 0)]
    publisher.publish(receipts(spark, first))
    before = names(spark, scratch)
    publisher.publish(receipts(spark, more))
    after = names(spark, scratch)
    assert before.items() <= after.items() and gap_free(before, {1: 42}) and gap_free(after, {1: 42})
    assert sorted(after.values()) == sorted({f"{s}/{r}" for s, r in first + more})
    again = TopicPublisher(spark, scratch, [TOPIC], partitions=2, held=held)
    for repeated in (first, more, []):
        again.publish(receipts(spark, repeated))
    assert names(spark, scratch) == after
    assert keyed(again.published().collect(), ["store_id", "receipt_id"], ["export"])[(2, 0)] == 2


@pytest.mark.parametrize("step", ["assign_dense_offsets", "write_text", "write_log_files"])
def test_an_export_that_dies_is_finished_by_the_next(spark, scratch, monkeypatch, step):
    from storeledger.sinks import topics

    publisher = TopicPublisher(spark, scratch, [TOPIC], partitions=2)
    publisher.publish(receipts(spark, [(1, 1), (1, 2)]))

    def die(*args, **kwargs):
        raise RuntimeError("drill")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="drill"):
        patch.setattr(topics, step, die)
        publisher.publish(receipts(spark, [(1, 3), (1, 4), (1, 5)]))
    publisher.publish(receipts(spark, [(1, 3), (1, 4), (1, 5), (1, 6)]))
    got = names(spark, scratch)
    assert gap_free(got, {}) and sorted(got.values()) == [f"1/{i}" for i in range(1, 7)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_further_exports_to_a_topic_in_use(spark, scratch, scale):
    folder = data_dir(scale)
    heads, lines = read_heads(spark, folder).collect(), read_lines(spark, folder).collect()
    sold = {(h["store_id"], h["receipt_id"]): h["sold_at"] for h in heads}
    early = dt.datetime(2026, 12, 1)
    got = publishing.publish_further_exports(spark, folder, out=scratch).collect()
    want = {
        key: (1 if sold[key] and sold[key] < early else 2, sum(i["total_price_paid"] for i in receipt["items"]))
        for key, receipt in bf.publishable(heads, lines).items()
    }
    assert_keyed_close(keyed(got, ["store_id", "receipt_id"], ["export", "receipt_total"]), want)
    log = read_log(spark, folder).where("topic = 'sales_receipts'").groupBy("partition").agg(F.max("offset"))
    ends = {partition: last + 1 for partition, last in log.collect()}
    for partition in {r["partition"] for r in got}:
        mine = sorted((r["offset"], r["export"]) for r in got if r["partition"] == partition)
        first = ends.get(partition, 0)
        assert [o for o, _ in mine] == list(range(first, first + len(mine)))
        assert [e for _, e in mine] == sorted(e for _, e in mine)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exports_reach_the_stored_totals_once(spark, scratch, scale):
    folder = data_dir(scale)
    heads, lines = read_heads(spark, folder).collect(), read_lines(spark, folder).collect()
    sold = {(h["store_id"], h["receipt_id"]): h["sold_at"] for h in heads}
    want = {(r["store_id"], r["date"]): r["total_sales_price"] for r in read_stored_totals(spark, folder).collect()}
    for key, receipt in bf.publishable(heads, lines).items():
        if sold[key]:
            day = (key[0], sold[key].date())
            stored = want.get(day, 0.0)
            want[day] = None if stored is None else stored + sum(i["total_price_paid"] for i in receipt["items"])
    for _ in range(2):
        got = publishing.export_to_daily_totals(spark, folder, out=scratch)
        assert_keyed_close(keyed(got.collect(), ["store_id", "date"], ["total_sales_price"]), want)


def test_nothing_to_publish(spark, scratch):
    for table, rows in (("receipt_heads", read_heads), ("receipt_lines", read_lines)):
        rows(spark, data_dir("sf0.001")).limit(0).write.parquet(os.path.join(scratch, "in", f"{table}.parquet"))
    folder = os.path.join(scratch, "in")
    assert publishing.publish_receipts(spark, folder).count() == 0
    assert publishing.publish_and_read_back(spark, folder).count() == 0
