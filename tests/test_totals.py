"""Totals over the receipt log against the plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

import brute_force as bf
from helpers import assert_keyed_close, data_dir, keyed
from storeledger.operators import articles, messages, totals
from storeledger.plans import batch
from storeledger.schemas import ENVELOPE
from storeledger.sources.tables import read_log, read_stored_offsets, read_stored_totals

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def log_and_rows(request, spark):
    log = read_log(spark, data_dir(request.param))
    return log, log.collect()


def test_store_totals(log_and_rows):
    log, rows = log_and_rows
    got = keyed(totals.store_totals(log).collect(), ["store_id"], ["total_sales_price"])
    assert_keyed_close(got, bf.store_totals(rows))


def test_daily_totals(log_and_rows):
    log, rows = log_and_rows
    got = keyed(totals.daily_totals(log).collect(), ["store_id", "date"], ["total_sales_price"])
    assert_keyed_close(got, bf.daily_totals(rows))


def test_flatten_items(log_and_rows):
    log, rows = log_and_rows
    got = keyed(
        messages.flatten_items(log).collect(),
        ["topic", "partition", "offset", "pos"],
        ["store_id", "total_price_paid"],
    )
    assert_keyed_close(got, bf.flatten_items(rows))


def test_receipt_totals(log_and_rows):
    log, rows = log_and_rows
    got = keyed(
        messages.receipt_totals(log).collect(),
        ["topic", "partition", "offset"],
        ["store_id", "receipt_total"],
    )
    assert_keyed_close(got, bf.receipt_totals(rows))


def test_partition_store_totals(log_and_rows):
    log, rows = log_and_rows
    got = keyed(
        totals.partition_store_totals(log).collect(),
        ["topic", "partition", "store_id", "date"],
        ["total_sales_price"],
    )
    assert_keyed_close(got, bf.partition_store_totals(rows))


def test_totals_by_topic_add_up_to_store_totals(log_and_rows):
    log, rows = log_and_rows
    got = keyed(
        totals.store_totals_by_topic(log).collect(), ["topic", "store_id"], ["total_sales_price"]
    )
    assert_keyed_close(got, bf.store_totals_by_topic(rows))
    summed = {}
    for (_, store), value in got.items():
        summed[store] = summed.get(store, 0.0) + value
    assert_keyed_close(summed, bf.store_totals(rows))


def test_receipt_counts(log_and_rows):
    log, rows = log_and_rows
    got = keyed(
        totals.store_day_receipt_counts(log).collect(),
        ["store_id", "date"],
        ["receipts", "items", "empty_receipts"],
    )
    assert_keyed_close(got, bf.store_day_receipt_counts(rows))


def test_batch_write_counts(log_and_rows):
    log, rows = log_and_rows
    got = keyed(totals.batch_write_counts(log).collect(), ["topic", "partition"], ["upserts"])
    assert_keyed_close(got, bf.batch_write_counts(rows))


def test_json_report_parses_back_to_store_totals(log_and_rows):
    log, rows = log_and_rows
    report = totals.store_totals_json(log).collect()
    assert len(report) == 1
    text = report[0]["report"]
    parsed = json.loads(text)
    assert [e["store_id"] for e in parsed] == sorted(e["store_id"] for e in parsed)
    assert text.startswith("[ {") or text.startswith("[\n  {")
    got = {e["store_id"]: e["total_sales_price"] for e in parsed}
    assert_keyed_close(got, bf.store_totals(rows))


def test_item_sales_totals(log_and_rows):
    log, rows = log_and_rows
    got = keyed(
        articles.item_sales_totals(log).collect(), ["item_id"], ["units", "sales", "receipts"]
    )
    assert_keyed_close(got, bf.item_sales_totals(rows))


def test_customer_spend(log_and_rows):
    log, rows = log_and_rows
    got = keyed(articles.customer_spend(log).collect(), ["customer_id"], ["receipts", "spend"])
    assert_keyed_close(got, bf.customer_spend(rows))


def test_decode_and_encode_round_trip(spark, log_and_rows):
    log, rows = log_and_rows
    decoded = articles.decode_receipts(log)
    got = {
        (r["topic"], r["partition"], r["offset"]): (
            r["store_id"],
            r["customer_id"],
            r["receipt_id"],
            [(i["item_id"], i["quantity"], i["total_price_paid"]) for i in r["items"]],
        )
        for r in decoded.collect()
    }
    assert_keyed_close(got, bf.decoded_receipts(rows))
    # Encoding then decoding gives the same receipts, with exactly the receipt fields.
    encoded = articles.encode_receipts(decoded)
    for r in encoded.limit(50).collect():
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert set(obj) == {"store_id", "customer_id", "receipt_id", "items"}
        assert all(set(i) == {"item_id", "quantity", "total_price_paid"} for i in obj["items"])
    again = articles.decode_receipts(encoded.join(log.select("topic", "partition", "offset", "timestamp").dropDuplicates(["topic", "partition", "offset"]), ["topic", "partition", "offset"]))
    round_trip = {
        (r["topic"], r["partition"], r["offset"]): (
            r["store_id"],
            r["customer_id"],
            r["receipt_id"],
            [(i["item_id"], i["quantity"], i["total_price_paid"]) for i in r["items"]],
        )
        for r in again.collect()
    }
    assert_keyed_close(round_trip, got)


def test_decimal_amounts_sum_to_the_cent(spark):
    # Made-up prices whose double sum is not exact.
    rows = [("t", 0, i, __import__("datetime").datetime(2026, 11, 1), None,
             b'{"store_id": 1, "items": [{"total_price_paid": 0.1}, {"total_price_paid": 0.2}]}')
            for i in range(10)]
    from storeledger.schemas import ENVELOPE

    log = spark.createDataFrame(rows, ENVELOPE)
    exact = totals.store_totals(log, amount_type="decimal(18,2)").first()["total_sales_price"]
    assert exact == 3.0
    assert abs(totals.store_totals(log).first()["total_sales_price"] - 3.0) < 1e-9


def test_landed_logs_skip_the_name_shuffle(spark, log_and_rows, tmp_path):
    log, rows = log_and_rows
    folder = str(tmp_path / "landed")
    log.dropDuplicates(["topic", "partition", "offset"]).repartition(4).write.parquet(folder)
    landed = spark.read.parquet(folder)
    fast = totals.store_totals(landed, names_unique=True)
    got = keyed(fast.collect(), ["store_id"], ["total_sales_price"])
    assert_keyed_close(got, bf.store_totals(rows))
    plan = fast._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2
    # No name dedupe: only the final aggregate shuffles.
    assert "first(" not in plan
    daily = keyed(
        totals.daily_totals(landed, names_unique=True).collect(), ["store_id", "date"], ["total_sales_price"]
    )
    assert_keyed_close(daily, bf.daily_totals(rows))
    items = keyed(
        articles.item_sales_totals(landed, names_unique=True).collect(),
        ["item_id"],
        ["units", "sales", "receipts"],
    )
    assert_keyed_close(items, bf.item_sales_totals(rows))


def test_customer_retention(log_and_rows):
    log, rows = log_and_rows
    got = keyed(articles.customer_retention(log).collect(), ["cohort", "weeks_later"], ["customers", "spend"])
    assert_keyed_close(got, bf.customer_retention(rows))


def test_items_bought_together(spark):
    log = read_log(spark, data_dir("sf0.001"))
    got = keyed(articles.items_bought_together(log).collect(), ["item_a", "item_b"], ["receipts", "lift"])
    assert_keyed_close(got, bf.items_bought_together(log.collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restated_days_hold_what_was_consumed(spark, scale):
    folder = data_dir(scale)
    first, last = dt.date(2026, 11, 1), dt.date(2026, 11, 19)
    ends = {(r["topic"], r["partition"]): r["offset"] for r in read_stored_offsets(spark, folder).collect()}
    consumed = [
        r for r in read_log(spark, folder).collect() if r["offset"] < (ends.get((r["topic"], r["partition"])) or 0)
    ]
    want = {
        (r["store_id"], r["date"]): r["total_sales_price"]
        for r in read_stored_totals(spark, folder).collect()
        if not first <= r["date"] <= last
    }
    want |= {k: v for k, v in bf.daily_totals(consumed).items() if first <= k[1] <= last}
    got = batch.restate_stored_totals(spark, folder)
    assert_keyed_close(keyed(got.collect(), ["store_id", "date"], ["total_sales_price"]), want)


def test_article_totals_are_grouped_by_article_alone(spark):
    # Made-up receipts: the first holds an article twice.
    items = [[(7, 2, 1.5), (8, 1, 4.0), (7, 1, 2.5)], [(7, 1, 1.0)]]
    values = [
        json.dumps(
            {"store_id": 1, "customer_id": 1, "receipt_id": i,
             "items": [{"item_id": a, "quantity": q, "total_price_paid": p} for a, q, p in lines]}
        ).encode()
        for i, lines in enumerate(items)
    ]
    when = dt.datetime(2026, 11, 2)
    log = spark.createDataFrame([("t", 0, i, when, None, v) for i, v in enumerate([*values, values[0]])], ENVELOPE)
    log = log.union(log.where("offset = 0"))
    got = articles.item_sales_totals(log)
    assert sorted(map(tuple, got.collect())) == [(7, 7, 9.0, 3), (8, 2, 8.0, 2)]
    # Groups of a message and an article would be as many as the lines sold.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[[^]]*offset[^]]*item_id", plan)
