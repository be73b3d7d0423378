"""Unusable messages repaired, published again and accepted by the totals jobs."""

from __future__ import annotations

import json
import os

import pytest

import brute_force as bf
from helpers import assert_keyed_close, data_dir, keyed
from storeledger.operators import totals
from storeledger.operators.messages import quarantined_messages
from storeledger.operators.repairs import repaired_messages
from storeledger.plans import publishing
from storeledger.sources.tables import read_log

# Broken on purpose: each value shows one way in which a till may write a field.
MADE_UP = {
    b'{"store_id": " +07\\t", "items": []} tail': (7, 0.0),
    b'{"store_id": 7.9, "items": [{"total_price_paid": "1e1", "item_id": "x"}, {"total_price_paid": 2}]}': (7, 12.0),
    b'{"store_id": -0.5, "items": [{"total_price_paid": " .5 "}]}': (0, 0.5),
    b'{"store_id": 2147483648, "items": []}': None,
    b'{"store_id": "3.0", "items": []}': None,
    b'{"store_id": true, "items": []}': None,
    b'{"store_id": "1", "items": [1]}': None,
    b'{"store_id": "1", "items": [null]}': None,
    b'{"store_id": "1"}': None,
    b'{"store_id": 1, "items": [{"total_price_paid": null}]}': None,
    b'{"store_id": 1, "items": [{"total_price_paid": "1,5"}]}': None,
    b'{"items": [{"total_price_paid": "1"}], "store_id": "1"': None,
}


def coerced(value, from_text):
    if type(value) is str:
        return from_text(value)
    return value if type(value) in (int, float) else None


def plain_repair(value):
    """(store, total) of a message that can be repaired, by the rules for text numbers."""
    why, receipt = bf.decode(value)
    items = (receipt or {}).get("items")
    if why or bf.first_reason(value, "usable") is None or not isinstance(items, list):
        return None
    if any(not isinstance(i, dict) for i in items):
        return None
    store = coerced(receipt.get("store_id"), lambda t: bf.coerce_whole(t, bf.INT32))
    prices = [coerced(i.get("total_price_paid"), bf.coerce_price) for i in items]
    if store is None or not bf.INT32[0] <= int(store) <= bf.INT32[1] or None in prices:
        return None
    return int(store), float(sum(prices))


def test_types_that_can_be_repaired(spark):
    rows = [("t", 0, i, None, None, value) for i, value in enumerate(MADE_UP)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = repaired_messages(quarantined_messages(log)).collect()
    assert {r.offset: (r.store_id, r.receipt_total) for r in got} == {
        i: want for i, want in enumerate(MADE_UP.values()) if want
    }
    assert [plain_repair(value) for value in MADE_UP] == list(MADE_UP.values())
    assert json.loads(next(bytes(r.value) for r in got if r.offset == 1)) == {
        "store_id": 7,
        "items": [{"item_id": "x", "total_price_paid": 10.0}, {"total_price_paid": 2.0}],
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovered_messages_count_in_totals(spark, scratch, scale):
    log = read_log(spark, data_dir(scale))
    rows = bf.distinct_messages(log.collect())
    want = {(r["topic"], r["partition"], r["offset"]): plain_repair(r["value"]) for r in rows}
    want = {name: repaired for name, repaired in want.items() if repaired}
    for _ in range(2):
        got = publishing.recover_quarantined_receipts(spark, data_dir(scale), out=scratch)
        names = ["topic", "partition", "offset"]
        assert_keyed_close(keyed(got.collect(), names, ["store_id", "receipt_total"]), want)
    sent = spark.read.parquet(os.path.join(scratch, "topics", "*"))
    assert sent.count() == len(want)
    by_store = {}
    for store, total in want.values():
        by_store[store] = by_store.get(store, 0.0) + total
    assert_keyed_close(keyed(totals.daily_totals(sent).groupBy("store_id").sum("total_sales_price").collect(), ["store_id"], ["sum(total_sales_price)"]), by_store)
    bad = sum(bf.first_reason(r["value"], "usable") is not None for r in rows)
    aside = spark.read.parquet(os.path.join(scratch, "quarantine")).dropDuplicates(names)
    assert aside.count() == bad - len(want)
