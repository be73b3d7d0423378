"""Stock, refunds, forecasts and anonymised receipts against plain versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

import brute_force as bf
from helpers import assert_keyed_close, data_dir, keyed
from storeledger.operators import selling, totals
from storeledger.operators.privacy import anonymise_old_receipts
from storeledger.operators.selling import articles_run_out, refunds_beyond_purchases, sales_forecast
from storeledger.sources.tables import read_log

NAME = ["topic", "partition", "offset"]
MICRO = dt.timedelta(microseconds=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark):
    table = read_log(spark, data_dir(request.param))
    return table, table.collect()


@pytest.mark.parametrize("min_sales", [10, 2])
def test_articles_run_out(log, min_sales):
    table, rows = log
    times, latest = defaultdict(set), {}
    for row, receipt in bf.fully_valid(rows):
        store = receipt["store_id"]
        latest[store] = max(latest.get(store, row["timestamp"]), row["timestamp"])
        for item in receipt["items"]:
            if item["quantity"] > 0 and item["total_price_paid"] > 0:
                times[store, item["item_id"]].add(row["timestamp"])
    want = {}
    for (store, item), sold in times.items():
        sold = sorted(sold)
        pause = max(((b - a) // MICRO for a, b in zip(sold, sold[1:])), default=None)
        silent = (latest[store] - sold[-1]) // MICRO
        if len(sold) >= min_sales and silent > pause:
            want[store, item] = (len(sold), sold[-1], pause, silent)
    columns = ["sales", "last_sale", "longest_pause_us", "silent_us"]
    assert keyed(articles_run_out(table, min_sales).collect(), ["store_id", "item_id"], columns) == want


def test_copies_of_a_receipt_meet_without_their_prices(log, monkeypatch):
    kept = []
    monkeypatch.setattr(selling, "checkpointed", lambda df: kept.append(df) or df)
    articles_run_out(log[0])
    # Copies meet in an aggregate; whole lines in it would make each task sort most of the log.
    plan = kept[0]._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate [" in line)
    assert "articles" in grouped and "items" not in grouped


def test_refunds_beyond_purchases(log):
    table, rows = log
    nets = defaultdict(list)
    for row, receipt in bf.fully_valid(rows):
        if receipt["customer_id"]:
            net = defaultdict(float)
            for item in receipt["items"]:
                net[item["item_id"]] += item["total_price_paid"]
            name = tuple(row[c] for c in NAME)
            for item, amount in net.items():
                nets[receipt["customer_id"], item].append((row["timestamp"], name, receipt["store_id"], amount))
    want = {}
    for (customer, item), changes in nets.items():
        balance = 0.0
        for _, name, store, net in sorted(changes):
            balance += net
            if net < -0.005 and balance < -0.005:
                want[*name, item] = (store, customer, -net, min(-net, -balance))
    columns = ["store_id", "customer_id", "refund", "uncovered"]
    assert want
    assert_keyed_close(keyed(refunds_beyond_purchases(table).collect(), [*NAME, "item_id"], columns), want)


def test_forecast_beats_repeating_last_week(spark):
    table, day = read_log(spark, data_dir("sf0.1")), dt.date(2026, 12, 25)
    daily = keyed(totals.daily_totals(table).collect(), ["store_id", "date"], ["total_sales_price"])
    got = keyed(sales_forecast(table, str(day)).collect(), ["store_id", "date"], ["expected_sales"])
    stores = {store for store, date in daily if date < day}
    assert set(got) == {(store, day + dt.timedelta(days=i)) for store in stores for i in range(7)}
    actual = {key: daily.get(key, 0.0) for key in got}
    repeated = sum(abs(daily.get((s, d - dt.timedelta(days=7)), 0.0) - actual[s, d]) for s, d in got)
    assert sum(abs(got[key] - actual[key]) for key in got) <= 0.9 * repeated
    earlier = sales_forecast(table.where(f"timestamp < '{day}'"), str(day))
    assert_keyed_close(keyed(earlier.collect(), ["store_id", "date"], ["expected_sales"]), got)


def test_old_receipts_lose_their_customers(log):
    table, rows = log
    once = anonymise_old_receipts(table, "2026-12-01")
    got = {tuple(r[c] for c in NAME): r for r in once.collect()}
    kept = {"store_id", "customer_id", "receipt_id", "items"}
    assert len(got) == len(bf.distinct_messages(rows))
    for row in bf.distinct_messages(rows):
        new = got[tuple(row[c] for c in NAME)]
        assert (new["timestamp"], new["key"]) == (row["timestamp"], row["key"])
        if row["timestamp"].date() >= dt.date(2026, 12, 1):
            assert new["value"] == row["value"]
        elif bf.first_reason(row["value"], "usable"):
            assert new["value"] is None
        else:
            receipt = {k: v for k, v in bf.decode(row["value"])[1].items() if k in kept}
            fields = ("item_id", "quantity", "total_price_paid")
            receipt["items"] = [{k: v for k, v in i.items() if k in fields} for i in receipt["items"]]
            assert json.loads(bytes(new["value"])) == receipt | {"customer_id": 0}
    again = anonymise_old_receipts(once, "2026-12-01").collect()
    assert len(again) == len(got) and all(r == got[tuple(r[c] for c in NAME)] for r in again)
    want = keyed(totals.daily_totals(table).collect(), ["store_id", "date"], ["total_sales_price"])
    assert_keyed_close(keyed(totals.daily_totals(once).collect(), ["store_id", "date"], ["total_sales_price"]), want)
