"""Results stay exact when one key, one message or one payload dominates the log."""

from __future__ import annotations

import datetime as dt
import json

import brute_force as bf
from helpers import assert_keyed_close, keyed
from storeledger.operators import audits, offsets, totals
from storeledger.schemas import ENVELOPE

T0 = dt.datetime(2026, 11, 5, 9, 0, 0)


def _skewed_log(spark):
    # Made-up receipts: store 1 holds most messages, one message is landed 300
    # times, one payload is resent 200 times, and a few late and odd rows mix in.
    rows = []
    hot_payload = json.dumps({"store_id": 1, "items": [{"total_price_paid": 1.25}]}).encode()
    for off in range(2000):
        store = 1 if off % 10 else 2 + off % 7
        value = json.dumps({"store_id": store, "items": [{"total_price_paid": off / 100.0}]}).encode()
        rows.append(("sales_receipts", 0, off, T0 + dt.timedelta(minutes=off), None, value))
    copy = rows[5]
    rows.extend([copy] * 299)
    for i in range(200):
        rows.append(("kiosk_receipts", 1, 10 + 3 * i, T0 + dt.timedelta(minutes=i), None, hot_payload))
    rows.append(("kiosk_receipts", 1, 9000, T0 - dt.timedelta(days=2), None, b"{broken"))
    rows.append(("kiosk_receipts", 1, 9001, T0, None, None))
    return spark.createDataFrame(rows, ENVELOPE), rows


def _as_rows(rows):
    keys = ["topic", "partition", "offset", "timestamp", "key", "value"]
    return [dict(zip(keys, r)) for r in rows]


def test_totals_under_skew(spark):
    log, raw = _skewed_log(spark)
    plain = _as_rows(raw)
    got = keyed(totals.store_totals(log).collect(), ["store_id"], ["total_sales_price"])
    assert_keyed_close(got, bf.store_totals(plain))
    daily = keyed(totals.daily_totals(log).collect(), ["store_id", "date"], ["total_sales_price"])
    assert_keyed_close(daily, bf.daily_totals(plain))


def test_audits_under_skew(spark):
    log, _ = _skewed_log(spark)
    copies = keyed(audits.duplicate_landings(log).collect(), ["topic", "partition", "offset"], ["copies"])
    assert copies == {("sales_receipts", 0, 5): 300}
    resent = audits.resent_receipts(log).collect()
    # 199 later copies of the hot payload, plus sales offset 125, whose receipt
    # (store 1, one line of 1.25) encodes to the very same bytes.
    assert len(resent) == 200
    assert ("sales_receipts", 0, 125) in {(r["topic"], r["partition"], r["offset"]) for r in resent}
    assert {(r["first_topic"], r["first_partition"], r["first_offset"]) for r in resent} == {
        ("kiosk_receipts", 1, 10)
    }
    ranges = keyed(
        offsets.offset_ranges(log).collect(), ["topic", "partition"], ["first_offset", "until_offset", "messages"]
    )
    assert ranges[("sales_receipts", 0)] == (0, 2000, 2000)
    gaps = offsets.offset_gaps(log, block=64).collect()
    assert len(gaps) == 199 + 1
    late = keyed(audits.late_messages(log, block=64).collect(), ["topic", "partition", "offset"], ["lateness_us"])
    assert ("kiosk_receipts", 1, 9000) in late
