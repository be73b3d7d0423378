"""Message validation against the plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import data_dir
from brute_force import first_reason
from storeledger.operators import messages
from storeledger.schemas import ENVELOPE
from storeledger.sources.tables import read_log

TS = dt.datetime(2026, 11, 1, 12, 0, 0)

# Hand-made message values covering each rule; made up for the test.
CASES = [
    b'{"store_id": 1, "customer_id": 5, "receipt_id": 7, "items": [{"item_id": 1, "quantity": 2, "total_price_paid": 3.5}]}',
    b'{"store_id": "1", "items": []}',
    b'{"store_id": 1.0, "items": []}',
    b'{"store_id": 2147483648, "items": []}',
    b'{"items": []}',
    b'{"store_id": null, "items": []}',
    b'{"store_id": 1}',
    b'{"store_id": 1, "items": {"a": 1}}',
    b'{"store_id": 1, "items": [1, 2]}',
    b'{"store_id": 1, "items": [null]}',
    b'{"store_id": 1, "items": [{"total_price_paid": "5"}]}',
    b'{"store_id": 1, "items": [{"total_price_paid": "NaN"}]}',
    b'{"store_id": 1, "items": [{"total_price_paid": NaN}]}',
    b'{"store_id": 1, "items": [{"total_price_paid": null}]}',
    b'{"store_id": 1, "customer_id": "x", "receipt_id": 1, "items": [{"item_id": 1, "quantity": 1, "total_price_paid": 5}]}',
    b'{"store_id": 1, "customer_id": 1, "receipt_id": 1, "items": [{"item_id": 1, "quantity": 1.5, "total_price_paid": 5}]}',
    b'{"store_id": 1, "customer_id": 1, "receipt_id": 1, "items": [{"quantity": 1, "total_price_paid": 5}]}',
    b'{"store_id": 1, "customer_id": 1, "items": []}',
    b'{"store_id": 1, "customer_id": 1, "receipt_id": 9223372036854775808, "items": []}',
    b'{"store_id": 1, "items": [{"total_price_paid": 5}]} trailing text',
    b'{"store_id": 1, "items": [{"total_price_paid": 5}], "note": NaN}',
    b'{"store_id": 1, "items": [{"total_price_paid": 5}',
    b"{'store_id': 1, 'items': []}",
    b"null",
    b'[{"store_id": 1, "items": []}]',
    b"",
    None,
    b"   ",
    b"\xff\xfe{}",
    b'{"store_id": 01, "items": []}',
    b'\n  {"store_id": 7,\n  "items": [ ]\n}\n',
    b'{"store_id": -3, "customer_id": 0, "receipt_id": 1, "items": [{"item_id": 2, "quantity": -1, "total_price_paid": -2.5}]}',
    b'{"store_id": true, "items": []}',
    b'{"store_id": 1, "items": [{"total_price_paid": true}]}',
    b'{"store_id": 1, "items": "none"}',
    b'{"store_id": 1, "items": [[1]]}',
    b'{"store_id": 1, "items": [{"total_price_paid": {"v": 1}}]}',
    b'{"store_id": -2147483648, "items": []}',
    b'{"store_id": 2147483647, "customer_id": -9223372036854775808, "receipt_id": 9223372036854775807, "items": []}',
    b'\xef\xbb\xbf{"store_id": 1, "items": []}',
    b'{"store_id": 1, "note": "caf\\u00e9 \xe2\x82\xac", "items": [{"total_price_paid": 1e-3}]}',
    b'{"store_id": 1, "items": [{"total_price_paid": 2E+2}]}\n\n{"store_id": "x"}',
    b'\t\r\n {"store_id": 1, "items": []}',
    b'{"store_id": 1, "items": [], }',
    b'{"store_id": 1 "items": []}',
    b'{"store_id": 1, "items": [{"total_price_paid": 1.}]}',
    b'{"store_id": 1, "items": [{"total_price_paid": -0}]}',
    b'{"store_id": 1, "items": [{"total_price_paid": .5}]}',
    b'{"store_id": 1, "items": [{"total_price_paid": +5}]}',
    b'{"store_id": 1, "customer_id": 1, "receipt_id": 2, "items": [{"item_id": 1, "quantity": 2147483648, "total_price_paid": 1}]}',
    b'{"store_id": 1, "customer_id": 1, "receipt_id": 2, "items": [{"item_id": 1.0, "quantity": 1, "total_price_paid": 1}]}',
    b'{"store_id": 1, "customer_id": 1, "receipt_id": 2, "items": [{"item_id": "1", "quantity": 1, "total_price_paid": 1}]}',
]


def _frame(spark, values):
    rows = [("t", 0, i, TS, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


@pytest.mark.parametrize("level", ["usable", "full"])
def test_reasons_on_hand_made_values(spark, level):
    got = {
        r["offset"]: r["reason"]
        for r in messages.validate_messages(_frame(spark, CASES), level).collect()
    }
    want = {i: first_reason(v, level) for i, v in enumerate(CASES)}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reasons_on_log_tables(spark, scale):
    log = read_log(spark, data_dir(scale))
    got = {
        (r["topic"], r["partition"], r["offset"]): r["reason"]
        for r in messages.validate_messages(log, "full").collect()
    }
    want = {}
    for r in log.collect():
        want[(r["topic"], r["partition"], r["offset"])] = first_reason(r["value"], "full")
    assert got == want


def test_plan_parses_each_message_once(spark):
    log = read_log(spark, data_dir("sf0.001"))
    from storeledger.operators import totals

    for df in (totals.store_totals(log), messages.flatten_items(log), messages.validate_messages(log)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        # One typed parse per row, plus the schema-less check on flagged rows.
        assert plan.count("from_json") == 2
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
