"""Property tests: batch splits, encode/decode round trips, stream and batch agreement."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import assert_keyed_close, keyed
from storeledger.operators import articles, stored, totals
from storeledger.schemas import ENVELOPE

DAY0 = dt.datetime(2026, 11, 1, 0, 0, 0)

item = st.fixed_dictionaries({
    "item_id": st.integers(1, 100),
    "quantity": st.integers(1, 10),
    "total_price_paid": st.one_of(
        st.integers(-50, 500), st.floats(-50, 500, allow_nan=False, allow_infinity=False)
    ),
})
receipt = st.fixed_dictionaries({
    "store_id": st.integers(1, 20),
    "customer_id": st.integers(0, 100_000),
    "receipt_id": st.integers(1, 10**12),
    "items": st.lists(item, max_size=10),
})
messages = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 5), receipt), min_size=1, max_size=25
)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _log(spark, msgs):
    rows = [
        ("t", part, i, DAY0 + dt.timedelta(days=day), None, json.dumps(r).encode())
        for i, (part, day, r) in enumerate(msgs)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


@SETTINGS
@given(msgs=messages, cut=st.integers(0, 25))
def test_any_split_merges_to_the_whole(spark, msgs, cut):
    log = _log(spark, msgs)
    empty = spark.createDataFrame([], "store_id int, date date, total_sales_price double")
    whole = stored.additive_merge(empty, totals.daily_totals(log))
    first, second = log.where(f"offset < {cut}"), log.where(f"offset >= {cut}")
    halves = stored.additive_merge(
        stored.additive_merge(empty, totals.daily_totals(first)), totals.daily_totals(second)
    )
    cols = ["store_id", "date"]
    assert_keyed_close(keyed(halves.collect(), cols, ["total_sales_price"]),
                       keyed(whole.collect(), cols, ["total_sales_price"]))


@SETTINGS
@given(msgs=messages)
def test_encode_then_decode_is_identity(spark, msgs):
    log = _log(spark, msgs)
    decoded = articles.decode_receipts(log)
    encoded = articles.encode_receipts(decoded).join(
        log.select("topic", "partition", "offset", "timestamp"), ["topic", "partition", "offset"]
    )
    again = articles.decode_receipts(encoded)
    key = ["topic", "partition", "offset"]
    vals = ["store_id", "customer_id", "receipt_id", "items"]
    assert keyed(again.collect(), key, vals) == keyed(decoded.collect(), key, vals)
    assert decoded.count() == len(msgs)


@SETTINGS
@given(msgs=messages)
def test_daily_totals_add_up_to_store_totals(spark, msgs):
    log = _log(spark, msgs)
    daily = totals.daily_totals(log).groupBy("store_id").sum("total_sales_price")
    by_store = keyed(daily.collect(), ["store_id"], ["sum(total_sales_price)"])
    store = keyed(totals.store_totals(log).collect(), ["store_id"], ["total_sales_price"])
    # Stores with only empty receipts have a 0.0 daily row but no store total.
    assert_keyed_close({k: v for k, v in by_store.items() if k in store}, store)
    assert all(v == 0.0 for k, v in by_store.items() if k not in store)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(msgs=messages, slices=st.integers(1, 4), files_per_batch=st.integers(1, 3))
def test_daily_stream_any_split_equals_batch(spark, tmp_path_factory, msgs, slices, files_per_batch):
    from storeledger.sinks.journal import DailyTotalsJournal
    from storeledger.sinks.log_files import write_log_files
    from storeledger.sources.log_stream import read_log_stream
    from storeledger.streaming.daily import DailyTotalsJob

    ws = str(tmp_path_factory.mktemp("split"))
    log = _log(spark, msgs)
    write_log_files(log, f"{ws}/log", slices=slices)
    journal = DailyTotalsJournal(spark, f"{ws}/journal", topics=["t"])
    stream = read_log_stream(spark, f"{ws}/log", max_files_per_trigger=files_per_batch)
    DailyTotalsJob(journal).start(stream, f"{ws}/ckpt", trigger={"availableNow": True}).awaitTermination()
    cols = ["store_id", "date"]
    assert_keyed_close(
        keyed(journal.sales().collect(), cols, ["total_sales_price"]),
        keyed(totals.daily_totals(log).collect(), cols, ["total_sales_price"]),
    )
