"""Stored daily totals: additive merge, reconciliation and resuming from stored offsets."""

from __future__ import annotations

import datetime as dt

import pytest

import brute_force as bf
from helpers import assert_keyed_close, data_dir, keyed
from storeledger.operators import offsets, stored, totals
from storeledger.sources.tables import read_log, read_stored_offsets, read_stored_totals

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return data_dir(request.param)


def _sum_nullable(a, b):
    return None if a is None or b is None else a + b


def test_additive_upsert_adds_keeps_and_keeps_nulls(spark, folder):
    log, table = read_log(spark, folder), read_stored_totals(spark, folder)
    got = keyed(
        stored.additive_upsert(log, table).collect(), ["store_id", "date"], ["total_sales_price"]
    )
    want = {(r["store_id"], r["date"]): r["total_sales_price"] for r in table.collect()}
    for key, delta in bf.daily_totals(log.collect()).items():
        want[key] = _sum_nullable(want[key], delta) if key in want else delta
    assert_keyed_close(got, want)


def test_additive_upsert_in_two_halves_equals_whole(spark, folder):
    log, table = read_log(spark, folder), read_stored_totals(spark, folder)
    first = log.where("timestamp < TIMESTAMP'2026-11-15 00:00:00'")
    second = log.where("timestamp >= TIMESTAMP'2026-11-15 00:00:00'")
    halves = stored.additive_merge(
        stored.additive_merge(table, totals.daily_totals(first)), totals.daily_totals(second)
    )
    whole = stored.additive_upsert(log, table)
    cols = ["store_id", "date"]
    assert_keyed_close(
        keyed(halves.collect(), cols, ["total_sales_price"]),
        keyed(whole.collect(), cols, ["total_sales_price"]),
    )


def test_reconcile(spark, folder):
    log, table = read_log(spark, folder), read_stored_totals(spark, folder)
    got = keyed(
        stored.reconcile_stored_totals(log, table).collect(),
        ["store_id", "date"],
        ["stored_total", "log_total", "difference"],
    )
    stored_map = {(r["store_id"], r["date"]): r["total_sales_price"] for r in table.collect()}
    log_map = bf.daily_totals(log.collect())
    want = {}
    for key in set(stored_map) | set(log_map):
        s, lg = stored_map.get(key), log_map.get(key)
        want[key] = (s, lg, None if s is None or lg is None else s - lg)
    assert_keyed_close(got, want)


def test_sales_for_date_default_is_today(spark, folder):
    table = read_stored_totals(spark, folder)
    assert stored.sales_for_date(table).count() == table.where("date = current_date()").count()
    rows = stored.sales_for_date(table, dt.date(2026, 11, 10)).collect()
    assert len(rows) == table.where("date = DATE'2026-11-10'").count()


def test_resume_reads_unread_only(spark, folder):
    log, offs = read_log(spark, folder), read_stored_offsets(spark, folder)
    got = {tuple(r) for r in offsets.resume_from_offsets(log, offs).collect()}
    stored_pos = {(r["topic"], r["partition"]): r["offset"] for r in offs.collect()}
    want = set()
    for r in log.collect():
        if r["topic"] not in ("sales_receipts", "kiosk_receipts"):
            continue
        pos = stored_pos.get((r["topic"], r["partition"]))
        if pos is None or r["offset"] >= pos:
            want.add((r["topic"], r["partition"], r["offset"]))
    assert got == want
