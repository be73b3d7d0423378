"""Exported receipts: assembling, validation, publishing and reading back."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

import brute_force as bf
from helpers import assert_keyed_close, data_dir, keyed
from storeledger.operators import exports
from storeledger.plans import publishing
from storeledger.sources.tables import read_heads, read_lines

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, spark):
    folder = data_dir(request.param)
    heads, lines = read_heads(spark, folder), read_lines(spark, folder)
    return folder, heads, lines, heads.collect(), lines.collect()


def test_assemble_receipts(tables):
    _, heads, lines, head_rows, line_rows = tables
    got = {
        (r["store_id"], r["receipt_id"]): (
            r["customer_id"],
            r["sold_at"],
            [tuple(i) for i in r["items"]],
        )
        for r in exports.assemble_receipts(heads, lines).collect()
    }
    want = {
        k: (
            h["customer_id"],
            h["sold_at"],
            [(ln["line_no"], ln["item_id"], ln["quantity"], ln["total_price_paid"]) for ln in lns],
        )
        for k, (h, lns) in bf.exported_receipts(head_rows, line_rows).items()
    }
    assert got == want


def test_validate_export_receipts(tables):
    _, heads, lines, head_rows, line_rows = tables
    got = keyed(
        exports.validate_export_receipts(heads, lines).collect(),
        ["store_id", "receipt_id"],
        ["reject_reason"],
    )
    want = {
        k: bf.export_reject_reason(h, lns)
        for k, (h, lns) in bf.exported_receipts(head_rows, line_rows).items()
    }
    assert got == want


def test_coerce_odd_text():
    cases = {" 7 ": 7, "\t007": 7, "+3": 3, "-2": -2, "2.0": None, "1.5": None, "": None,
             None: None, "99999999999": None, "1 2": None}
    for text, want in cases.items():
        assert bf.coerce_whole(text, bf.INT32) == want


def test_coerce_lines_match_plain_rules(spark):
    # Made-up line texts covering the accepted and rejected forms.
    texts = [" 12.50 ", "1e3", "-0.5", ".5", "5.", "NaN", "n/a", "1,50", "", None, "1e999",
             "+2E-2", "\t3\t", "inf", "0x10", "12\n", "12 \n", "12\r", "\n12", "1.5\r\n"]
    rows = [(1, 1, i + 1, 10, t, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(
        rows, "store_id int, receipt_id bigint, line_no int, item_id bigint, quantity string, total_price_paid string"
    )
    got = {r["line_no"]: (r["quantity"], r["total_price_paid"])
           for r in exports.coerce_receipt_lines(lines).collect()}
    want = {i + 1: (bf.coerce_whole(t, bf.INT32), bf.coerce_price(t)) for i, t in enumerate(texts)}
    assert got == want


def test_publish_receipts_round_trip(spark, tables, scratch):
    folder, _, _, head_rows, line_rows = tables
    published = publishing.publish_receipts(spark, folder, out=scratch).collect()
    want = bf.publishable(head_rows, line_rows)
    got = {}
    offsets = defaultdict(list)
    for r in published:
        assert r["topic"] == "sales_receipts" and 0 <= r["partition"] <= 3
        offsets[r["partition"]].append(r["offset"])
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        assert set(obj) == {"store_id", "customer_id", "receipt_id", "items"}
        got[(obj["store_id"], obj["receipt_id"])] = obj
    for offs in offsets.values():
        assert sorted(offs) == list(range(len(offs)))
    assert got.keys() == want.keys()
    for key, obj in want.items():
        assert got[key]["customer_id"] == obj["customer_id"]
        assert [(i["item_id"], i["quantity"]) for i in got[key]["items"]] == [
            (i["item_id"], i["quantity"]) for i in obj["items"]
        ]
        assert_keyed_close(
            dict(enumerate(i["total_price_paid"] for i in got[key]["items"])),
            dict(enumerate(i["total_price_paid"] for i in obj["items"])),
        )
    rejected = spark.read.parquet(f"{scratch}/rejected").count()
    assert rejected + len(got) == len(bf.exported_receipts(head_rows, line_rows))


def test_publish_and_read_back_two_topics(spark, tables, scratch):
    folder, _, _, head_rows, line_rows = tables
    got = keyed(
        publishing.publish_and_read_back(spark, folder, out=scratch).collect(),
        ["store_id", "receipt_id"],
        ["item_count", "receipt_total"],
    )
    want = {
        k: (len(o["items"]), sum(i["total_price_paid"] for i in o["items"]))
        for k, o in bf.publishable(head_rows, line_rows).items()
    }
    assert_keyed_close(got, want)
    topics = {r["topic"] for r in spark.read.parquet(f"{scratch}/topics/*").select("topic").distinct().collect()}
    assert topics == {"sales_receipts", "kiosk_receipts"}
