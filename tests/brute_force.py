"""Plain-Python statements of the message rules, used to check the Spark jobs.

Each function walks rows one at a time with the standard ``json`` module. This
is deliberately slow and simple: it is the independent statement of what the
Spark operators must compute, run over small tables in tests.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
JSON_BLANKS = " \t\n\r"


def _reject_constant(name):
    raise ValueError(f"non-numeric constant {name}")


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def _is_int(x, bounds) -> bool:
    return type(x) is int and bounds[0] <= x <= bounds[1]


def _is_number(x) -> bool:
    return type(x) in (int, float) and not (type(x) is float and math.isnan(x))


def decode(value: bytes | None):
    """(reason, object) for the leading JSON object of a message value."""
    if value is None or len(value) == 0:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    text = text.lstrip(JSON_BLANKS)
    try:
        obj, _ = _DECODER.raw_decode(text)
    except ValueError:
        return "not_json_object", None
    if not isinstance(obj, dict):
        return "not_json_object", None
    return None, obj


def first_reason(value, level: str = "full"):
    """The first rule a message breaks, or None, checked in the documented order."""
    why, obj = decode(value)
    if why:
        return why
    if not _is_int(obj.get("store_id"), INT32):
        return "bad_store_id"
    items = obj.get("items")
    if not isinstance(items, list) or any(not isinstance(i, dict) for i in items):
        return "bad_items"
    if any(not _is_number(i.get("total_price_paid")) for i in items):
        return "bad_price"
    if level == "usable":
        return None
    if not _is_int(obj.get("customer_id"), INT64):
        return "bad_customer_id"
    if not _is_int(obj.get("receipt_id"), INT64):
        return "bad_receipt_id"
    if any(not _is_int(i.get("item_id"), INT64) for i in items):
        return "bad_item_id"
    if any(not _is_int(i.get("quantity"), INT32) for i in items):
        return "bad_quantity"
    return None


def distinct_messages(rows):
    """One row per (topic, partition, offset), keeping the first seen."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def utc_date(ts):
    return ts.date()


def usable(rows):
    """(row, receipt object) for each usable message, copies collapsed."""
    out = []
    for r in distinct_messages(rows):
        if first_reason(r["value"], "usable") is None:
            out.append((r, decode(r["value"])[1]))
    return out


def fully_valid(rows):
    out = []
    for r in distinct_messages(rows):
        if first_reason(r["value"], "full") is None:
            out.append((r, decode(r["value"])[1]))
    return out


def store_totals(rows):
    totals = defaultdict(float)
    for _, obj in usable(rows):
        for item in obj["items"]:
            totals[obj["store_id"]] += float(item["total_price_paid"])
    return dict(totals)


def daily_totals(rows):
    totals = defaultdict(float)
    for r, obj in usable(rows):
        key = (obj["store_id"], utc_date(r["timestamp"]))
        totals[key] += sum(float(i["total_price_paid"]) for i in obj["items"])
    return dict(totals)


def flatten_items(rows):
    out = {}
    for r, obj in usable(rows):
        for pos, item in enumerate(obj["items"]):
            out[(r["topic"], r["partition"], r["offset"], pos)] = (
                obj["store_id"],
                float(item["total_price_paid"]),
            )
    return out


def receipt_totals(rows):
    return {
        (r["topic"], r["partition"], r["offset"]): (
            obj["store_id"],
            sum(float(i["total_price_paid"]) for i in obj["items"]),
        )
        for r, obj in usable(rows)
    }


def partition_store_totals(rows):
    totals = defaultdict(float)
    for r, obj in usable(rows):
        key = (r["topic"], r["partition"], obj["store_id"], utc_date(r["timestamp"]))
        totals[key] += sum(float(i["total_price_paid"]) for i in obj["items"])
    return dict(totals)


def store_totals_by_topic(rows):
    totals = {}
    for r, obj in usable(rows):
        for item in obj["items"]:
            key = (r["topic"], obj["store_id"])
            totals[key] = totals.get(key, 0.0) + float(item["total_price_paid"])
    return totals


def store_day_receipt_counts(rows):
    counts = {}
    for r, obj in usable(rows):
        key = (obj["store_id"], utc_date(r["timestamp"]))
        c = counts.setdefault(key, [0, 0, 0])
        c[0] += 1
        c[1] += len(obj["items"])
        c[2] += 1 if not obj["items"] else 0
    return {k: tuple(v) for k, v in counts.items()}


def batch_write_counts(rows):
    keys = defaultdict(set)
    for r, obj in usable(rows):
        keys[(r["topic"], r["partition"])].add((obj["store_id"], utc_date(r["timestamp"])))
    return {k: len(v) for k, v in keys.items()}


def item_sales_totals(rows):
    out = {}
    for r, obj in fully_valid(rows):
        seen = set()
        for item in obj["items"]:
            u = out.setdefault(item["item_id"], [0, 0.0, 0])
            u[0] += item["quantity"]
            u[1] += float(item["total_price_paid"])
            if item["item_id"] not in seen:
                u[2] += 1
                seen.add(item["item_id"])
    return {k: tuple(v) for k, v in out.items()}


def customer_spend(rows):
    out = {}
    for r, obj in fully_valid(rows):
        if obj["customer_id"] == 0:
            continue
        c = out.setdefault(obj["customer_id"], [0, 0.0])
        c[0] += 1
        c[1] += sum(float(i["total_price_paid"]) for i in obj["items"])
    return {k: tuple(v) for k, v in out.items()}


def customer_retention(rows):
    weeks = {}
    for r, obj in fully_valid(rows):
        if obj["customer_id"]:
            day = utc_date(r["timestamp"])
            monday = day - timedelta(days=day.weekday())
            spent = sum(float(i["total_price_paid"]) for i in obj["items"])
            mine = weeks.setdefault(obj["customer_id"], {})
            mine[monday] = mine.get(monday, 0.0) + spent
    out = {}
    for mine in weeks.values():
        for monday, spent in mine.items():
            cell = out.setdefault((min(mine), (monday - min(mine)).days // 7), [0, 0.0])
            cell[0] += 1
            cell[1] += spent
    return {k: tuple(v) for k, v in out.items()}


def items_bought_together(rows):
    baskets = [sorted({i["item_id"] for i in obj["items"]}) for _, obj in fully_valid(rows)]
    sold = Counter(item for basket in baskets for item in basket)
    pairs = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    return {(a, b): (n, n * len(baskets) / (sold[a] * sold[b])) for (a, b), n in pairs.items()}


def decoded_receipts(rows):
    return {
        (r["topic"], r["partition"], r["offset"]): (
            obj["store_id"],
            obj["customer_id"],
            obj["receipt_id"],
            [(i["item_id"], i["quantity"], float(i["total_price_paid"])) for i in obj["items"]],
        )
        for r, obj in fully_valid(rows)
    }


# -- exported receipts ------------------------------------------------------------

import re

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _strip(text):
    return None if text is None else text.strip(" \t")


def coerce_whole(text, bounds):
    t = _strip(text)
    if t is None or not _INT.fullmatch(t):
        return None
    value = int(t)
    return value if bounds[0] <= value <= bounds[1] else None


def coerce_price(text):
    t = _strip(text)
    if t is None or not _DEC.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def exported_receipts(heads, lines):
    """(store_id, receipt_id) -> (customer text, sold_at, sorted distinct lines)."""
    receipts = {}
    for h in heads:
        receipts.setdefault((h["store_id"], h["receipt_id"]), h)
    by_receipt = defaultdict(dict)
    for ln in lines:
        key = (ln["store_id"], ln["receipt_id"])
        if key in receipts:
            by_receipt[key].setdefault(ln["line_no"], ln)
    return {
        k: (h, [by_receipt[k][n] for n in sorted(by_receipt[k])]) for k, h in receipts.items()
    }


def export_reject_reason(head, lines):
    if coerce_whole(head["customer_id"], INT64) is None:
        return "bad_customer_id"
    if any(ln["item_id"] is None for ln in lines):
        return "missing_item_id"
    if any(coerce_whole(ln["quantity"], INT32) is None for ln in lines):
        return "bad_quantity"
    if any(coerce_price(ln["total_price_paid"]) is None for ln in lines):
        return "bad_price"
    return None


def publishable(heads, lines):
    """(store_id, receipt_id) -> the receipt dict a valid export publishes."""
    out = {}
    for key, (head, lns) in exported_receipts(heads, lines).items():
        if export_reject_reason(head, lns) is None:
            out[key] = {
                "store_id": key[0],
                "customer_id": coerce_whole(head["customer_id"], INT64),
                "receipt_id": key[1],
                "items": [
                    {
                        "item_id": ln["item_id"],
                        "quantity": coerce_whole(ln["quantity"], INT32),
                        "total_price_paid": coerce_price(ln["total_price_paid"]),
                    }
                    for ln in lns
                ],
            }
    return out
