"""Queries with a plain SQL statement, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from helpers import close, data_dir
from storeledger.operators import audits, exports, offsets, stored
from storeledger.plans import batch, publishing

CASES = [
    ("offset_ranges", offsets.OFFSET_RANGES_SQL, batch.offset_ranges),
    ("offset_gaps", offsets.OFFSET_GAPS_SQL, batch.offset_gaps),
    ("resume_from_offsets", offsets.RESUME_FROM_OFFSETS_SQL, batch.resume_from_offsets),
    ("consumer_lag", offsets.CONSUMER_LAG_SQL, batch.consumer_lag),
    (
        "committed_offsets_after_run",
        offsets.COMMITTED_OFFSETS_AFTER_RUN_SQL,
        batch.committed_offsets_after_run,
    ),
    ("duplicate_landings", audits.DUPLICATE_LANDINGS_SQL, batch.duplicate_landings),
    ("resent_receipts", audits.RESENT_RECEIPTS_SQL, batch.resent_receipts),
    ("late_messages", audits.LATE_MESSAGES_SQL, batch.late_messages),
    (
        "sales_for_date",
        stored.SALES_FOR_DATE_SQL.format(day="2026-11-10"),
        lambda spark, folder: batch.sales_for_date(spark, folder, day="2026-11-10"),
    ),
    ("coerce_receipt_lines", exports.COERCE_RECEIPT_LINES_SQL, batch.coerce_receipt_lines),
    (
        "validate_export_receipts",
        exports.VALIDATE_EXPORT_RECEIPTS_SQL,
        batch.validate_export_receipts,
    ),
    (
        "publish_and_read_back",
        publishing.PUBLISH_AND_READ_BACK_SQL,
        publishing.publish_and_read_back,
    ),
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted(
        (tuple(_norm(v) for v in r) for r in rows),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, sql, job):
    folder = data_dir(scale)
    con = duck(folder)
    want_rel = con.sql(sql)
    cols = want_rel.columns
    want = _rows(want_rel.fetchall())
    got_df = job(spark, folder)
    assert got_df.columns == cols
    got = _rows(tuple(r) for r in got_df.collect())
    assert len(got) == len(want)
    assert all(close(a, b) for a, b in zip(got, want)), next(
        (a, b) for a, b in zip(got, want) if not close(a, b)
    )


@pytest.mark.parametrize("block", [1, 7, 100, 1000])
def test_blocked_scans_match_unblocked_sql(spark, block):
    """Small offset blocks force the per-block windows to be stitched together."""
    folder = data_dir("odd")
    con = duck(folder)
    from storeledger.sources.tables import read_log

    log = read_log(spark, folder)
    for sql, df in (
        (offsets.OFFSET_GAPS_SQL, offsets.offset_gaps(log, block=block)),
        (audits.LATE_MESSAGES_SQL, audits.late_messages(log, block=block)),
    ):
        want = _rows(con.sql(sql).fetchall())
        got = _rows(tuple(r) for r in df.collect())
        assert got == want
