"""Named batch jobs over a folder of Parquet tables.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder``
and returns a DataFrame; nothing is collected. They are the batch counterparts
of the streaming jobs and the audits a data team runs over a landed log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import articles, audits, exports, messages, offsets, privacy, selling, stored, totals
from storeledger.session import fresh_folder
from storeledger.sinks.journal import DailyTotalsJournal
from storeledger.sources.tables import (
    read_heads,
    read_lines,
    read_log,
    read_stored_offsets,
    read_stored_totals,
)

# -- totals over the log --------------------------------------------------------


def store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per store over the whole receipt log."""
    return totals.store_totals(read_log(spark, folder))


def daily_store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per store and UTC sales date over the whole receipt log."""
    return totals.daily_totals(read_log(spark, folder))


def partition_store_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Partial daily totals per source partition and store (the exactly-once commit unit)."""
    return totals.partition_store_totals(read_log(spark, folder))


def store_totals_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per topic and store."""
    return totals.store_totals_by_topic(read_log(spark, folder))


def store_totals_json(spark: SparkSession, folder: str) -> DataFrame:
    """The store-totals report as one JSON document."""
    return totals.store_totals_json(read_log(spark, folder))


def store_day_receipt_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts, items and empty receipts per store and sales date."""
    return totals.store_day_receipt_counts(read_log(spark, folder))


def batch_write_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store-and-date totals each source partition writes when the log is one batch."""
    return totals.batch_write_counts(read_log(spark, folder))


# -- per message -----------------------------------------------------------------


def flatten_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line item of every usable message."""
    return messages.flatten_items(read_log(spark, folder))


def receipt_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The total of every usable receipt message."""
    return messages.receipt_totals(read_log(spark, folder))


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with the first full-validation rule it breaks."""
    return messages.validate_messages(read_log(spark, folder), "full")


def invalid_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic and validation outcome."""
    return messages.invalid_message_counts(read_log(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Messages the totals jobs cannot use, with the first reason.

    The log is committed to a daily-totals journal under ``out``, which keeps them
    with their bytes and counts their offsets as consumed: a later run skips them.
    """
    journal = DailyTotalsJournal(spark, out or fresh_folder(spark, "quarantine"), topics=None)
    journal.commit(read_log(spark, folder), batch_id=0)
    return journal.quarantine().select("topic", "partition", "offset", "reason")


def decode_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Every fully valid message as typed receipt columns."""
    return articles.decode_receipts(read_log(spark, folder))


def encode_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded receipts encoded back to JSON message values."""
    return articles.encode_receipts(articles.decode_receipts(read_log(spark, folder)))


def item_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Units, sales and receipts per article over fully valid messages."""
    return articles.item_sales_totals(read_log(spark, folder))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts and spend per identified customer."""
    return articles.customer_spend(read_log(spark, folder))


# -- positions and audits ----------------------------------------------------------


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """First offset, exclusive end and message count per topic partition."""
    return offsets.offset_ranges(read_log(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset runs inside each partition."""
    return offsets.offset_gaps(read_log(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far the stored read position trails the end of the log."""
    return offsets.consumer_lag(read_log(spark, folder), read_stored_offsets(spark, folder))


def resume_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The messages a restarted job reads."""
    return offsets.resume_from_offsets(read_log(spark, folder), read_stored_offsets(spark, folder))


def committed_offsets_after_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stored positions after consuming the rest of the log."""
    return offsets.committed_offsets_after_run(
        read_log(spark, folder), read_stored_offsets(spark, folder)
    )


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Messages landed more than once, with their number of copies."""
    return audits.duplicate_landings(read_log(spark, folder))


def resent_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose bytes repeat an earlier message."""
    return audits.resent_receipts(read_log(spark, folder))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages stamped more than an hour before an earlier-offset message."""
    return audits.late_messages(read_log(spark, folder))


# -- stored totals ---------------------------------------------------------------


def additive_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The log's daily totals merged additively into the stored totals.

    The stored totals are loaded into a daily-totals journal under ``out`` and
    the whole log is committed as one batch, each source partition's rows
    written in store and date order. Returns the merged totals.
    """
    journal = DailyTotalsJournal(spark, out or fresh_folder(spark, "upsert"))
    journal.initialize(totals=read_stored_totals(spark, folder))
    journal.commit(read_log(spark, folder), batch_id=0)
    return journal.sales()


def reconcile_stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored against recomputed daily totals, with their difference."""
    return stored.reconcile_stored_totals(
        read_log(spark, folder), read_stored_totals(spark, folder)
    )


def sales_for_date(spark: SparkSession, folder: str, day=None) -> DataFrame:
    """Stored totals of one date (default: today in the session time zone)."""
    return stored.sales_for_date(read_stored_totals(spark, folder), day)


# -- exported receipts -------------------------------------------------------------


def coerce_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported line with numbers parsed from text."""
    return exports.coerce_receipt_lines(read_lines(spark, folder))


def assemble_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Each exported receipt's lines nested under its header."""
    return exports.assemble_receipts(read_heads(spark, folder), read_lines(spark, folder))


def validate_export_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported receipt with the first reason it is rejected."""
    return exports.validate_export_receipts(read_heads(spark, folder), read_lines(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts of customers: how many buy again in each later week, and for how much."""
    return articles.customer_retention(read_log(spark, folder))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every two articles sold on one receipt, with their receipts and lift."""
    return articles.items_bought_together(read_log(spark, folder))


def articles_run_out(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that have probably run out in a store."""
    return selling.articles_run_out(read_log(spark, folder))


def refunds_beyond_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds that give a customer more money back for an article than was paid for it."""
    return selling.refunds_beyond_purchases(read_log(spark, folder))


def sales_forecast(spark: SparkSession, folder: str, first_day: str = "2026-12-25") -> DataFrame:
    """Expected sales of each store on the seven days from ``first_day``."""
    return selling.sales_forecast(read_log(spark, folder), first_day)


def anonymise_old_receipts(
    spark: SparkSession, folder: str, keep_from: str = "2026-12-01", out: str | None = None
) -> DataFrame:
    """The log written anew to ``out``, with no customer in receipts dated before ``keep_from``."""
    out = out or fresh_folder(spark, "anonymised")
    privacy.anonymise_old_receipts(read_log(spark, folder), keep_from).write.parquet(out)
    return spark.read.parquet(out)


def restate_stored_totals(
    spark: SparkSession, folder: str, first_day: str = "2026-11-01", last_day: str = "2026-11-19"
) -> DataFrame:
    """Stored totals after a span of days was recomputed from the messages already consumed."""
    stored_offsets = read_stored_offsets(spark, folder)
    journal = DailyTotalsJournal(spark, fresh_folder(spark, "restate"))
    journal.initialize(read_stored_totals(spark, folder), stored_offsets)
    consumed = offsets.consumed_messages(read_log(spark, folder), stored_offsets)
    journal.restate(totals.daily_totals(consumed), first_day, last_day)
    return journal.sales()


def drop_result_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Drop the daily job's stored totals and offsets together.

    Returns for both tables the rows they held and whether they still exist.
    """
    journal = DailyTotalsJournal(spark, out or fresh_folder(spark, "result-tables"))
    journal.initialize(read_stored_totals(spark, folder), read_stored_offsets(spark, folder))
    held = {"sales": journal.sales().count(), "offsets": journal.offsets().count()}
    journal.drop()
    rows = [(name, count, journal.exists()) for name, count in held.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before long, exists_after boolean")
