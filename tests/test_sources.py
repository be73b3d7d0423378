"""Source and sink options, and plan properties of the batch jobs."""

from __future__ import annotations

import json

import pytest

from helpers import data_dir
from storeledger.plans import batch
from storeledger.sinks.log_files import for_kafka, kafka_write_options
from storeledger.sources.log_stream import kafka_source_options


def test_kafka_source_options():
    opts = kafka_source_options("broker:9092", ["a", "b"], "earliest", max_offsets_per_trigger=500,
                                extra={"group.id": "g"})
    assert opts["subscribe"] == "a,b"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "500"
    assert opts["kafka.group.id"] == "g"
    # With no saved position a broker stream starts at the newest offsets.
    assert kafka_source_options("broker:9092", ["a"])["startingOffsets"] == "latest"
    stored = kafka_source_options("broker:9092", ["a"], {"a": {0: 12, 1: 40}})
    assert json.loads(stored["startingOffsets"]) == {"a": {"0": 12, "1": 40}}


def test_kafka_write_keeps_messages_unkeyed(spark):
    df = spark.createDataFrame([("t", b"{}")], "topic string, value binary")
    assert for_kafka(df).columns == ["topic", "value"]
    assert kafka_write_options("broker:9092", "t") == {"kafka.bootstrap.servers": "broker:9092", "topic": "t"}


BATCH_JOBS = [
    "store_totals", "daily_store_totals", "flatten_items", "receipt_totals", "partition_store_totals",
    "offset_ranges", "store_totals_json", "batch_write_counts", "store_totals_by_topic",
    "store_day_receipt_counts", "validate_messages", "invalid_message_counts", "decode_receipts",
    "encode_receipts", "item_sales_totals", "customer_spend", "resent_receipts", "late_messages",
    "offset_gaps", "duplicate_landings", "consumer_lag", "resume_from_offsets",
    "committed_offsets_after_run", "reconcile_stored_totals", "coerce_receipt_lines",
    "assemble_receipts", "validate_export_receipts",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, name):
    df = getattr(batch, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # At most one typed parse per row plus the schema-less check on flagged rows.
    assert optimized.count("from_json(") <= 2


@pytest.mark.parametrize(
    "name",
    ["store_totals", "daily_store_totals", "store_totals_by_topic", "customer_spend", "item_sales_totals"],
)
def test_aggregations_combine_before_the_shuffle(spark, name):
    """A hot store, customer or article is pre-aggregated on every task."""
    df = getattr(batch, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan
    # The name dedupe also runs partially, so copies collapse before moving.
    assert "partial_first" in plan


def _read_schemas(df):
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [line.split("ReadSchema: ", 1)[1] for line in text.splitlines() if "ReadSchema: " in line]


@pytest.mark.parametrize(
    "name", ["offset_ranges", "offset_gaps", "late_messages", "duplicate_landings", "consumer_lag"]
)
def test_offset_audits_never_read_payloads(spark, name):
    schemas = _read_schemas(getattr(batch, name)(spark, data_dir("sf0.001")))
    assert schemas and all("value:" not in s and "key:" not in s for s in schemas)


def test_totals_read_only_the_columns_they_use(spark):
    schemas = _read_schemas(batch.store_totals(spark, data_dir("sf0.001")))
    assert schemas == ["struct<topic:string,partition:int,offset:bigint,value:binary>"]


def test_filters_reach_the_scan(spark):
    def pushed(df):
        text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        return " ".join(line for line in text.splitlines() if "PushedFilters" in line)

    assert "EqualTo(date," in pushed(batch.sales_for_date(spark, data_dir("sf0.001"), day="2026-11-10"))
    assert "In(topic," in pushed(batch.resume_from_offsets(spark, data_dir("sf0.001")))
