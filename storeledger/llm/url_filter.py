"""Captured URLs judged by the filter lists that were in force when they were fetched.

A filter list is a log of dated entries: from its date on, an entry sets the
action for a domain and all hosts below it, until the next entry for the same
domain. Entries become validity intervals, and each capture is joined with the
intervals of its host and of the domains above it that hold its fetch time. The
most specific domain decides.

Captures whose URL has no host, or without a fetch time, match nothing and are
allowed. Entries without a domain, action or date are ignored; of several
entries for one domain at the same moment the alphabetically last action holds.
Repeated captures are judged once. Empty tables give no matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.hot_groups import PARTS

BLOCK = "block"


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null if it has none."""
    authority = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(authority), F.lit(".")), F.lit(""))


def domains_above(host: Column) -> Column:
    """The host and every domain above it."""
    parts = F.split(host, r"\.")
    return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """domain, action, valid_from and valid_to (null: still valid) from dated entries."""
    usable = (
        entries.select(F.lower("domain").alias("domain"), "action", F.col("listed_at").alias("valid_from"))
        .dropna()
        .groupBy("domain", "valid_from")
        .agg(F.max("action").alias("action"))
    )
    following = Window.partitionBy("domain").orderBy("valid_from")
    return usable.withColumn("valid_to", F.lead("valid_from").over(following))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, the deciding domain and action, and ``kept`` of every capture."""
    columns = ["page_id", "url", "fetched_at"]
    # One host may have a large part of all captures: they are spread over several tasks.
    named = captures.select(
        *columns,
        F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).alias("part"),
        F.explode_outer(domains_above(host_of(F.col("url")))).alias("domain"),
    )
    intervals = validity_intervals(entries).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    c, i = named.alias("c"), intervals.alias("i")
    in_force = (F.col("c.fetched_at") >= F.col("i.valid_from")) & (
        F.col("i.valid_to").isNull() | (F.col("c.fetched_at") < F.col("i.valid_to"))
    )
    same = (F.col("c.domain") == F.col("i.domain")) & (F.col("c.part") == F.col("i.part"))
    rule = F.when(
        F.col("i.domain").isNotNull(),
        F.struct(F.length("i.domain").alias("size"), F.col("i.domain").alias("domain"), F.col("i.action").alias("action")),
    )
    return (
        c.join(i, same & in_force, "left")
        .groupBy(*(F.col(f"c.{name}") for name in columns))
        .agg(F.max(rule).alias("rule"))
        .select(
            *columns,
            F.col("rule.domain").alias("rule_domain"),
            F.col("rule.action").alias("action"),
            F.coalesce(F.col("rule.action") != BLOCK, F.lit(True)).alias("kept"),
        )
    )
