"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
from odd_rows import odd_documents, odd_table, random_words

from storeledger.llm import near_duplicates as near_duplicates_module
from storeledger.llm.near_duplicates import connected, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_classes(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def classes(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()}


def test_odd_rows(spark):
    assert classes(odd_table(spark)) == plain_classes(odd_documents())
    assert classes(odd_table(spark, [])) == {}


@pytest.mark.parametrize("block", [1000, 7])
def test_edited_copies_and_shared_passages(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SETS", block)
    rng = random.Random(9)
    bases = [random_words(rng, rng.choice([3, 30, 90, 200]), 3000) for _ in range(25)]
    passage = random_words(rng, 60, 3000)
    rows = []
    for i in range(260):
        words = list(rng.choice(bases[:3] if i % 2 else bases))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        if i % 7 == 0:
            words = random_words(rng, 80, 3000) + passage
        rows.append((1000 - i, " ".join(words).title() if i % 11 == 0 else " ".join(words), "en", "s", 0))
    assert classes(odd_table(spark, rows)) == plain_classes(rows)


def test_repeated_rows_leave_one_copy_of_each_set(spark, monkeypatch):
    compared = []
    rare_shingles = near_duplicates_module.rare_shingles
    monkeypatch.setattr(near_duplicates_module, "rare_shingles", lambda full: compared.append(full) or rare_shingles(full))
    rng = random.Random(12)
    bases = [random_words(rng, 90, 3000) for _ in range(4)]
    rows = []
    for i in range(120):
        words = list(bases[i % 4])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        rows.append((i, " ".join(words), "en", "s", 0))
    assert classes(odd_table(spark, rows * 6)) == plain_classes(rows)
    assert compared[0].count() == compared[0].select("set_id").distinct().count() > 0


def test_rows_without_ids(spark):
    rows = [(None, "no id here at all today", "en", "s", 0), (None, "", "en", "s", 0), (5, "x y", "en", "s", 0), (5, "x y", "en", "s", 0)]
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(odd_table(spark, rows)).collect())
    assert got == [("5", "5", True), ("5", "5", True), ("None", "None", True), ("None", "None", True)]


def test_classes_of_linked_sets_take_few_jobs(spark):
    # A chain, a star around its largest set, links named twice, and a set linked with itself.
    links = [(i, i + 1) for i in range(100, 116)] + [(300, i) for i in range(200, 230)] + [(201, 300), (7, 7)]
    table = spark.createDataFrame(links, "a long, b long")
    spark.sparkContext.setJobGroup("classes", "classes of linked sets")
    try:
        got = connected(table)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("classes"))
    classes = {r["set_id"]: r["class"] for r in got.collect() if r["set_id"] != r["class"]}
    assert classes == {i: 100 for i in range(101, 117)} | {i: 200 for i in [*range(201, 230), 300]}
    assert jobs <= 24
    assert connected(table.limit(0)).count() == 0
