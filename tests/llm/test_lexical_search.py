"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from odd_rows import odd_documents, odd_table, random_words

from storeledger.llm import lexical_search
from storeledger.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms_of(text):
    return Counter(t.translate(CAPITALS) for t in TERM.findall(text or ""))


def plain_ranking(rows, items, ranks=10):
    docs = [(row[0], terms_of(row[1])) for row in rows]
    documents, all_terms = sum(bool(t) for _, t in docs), sum(t.total() for _, t in docs)
    held = Counter(term for _, terms in docs for term in terms)
    out = []
    for item_id, text in set(items):
        found = []
        for doc_id, terms in docs:
            score = 0
            for term, repeats in terms_of(text).items():
                if terms[term]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1)))
                    length = 25 + 75 * terms.total() * documents // all_terms
                    score += repeats * weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * length))
            if score > 0:
                found.append((-score, doc_id))
        out += [(item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:ranks], 1)]
    return sorted(out)


def searched(spark, rows, items):
    items = spark.createDataFrame(items, "item_id string, text string")
    return sorted(map(tuple, rank_documents(odd_table(spark, rows), items).collect()))


def test_odd_rows(spark):
    items = [("a", None), ("b", ""), ("c", "..."), ("d", "tick-TOCK, tick"), ("e", "日本語 É w1 w2 W3"), ("e", "w4"), ("f", "nowhere")]
    rows = odd_documents()
    rows += [rows[11]] * 3 + [(200 + i, rows[11][1], "en", "s", 0) for i in range(30)]
    got = searched(spark, rows, items + items[3:4])
    assert got == plain_ranking(rows, items)
    assert searched(spark, [], items) == [] and searched(spark, rows, []) == []


@pytest.mark.parametrize("item_bytes", [1 << 18, 1500])
def test_bounds_lose_no_document(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_search, "BUCKET", 16)
    rng = random.Random(31)
    texts = [random_words(rng, int(rng.lognormvariate(4, 1)), int(rng.choice([30, 500, 5000]))) for _ in range(1500)]
    items = [(f"i{i}", " ".join(rng.choice(texts)[:40] + random_words(rng, 5, 50))) for i in range(40)]
    rows = [(i, " ".join(words), "en", "s", 0) for i, words in enumerate(texts)]
    assert searched(spark, rows, items) == plain_ranking(rows, items)
