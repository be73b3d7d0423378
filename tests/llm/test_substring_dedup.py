"""Removal of repeated passages against a plain search over all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from odd_rows import odd_documents, odd_table, random_words

from storeledger.llm import substring_dedup
from storeledger.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(rows, window):
    texts = {i: WORD.findall(text or "") for i, text, *_ in rows}
    count = Counter(tuple(w[i : i + window]) for w in texts.values() for i in range(len(w) - window + 1))
    out = {}
    for doc_id, words in texts.items():
        gone = set()
        for i in range(len(words) - window + 1):
            if count[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def removal(df, window):
    return {r.doc.doc_id: (r.n_words, r.n_removed, r.kept_words) for r in remove_repeats(df, window).collect()}


def shared_passages(seed=11):
    """Documents that share passages of many lengths, some at the edge of a window."""
    rng = random.Random(seed)
    passages = [random_words(rng, n) for n in (9, 10, 11, 35, 60)]
    rows = []
    for i in range(120):
        words = random_words(rng, rng.randrange(40), 6)
        for _ in range(rng.randrange(3)):
            words += rng.choice(passages) + random_words(rng, rng.randrange(12), 5000)
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words), "en", "s", 0))
    return rows + [(500 + i, rows[7][1], "en", "s", 0) for i in range(40)]


def test_odd_rows(spark):
    assert removal(odd_table(spark), 35) == plain_removal(odd_documents(), 35)
    assert removal(odd_table(spark, []), 35) == {}


def test_shared_passages(spark):
    rows = shared_passages()
    assert removal(odd_table(spark, rows).repartition(5), 10) == plain_removal(rows, 10)


def test_spreading_common_buckets_changes_nothing(spark, monkeypatch):
    rows = shared_passages(12)
    common = substring_dedup._busy_buckets

    def all_buckets(docs, window):
        monkeypatch.setattr(substring_dedup, "_busy_buckets", common)
        words = [substring_dedup.TextBlock(pa.array([r[1] for r in rows]))]
        _, _, buckets = substring_dedup._stretches(words[0], window, np.zeros(0, np.uint64))
        return np.unique(buckets)[::2]

    monkeypatch.setattr(substring_dedup, "_busy_buckets", all_buckets)
    assert removal(odd_table(spark, rows).repartition(5), 10) == plain_removal(rows, 10)


def test_ranges_of_repeated_rows_are_kept_once(spark):
    words = random_words(random.Random(13), 60)
    rows = [(1, " ".join(words), "en", "s", 0)] * 3000
    got = remove_repeats(odd_table(spark, rows), 35)
    assert got.where("n_words = 60 and n_removed = 60 and kept_words = ''").count() == 3000
