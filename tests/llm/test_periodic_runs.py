"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
from odd_rows import odd_documents, odd_table, random_words

from storeledger.llm import periodic_runs
from storeledger.llm.periodic_runs import find_runs, runs_in, summarize_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, min_words=24):
    """(start, length, period) of every run; a longer period is no run's smallest if a divisor fits too."""
    found = set()
    for period in range(1, len(words) // 3 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i + period - start
                if length >= max(min_words, 3 * period):
                    shorter = any((s, n) == (start, length) for s, n, _ in found)
                    found |= set() if shorter else {(start, length, period)}
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(rng, size, vocabulary):
    words = []
    while len(words) < size:
        words += random_words(rng, rng.randrange(1, 9), vocabulary) * rng.randrange(1, 9)
    return words


def test_stretches_that_share_a_tree():
    rng = random.Random(21)
    for _ in range(400):
        vocabulary, min_words = rng.choice([1, 2, 3]), rng.choice([3, 6, 12])
        parts = [looping_words(rng, rng.randrange(1, 50), vocabulary) for _ in range(rng.choice([1, 3]))]
        bounds = np.append(0, np.cumsum([len(p) for p in parts]))
        want = [(s + b, n, p) for part, b in zip(parts, bounds) for s, n, p in plain_runs(part, min_words)]
        assert list(map(tuple, runs_in(np.array(sum(parts, [])), bounds, min_words))) == want


def test_odd_rows_and_loops(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TREE_WORDS", 200)
    rng = random.Random(22)
    rows = [r for r in odd_documents() if len(r[1] or "") < 50_000]
    rows += [(100 + i, "\n".join(looping_words(rng, 150, rng.choice([2, 5, 400]))), "en", "s", 0) for i in range(150)]
    rows += [rows[-1], (None, "la la la " * 9, None, None, None)]
    found = sorted((str(r.doc_id), r.runs, r.kept_words) for r in find_runs(odd_table(spark, rows)).collect())
    short = {str(r.doc_id): r for r in summarize_runs(odd_table(spark, rows)).collect()}
    want = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((str(doc_id), runs, kept))
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(short[str(doc_id)])[1:] == (
            len(runs),
            *best,
            1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(),
            hashlib.sha256(kept.encode()).hexdigest(),
        )
    assert found == sorted(want)
    assert sum(bool(runs) for _, runs, _ in found) > 100
    assert summarize_runs(odd_table(spark, [])).count() == 0
