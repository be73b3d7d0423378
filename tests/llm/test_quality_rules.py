"""Quality rules against a plain per-document count, and host verdicts."""

from __future__ import annotations

import random
import re
from collections import Counter
from statistics import fmean, pvariance

import pytest
from odd_rows import odd_documents, odd_table

from storeledger.llm.quality_rules import host_rates, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    hit = set()
    for i in range(len(words) - 7):
        if windows[tuple(words[i : i + 8])] > 1:
            hit.update(range(i, i + 8))
    seen, dups = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dups += line in seen
            seen.add(line)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        dups,
        len(hit),
    )


def test_counts_match_plain_python(spark):
    got = {
        r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        for r in judge_quality(odd_table(spark)).collect()
    }
    assert got == {i: plain_counts(text) for i, text, *_ in odd_documents()}


def test_a_bad_host_takes_its_documents_along_and_a_small_one_does_not(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, "short", "en", "bad", 0) for i in range(90)] + [(100 + i, good, "en", "bad", 0) for i in range(5)]
    rows += [(1000 + i, good, "en", f"fine{i % 9}", 0) for i in range(400)]
    rows += [(2000, "short", "en", "small", 0), (2001, good, "en", "small", 0), (2002, good, "en", None, 0)]
    kept = {r.doc_id: r.kept for r in judge_quality(odd_table(spark, rows)).collect()}
    assert not any(kept[100 + i] for i in range(5))
    assert all(kept[1000 + i] for i in range(400))
    assert kept[2001] and kept[2002] and not kept[2000]


def plain_host_rates(judged):
    """Each host's failures shrunk towards a beta prior fitted by its moments."""
    n = Counter(host for host, _ in judged if host is not None)
    failed = Counter(host for host, bad in judged if host is not None and bad)
    mean = (failed.total() + 0.5) / (n.total() + 1)
    by_chance = mean * (1 - mean) * fmean(1 / n[host] for host in n)
    between = max(pvariance([failed[host] / n[host] for host in n]) - by_chance, 1e-4)
    a_and_b = max(mean * (1 - mean) / between - 1, 1)
    return {host: (failed[host] + mean * a_and_b) / (n[host] + a_and_b) for host in n}


@pytest.mark.parametrize("share_of", [lambda host: 0.2, lambda host: host / 12, lambda host: 0, lambda host: 1])
def test_host_rates_match_a_plain_beta_prior(spark, share_of):
    rng = random.Random(3)
    judged = [(f"h{h}", rng.random() < share_of(h)) for h in range(12) for _ in range(1 + h * h)]
    judged += [(None, True)] * 50
    got = host_rates(spark.createDataFrame(judged, "source string, base_failed boolean")).collect()
    assert {r.source: r.host_rate for r in got} == pytest.approx(plain_host_rates(judged))


def test_empty_table(spark):
    assert judge_quality(odd_table(spark, [])).count() == 0
