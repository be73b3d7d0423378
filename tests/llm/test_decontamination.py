"""Benchmark passages are found in documents, also with some words replaced."""

from __future__ import annotations

import random
import re

from odd_rows import odd_table, random_words

from storeledger.llm import decontamination
from storeledger.llm.decontamination import find_leaks


def benchmark_table(spark, items):
    return spark.createDataFrame(items, "item_id long, text string, words string")


def planted_rows():
    """Documents with benchmark passages whole, with every sixth word replaced, or only a few words of them."""
    rng = random.Random(8)
    items = [(i, " ".join(random_words(rng, 30, 5000)), "x") for i in range(20)]
    rows, want = [], set()
    for i in range(120):
        before, after = random_words(rng, rng.randrange(60), 5000), random_words(rng, rng.randrange(60), 5000)
        item = rng.randrange(20)
        passage = items[item][1].split()
        if i % 4 == 1:
            passage = [w if k % 6 else "other" for k, w in enumerate(passage)]
        elif i % 4 == 2:
            passage = passage[:6]
        elif i % 4 == 3:
            passage = [w.upper() + "," for w in passage]
        if i % 4 != 2:
            want.add((i, item))
        rows.append((i, " ".join(before + passage + after), "en", "s", 0))
    return rows, items, want


def found(df):
    return {(r.doc_id, r.item_id) for r in df.collect()}


def test_planted_passages(spark):
    rows, items, want = planted_rows()
    assert found(find_leaks(odd_table(spark, rows), benchmark_table(spark, items))) == want


def test_partial_quotes(spark):
    rng = random.Random(3)
    items = [(i, " ".join(random_words(rng, 60, 5000)), "x") for i in range(10)]
    rows, want = [], set()
    for i in range(60):
        item, length = i % 10, (8, 12, 20, 36)[i % 4]
        begin = rng.randrange(60 - length)
        quote = items[item][1].split()[begin : begin + length]
        if length == 36:
            quote = [w if k % 6 else "other" for k, w in enumerate(quote)]
        rows.append((i, " ".join(random_words(rng, 40, 5000) + quote + random_words(rng, 40, 5000)), "en", "s", 0))
        want.add((i, item))
    assert found(find_leaks(odd_table(spark, rows), benchmark_table(spark, items))) == want


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SEEDS_PER_BLOCK", 300)
    rows, items, want = planted_rows()
    assert found(find_leaks(odd_table(spark, rows), benchmark_table(spark, items))) == want


def test_odd_rows(spark):
    items = [(1, None, None), (2, "", None), (3, "too short", None), (None, "tick tock " * 10, None), (4, "One", None)]
    assert found(find_leaks(odd_table(spark), benchmark_table(spark, items))) == {(11, None), (3, 4)}
    assert found(find_leaks(odd_table(spark), benchmark_table(spark, items), shortest=2)) == {(11, None)}
    assert found(find_leaks(odd_table(spark, []), benchmark_table(spark, items))) == set()
    assert found(find_leaks(odd_table(spark), benchmark_table(spark, []))) == set()


WORD = re.compile(r"[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]|[^\s!-/:-@\[-`{-~\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]+")


def plain_leak(text, item):
    """Whether some alignment has a stretch with enough agreeing words, by trying all of them."""
    doc, words = WORD.findall((text or "").lower()), WORD.findall((item or "").lower())
    for shift in range(-len(words) + 1, len(doc)):
        same = [0 <= shift + i < len(doc) and doc[shift + i] == w for i, w in enumerate(words)]
        for a in range(len(same)):
            for b in range(a + 1, len(same) + 1):
                agreeing = sum(same[a:b])
                if agreeing >= min(len(words), 8) and agreeing >= 0.6 * (b - a):
                    return True
    return False


def test_short_unspaced_and_shared_phrases_against_all_alignments(spark):
    rng = random.Random(12)
    shared = random_words(rng, 9, 5000)
    han = lambda n: "".join(chr(0x4E00 + rng.randrange(900)) for _ in range(n))
    texts = [random_words(rng, n, 5000) for n in (1, 2, 3, 5, 7, 8)]
    texts += [shared + random_words(rng, 6, 5000) for _ in range(6)]
    items = [(i, " ".join(words), "x") for i, words in enumerate(texts)]
    items += [(20 + i, han(n), "x") for i, n in enumerate((3, 6, 15, 30))] + [(30, "\u0e01\u0e02\u0e04" * 4, "x")]
    rows = []
    for i in range(150):
        text = items[i % len(items)][1]
        # Whole, without its last word or character, or as another text of the same kind.
        text = text if i % 3 == 0 else text[:-1] if i % 3 == 1 else han(20) + " ".join(random_words(rng, 20, 5000))
        space = "" if i % len(items) >= len(texts) else " "
        rows.append((i, han(i % 7) + space + text.upper() + space + " ".join(random_words(rng, 9, 5000)), "zh", "s", 0))
    want = {(i, item) for i, text, *_ in rows for item, words, _ in items if plain_leak(text, words)}
    assert found(find_leaks(odd_table(spark, rows), benchmark_table(spark, items))) == want
    assert {item for _, item in want} == {item for item, *_ in items}
