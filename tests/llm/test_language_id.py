"""Language spans against an exhaustive search, and predictions on held-out texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
from odd_rows import odd_documents, odd_table

from storeledger.llm import language_id
from storeledger.llm.language_id import SWITCH_PENALTY, identify_languages, label_words

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ber", "ent"], "cc": ["да", "не", "мо", "ро"]}


def words(rng, lang, n):
    return [rng.choice(SYLLABLES[lang]) + rng.choice(SYLLABLES[lang]) for _ in range(n)]


def test_labels_are_the_best_of_all_sequences():
    rng = np.random.RandomState(4)
    first = np.array([0, 5, 5, 6, 13])
    scores = rng.uniform(-25, 0, (13, 3))
    labels = label_words(scores, first)
    for a, b in zip(first, first[1:]):
        def value(path):
            return sum(scores[a + i, k] for i, k in enumerate(path)) - SWITCH_PENALTY * sum(x != y for x, y in zip(path, path[1:]))
        best = max(map(value, itertools.product(range(3), repeat=b - a)))
        assert np.isclose(value(labels[a:b]), best)


def test_held_out_and_mixed_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, lang, 30)), lang, "s", 0) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    mixed = words(rng, "aa", 40) + words(rng, "bb", 15) + words(rng, "aa", 20)
    rows += [(900, " ".join(mixed), None, "s", 0), (901, " ".join(words(rng, "cc", 9)), None, "s", 0), (902, "12 34 … €", None, "s", 0)]
    got = {r.doc_id: r for r in identify_languages(odd_table(spark, rows)).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.9 for i, _, lang, *_ in rows if lang)
    assert (got[900].lang_pred, got[900].n_spans) == ("aa", 3) and 0.5 < got[900].score < 0.9
    assert got[901].lang_pred == "cc" and (got[902].lang_pred, got[902].score) == ("und", 0.0)


def test_odd_rows(spark):
    got = {r.doc_id: r.lang_pred for r in identify_languages(odd_table(spark)).collect()}
    assert got == {i: "en" if any(c.isalpha() for c in text or "") else "und" for i, text, *_ in odd_documents()}
    unlabelled = [(i, text, None, source, n) for i, text, _, source, n in odd_documents()]
    assert {r.lang_pred for r in identify_languages(odd_table(spark, unlabelled)).collect()} == {"und"}
    assert identify_languages(odd_table(spark, [])).count() == 0


def test_long_texts_and_texts_without_letters(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i, " ".join(words(rng, lang, 30)), lang, "s", 0) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    # Signs and digits whose bytes look like letters.
    rows += [(900 + i, sign * 60, None, "s", 0) for i, sign in enumerate("。×٣०÷")]
    rows += [(910, "".join(words(rng, "bb", 900)), None, "s", 0), (911, " ".join(words(rng, "cc", 900) + words(rng, "aa", 300)), None, "s", 0)]
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 2000)
    got = {r.doc_id: r for r in identify_languages(odd_table(spark, rows)).collect()}
    assert {(r.lang_pred, r.score) for i, r in got.items() if 900 <= i < 910} == {("und", 0.0)}
    assert got[910].lang_pred == "bb" and got[911].lang_pred == "cc" and 0.6 < got[911].score < 0.95
    assert "".join(language_id._blocks("a bc  def\nghijkl m", 4)) == "a bc  def\nghijkl m"
