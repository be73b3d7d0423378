"""Misspelled terms against plain edit distances, and held-out scores. All insults are made up for the tests."""

from __future__ import annotations

import random

from odd_rows import odd_documents, odd_table

from storeledger.llm.toxicity import MisspellingAutomaton, learn_terms, score_toxicity


def prefix_distance(term, word):
    """Fewest edits that make ``term`` a beginning of ``word``."""
    row = list(range(len(term) + 1))
    best = row[-1]
    for i, letter in enumerate(word, 1):
        last, row = row, [i]
        for k, t in enumerate(term, 1):
            row.append(min(last[k] + 1, row[-1] + 1, last[k - 1] + (t != letter)))
        best = min(best, row[-1])
    return best


def test_automaton_finds_what_edit_distance_finds():
    rng = random.Random(1)
    terms = ["grobble", "snarf", "snorfle", "grub", "wibbet"]
    automaton = MisspellingAutomaton(terms)
    words = [rng.choice(terms) + rng.choice(["", "s", "ing"]) for _ in range(300)]
    for word in words + ["gr", "", "snark", "harmless"]:
        letters = list(word)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(1, max(len(letters), 2))
            letters[at : at + rng.randrange(2)] = rng.choice(["", "a", "r", "b"])
        word = "".join(letters)
        alike = [t for t in terms if t[:1] == word[:1]]
        near = min((prefix_distance(t[1:], word[1:]) for t in alike), default=9)
        found = automaton.find(word)
        assert (found[1] if found else 9) == (near if near < 2 else 9), word


def made_up_corpus():
    """Plain words; every tenth document also has one of two invented insults."""
    rng = random.Random(3)
    words = [a + b for a in ("san", "mel", "tor", "lin", "pav") for b in ("dor", "ika", "un", "este")]
    docs, labels = [], []
    for i in range(900):
        text = [rng.choice(words) for _ in range(40)]
        if i % 10 == 0:
            text.insert(rng.randrange(40), rng.choice(["grobble", "wibbets!"]))
        docs.append((i, " ".join(text), "en", "s", 0))
        if i < 800:
            labels.append((i, int(i % 10 == 0), "x"))
    return docs, labels


def test_scores_on_held_out_documents(spark):
    docs, labels = made_up_corpus()
    docs += [(2000, "sandor melika grobb1e torun", "en", "s", 0), (2001, 'linun said "grobble" sandor', "en", "s", 0), (2002, "sandor melika grobble torun", "en", "s", 0)]
    labels = spark.createDataFrame([*labels, (None, 1, "x"), (3, None, "x"), (4, 7, "x")], "doc_id long, toxic int, score string")
    got = {r.doc_id: r for r in score_toxicity(odd_table(spark, docs), labels).collect()}
    assert len(got) == len(docs)
    assert all(got[i].predicted == (i % 10 == 0) for i in range(900))
    assert got[2002].score > got[2001].score > got[1].score and got[2000].score > 0.3


def test_odd_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = score_toxicity(odd_table(spark), labels).collect()
    assert len(got) == len(odd_documents()) and {r.score for r in got} == {0.0}
    assert score_toxicity(odd_table(spark, []), labels).count() == 0


def test_terms_are_whole_where_they_always_continue(spark):
    docs, labels = made_up_corpus()
    sample = odd_table(spark, docs).join(spark.createDataFrame(labels, "doc_id long, toxic int, x string"), "doc_id")
    assert learn_terms(sample) == ["grobble", "wibbets"]
