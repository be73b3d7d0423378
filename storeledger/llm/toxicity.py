"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms are beginnings of words that documents labelled as toxic hold far more
often than others. They form a trie, and the Levenshtein automaton of one edit runs through
it: a word is read letter by letter while the set of trie nodes reachable with
no or one edit is followed. These sets become the states of one automaton,
built as words need them, so a word costs one look-up per letter.

Each matched term counts as much as it did in labelled documents: exact or
misspelled, once or more often, and quoted or not, judged by the quotation
marks in the words around it. A document's score is the chance that at least
one of its terms is meant.

Null and empty texts score like any text without a match. Documents without a
usable label teach nothing; without labelled documents every score is the same.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.labelled_sample import fitting_sample, held_out
from storeledger.llm.text_arrays import TextBlock, text_slices
from storeledger.session import checkpointed
from storeledger.sources.tables import read_table

STEM_LETTERS = range(4, 10)
MIN_TOXIC_SHARE = 0.3
MIN_DEVIATIONS = 8.0
MOST_TIMES = 3
MAX_TERMS = 5000
CONTEXT_WORDS = 6
QUOTED_SHARE = 0.3
DIRECT_SHARE = 0.6
PRIOR_DOCS = 4.0

_QUOTES = "\"“”„«»‹›‘"
_DISGUISES = str.maketrans("013457$@", "oieastsa")
_EDGES = _QUOTES + ".,;:!?'()[]{}*_-#%&|<>/’…"


def plain_word(word: str) -> str:
    """A word in lower case, without marks around it and with digits that stand for letters undone."""
    word = word.lower().strip(_EDGES)
    return word if word.isdigit() else word.translate(_DISGUISES)


class MisspellingAutomaton:
    """Finds the term that a word begins with, allowing one edit after the first letter.

    States are sets of (trie node, edits); ``find`` gives a term's number and
    the edits, or None.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = number
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.found: list[tuple[int, int] | None] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        # A letter left out of the word: go on in the trie without reading one.
        reached |= {(child, 1) for node, edits in reached if not edits and node for child in self.children[node].values()}
        key = frozenset(r for r in reached if not (r[1] and (r[0], 0) in reached))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            best = min(((edits, self.ends[node]) for node, edits in key if node in self.ends), default=None)
            self.found.append(best and (best[1], best[0]))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits and node:
                reached.add((node, 1))
                reached |= {(child, 1) for child in self.children[node].values()}
        to = self.steps[state][letter] = self._state(reached)
        return to

    def find(self, word: str) -> tuple[int, int] | None:
        state, best = self.start, None
        for letter in word:
            to = self.steps[state].get(letter)
            state = self._step(state, letter) if to is None else to
            if not self.states[state]:
                break
            if (match := self.found[state]) and (best is None or match[1] < best[1]):
                best = match
                if not best[1]:
                    break
        return best


def _stems(text: str | None) -> set[str]:
    words = {plain_word(w) for w in (text or "").split()}
    return {w[:n] for w in words for n in STEM_LETTERS if len(w) >= n}


def learn_terms(sample: DataFrame) -> list[str]:
    """Beginnings of words that mark toxic documents; sample has ``text`` and ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update(_stems(text))
            stems = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), *(pa.array([s[t] for t in stems], pa.int64()) for s in seen)],
                names=["stem", "clean", "toxic"],
            )

    usual = min(max(sample.agg(F.avg("toxic")).first()[0] or 0.0, 0.01), 0.99)
    docs = F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") - docs * usual) / F.sqrt(docs * usual * (1 - usual))
    marked = (
        sample.select("text", "toxic")
        .mapInArrow(count, "stem string, clean long, toxic long")
        .groupBy("stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= MIN_TOXIC_SHARE * docs) & (surprise >= MIN_DEVIATIONS))
        .orderBy(F.desc("toxic"), "stem")
        .limit(MAX_TERMS)
        .collect()
    )
    toxic = {r["stem"]: r["toxic"] for r in marked}
    # A beginning that always continues in the same way stands for less than the longer one.
    longer = {s[:-1] for s, n in toxic.items() if toxic.get(s[:-1]) == n}
    terms: list[str] = []
    for stem in sorted(set(toxic) - longer, key=len):
        if not any(stem.startswith(t) for t in terms):
            terms.append(stem)
    return sorted(terms)


def _matches(part: pa.RecordBatch, automaton: MisspellingAutomaton) -> list[list[tuple[int, int, int, int]]]:
    """For each text its matches as (term, edits, quoted, times); misspellings only of terms not found as such."""
    block = TextBlock(part.column("text"))
    found: list[Counter] = [Counter() for _ in block.counts]
    _, at, word = np.unique(block.word_hashes(), return_index=True, return_inverse=True)
    data = block.data.tobytes()
    spans = zip(block.starts[at].tolist(), block.ends[at].tolist())
    matches = [automaton.find(plain_word(data[a:b].decode())) for a, b in spans]
    hits = np.flatnonzero(np.array([m is not None for m in matches], bool)[word])
    owners = block.text_of_word()[hits]
    for hit, owner in zip(hits.tolist(), owners.tolist()):
        begin = block.starts[max(block.first[owner], hit - CONTEXT_WORDS)]
        end = block.ends[min(block.first[owner + 1] - 1, hit + CONTEXT_WORDS)]
        before, after = data[begin : block.ends[hit]].decode(), data[block.starts[hit] : end].decode()
        quoted = any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES)
        found[owner][(*matches[word[hit]], int(quoted))] += 1
    return [
        [(*k, min(n, MOST_TIMES)) for k, n in keys.items() if not k[1] or not {(k[0], 0, 0), (k[0], 0, 1)} & keys.keys()]
        for keys in found
    ]


def learn_weights(sample: DataFrame, terms: list[str]) -> dict[tuple[int, int, int, int], float]:
    """The share of toxic documents among those with each kind of match.

    The share starts from that of all terms matched in the same way, so that a
    term never seen misspelled or quoted is still judged.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = MisspellingAutomaton(terms)
        for part in text_slices(batches):
            seen = Counter()
            for keys, toxic in zip(_matches(part, automaton), part.column("toxic").to_pylist()):
                # A misspelling beside an exact match says nothing by itself.
                exact = any(not k[1] for k in keys)
                seen.update((*k, toxic) for k in keys if not (exact and k[1]))
            rows = [[*k, n] for k, n in seen.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(columns))], names=columns
            )

    columns = ["term", "edits", "quoted", "times", "toxic", "n"]
    rows = (
        sample.select("text", "toxic")
        .mapInArrow(count, ", ".join(f"{c} long" for c in columns))
        .groupBy(*columns[:-1])
        .agg(F.sum("n"))
        .collect()
    )
    counts, kinds = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for term, edits, quoted, times, toxic, n in rows:
        counts[term, edits, quoted, times][toxic] += n
        kinds[edits, quoted, times][toxic] += n
    weights = {}
    for edits, quoted, times in product((0, 1), (0, 1), range(1, MOST_TIMES + 1)):
        clean, toxic = kinds[edits, quoted, times]
        start = QUOTED_SHARE if quoted else DIRECT_SHARE
        usual = (toxic + PRIOR_DOCS * start) / (clean + toxic + PRIOR_DOCS)
        for term in range(len(terms)):
            clean, toxic = counts[term, edits, quoted, times]
            weights[term, edits, quoted, times] = (toxic + PRIOR_DOCS * usual) / (clean + toxic + PRIOR_DOCS)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted of every document; labels has ``doc_id`` and ``toxic``."""
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # At most SAMPLE_DOCS labels, so the broadcast is bounded.
    sample = docs.select("doc_id", "text").join(F.broadcast(fitting_sample(usable)), "doc_id").transform(checkpointed)
    terms = learn_terms(sample)
    weights = learn_weights(sample, terms)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = MisspellingAutomaton(terms)
        for part in text_slices(batches):
            innocent = [np.prod([1 - weights[k] for k in keys]) for keys in _matches(part, automaton)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(1 - np.array(innocent, float))],
                names=["doc_id", "held_out", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        score, f"doc_id {kind}, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document of the ``documents`` table."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
