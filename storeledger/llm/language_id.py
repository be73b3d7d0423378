"""The language of each document, from labelled spans of its words.

The scripts of a word, read off its bytes, leave only the languages that are
written in them. Among these a word's letter triples say how likely it is in
each language. The Viterbi algorithm then labels all words of a text at once:
each change of language costs a penalty, so a stray foreign-looking word does
not break a span, while a real passage in another language does. The language
with the most letters is the document's, and the score is its share of them.

Texts without letters, null texts among them, are ``und`` with score 0. Rows
without a language teach nothing; if none has one, every text is ``und``. An
empty table gives an empty result. A text longer than a block is labelled block
by block, and their letters are added up; blocks are smaller the more languages
there are, so memory does not grow with either. The model takes 256 KB for each
language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.labelled_sample import fitting_sample, held_out
from storeledger.llm.text_arrays import BLOCK_BYTES, TextBlock, mix, text_slices
from storeledger.sources.tables import read_table

UNKNOWN = "und"
TRIPLE_BITS = 16
LANGUAGES_PER_BLOCK = 8
SWITCH_PENALTY = 12.0
SCRIPT_SHARE = 0.001

#: First UTF-8 byte of the letters of each script: Latin, Greek, Cyrillic, Hebrew, Arabic, Indic and Thai,
#: Georgian and Ethiopic, kana, Han, Hangul.
_SCRIPTS = [(0x41, 0x7A), (0xC3, 0xC9), (0xCD, 0xCF), (0xD0, 0xD4), (0xD6, 0xD7), (0xD8, 0xDB), (0xE0, 0xE0),
            (0xE1, 0xE1), (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xED)]
_SCRIPT_OF = np.zeros(256, np.int64)
for _bit, (_low, _high) in enumerate(_SCRIPTS):
    _SCRIPT_OF[_low : _high + 1] = 1 << max(_bit - 1, 0)
_IS_LETTER = _SCRIPT_OF > 0
_IS_LETTER[0x5B:0x61] = False
_SCRIPT_OF[0x5B:0x61] = 0


def _triples(block: TextBlock) -> np.ndarray:
    """A number below 2**TRIPLE_BITS for each byte with its neighbours; white space bounds words."""
    data = np.where(block.inside, block.data, 32).astype(np.uint64)
    padded = np.concatenate([[32], data, [32]]).astype(np.uint64)
    codes = (padded[:-2] << np.uint64(16)) | (padded[1:-1] << np.uint64(8)) | padded[2:]
    return (mix(codes) >> np.uint64(64 - TRIPLE_BITS)).astype(np.int64)


def _word_scripts(block: TextBlock) -> np.ndarray:
    """A bit for each script in each word."""
    return np.bitwise_or.reduceat(_SCRIPT_OF[block.data], block.starts) if len(block.starts) else np.zeros(0, np.int64)


class LanguageModel:
    """Log-probabilities of letter triples by language, and the scripts each language uses."""

    def __init__(self, languages: list[str], triples: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        counts = triples + 0.1
        self.scores = np.log(counts / counts.sum(0)).astype(np.float32)
        words = scripts.sum(0)
        self.scripts = ((scripts > SCRIPT_SHARE * words) << np.arange(len(scripts))[:, None]).sum(0)

    def word_scores(self, block: TextBlock) -> np.ndarray:
        """A row for each word with its log-probability in each language."""
        bytewise = self.scores[_triples(block)]
        scores = np.add.reduceat(bytewise * block.inside[:, None], block.starts, axis=0)
        foreign = (_word_scripts(block)[:, None] & ~self.scripts) != 0
        foreign &= ~foreign.all(1, keepdims=True)
        return np.where(foreign, scores - 1000, scores)


def label_words(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best sequence of languages for the words of each text, all texts side by side."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, live = first[:-1][order], len(order)
    counts = counts[order]
    came_from = np.zeros(scores.shape, np.int16)
    total = np.zeros((len(order), scores.shape[1]))
    steps = []
    for at in range(int(counts.max(initial=0))):
        live = int(np.searchsorted(-counts[:live], -at))
        rows = begins[:live] + at
        best = total[:live].argmax(1)
        jump = total[np.arange(live), best][:, None] - SWITCH_PENALTY
        came_from[rows] = np.where(jump > total[:live], best[:, None], np.arange(scores.shape[1]))
        total[:live] = np.maximum(total[:live], jump) + scores[rows]
        steps.append(live)
    labels = np.zeros(len(scores), np.int64)
    now = total.argmax(1)
    for at in range(len(steps) - 1, -1, -1):
        rows = begins[: steps[at]] + at
        labels[rows] = now[: steps[at]]
        now[: steps[at]] = came_from[rows, now[: steps[at]]]
    return labels


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count letter triples and scripts by language over a bounded sample of labelled documents."""
    labelled = docs.where("lang is not null").select("doc_id", "lang")
    # At most SAMPLE_DOCS rows, so the broadcast is bounded.
    sample = docs.select("doc_id", "text").join(F.broadcast(fitting_sample(labelled)), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for lang in part.column("lang").unique().to_pylist():
                block = TextBlock(part.filter(pa.compute.equal(part.column("lang"), lang)).column("text"))
                triples = np.bincount(_triples(block)[block.inside], minlength=1 << TRIPLE_BITS)
                scripts = [np.count_nonzero(_word_scripts(block) >> bit & 1) for bit in range(len(_SCRIPTS))]
                seen = np.flatnonzero(triples)
                codes = np.concatenate([seen, -1 - np.arange(len(scripts))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes)), pa.array(codes), pa.array(np.concatenate([triples[seen], scripts]))],
                    names=["lang", "code", "n"],
                )

    counts = (
        sample.select("lang", "text").mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n"))
    ).collect()
    languages = sorted({lang for lang, *_ in counts}) or [UNKNOWN]
    number = {lang: i for i, lang in enumerate(languages)}
    triples = np.zeros((1 << TRIPLE_BITS, len(languages)))
    scripts = np.zeros((len(_SCRIPTS), len(languages)))
    for lang, code, n in counts:
        (triples if code >= 0 else scripts)[code if code >= 0 else -1 - code, number[lang]] = n
    return LanguageModel(languages, triples, scripts)


def _blocks(text: str, size: int) -> Iterator[str]:
    """The text in stretches of about ``size`` characters, cut at white space where there is some."""
    begin = 0
    while begin < len(text):
        end = begin + size
        if end < len(text):
            end = 1 + max(text.rfind(space, begin, end) for space in " \n\t") or end
        yield text[begin:end]
        begin = end


def _count_letters(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters by language, and the number of language spans, of each text."""
    block = TextBlock(texts)
    size, kinds = len(block.counts), len(model.languages)
    if not len(block.starts):
        return np.zeros((size, kinds)), np.zeros(size, np.int64)
    labels = label_words(model.word_scores(block), block.first)
    owner = block.text_of_word()
    letters = np.add.reduceat((_IS_LETTER[block.data] & block.inside).astype(np.int64), block.starts)
    new = np.ones(len(labels), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
    by_language = np.bincount(owner * kinds + labels, letters, size * kinds).reshape(size, kinds)
    return by_language, np.bincount(owner[new], minlength=size)


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and the number of language spans of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_languages(docs))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        limit = BLOCK_BYTES // -(-len(model.languages) // LANGUAGES_PER_BLOCK)
        for part in text_slices(batches, limit=limit):
            texts = part.column("text")
            if part.num_rows == 1 and len(texts[0].as_py() or "") > limit:
                counted = [_count_letters(model, pa.array([b])) for b in _blocks(texts[0].as_py(), limit)]
                letters, spans = (sum(parts) for parts in zip(*counted))
            else:
                letters, spans = _count_letters(model, texts)
            total = letters.sum(1)
            names = np.array(model.languages, object)[letters.argmax(1)]
            for i, text in enumerate(texts.to_pylist()):
                # Bytes can't tell letters from the signs and digits of most scripts.
                if not any(map(str.isalpha, text or "")):
                    names[i], total[i], letters[i] = UNKNOWN, 0, 0
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("held_out"),
                    pa.array(names, pa.string()),
                    pa.array(letters.max(1) / np.maximum(total, 1)),
                    pa.array(spans),
                ],
                names=["doc_id", "held_out", "lang_pred", "score", "n_spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double, n_spans long"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document of the ``documents`` table."""
    return identify_languages(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
