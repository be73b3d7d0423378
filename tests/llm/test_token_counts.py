"""Token counts against the library's own encoding of each whole text."""

from __future__ import annotations

import random

from odd_rows import odd_documents, odd_table
from sentencepiece import SentencePieceProcessor

from storeledger.llm import token_counts
from storeledger.llm.token_counts import PartTokens, count_tokens, for_parts, piece_model

# Characters that meet in unusual ways; the strings they form are made up for the test.
ODD_CHARACTERS = " \n\t▁aeosnk<>/,.'0é日本語的\x00\r\x85 \U0001f600"


def plain_count(library, text):
    return len(library.encode(text)) if text else 0


def test_odd_rows(spark):
    rows = [
        *odd_documents(),
        (100, "<s> </s><unk>  <0x0A> ▁▁ a", "en", "s", 0),
        (101, "語" * 50_000 + "a" * 50_000, "ja", "s", 0),
        (101, "the same id", "en", "s", 0),
    ]
    library = SentencePieceProcessor(model_proto=piece_model())
    got = count_tokens(odd_table(spark, rows), piece_model(), limit=1000).collect()
    want = [(i, len((text or "").encode()), plain_count(library, text)) for i, text, *_ in rows]
    assert sorted(map(tuple, got)) == sorted((*row, row[2] > 1000) for row in want)
    assert count_tokens(odd_table(spark, []), piece_model()).count() == 0


def test_any_text_is_cut_where_no_merge_goes_on(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_PARTS", 50)
    rng = random.Random(9)
    library, parts = SentencePieceProcessor(model_proto=piece_model()), PartTokens(for_parts(piece_model()))
    texts = ["".join(rng.choices([*ODD_CHARACTERS, " the ", "ing"], k=rng.randrange(150))) for _ in range(3000)]
    got = [n for i in range(0, len(texts), 100) for n in parts.of_texts(texts[i : i + 100])]
    assert got == [plain_count(library, text) for text in texts]
