"""Token counts of whole texts, as a SentencePiece BPE model with byte fallback gives them.

A merge only ever makes a piece of the vocabulary. Where no piece holds two
neighbouring characters, no merge can join them, so a text may be cut there and
its parts counted alone. Texts are cut before each space and around line ends.
Once, before any text is read, every piece of the vocabulary is encoded by
itself: those that come back as one token need no merging wherever they are a
whole part. Only the other parts go through the library, each distinct one once
per Python worker while ``KEPT_PARTS`` of them are held.

A null text counts as empty and has no tokens. Repeated rows are counted each; an
empty table gives an empty result. Parts over ``LONG_PART`` characters, as in
scripts without spaces, are cut wherever the vocabulary allows; what can't be cut
is encoded whole, so one run of such characters must fit in memory.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.text_arrays import text_slices
from storeledger.sources.tables import read_table

SPACE = "▁"  # how pieces write a space
PARTS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
LONG_PART = 64
KEPT_PARTS = 500_000
BLOCK_BYTES = 1 << 20
TOKEN_LIMIT = 4096


def piece_model(folder: str | None = None) -> bytes:
    """The piece tokenizer's model in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def for_parts(model: bytes) -> bytes:
    """The same model without the space it puts before a text, so that parts are encoded as they are."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = proto.normalizer_spec
    if not rules.add_dummy_prefix or rules.remove_extra_whitespaces or rules.precompiled_charsmap:
        raise ValueError("texts can only be cut for a model that changes nothing but puts a space before them")
    proto.normalizer_spec.add_dummy_prefix = False
    return proto.SerializeToString()


def parts_of(text: str) -> list[str]:
    """The text as pieces write it, cut before each run of spaces and around line ends."""
    if not text:
        return []
    text = SPACE + text.replace(" ", SPACE)
    if SPACE * 2 in text:
        return PARTS.findall(text)
    return text.replace("\n", " \n ").replace(SPACE, f" {SPACE}").split(" ")


class PartTokens(dict):
    """The number of tokens of each part met so far, and of every piece that needs no merging."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        special = (self.processor.is_byte, self.processor.is_control, self.processor.is_unknown)
        pieces = [self.processor.id_to_piece(i) for i in ids if not any(kind(i) for kind in special)]
        self.joined = {a + b for piece in pieces for a, b in pairwise(piece)}
        if any(b in f"{SPACE}\n" and a != SPACE or a == "\n" for a, b in self.joined):
            raise ValueError("a piece of the vocabulary goes on over a space or a line end")
        encoded = self.processor.encode(pieces, num_threads=1)
        self.whole = {piece: 1 for piece, tokens in zip(pieces, encoded) if len(tokens) == 1} | {"": 0}
        super().__init__(self.whole)

    def _learn(self, parts: list[str]) -> None:
        for part, tokens in zip(parts, self.processor.encode(parts, num_threads=1)):
            self[part] = len(tokens)

    def __missing__(self, part: str) -> int:
        """A long part, cut where no merge can go on; it is not kept."""
        cuts = [i for i, (a, b) in enumerate(pairwise(part), 1) if a + b not in self.joined]
        if not cuts:
            return len(self.processor.encode(part))
        shorter = [part[a:b] for a, b in pairwise([0, *cuts, len(part)])]
        self._learn([p for p in set(shorter) if p not in self and len(p) <= LONG_PART])
        return sum(map(self.__getitem__, shorter))

    def of_texts(self, texts: list[str]) -> list[int]:
        if len(self) > len(self.whole) + KEPT_PARTS:
            self.clear()
            self.update(self.whole)
        parts = [parts_of(text) for text in texts]
        self._learn([p for p in set().union(*parts) if p not in self and len(p) <= LONG_PART])
        return [sum(map(self.__getitem__, p)) for p in parts]


@cache
def _part_tokens(model: bytes) -> PartTokens:
    """One per Python worker, which outlives its tasks."""
    return PartTokens(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and whether these are more than ``limit``, for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(for_parts(model))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        parts, counts = _part_tokens(shared.value), []
        for block in text_slices([pa.record_batch([texts], ["text"])], limit=BLOCK_BYTES):
            counts += parts.of_texts([text or "" for text in block.column("text").to_pylist()])
        return pa.array(counts, pa.int64())

    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    return count_tokens(read_table(spark, folder, "documents"), piece_model())
