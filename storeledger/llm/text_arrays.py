"""Vectorised word, line and window hashing for Arrow batches of texts.

Texts arrive in Arrow batches inside Spark tasks. ``TextBlock`` finds the words
of a few megabytes of text at a time with NumPy, so no Python code runs per
word. A word is a run of bytes other than the six ASCII white-space bytes; a
null text has no words. Hashes are 64-bit polynomial hashes over random byte
values; they depend only on content, never on the process or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

BLOCK_BYTES = 4 << 20
_SEED = np.random.RandomState(20_081)
_BYTE_VALUES = _SEED.randint(1, 2**63 - 1, 256, dtype=np.uint64) | np.uint64(1)
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``size``, kept per process and grown by doubling."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16, 2 * len(table) if table is not None else 0), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of the spans [start, end) of the sequence whose weighted prefix sums are given."""
    inverse = _power_table(pow(base, -1, 1 << 64), len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(base, len(values) + 1)[: len(values)], out=out[1:])
    return out


class TextBlock:
    """The words of several texts.

    ``starts`` and ``ends`` are byte positions of the words in ``data``;
    ``first[i]:first[i + 1]`` are the words of text i; ``text_ends`` bounds the texts.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        whole = texts.buffers()[2]
        self.data = np.frombuffer(whole, np.uint8)[offsets[0] : offsets[-1]] if whole else np.zeros(0, np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        self.bounds = offsets - offsets[0]
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(_IS_SPACE[self.data], out=inside[1:-1])
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        self.inside = inside[1:-1]
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self._bytes_prefix = None
        self._words_prefix = None

    def byte_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans of the texts."""
        if self._bytes_prefix is None:
            self._bytes_prefix = prefix_sums(_BYTE_VALUES[self.data], _BASE)
        return span_hashes(self._bytes_prefix, starts, ends, _BASE)

    def word_hashes(self) -> np.ndarray:
        return self.byte_hashes(self.starts, self.ends)

    def phrase_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of word spans, whatever white space lies between the words."""
        if self._words_prefix is None:
            self._words_prefix = prefix_sums(self.word_hashes(), _WORD_BASE)
        return span_hashes(self._words_prefix, starts, ends, _WORD_BASE)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words that lies in one text."""
        starts = self.window_starts(size)
        return starts, self.phrase_hashes(starts, starts + size)

    def window_starts(self, size: int) -> np.ndarray:
        return np.flatnonzero(np.arange(len(self.starts)) + size <= np.repeat(self.first[1:], self.counts))

    def joined_words(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The texts with one space between words, and where each word starts and ends in them."""
        after_word = np.zeros(len(self.data), bool)
        after_word[self.ends[self.ends < len(self.data)]] = True
        keep = self.inside | after_word
        moved = np.cumsum(keep)
        joined = np.where(self.inside, self.data, 32)[keep].astype(np.uint8).tobytes()
        return joined, moved[self.starts] - 1, moved[self.ends - 1]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sums of ``flags`` between consecutive bounds."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[bounds])


def covered(size: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.zeros(len(hashes), bool)
    out[order] = same[1:] | same[:-1]
    return out


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        at, total = 0, np.cumsum(sizes, dtype=np.int64)
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to
