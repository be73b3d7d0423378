"""Packing is an exact round trip: every token lies in one place, with little padding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from odd_rows import odd_documents, odd_table, random_words
from tokenizers import Tokenizer

from storeledger.llm.packing import cutting_patterns, pack_documents, word_tokenizer


def check_packing(rows, got, capacity):
    tokenizer = Tokenizer.from_str(word_tokenizer())
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text, *_ in rows}
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in got:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert p.ids_crc32 == zlib.crc32(part.tobytes()) and p.doc_tokens == len(ids[p.doc_id])
        covered[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length))
    for spans, sizes in ((covered, {i: len(v) for i, v in ids.items()}), (sequences, None)):
        for key, parts in spans.items():
            end = 0
            for begin, length in sorted(parts):
                assert begin == end and length > 0
                end += length
            assert end == sizes[key] if sizes else end <= capacity
    assert set(covered) == set(ids) and set(sequences) == set(range(len(sequences)))
    return sum(map(len, ids.values())) / (capacity * max(len(sequences), 1))


def test_odd_rows(spark):
    rows = [*odd_documents(), (100, "<|endoftext|>x 's I'll ́a ΟΔΟΣ İ　b", "en", "s", 0)]
    check_packing(rows, pack_documents(odd_table(spark, rows), word_tokenizer()).collect(), 2048)
    assert pack_documents(odd_table(spark, []), word_tokenizer()).count() == 0


def test_many_documents_leave_little_padding(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(random_words(rng, int(rng.lognormvariate(5, 1)))), "en", "s", 0) for i in range(1500)]
    assert check_packing(rows, pack_documents(odd_table(spark, rows), word_tokenizer()).collect(), 2048) > 0.98


def test_patterns_meet_the_demand_near_the_lower_bound():
    rng = np.random.RandomState(1)
    for capacity, size, spread in ((12, 40, 3), (64, 2000, 1), (256, 50_000, 1)):
        lengths = np.clip(rng.lognormal(np.log(capacity / 6), spread, size), 1, capacity).astype(int)
        demand = np.bincount(lengths, minlength=capacity + 1)[1:]
        plan, made = cutting_patterns(demand, capacity), np.zeros(capacity, int)
        for pattern, times in plan:
            assert sum(w * n for w, n in pattern.items()) <= capacity
            for width, n in pattern.items():
                made[width - 1] += n * times
        assert (made == demand).all()
        assert sum(t for _, t in plan) <= 1.02 * max(demand @ np.arange(1, capacity + 1) / capacity, sum(demand[capacity // 2 :])) + 3
