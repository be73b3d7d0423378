"""Shards of nearly equal bytes that keep equal texts together."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from odd_rows import odd_documents, odd_table

from storeledger.llm.sharding import contiguous_cuts, shard_documents, smallest_capacity


def largest_part(sizes, cuts):
    bounds = [0, *cuts, len(sizes)]
    return max(sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:]))


def brute_capacity(sizes, shards):
    """Least largest part over all ways to cut, by dynamic programming."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[a], sum(sizes[a:b])) for a in range(b + 1)) for b in range(len(sizes) + 1)]
    return best[-1]


def test_capacity_is_the_smallest_and_cuts_keep_to_it():
    rng = random.Random(3)
    for _ in range(60):
        sizes = [rng.choice([0, 1, 5, rng.randrange(100)]) for _ in range(rng.randrange(1, 14))]
        shards = rng.randrange(1, 7)
        want = brute_capacity(sizes, shards)
        cuts = contiguous_cuts(sizes, shards)
        assert smallest_capacity(sizes, shards) == want
        assert len(cuts) == shards - 1 and cuts == sorted(cuts)
        assert largest_part(sizes, cuts) == want


def test_documents_get_gapless_slots_and_equal_texts_one_shard(spark):
    rows = [(i, f"text {i} " * (i % 7), "en", "s", 0) for i in range(3000)] + [(9000 + i, "copy", "en", "s", 0) for i in range(50)]
    got = shard_documents(odd_table(spark, rows), shards=5).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    slots, filled = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        filled[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(filled.values()) < 1.05 * min(filled.values())
    assert len({r.shard for r in got if r.doc_id >= 9000}) == 1


def test_odd_rows(spark):
    got = {r.doc_id: r for r in shard_documents(odd_table(spark)).collect()}
    for doc_id, text, *_ in odd_documents():
        data = (text or "").encode()
        assert (got[doc_id]["size"], got[doc_id].text_crc32) == (len(data) + 16, zlib.crc32(data))
    assert shard_documents(odd_table(spark, [])).count() == 0
