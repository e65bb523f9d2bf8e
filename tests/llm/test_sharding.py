"""Shards of nearly equal size that keep equal texts together."""

import random
from collections import defaultdict
from zlib import crc32

import pytest

from pqrforge.llm import sharding


def fits(sizes, capacity, shards):
    used, room = 0, 0
    for size in sizes:
        if size > room:
            used, room = used + 1, capacity
        room -= size
    return used <= shards


def test_smallest_capacity():
    rng = random.Random(3)
    for _ in range(200):
        sizes, shards = [rng.choice([1, 2, 5, 50, 300]) for _ in range(rng.randint(1, 40))], rng.randint(1, 8)
        assert sharding.smallest_capacity(sizes, shards) == next(c for c in range(max(sizes), sum(sizes) + 1) if fits(sizes, c, shards))


def check(docs, found, shards):
    """Every row has its size and checksum, equal texts share a shard, slots have no gaps; returns bytes by shard."""
    texts, at, slots, sizes = dict(docs), defaultdict(set), defaultdict(list), [0] * shards
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in found) == sorted((i is None, i or 0) for i, _ in docs)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, crc32(data))
        at[data].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in at.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


@pytest.fixture
def few_runs(monkeypatch):
    """Start from 16 runs of many groups each, so that they must be opened."""
    monkeypatch.setattr(sharding, "DIGITS", 1)
    monkeypatch.setattr(sharding, "MORE_DIGITS", 1)


def shard(spark, docs, shards=8):
    frame = spark.createDataFrame([(i, t, 1, "a") for i, t in docs], "doc_id long, text string, shard int, digest string")
    return sharding.shard(frame.repartition(3), shards).collect()


def test_many_texts(spark, few_runs):
    rng = random.Random(1)
    docs = [(k, f"{k} " + "é" * rng.randint(0, 60)) for k in range(3000)] + [(None, None), (7000, ""), (7001, None)]
    sizes = check(docs, shard(spark, docs), 8)
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)


def test_a_group_of_a_third_of_all_rows_fills_one_shard(spark, few_runs):
    docs = [(k, "the same text" if k % 3 == 0 else f"text {k:08}") for k in range(3000)]
    sizes = sorted(check(docs, shard(spark, docs), 8))
    assert sizes[-1] == 14000 and sizes[6] - sizes[0] < 100


def test_groups_that_are_large_against_a_shard(spark, few_runs):
    docs = [(k, f"group {k % 11}" + "x" * 40) for k in range(2200)] + [(9000 + k, f"single {k}" * 3) for k in range(4000)]
    sizes = check(docs, shard(spark, docs, 4), 4)
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)


def test_the_capacity_is_exact_for_single_groups(spark, few_runs):
    rng = random.Random(8)
    rows = [(f"{rng.getrandbits(64):016x}", rng.randint(1, 40)) for _ in range(4000)]
    placed, ends = sharding.shards_of(spark.createDataFrame(rows, "digest string, bytes long"), 5)
    sizes = [0] * 5
    for digest, size in rows:
        sizes[placed.get(digest, sum(digest > end for end in ends))] += size
    assert not placed and max(sizes) == sharding.smallest_capacity([size for _, size in sorted(rows)], 5)


def test_few_or_no_documents(spark):
    assert shard(spark, []) == []
    docs = [(1, "a"), (2, "b"), (3, "a")]
    check(docs, shard(spark, docs), 8)
