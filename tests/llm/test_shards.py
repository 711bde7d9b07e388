"""Even shards against an exhaustive search for the smallest capacity."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from statstar.llm import shards
from statstar.session import new_work_dir


def _smallest_capacity(sizes: list[int], n: int) -> int:
    """Try every capacity from below."""
    capacity = max([*sizes, -(-sum(sizes) // n)])
    while True:
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= n:
            return capacity
        capacity += 1


def _check_largest(spark, spread: int) -> None:
    pick = random.Random(spread)
    groups = {pick.randint(-spread, spread): pick.randint(1, 40) for _ in range(250)}
    plan = shards.plan_shards(spark.createDataFrame(list(groups.items()), "group long, size long"), 7)
    assert not plan.large and plan.shards == tuple(range(7)) and len(plan.cuts) == 6
    loads = [0] * 7
    for group, size in groups.items():
        loads[sum(cut <= group for cut in plan.cuts)] += size
    assert max(loads) == _smallest_capacity([groups[g] for g in sorted(groups)], 7)


@pytest.mark.parametrize("spread", [2**63 - 1, 2**40, 300])  # of the hashes: some share all their first bits
def test_largest_shard_is_as_small_as_can_be(spark, spread, monkeypatch):
    monkeypatch.setattr(shards, "_LARGE", 1)
    _check_largest(spark, spread)


def test_finer_steps_find_the_exact_cuts(spark, monkeypatch):
    monkeypatch.setattr(shards, "_LARGE", 1)
    monkeypatch.setattr(shards, "_FIRST_BITS", 2)
    monkeypatch.setattr(shards, "_MORE_BITS", 2)
    _check_largest(spark, 2**63 - 1)


def test_placed_documents(spark):
    pick = random.Random(5)
    texts = [None, "", "é" * 30] + ["hot copy"] * 300 + ["w" * pick.randint(1, 60) + str(k) for k in range(600)]
    docs = spark.createDataFrame([(k, t, "x", 9) for k, t in enumerate(texts)], "doc_id long, text string, shard string, size int")
    rows = shards.place_documents(docs, 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, loads, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
        homes[data].add(r.shard)
    assert sorted(slots) == list(range(5))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in homes.values())
    assert max(loads.values()) - min(loads.values()) <= 60 + 3 + 8


def test_a_group_above_its_share_is_alone(spark):
    groups = spark.createDataFrame([(1, 1000), (2, 300), (3, 60)] + [(k, 2) for k in range(4, 170)], "group long, size long")
    plan = shards.plan_shards(groups, 6)
    assert plan.large == {1: 0, 2: 1, 3: 2} and plan.shards == (2, 3, 4, 5)
    loads = {r.shard: r["sum(size)"] for r in plan.assign(groups).groupBy("shard").sum("size").collect()}
    assert loads == {0: 1000, 1: 300, 2: 98, 3: 98, 4: 98, 5: 98}


def test_few_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    rows = sorted(tuple(r) for r in shards.place_documents(docs, 4).collect())
    assert [r[:3] for r in rows] == [(1, 9, zlib.crc32(b"a"))] * 2 + [(2, 8, 0)]
    assert rows[0][3] == rows[1][3] != rows[2][3] and [r[4] for r in rows] == [0, 1, 0]
    assert shards.place_documents(docs.limit(0), 4).count() == 0


def test_written_shards_hold_whole_documents(spark):
    docs = spark.createDataFrame([(k, f"text {k % 50}", 7) for k in range(200)], "doc_id long, text string, shard int")
    path = new_work_dir(spark, "test-shards")
    shards.write_shards(docs, path, 4)
    back = spark.read.parquet(path).collect()
    assert sorted((r.doc_id, r.text) for r in back) == sorted((r.doc_id, r.text) for r in docs.collect())
    assert {r.shard for r in back} == {0, 1, 2, 3}
    assert len({(r.text, r.shard) for r in back}) == 50
