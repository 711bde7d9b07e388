"""SimHash classes against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from statstar.llm import simhash
from statstar.llm.components import connected_components


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_classes(nodes: list[tuple[int, int]], max_bits: int) -> dict[int, int]:
    label = {n: n for n, _ in nodes}
    changed = True
    while changed:
        changed = False
        for a, x in nodes:
            for b, y in nodes:
                if (x ^ y).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_classes_equal_brute_force(spark):
    pick = random.Random(3)
    words = [f"Wörd{k}" for k in range(50)]
    texts = [None, "", " \n\t", "One", "one two\x0bTHREE", "É é x"]
    for _ in range(60):
        base = [pick.choice(words) for _ in range(120)]
        texts.append(" ".join(base))
        for _ in range(pick.randint(0, 2)):
            near = list(base)
            near[pick.randrange(120)] = "other"
            texts.append("  ".join(near))
    rows = [(k * 3 + 1, text, "z") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(6)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    plain = [(n, _plain_fingerprint(text)) for n, text, _ in rows]
    labels = _plain_classes(plain, 4)
    assert {n: f"{p:016x}" for n, p in plain} == {n: r.fingerprint for n, r in found.items()}
    assert labels == {n: r.component_id for n, r in found.items()}
    assert len(set(labels.values())) < len(rows)


def test_tree_finds_every_near_pair():
    pick = np.random.default_rng(5)
    far = pick.integers(0, 2**63, 3000, dtype=np.uint64)
    close = np.bitwise_xor(far[0], np.left_shift(np.uint64(1), pick.integers(0, 64, 3000).astype(np.uint64)))
    for items in (far, np.concatenate([far[:1500], close, close ^ np.uint64(5)])):
        found = {(min(a, b), max(a, b)) for x, y in simhash.near_pairs(items, 4) for a, b in zip(x.tolist(), y.tolist())}
        a, b = np.nonzero(np.bitwise_count(items[:, None] ^ items) <= 4)
        assert {(x, y) for x, y in zip(a.tolist(), b.tolist()) if x <= y} == found | {(k, k) for k in range(len(items))}


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == (
        {k: 1 for k in range(1, 61)} | {k: 100 for k in range(100, 140)} | {200: 200, 201: 200}
    )
    assert len(found) == 102
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (None, "x"), (2, None)], "doc_id long, text string")
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (2, 2), (5, 5), (5, 5)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
