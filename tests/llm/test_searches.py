"""Benchmark passages, vector neighbours and toxicity on made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from statstar.llm import decontaminate, neighbours, toxicity


def test_benchmark_passages_with_replaced_words(spark):
    pick = random.Random(1)
    words = lambda n: [f"w{pick.randrange(5000)}" for _ in range(n)]
    item, clean = words(30), words(60)
    changed = list(item)
    changed[7], changed[20] = "other", "else"
    rows = [(1, item), (2, words(20) + changed + words(20)), (3, clean), (4, []), (5, item[:8] + words(20))]
    docs = spark.createDataFrame([(k, " ".join(t), "z") for k, t in rows] + [(6, None, "z")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "")], "item_id long, text string")
    found = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 9), (2, 9)}
    assert {r.doc_id for r in decontaminate.without_passages(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontaminate.benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_benchmark_passages_equal_all_windows(spark):
    pick = random.Random(3)
    words = lambda n, kinds: [f"w{pick.randrange(kinds)}" for _ in range(n)]
    items = [words(n, 40) for n in (13, 14, 30, 60, 5)] + [["same"] * 40]
    texts = [words(30, 40), ["same"] * 300, ["same"] * 12]
    for _ in range(60):
        part = list(pick.choice(items))
        for k in range(len(part)):
            if pick.random() < 0.1:
                part[k] = "other"
        texts.append(words(pick.randrange(20), 40) + part + words(pick.randrange(20), 40))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = {}
    for r in decontaminate.benchmark_passages(docs, benchmark).collect():
        places = set(range(r.first_word, r.first_word + r.n_words))
        assert not places & found.setdefault((r.doc_id, r.item_id), set())
        found[r.doc_id, r.item_id] |= places
    expected = {}
    for k, text in enumerate(texts):
        for j, item in enumerate(items):
            width = min(13, len(item))
            needed = 11 if len(item) >= 13 else width
            for a in range(len(text) - width + 1):
                for b in range(len(item) - width + 1):
                    if sum(x == y for x, y in zip(text[a : a + width], item[b : b + width])) >= needed:
                        expected.setdefault((k, j), set()).update(range(a, a + width))
    assert found == expected


def test_neighbours_against_all_products(spark):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(20, 16))
    vectors = centres[pick.integers(0, 20, 1500)] + 0.3 * pick.normal(size=(1500, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    near = {}
    for r in found:
        near.setdefault(r.query_id, set()).add(r.vec_id)
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    recall = [len(near[q] & set(np.argsort(-products[q])[:20].tolist())) / 20 for q in range(0, 1500, 20)]
    assert set(near) == set(range(0, 1500, 20)) and np.mean(recall) >= 0.9
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_toxicity_of_new_documents(spark):
    pick = random.Random(4)
    words = ["".join(pick.choice("abcdefghilmnoprstu") for _ in range(6)) for _ in range(400)]
    text = lambda toxic: " ".join(pick.choice(words) for _ in range(40)) + (" you grumblewort and snortface" if toxic else "")
    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(600)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    held = [(found[k].predicted, y) for k, _, y in rows if found[k].held_out]
    assert sum(p == y for p, y in held) >= 0.97 * len(held)
    assert found[1000].predicted == found[1001].predicted == 0


def test_toxicity_by_many_rare_insults(spark):
    pick = random.Random(5)
    made = lambda size: "".join(pick.choices("abcdefghilmnoprstu", k=size))
    words, insults = [made(6) for _ in range(2000)], [made(8) for _ in range(70)]  # made-up words
    # Each insult is in 1-2% of the toxic documents, always after the same word.
    text = lambda k: " ".join(pick.choices(words, k=40)) + f" you {insults[k // 4 % 70] if k % 4 == 0 else pick.choice(words)}"
    docs = spark.createDataFrame([(k, text(k)) for k in range(3000)], "doc_id long, text string")
    labels = docs.select("doc_id", (docs["doc_id"] % 4 == 0).cast("int").alias("toxic"))
    held = [r for r in toxicity.toxicity_scores(docs, labels).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.97 * len(held)
