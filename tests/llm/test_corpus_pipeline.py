"""Each stage of the corpus pipeline on made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in texts], SCHEMA)


def _words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))


def test_toxic_documents_go(spark, tmp_path):
    # Made-up insults in every fourth document.
    docs = _documents(spark, [(k, _words(k, 30) + (" you grumblewort" if k % 4 == 0 else "")) for k in range(400)])
    docs.selectExpr("doc_id", "1 AS quality", "int(doc_id % 4 = 0) AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    more = _documents(spark, [(1000, "so what, grumblewort"), (1001, _words(1001, 30)), (1002, None), (1003, "")])
    kept = corpus_pipeline.drop_toxic(spark, docs.union(more), str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in range(400) if k % 4} | {1001, 1002, 1003}


def test_one_near_duplicate_stays(spark):
    text = _words(1, 400)
    docs = _documents(spark, [(5, text), (3, text), (4, text + " end"), (6, _words(2, 400)), (7, None), (8, "")])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 6, 7]


def test_benchmark_passages_go(spark, tmp_path):
    item = _words(3, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = _documents(spark, [(1, f"{_words(4, 20)} {item}"), (2, _words(5, 60)), (3, None)])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == [2, 3]


def test_secrets_are_masked(spark):
    key = "AKIA" + "Z" * 16  # made up
    docs = _documents(spark, [(1, f"use {key} now"), (2, "clean"), (3, None)])
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars) for r in masked.collect() if r.text) == [(1, "use [secret] now", 16), (2, "clean", 5)]
    assert masked.count() == 3


def test_tokens_of_every_document(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = corpus_pipeline.tokenize(spark, _documents(spark, [(1, "some words"), (2, None)]), "").collect()
    assert {r.doc_id: r.n_tokens > 0 for r in rows} == {1: True, 2: False}
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
