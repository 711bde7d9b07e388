"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random

import pytest

from statstar.llm import repeats


def _plain(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bytes]]:
    seen, result = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(data[at : at + 100])
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(gone)))
        result[doc] = sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)
    return result


@pytest.mark.parametrize("frequent", [2000, 3])
def test_equals_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    pick = random.Random(frequent)
    some = lambda n: "".join(pick.choice("abcdefgé \n") for _ in range(n))
    lines = [some(99), some(140), some(400), "é" * 130, "ab" * 300]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 400]
    texts += [some(pick.randint(0, 150)) + pick.choice(lines) + some(pick.randint(0, 150)) for _ in range(80)]
    texts += [texts[20]] * 5
    pick.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(k, text, "z") for k, text in rows], "doc_id long, text string, runs string").repartition(5)
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert found == _plain(rows)


def test_repeated_rows_share_a_result_and_no_rows_give_none(spark):
    rows = [(1, "q" * 40 + "r" * 80), (1, "q" * 40 + "r" * 80), (None, "q" * 40 + "r" * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 9, r.n_removed) for r in repeats.without_repeats(docs).collect())
    assert found == [(1, 0), (1, 0), (9, 120)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0
