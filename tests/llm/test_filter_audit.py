"""Filter orders against a document-by-document application of every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from statstar.llm import filter_audit

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _failed(doc_id: int, text: str, first: dict[str, int]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A"} if len(words) < 100 else set()
    found |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
    found |= {"D"} if re.search("[#$%&*|]", text) else set()
    return found | ({"E"} if first[text] < doc_id else set())


def _plain(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, list[int]]:
    first: dict[str, int] = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out: dict[tuple, list[int]] = {}
    for order in permutations("ABCDE"):
        for doc_id, text, lang in docs:
            failed, gone = _failed(doc_id, text or "", first), False
            good, toxic = labels.get(doc_id, (0, 0))
            for step, name in enumerate(order, 1):
                row = out.setdefault((lang or "", "".join(order), step), [0] * 7)
                here = name in failed and not gone
                row[2] += name in failed and gone
                row[3] += failed == {name}
                gone |= here
                row[0] += not gone
                row[1] += here
                row[4] += here and good == 1
                row[5] += here and toxic == 1
    for part in {key[0] for key in out}:
        removed = {name: sum(r[1] for (p, o, s), r in out.items() if p == part and o[s - 1] == name) for name in "ABCDE"}
        for (p, order, step), row in out.items():
            if p == part:
                row[6] = removed[order[step - 1]]
    return out


def _documents() -> list[tuple]:
    pick = random.Random(3)
    docs = [(1, None, "en"), (2, "", None), (3, "ONE TWO", "en"), (4, "x" * 100_000, "de"), (5, "  \t\n", "de")]
    for k in range(6, 150):
        n = pick.choice([5, 99, 100, 160])
        words = [pick.choice(["Ab", "é", "z#", "UP"]) if pick.random() < pick.choice([0, 0.2]) else f"w{i}" for i in range(n)]
        docs.append((k, " ".join(words), pick.choice(["en", "de"])))
    return docs + [(k + 200, pick.choice(docs)[1], "en") for k in range(60)]


def test_orders_equal_a_plain_application(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "_HOT_ROWS", 3)  # so that copies are spread over tasks
    docs = _documents()
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 250, 3)}
    frame = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, lang string, rows int, hash int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(1, None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_orders(frame, marks, part=F.col("lang"))
    assert got.columns == ["part", "filter_order", "step", *COUNTS]
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == _plain(docs, labels)


def test_repeated_and_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "doc_id long, text string")
    rows = filter_audit.filter_orders(docs, labels, {"S": F.lit(None).cast("boolean")}).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("", "ES", 1, 2, 1, 0, 1, 0, 0, 2), ("", "ES", 2, 2, 0, 0, 0, 0, 0, 0),
        ("", "SE", 1, 3, 0, 0, 0, 0, 0, 0), ("", "SE", 2, 2, 1, 0, 1, 0, 0, 2),
    ]
    assert filter_audit.filter_orders(docs.limit(0), labels).count() == 0
