"""The prefix trie against one built from nested dictionaries of turns."""

from __future__ import annotations

import hashlib
import random
import re

from statstar.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def _rows(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(trie, "_HOT_CHILDREN", 3)
    monkeypatch.setattr(trie, "_LISTED", 4)
    pick = random.Random(8)
    # Made-up chat turns; 1:2 and 1, :2 must not be taken for each other.
    turns = [("user", "a b"), ("user", ""), ("", "user"), ("1", ":2"), ("1:", "2"), ("system", "é x y\tz")]
    conversations = {k - 20: [pick.choice(turns) for _ in range(pick.randint(0, 5))] for k in range(200)}
    conversations |= {k: [("user", "a b"), ("user", "a b")] for k in range(300, 340)}
    conversations[999] = [("user", str(k)) for k in range(12)]
    rows = [(c, k, role or None, text or None) for c, found in conversations.items() for k, (role, text) in enumerate(found)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert got.columns == [field.split()[0] for field in trie._RESULT.split(", ")]
    assert _rows(got) == _plain(conversations)


def test_long_conversations_take_few_jobs(spark):
    # Made-up turns; the two conversations differ from the third turn on, and one comes twice.
    long = {k: [("user", str(n if n < 2 else n * 2 + k % 2)) for n in range(3000)] for k in (1, 2, 3)}
    rows = [(c, k, *turn) for c, found in long.items() for k, turn in enumerate(found)]
    got = _rows(trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)))
    assert len(got) == 1 + 2 + 2 * 2998
    by_place = {(r[0], r[1]): r for r in got}
    assert by_place[1, 2][:7] == (1, 2, 1, 3, 2, 2, 2 + 2998)
    assert by_place[2, 3][2:7] == (1, 1, 1, 1, 0) and by_place[1, 3000][2:7] == (1, 2, 0, 1, 1)


def test_odd_turns(spark):
    # Made-up turns: a missing number comes first, a repeated row is a turn of its own, one row has no conversation.
    rows = [(1, 5, "u", "b"), (1, None, "u", "a"), (2, 0, "u", "a"), (2, 0, "u", "a"), (None, 0, "u", "a")]
    got = trie.conversation_trie(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", node int"))
    assert _rows(got) == _plain({1: [("u", "a"), ("u", "b")], 2: [("u", "a"), ("u", "a")]})


def test_no_conversation(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
