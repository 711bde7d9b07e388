"""Lines delivered again are loaded once. The deliveries are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest

import feeds
from statstar.sources import commits
from statstar.streaming import ingest_once
from statstar.streaming.feed_stream import StreamPaths
from statstar.streaming.ingest_once import read_facts_once, read_quarantine_once, start_ingest_once


class Delivery:
    """A landing folder and an ingest that runs after each delivery."""

    def __init__(self, spark):
        root = tempfile.mkdtemp(prefix="once-test-")
        self.spark, self.landing, self.paths, self.number = spark, os.path.join(root, "landing"), StreamPaths.under(root), 0
        self.tables = feeds.tables(spark, [feeds.line(1)])

    def land(self, *lines: tuple[int, int, str]) -> None:
        """Deliver (src_seq, line_no, value) lines of the file f.csv."""
        rows = [list(feeds.line(seq, value=value, feed_file="f.csv")) for seq, _, value in lines]
        for row, (_, line_no, value) in zip(rows, lines):
            row[2] = line_no
            row[9] = "FY2004" if value == "malformed" else row[9]
        self.number += 1
        feeds.feed(self.spark, [tuple(r) for r in rows]).coalesce(1).write.parquet(os.path.join(self.landing, f"d{self.number}"))

    def ingest(self) -> None:
        source = os.path.join(self.landing, "*")
        start_ingest_once(self.spark, source, self.tables.feed.schema, self.tables.catalog, self.paths, max_files_per_trigger=1).awaitTermination()

    def facts(self) -> list[tuple]:
        return sorted((r.line_no, r.src_seq, r.value) for r in read_facts_once(self.spark, self.paths).collect())


def test_lines_count_once_and_the_lowest_sequence_wins(spark):
    feed = Delivery(spark)
    feed.land((11, 1, "1"), (12, 2, "2"), (13, 3, "malformed"))
    feed.ingest()
    assert feed.facts() == [(1, 11, 1.0), (2, 12, 2.0)]
    feed.land((11, 1, "1"), (12, 2, "2"), (13, 3, "malformed"))  # the same delivery again
    feed.land((21, 1, "9"), (22, 2, "9"), (23, 3, "3"), (24, 4, "4"), (25, 4, "5"))  # later lines of the same places
    feed.ingest()
    assert feed.facts() == [(1, 11, 1.0), (2, 12, 2.0), (3, 23, 3.0), (4, 24, 4.0)]
    feed.land((5, 1, "0"))  # earlier in source order, but delivered last
    feed.ingest()
    feed.land((4, 1, "-1"), (11, 1, "1"))
    feed.ingest()
    feed.ingest()  # nothing new
    assert feed.facts() == [(1, 4, -1.0), (2, 12, 2.0), (3, 23, 3.0), (4, 24, 4.0)]
    assert [r.src_seq for r in read_quarantine_once(spark, feed.paths).collect()] == [13]


def test_few_replaced_rows_leave_the_facts_in_place(spark, monkeypatch):
    feed = Delivery(spark)
    for line in ((9, 1, "9"), (8, 2, "8"), (5, 1, "5"), (3, 1, "3")):
        feed.land(line)
        feed.ingest()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for facts and replaced rows of large files
    try:
        plan = read_facts_once(spark, feed.paths)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        assert feed.facts() == [(1, 3, 3.0), (2, 8, 8.0)]
        monkeypatch.setattr(ingest_once, "_SENT_REPLACED", 1)  # more are replaced than may be sent
        plan = read_facts_once(spark, feed.paths)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert feed.facts() == [(1, 3, 3.0), (2, 8, 8.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_stopped_batch_is_repeated(spark, monkeypatch):
    feed = Delivery(spark)
    feed.land((1, 1, "1"))
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise RuntimeError("stopped before the marker")
        stopped.setattr(ingest_once, "publish", stop)
        with pytest.raises(Exception, match="stopped before the marker"):
            feed.ingest()
    with pytest.raises(FileNotFoundError):
        feed.facts()
    feed.ingest()
    assert feed.facts() == [(1, 1, 1.0)]


def test_published_batch_is_not_repeated(spark):
    feed = Delivery(spark)
    feed.land((1, 1, "1"))
    feed.ingest()
    kept = feed.tables.feed.where("false")
    ingest_once._load_batch(kept, 0, feed.paths)  # the stream stopped before it noted the batch as done
    assert feed.facts() == [(1, 1, 1.0)]


def test_first_marker_wins(spark):
    folder = tempfile.mkdtemp(prefix="commit-test-")
    schema = "batch long, attempt string"
    assert commits.published(spark, folder, "batch-", schema) == []
    assert commits.publish(spark, folder, "batch-1", {"batch": 1, "attempt": "a"})
    assert not commits.publish(spark, folder, "batch-1", {"batch": 1, "attempt": "b"})
    os.makedirs(os.path.join(folder, ".batch-2-stopped"))
    open(os.path.join(folder, ".batch-2-stopped", "state.json"), "w").close()
    assert commits.publish(spark, folder, "batch-2", {"batch": 2, "attempt": "c"})
    assert sorted(tuple(r) for r in commits.published(spark, folder, "batch-", schema)) == [(1, "a"), (2, "c")]
