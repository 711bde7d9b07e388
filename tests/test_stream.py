"""Streaming ingest: restarts add nothing twice; malformed kept lines are quarantined.

The delivered lines are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile
import time

import feeds
from statstar.streaming.feed_stream import (
    StreamPaths,
    read_ingested_facts,
    read_quarantine,
    run_feed_ingest,
)


def test_restart_and_quarantine(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    paths = StreamPaths.under(os.path.join(root, "out"))
    t = feeds.tables(spark, [feeds.line(1)])
    first = [feeds.line(1), feeds.line(2, indicator="OUT: dropped"), feeds.line(3, period="FY2004")]
    second = [feeds.line(4, value="7"), feeds.line(5, area="AA: Renamed", value="8")]
    feeds.feed(spark, first).coalesce(1).write.parquet(os.path.join(landing, "d1"))
    run_feed_ingest(spark, os.path.join(landing, "*"), t.feed.schema, t.catalog, paths)
    feeds.feed(spark, second).coalesce(1).write.parquet(os.path.join(landing, "d2"))
    month_ago = time.time() - 30 * 86400  # a late delivery
    for name in os.listdir(os.path.join(landing, "d2")):
        os.utime(os.path.join(landing, "d2", name), (month_ago, month_ago))
    run_feed_ingest(spark, os.path.join(landing, "*"), t.feed.schema, t.catalog, paths)
    run_feed_ingest(spark, os.path.join(landing, "*"), t.feed.schema, t.catalog, paths)
    facts = sorted((r.src_seq, r.value) for r in read_ingested_facts(spark, paths).collect())
    assert facts == [(1, 1.0), (4, 7.0), (5, 8.0)]
    assert [r.src_seq for r in read_quarantine(spark, paths).collect()] == [3]
