"""Incremental merge equals a full rebuild; reruns add nothing. Feeds are made up."""

from __future__ import annotations

import tempfile

import feeds
import pytest
from statstar import build_star
from statstar.operators.star import STAR_TABLES
from statstar.plans import merge
from compare import compare_rows


def _rows():
    return [
        feeds.line(1, area="AA: Old", indicator="IND_A: First"),
        feeds.line(2, area="BB: Beta", indicator="OUT: dropped"),
        feeds.line(3, area="BB: Beta", indicator="IND_B: B first", unit="Number"),
        feeds.line(4, area="AA: New", indicator="IND_A: Renamed"),
        feeds.line(5, area="CC: Gamma", indicator="IND_B: B later"),
        feeds.line(6, area="AA: Newest"),
        feeds.line(7, area="AA: Newest"),
    ]


def test_batches_equal_full_rebuild(spark):
    t = feeds.tables(spark, _rows())
    location = tempfile.mkdtemp(prefix="merge-test-")
    merge.merge_in_batches(spark, t, location, [2, 4, 5])
    merged = merge.read_merged_star(spark, location)
    full = build_star(t)
    for name in STAR_TABLES:
        a = [tuple(r) for r in merged.table(name).collect()]
        b = [tuple(r) for r in full.table(name).collect()]
        assert compare_rows(a, b) == [], name
    names = {r.country_code: r.country_name for r in merged.dim_country.collect()}
    assert names["AA"] == "Newest"


def test_rerun_and_overlap_add_no_facts(spark):
    t = feeds.tables(spark, _rows())
    location = tempfile.mkdtemp(prefix="merge-test-")
    state = merge.merge_batch(spark, location, 0, t.feed.where("src_seq <= 4"), t)
    again = merge.merge_batch(spark, location, 0, t.feed.where("src_seq <= 4"), t)
    assert again == state
    overlap = merge.merge_batch(spark, location, 1, t.feed.where("src_seq >= 3"), t)
    assert overlap.fact_count == 6
    ids = sorted(r.id for r in merge.read_merged_star(spark, location).fact_observation().collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_uncommitted_batch_is_invisible_and_retried(spark):
    t = feeds.tables(spark, _rows())
    location = tempfile.mkdtemp(prefix="merge-test-")
    merge.merge_batch(spark, location, 0, t.feed.where("src_seq <= 3"), t)
    stopped = t.feed.where("src_seq > 3")
    kept = merge.kept_lines(stopped, t.catalog)
    merge.dense_ids(merge.parse_facts(kept)).select("id", *merge.FACT_COLUMNS).write.parquet(
        merge._facts_dir(location, 1, "stopped")
    )
    assert merge.read_merged_star(spark, location).fact_observation().count() == 2
    merge.merge_batch(spark, location, 1, stopped, t)
    ids = sorted(r.id for r in merge.read_merged_star(spark, location).fact_observation().collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_second_writer_of_a_batch_fails(spark, monkeypatch):
    t = feeds.tables(spark, _rows())
    location = tempfile.mkdtemp(prefix="merge-test-")
    merge.merge_batch(spark, location, 0, t.feed, t)
    with monkeypatch.context() as late:  # a writer that began before the first one committed
        late.setattr(merge, "committed_state", lambda *_: merge.EMPTY_STATE)
        with pytest.raises(RuntimeError, match="another writer"):
            merge.merge_batch(spark, location, 0, t.feed.where("src_seq <= 3"), t)
    assert merge.read_merged_star(spark, location).fact_observation().count() == 6
