"""Chunked order operators against plain single-window versions.

The chunk width is set tiny so that every partition spans many chunks, and
one key carries most rows, as a hot key would.  The rows are made up.
"""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from statstar.operators import ordering
from statstar.operators.ordering import dense_ids, exclusive_scan, previous_values, running_max_before, running_sum

WIDTH = 7


def _rows(n=400, seed=3):
    rng = random.Random(seed)
    seqs = rng.sample(range(1, 5 * n), n)
    out = []
    for s in seqs:
        key = "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "c"])
        year = rng.choice([1994, 2004, 2014, 2024])
        value = None if rng.random() < 0.1 else round(rng.uniform(0, 100), 2)
        out.append((s, key, year, value))
    return out


def _df(spark):
    return spark.createDataFrame(_rows(), "seq long, k string, year int, value double")


def test_dense_ids_match_row_number(spark):
    df = _df(spark)
    got = {r.seq: r.id for r in dense_ids(df, "seq", "id", width=WIDTH).collect()}
    want = {r.seq: r.rn for r in df.select("seq", F.row_number().over(Window.orderBy("seq")).alias("rn")).collect()}
    assert got == want


def test_previous_values_match_lag(spark):
    df = _df(spark)
    got = {
        r.seq: (r.prev_value, r.prev_year)
        for r in previous_values(df, ["k"], ["year"], "seq", ["value", "year"], width=WIDTH).collect()
    }
    w = Window.partitionBy("k").orderBy("year", "seq")
    want = {
        r.seq: (r.pv, r.py)
        for r in df.select("seq", F.lag("value").over(w).alias("pv"), F.lag("year").over(w).alias("py")).collect()
    }
    assert got == want


def test_previous_values_without_order_keys(spark):
    df = _df(spark)
    got = {r.seq: r.prev_seq for r in previous_values(df, ["k"], [], "seq", ["seq"], width=WIDTH).collect()}
    w = Window.partitionBy("k").orderBy("seq")
    want = {r.seq: r.p for r in df.select("seq", F.lag("seq").over(w).alias("p")).collect()}
    assert got == want


def test_running_max_before_matches_window(spark):
    df = _df(spark)
    got = {r.seq: r.m for r in running_max_before(df, "seq", "value", "m", width=WIDTH).collect()}
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.seq: r.m for r in df.select("seq", F.max("value").over(w).alias("m")).collect()}
    assert got == want


def test_exclusive_scan_two_levels(spark):
    table = spark.createDataFrame([(i, i % 5) for i in range(50)], "chunk long, n long")
    got = {r.chunk: r.before for r in exclusive_scan(table, "chunk", "n", "sum", "before", fanout=4).collect()}
    assert got == {i: sum(j % 5 for j in range(i)) for i in range(50)}



@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    seqs=st.lists(st.integers(min_value=1, max_value=10_000), min_size=1, max_size=120, unique=True),
    hot=st.floats(min_value=0.0, max_value=1.0),
    width=st.integers(min_value=1, max_value=50),
)
def test_order_operators_on_generated_rows(spark, seqs, hot, width):
    rows = [
        (s, "hot" if (s * 7919) % 1000 < hot * 1000 else f"k{s % 3}", 1994 + 10 * (s % 4),
         None if s % 11 == 0 else float(s % 17))
        for s in seqs
    ]
    df = spark.createDataFrame(rows, "seq long, k string, year int, value double")
    ids = {r.seq: r.id for r in dense_ids(df, "seq", "id", width=width).collect()}
    assert ids == {s: i + 1 for i, s in enumerate(sorted(seqs))}
    w = Window.partitionBy("k").orderBy("year", "seq")
    want = {r.seq: r.p for r in df.select("seq", F.lag("value").over(w).alias("p")).collect()}
    got = {r.seq: r.prev_value for r in previous_values(df, ["k"], ["year"], "seq", ["value"], width=width).collect()}
    assert got == want


def test_sparse_sequences_are_numbered(spark):
    rng = random.Random(4)
    seqs = sorted(rng.sample(range(-(2**61), 2**61), 300))
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = {r.seq: r.id for r in dense_ids(df, "seq", "id").collect()}
    assert got == {s: k for k, s in enumerate(seqs, 1)}


def test_running_sum_matches_a_window(spark):
    df = _df(spark).withColumn("one", F.col("value").isNotNull().cast("int"))
    got = {r.seq: r.total for r in running_sum(df, ["k"], "seq", "one", "total", width=WIDTH).collect()}
    w = Window.partitionBy("k").orderBy("seq")
    assert got == {r.seq: r.total for r in df.select("seq", F.sum("one").over(w).alias("total")).collect()}


def test_chunks_are_spread_over_all_shuffle_partitions(spark):
    df = spark.range(200).select(F.col("id").alias("seq"), F.col("id").alias("value"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions > 1
    assert dense_ids(df, "seq", "id", width=WIDTH).rdd.getNumPartitions() == partitions
    assert running_max_before(df, "seq", "value", "m", width=WIDTH).rdd.getNumPartitions() == partitions


def test_larger_tables_are_numbered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    df = spark.range(400).select(F.col("id").alias("seq"), F.col("id").alias("value"))
    numbered = dense_ids(df, "seq", "id", width=WIDTH)
    assert numbered.rdd.getNumPartitions() == 40
    assert running_max_before(df, "seq", "value", "m", width=WIDTH).rdd.getNumPartitions() == 40
    assert {r.seq: r.id for r in numbered.collect()} == {k: k + 1 for k in range(400)}
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1)
    assert dense_ids(df, "seq", "id", width=WIDTH).rdd.getNumPartitions() == 200
    monkeypatch.setattr(ordering, "MOST_ROWS_PER_TASK", 1)
    assert dense_ids(df, "seq", "id", width=WIDTH).rdd.getNumPartitions() == 400
