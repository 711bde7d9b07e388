"""The whole load: validation before commit, versioned output, the published view.

Feeds here are made up for the tests.
"""

from __future__ import annotations

import glob
import os
import tempfile
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import feeds
from statstar import build_star
from statstar.operators.mart import reporting_mart
from statstar.plans import load
from statstar.plans.load import StarValidationError, load_star, load_star_csv
from statstar.sources import views
from statstar.sources.star_store import committed_versions, publish_table, read_report, read_star, register_tables
from compare import compare_rows


def _location():
    return tempfile.mkdtemp(prefix="star-test-")


def test_load_commits_the_same_tables_as_derived(spark):
    t = feeds.tables(spark, [feeds.line(1), feeds.line(2, area="BB: Beta"), feeds.line(3, sex="F")])
    location = _location()
    result = load_star(t, location)
    assert committed_versions(spark, location) == [result.version]
    derived = build_star(t)
    stored = read_star(spark, location)
    for name in ("dim_country", "dim_indicator", "dim_sex", "dim_domain", "fact_observation"):
        a = [tuple(r) for r in stored.table(name).collect()]
        b = [tuple(r) for r in derived.table(name).collect()]
        assert compare_rows(a, b) == [], name
    report = {(r.section, r.item): r.amount for r in read_report(spark, location).collect()}
    assert report == {
        ("lines", "total"): 3, ("lines", "kept"): 3, ("lines", "dropped"): 0, ("codes", "countries"): 2, ("codes", "indicators"): 1,
        ("lines_by_domain", "Health"): 3, ("facts_by_domain", "Health"): 3, ("table_rows", "dim_country"): 2,
        ("table_rows", "dim_indicator"): 1, ("table_rows", "dim_sex"): 3, ("table_rows", "dim_domain"): 3,
        ("table_rows", "fact_observation"): 3,
    }


def test_facts_that_differ_from_the_feed_stop_the_load(spark, monkeypatch):
    t = feeds.tables(spark, [feeds.line(1), feeds.line(2)])
    location = _location()
    load_star(t, location)
    lossy = lambda tables: replace(build_star(tables), fact=build_star(tables).fact.where("seq = 1"))
    monkeypatch.setattr(load, "build_star", lossy)
    with pytest.raises(StarValidationError, match="all: 2 kept lines, 1 facts"):
        load_star(t, location)
    assert len(committed_versions(spark, location)) == 1
    assert {r.amount for r in read_report(spark, location).where("item = 'fact_observation'").collect()} == {2}


def test_fact_files_hold_narrow_indicator_ranges(spark):
    codes = ["IND_A"] * 600 + ["IND_B", "IND_C", "IND_D"] * 100
    rows = [feeds.line(k, indicator=f"{code}: Name", period=str(1990 + k % 30)) for k, code in enumerate(codes)]
    location = _location()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        version = load_star(feeds.tables(spark, rows, catalog=[(c, "Health") for c in set(codes)]), location).version
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = []
    for file in glob.glob(os.path.join(location, version, "fact_observation", "*.parquet")):
        meta = pq.ParquetFile(file).metadata
        column = meta.schema.names.index("indicator_code")
        stats = [meta.row_group(g).column(column).statistics for g in range(meta.num_row_groups)]
        ranges.append((min(s.min for s in stats), max(s.max for s in stats), meta.num_rows))
    ranges.sort()
    assert len(ranges) == 8 and max(rows for *_, rows in ranges) < 250
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert sum(low == high == "IND_A" for low, high, _ in ranges) >= 4


def test_published_table_is_replaced_as_a_whole(spark):
    rows = [feeds.line(1), feeds.line(2, area="BB: Beta", sex="_U: Unknown", value="n/a")]
    result = load_star(feeds.tables(spark, rows), _location())
    table = publish_table(reporting_mart(result.star), result.location, "mart_test_db", "mart")
    assert [tuple(r) for r in table.orderBy("id").collect()] == [
        (1, "AA", "Alpha", "North", "Low Income", "IND_A", "Indicator A", "%", "Health", "Care", "_T", "Total", 2024, 1.0, "Normal value"),
        (2, "BB", "Beta", "Unknown", "Unknown", "IND_A", "Indicator A", "%", "Health", "Care", "_U", None, 2024, None, "Normal value"),
    ]
    failing = table.select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_table(failing, result.location, "mart_test_db", "mart")
    assert spark.table("mart_test_db.mart").count() == 2
    publish_table(table.where("id = 1"), result.location, "mart_test_db", "mart")
    assert [r.id for r in spark.table("mart_test_db.mart").collect()] == [1]


CSV_HEADER = (
    "REF_AREA:Geographic area,INDICATOR:Indicator,SEX:Sex,TIME_PERIOD:Time period,OBS_VALUE:Observation Value,"
    "LOWER_BOUND:Lower Bound,UPPER_BOUND:Upper Bound"
)


def test_load_from_csv_files(spark):
    folder, lookups = _location(), _location()
    t = feeds.tables(spark, [])
    for name, table in (("indicator_catalog", t.catalog), ("country_meta", t.meta), ("domain_program", t.programs)):
        table.write.parquet(os.path.join(lookups, f"{name}.parquet"))
    files = {
        "a.csv": f"{CSV_HEADER},UNIT_MEASURE:Unit of measure\nAA: Old,IND_A: One,_T: Total,2001,1,,,PCNT: %\nBB: B,OUT: x,F: Female,soon\n",
        "b.csv": f"OBS_STATUS:Observation Status,{CSV_HEADER}\nR: Revised,AA: New,IND_A: Two,F: Female,2002-05,2,1,3\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)
    location = _location()
    star = load_star_csv(spark, folder, lookups, location).star
    assert [tuple(r) for r in star.fact_observation().orderBy("id").collect()] == [
        (1, "AA", "IND_A", "_T", 2001, 1.0, None, None, "", ""), (2, "AA", "IND_A", "F", 2002, 2.0, 1.0, 3.0, "", "Revised"),
    ]
    assert [r.country_name for r in star.dim_country.collect()] == ["New"]
    assert [(r.indicator_name, r.unit_of_measure) for r in star.dim_indicator.collect()] == [("One", "%")]
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as out:
        out.write("REF_AREA,INDICATOR\nAA: A,IND_A: One\n")
    with pytest.raises(ValueError, match="lack required columns"):
        load_star_csv(spark, folder, lookups, location)
    assert len(committed_versions(spark, location)) == 1


def test_rerun_commits_a_new_complete_version(spark):
    t = feeds.tables(spark, [feeds.line(1)])
    location = _location()
    first = load_star(t, location).version
    second = load_star(t, location).version
    assert committed_versions(spark, location) == sorted([first, second])
    assert read_star(spark, location).fact_observation().count() == 1


def test_key_violation_stops_before_commit(spark):
    t = feeds.tables(spark, [feeds.line(1)], meta=[("AA", "North", "Low"), ("AA", "South", "High")])
    location = _location()
    with pytest.raises(StarValidationError, match="dim_country key"):
        load_star(t, location)
    assert committed_versions(spark, location) == []


def test_malformed_kept_line_stops_before_commit(spark):
    t = feeds.tables(spark, [feeds.line(1), feeds.line(2, period="2000/01")])
    location = _location()
    with pytest.raises(Exception) as err:
        load_star(t, location)
    assert "malformed kept feed line" in str(err.value) or isinstance(err.value, SparkRuntimeException)
    assert committed_versions(spark, location) == []


def test_view_keeps_first_definition_and_follows_the_tables(spark):
    database = "view_test_db"
    view = "view_test_benchmark"
    rows = [feeds.line(1, area="AA: Alpha", value="10"), feeds.line(2, area="BB: Beta", value="30"),
            feeds.line(3, area="AA: Alpha", value="50", period="2010")]
    location = _location()
    result = load_star(feeds.tables(spark, rows), location)
    register_tables(spark, location, database, result.version)
    assert views.publish_benchmark_view(spark, database, view, indicator="IND_A", year=2024)
    assert not views.publish_benchmark_view(spark, database, view, indicator="IND_A", year=2010)
    got = [(r.country_name, r.mortality_rate, r.regional_avg, r.status)
           for r in views.read_benchmark_view(spark, view).collect()]
    assert got == [("Beta", 30.0, 20.0, "Above Average"), ("Alpha", 10.0, 20.0, "Below Average")]
    rebuilt = load_star(feeds.tables(spark, rows[:1]), location)
    register_tables(spark, location, database, rebuilt.version)
    got = [(r.country_name, r.regional_avg) for r in views.read_benchmark_view(spark, view).collect()]
    assert got == [("Alpha", 10.0)]
    assert os.path.isdir(location)


def test_stopped_run_is_invisible_until_a_rerun_commits(spark):
    t = feeds.tables(spark, [feeds.line(1), feeds.line(2, area="BB: Beta")])
    location = _location()
    first = load_star(t, location).version
    # A run that stopped after writing part of its tables: no commit marker.
    star = build_star(feeds.tables(spark, [feeds.line(1)]))
    star.dim_country.write.parquet(os.path.join(location, "v99999999T000000000000Z-stopped", "dim_country"))
    assert committed_versions(spark, location) == [first]
    assert read_star(spark, location).dim_country.count() == 2
    second = load_star(t, location).version
    assert committed_versions(spark, location) == sorted([first, second])
    assert read_star(spark, location).fact_observation().count() == 2
