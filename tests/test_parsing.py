"""Cleaning expressions and the catalog filter on hand-made cells."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import feeds
from statstar.functions import code_of, label_of, number_of, status_text, unit_text, year_of
from statstar.operators.clean import kept_lines, parse_facts, with_optional_columns


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "c string").select(expr(F.col("c"))).first()[0]


def test_three_splits_differ(spark):
    assert _one(spark, code_of, "A: b: c") == "A"
    assert _one(spark, label_of, "A: b: c") == "b: c"
    assert _one(spark, unit_text, "A: b: c") == "b: c"
    assert _one(spark, status_text, "A: b: c") == "b"


def test_cells_without_separator(spark):
    assert _one(spark, code_of, "_T") == "_T"
    assert _one(spark, label_of, "_T") is None
    assert _one(spark, unit_text, "Number") == "Number"
    assert _one(spark, status_text, "Revised") == "Revised"
    assert _one(spark, unit_text, None) == ""
    assert _one(spark, status_text, None) == ""


@pytest.mark.parametrize(
    "text, year",
    [("2000", 2000), ("2000-05", 2000), ("2015-2019", 2015), (" 2004 ", 2004),
     ("2000/01", None), ("", None), ("FY2004", None), ("c. 2004", None)],
)
def test_year_forms(spark, text, year):
    assert _one(spark, year_of, text) == year


@pytest.mark.parametrize(
    "text, number",
    [("1e3", 1000.0), (".5", 0.5), (" 12.5 ", 12.5), ("0", 0.0), ("-3", -3.0), ("+2.", 2.0),
     ("", None), ("<5", None), (">95", None), ("1,000", None), ("1d", None), ("nan", None),
     ("NaN", None), ("n/a", None), ("-", None), ("0x1p3", None), ("1_000", None)],
)
def test_number_forms(spark, text, number):
    assert _one(spark, number_of, text) == number


def test_infinity_is_a_number(spark):
    assert _one(spark, number_of, "inf") == float("inf")
    assert _one(spark, number_of, "-Infinity") == float("-inf")


def test_unlisted_malformed_line_is_dropped_without_error(spark):
    rows = [
        feeds.line(1),
        feeds.line(2, area="XX_NO_LABEL", indicator="OTHER: Not listed", period="2000/01"),
    ]
    t = feeds.tables(spark, rows)
    facts = parse_facts(kept_lines(t.feed, t.catalog)).collect()
    assert [r.src_seq for r in facts] == [1]


@pytest.mark.parametrize(
    "bad", [dict(period="2000/01"), dict(period=""), dict(area="AA"), dict(indicator="IND_A")]
)
def test_malformed_kept_line_fails(spark, bad):
    t = feeds.tables(spark, [feeds.line(1), feeds.line(2, **bad)])
    with pytest.raises(SparkRuntimeException, match="malformed kept feed line, src_seq=2"):
        parse_facts(kept_lines(t.feed, t.catalog)).collect()


def test_missing_optional_columns_read_as_empty(spark):
    t = feeds.tables(spark, [feeds.line(1, status="E: Estimated: modelled")])
    bare = t.feed.drop("unit_measure", "data_source", "obs_status")
    row = parse_facts(kept_lines(bare, t.catalog)).first()
    assert (row.data_source, row.obs_status) == ("", "")
    assert set(with_optional_columns(bare).columns) >= {"unit_measure", "data_source", "obs_status"}
    full = parse_facts(kept_lines(t.feed, t.catalog)).first()
    assert full.obs_status == "Estimated"


def test_codes_compare_exactly(spark):
    t = feeds.tables(spark, [feeds.line(1, indicator="ind_a: lower case"), feeds.line(2)])
    kept = kept_lines(t.feed, t.catalog).select("src_seq").collect()
    assert [r.src_seq for r in kept] == [2]
