"""Yearly series and observation history on hand-made feeds, with stated results.

Every feed here is made up for the tests.
"""

from __future__ import annotations

import pytest

import feeds
from statstar.operators import ordering
from statstar.operators.clean import kept_lines, parse_observations
from statstar.operators.history import as_of, observation_history, versions_in_one_pass
from statstar.operators.ordering import dense_ids
from statstar.operators.series import (
    income_correlation,
    indicator_correlations,
    observed_values,
    series_outliers,
    trend_projection,
    yearly_panel,
)


def _observations(spark, rows):
    t = feeds.tables(spark, rows)
    return parse_observations(kept_lines(t.feed, t.catalog))


def _observed(spark, rows):
    return observed_values(_observations(spark, rows))


def _series(values: dict[int, str], start: int = 1, **cells) -> list[tuple]:
    return [feeds.line(start + k, period=str(year), value=value, **cells) for k, (year, value) in enumerate(values.items())]


def test_panel_fills_between_observed_years_only(spark):
    rows = _series({2000: "10", 2004: "30", 2005: "31"}) + [
        feeds.line(10, period="2004-06", value="20"),  # a later fact of the same year wins
        feeds.line(11, period="2004", value="n/a"),  # but not one without a number
        feeds.line(12, period="1990", value="inf"),
        feeds.line(13, area="BB: Beta", period="1999", value="5"),
    ]
    panel = yearly_panel(_observed(spark, rows)).orderBy("country_code", "year").collect()
    assert [(r.country_code, r.year, r.value, r.observed) for r in panel] == [
        ("AA", 2000, 10.0, True), ("AA", 2001, 12.5, False), ("AA", 2002, 15.0, False), ("AA", 2003, 17.5, False),
        ("AA", 2004, 20.0, True), ("AA", 2005, 31.0, True), ("BB", 1999, 5.0, True),
    ]


def test_outliers_are_judged_by_their_own_series(spark):
    steady = {2000 + k: str(k + (0.1 if k % 2 else 0)) for k in range(12)}
    found = series_outliers(_observed(spark, _series(steady | {2006: "46"}) + _series(steady, 50, area="BB: Beta"))).collect()
    by_year = {r.year: r for r in found}
    assert set(by_year) == {2005, 2006, 2007}
    peak = by_year[2006]
    assert (peak.value, round(peak.expected, 9), peak.deviation, peak.typical_deviation) == (46.0, 6.1, 39.9, 0.1)
    short = {year: value for year, value in (steady | {2006: "46"}).items() if year < 2009}
    assert series_outliers(_observed(spark, _series(short))).count() == 0


def test_constant_series_lists_any_deviation(spark):
    flat = {2000 + k: "5" for k in range(12)} | {2003: "6"}
    assert {r.year for r in series_outliers(_observed(spark, _series(flat))).collect()} == {2002, 2003, 2004}


def test_trend_of_a_straight_line(spark):
    values = {2000 + 2 * k: str(1_000_000_000 + 3 * k) for k in range(10)}
    row = trend_projection(_observed(spark, _series(values))).first()
    assert (row.year_count, row.last_year, row.last_value) == (10, 2018, 1_000_000_027.0)
    assert (row.yearly_change, row.projected_value) == (1.5, 1_000_000_045.0)
    assert trend_projection(_observed(spark, _series({2000: "1", 2001: "2"}))).count() == 0


def test_indicator_correlations_over_shared_cells(spark):
    rows = _series({2000: "1", 2001: "2", 2002: "3", 2003: "9"})
    rows += _series({2000: "30", 2001: "20", 2002: "10"}, 10, indicator="IND_B: Other")
    rows += _series({2003: "7"}, 20, indicator="IND_B: Other", area="BB: Beta")
    got = [tuple(r) for r in indicator_correlations(_observed(spark, rows), min_shared=3).collect()]
    assert got == [("IND_A", "IND_B", 3, -1.0)]
    assert indicator_correlations(_observed(spark, rows)).count() == 0
    flat = _series({2000: "1", 2001: "2"}) + _series({2000: "5", 2001: "5"}, 10, indicator="IND_B: Other")
    assert indicator_correlations(_observed(spark, flat), min_shared=2).first().correlation is None


def test_income_correlation_shares_tied_ranks(spark):
    groups = {"AA": "Low Income", "BB": "Low Income", "CC": "Upper Middle Income", "DD": "High Income", "EE": "Unknown", "FF": None}
    rows = [feeds.line(k, area=f"{c}: Area", value=v) for k, (c, v) in enumerate(zip(groups, ["9", "7", "7", "1", "100", "100"]))]
    countries = spark.createDataFrame(list(groups.items()), "country_code string, income_group string")
    got = income_correlation(_observed(spark, rows), countries).collect()
    # Ranks 1.5 1.5 3 4 against 4 2.5 2.5 1.
    assert [tuple(r) for r in got] == [("IND_A", 2024, 4, 3, pytest.approx(-0.833333))]
    one = income_correlation(_observed(spark, rows[:1]), countries).first()
    assert (one.country_count, one.group_count, one.rank_correlation) == (1, 1, None)


@pytest.mark.parametrize("width", [2, ordering.CHUNK_WIDTH])
def test_history_versions(spark, monkeypatch, width):
    monkeypatch.setattr(ordering.previous_values, "__defaults__", ("prev_", width))
    monkeypatch.setattr(ordering.running_sum, "__defaults__", (width,))
    values = ["1", "1", "2", "2", "n/a", "-", "2", "1"]
    rows = [feeds.line(10 * k, value=v, feed_file=f"f{k}") for k, v in enumerate(values, 1)]
    rows.append(feeds.line(35, period="2024-01", value="7", feed_file="g"))  # another cell of the same year
    history = observation_history(_observations(spark, rows), large_cell=width)
    got = sorted((r.time_period, r.version, r.value, r.valid_from, r.valid_to, r.feed_file, r.fact_count) for r in history.collect())
    assert got == [
        ("2024", 1, 1.0, 1, 3, "f1", 2), ("2024", 2, 2.0, 3, 6, "f3", 2), ("2024", 3, None, 6, 8, "f5", 2),
        ("2024", 4, 2.0, 8, 9, "f7", 1), ("2024", 5, 1.0, 9, None, "f8", 1), ("2024-01", 1, 7.0, 4, None, "g", 1),
    ]
    assert sorted((r.time_period, r.value) for r in as_of(history, 5).collect()) == [("2024", 2.0), ("2024-01", 7.0)]


def test_history_shuffles_facts_of_small_cells_once(spark):
    values = {2000 + k: str(k) for k in range(40)}
    observations = _observations(spark, _series(values) + _series(values, 50))
    facts = dense_ids(observations, "src_seq").localCheckpoint()
    plan = versions_in_one_pass(facts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    got = versions_in_one_pass(facts).where("time_period = '2007'").first()
    assert (got.version, got.value, got.valid_to, got.fact_count) == (1, 7.0, None, 2)


def test_no_observations(spark):
    none = _observations(spark, [feeds.line(1)]).where("false")
    assert observation_history(none).count() == 0
    for report in (yearly_panel, series_outliers, trend_projection, indicator_correlations):
        assert report(observed_values(none)).count() == 0
