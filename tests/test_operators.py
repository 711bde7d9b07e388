"""Dimension, audit and analysis semantics on hand-made feeds.

Every feed here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

import feeds
from statstar import build_star
from statstar.operators import analysis, quality
from statstar.operators.star import star_from_tables

MORT = "IND_A"


def _star(spark, rows, **kw):
    return build_star(feeds.tables(spark, rows, **kw))


def test_country_label_last_wins_indicator_label_first_wins(spark):
    rows = [
        feeds.line(1, area="AA: Old name", indicator="IND_A: First name"),
        feeds.line(2, area="AA: New name", indicator="IND_A: Later name"),
        feeds.line(3, area="BB: Beta"),
    ]
    star = _star(spark, rows)
    countries = {r.country_code: r for r in star.dim_country.collect()}
    assert countries["AA"].country_name == "New name"
    assert (countries["AA"].region, countries["AA"].income_group) == ("North", "Low Income")
    assert (countries["BB"].region, countries["BB"].income_group) == ("Unknown", "Unknown")
    indicator = star.dim_indicator.first()
    assert (indicator.indicator_name, indicator.unit_of_measure, indicator.domain) == (
        "First name", "%", "Health",
    )


def test_listed_null_metadata_stays_null(spark):
    star = _star(spark, [feeds.line(1)], meta=[("AA", None, None)])
    row = star.dim_country.first()
    assert (row.region, row.income_group) == (None, None)


def test_identical_lines_are_both_kept_with_consecutive_ids(spark):
    rows = [feeds.line(5), feeds.line(9), feeds.line(7, indicator="OUT: dropped")]
    facts = _star(spark, rows).fact_observation().orderBy("id").collect()
    assert [r.id for r in facts] == [1, 2]


def test_orphan_indicator_counts_zero_in_domain_counts(spark):
    base = _star(spark, [feeds.line(1), feeds.line(2)])
    fact = base.fact_observation().union(
        base.fact_observation().limit(1).withColumn("id", F.lit(3).cast("long"))
        .withColumn("indicator_code", F.lit("ORPHAN"))
    )
    star = star_from_tables(fact, base.dim_country, base.dim_indicator, base.dim_sex, base.dim_domain)
    counts = {(r.country_name, r.domain): r.record_count for r in quality.country_domain_counts(star).collect()}
    assert counts == {("Alpha", "Health"): 2, ("Alpha", None): 0}


def test_sparse_threshold_is_strict(spark):
    rows = [feeds.line(i) for i in range(1, 10)] + [
        feeds.line(100 + i, indicator="IND_B: Other") for i in range(10)
    ]
    sparse = quality.sparse_cells(_star(spark, rows), threshold=10).collect()
    assert [(r.domain, r.record_count) for r in sparse] == [("Health", 9)]


def test_null_audit_over_no_facts(spark):
    star = _star(spark, [feeds.line(1, indicator="OUT: dropped")])
    row = quality.null_audit(star.fact).first()
    assert row.total_rows == 0
    assert row.null_value is None and row.null_sex is None


def test_orphan_audit_not_in_semantics(spark):
    star = _star(spark, [feeds.line(1, sex="_U: Unknown"), feeds.line(2)])
    counts = {r.check_type: r.orphan_count for r in quality.orphan_audit(star).collect()}
    assert counts == {"country": 0, "indicator": 0, "sex": 1}
    null_key = star.dim_sex.unionByName(spark.sql("SELECT CAST(NULL AS STRING) AS sex_code, 'x' AS sex_name"))
    with_null = star_from_tables(star.fact_observation(), star.dim_country, star.dim_indicator,
                                 null_key, star.dim_domain)
    counts = {r.check_type: r.orphan_count for r in quality.orphan_audit(with_null).collect()}
    assert counts["sex"] == 0
    empty = star_from_tables(star.fact_observation(), star.dim_country, star.dim_indicator,
                             star.dim_sex.where("false"), star.dim_domain)
    counts = {r.check_type: r.orphan_count for r in quality.orphan_audit(empty).collect()}
    assert counts["sex"] == 2


def test_period_change_skips_zero_base(spark):
    rows = [
        feeds.line(1, period="1994", value="10"),
        feeds.line(2, period="2004", value="0"),
        feeds.line(3, period="2014", value="5"),
    ]
    out = analysis.period_change(_star(spark, rows), indicator=MORT).collect()
    assert [(r.year, r.prev_decade_rate, r.pct_change) for r in out] == [
        (1994, None, None), (2004, 10.0, -100.0), (2014, 0.0, None),
    ]


def test_period_change_missing_checkpoint_and_twin_years(spark):
    rows = [
        feeds.line(1, period="1994", value="10"),
        feeds.line(2, period="2014", value="8"),
        feeds.line(3, period="2014-06", value="6"),
    ]
    out = analysis.period_change(_star(spark, rows), indicator=MORT).collect()
    assert [(r.year, r.deaths_per_1000_live_births, r.prev_decade_rate) for r in out] == [
        (1994, 10.0, None), (2014, 8.0, 10.0), (2014, 6.0, 8.0),
    ]


def test_gap_variants_differ(spark):
    only_male = [feeds.line(1, sex="M: Male", value="5")]
    assert analysis.gender_gap_pairs(_star(spark, only_male), MORT).count() == 0
    row = analysis.gender_gap_by_country(_star(spark, only_male), MORT).first()
    assert (row.male_rate, row.female_rate, row.gender_gap) == (5.0, None, None)

    dupes = [
        feeds.line(1, sex="M: Male", value="5"),
        feeds.line(2, sex="M: Male", value="7"),
        feeds.line(3, sex="F: Female", value="4"),
    ]
    pairs = sorted(r.gender_gap for r in analysis.gender_gap_pairs(_star(spark, dupes), MORT).collect())
    assert pairs == [1.0, 3.0]
    row = analysis.gender_gap_by_country(_star(spark, dupes), MORT).first()
    assert row.gender_gap == 3.0


def test_gap_pairs_multiply_repeated_values(spark):
    rows = [feeds.line(i, sex="M: Male", value="5") for i in range(1, 4)] + [
        feeds.line(10 + i, sex="F: Female", value="4") for i in range(2)
    ]
    assert analysis.gender_gap_pairs(_star(spark, rows), MORT).count() == 6


def test_benchmarks_compare_with_unrounded_or_rounded_mean(spark):
    rows = [
        feeds.line(1, area="AA: Alpha", value="1.001"),
        feeds.line(2, area="BB: Beta", value="1.002"),
        feeds.line(3, area="CC: Gamma", value="1.009"),
    ]
    star = _star(spark, rows)
    plain = {r.country_name: r.status for r in analysis.benchmark_vs_mean(star, MORT).collect()}
    rounded = {r.country_name: r.status for r in analysis.benchmark_vs_rounded_mean(star, MORT).collect()}
    assert list(plain.values()).count("Above Average") == 1
    assert set(rounded.values()) == {"Above Average"}


def test_known_mean_excludes_unlisted_areas(spark):
    rows = [feeds.line(1, area="AA: Alpha", value="10"), feeds.line(2, area="BB: Beta", value="30")]
    base = _star(spark, rows)
    star = star_from_tables(base.fact_observation(), base.dim_country.where("country_code = 'AA'"),
                            base.dim_indicator, base.dim_sex, base.dim_domain)
    whole = analysis.benchmark_vs_mean(star, MORT).first()
    known = analysis.benchmark_vs_known_mean(star, MORT).first()
    assert (whole.regional_avg, whole.status) == (20.0, "Below Average")
    assert (known.regional_avg, known.status) == (10.0, "Below Average")


def test_null_and_tie_are_below_average(spark):
    rows = [
        feeds.line(1, area="AA: Alpha", value="10"),
        feeds.line(2, area="BB: Beta", value="10"),
        feeds.line(3, area="CC: Gamma", value=""),
    ]
    statuses = [r.status for r in analysis.benchmark_vs_mean(_star(spark, rows), MORT).collect()]
    assert statuses == ["Below Average"] * 3


def test_group_average_counts_null_rows(spark):
    rows = [feeds.line(1, value="10"), feeds.line(2, value=""), feeds.line(3, area="BB: Beta", value="4")]
    out = {r.income_group: (r.avg_mortality_rate, r.country_count)
           for r in analysis.group_average(_star(spark, rows), MORT).collect()}
    assert out == {"Low Income": (10.0, 2), "Unknown": (4.0, 1)}


def test_weighted_average_uses_positive_weights(spark):
    rows = [
        feeds.line(1, area="AA: Alpha", value="10"),
        feeds.line(2, area="AA: Alpha", indicator="IND_B: Births", value="3"),
        feeds.line(3, area="BB: Beta", value="20"),
        feeds.line(4, area="BB: Beta", indicator="IND_B: Births", value="1"),
        feeds.line(5, area="CC: Gamma", value="99"),
        feeds.line(6, area="CC: Gamma", indicator="IND_B: Births", value="0"),
    ]
    star = _star(spark, rows, meta=[("AA", "N", "G"), ("BB", "N", "G"), ("CC", "N", "G")])
    row = analysis.weighted_group_average(star, MORT, weight_indicator="IND_B").first()
    assert row.weighted_avg == (10 * 3 + 20 * 1) / 4
    assert (row.unweighted_avg, row.country_count) == (15.0, 2)


def test_trend_reversal_needs_rise_then_fall(spark):
    rows = [
        feeds.line(1, period="1994", value="50"),
        feeds.line(2, period="2004", value="60"),
        feeds.line(3, period="2014", value="55"),
        feeds.line(4, period="2024", value="54"),
    ]
    out = analysis.trend_reversals(_star(spark, rows), indicator=MORT).collect()
    assert [(r.year, r.prev_year, r.prev_value) for r in out] == [(2014, 2004, 60.0)]


def test_first_last_change_ties_and_zero_base(spark):
    rows = [
        feeds.line(1, period="2000", value="0"),
        feeds.line(2, period="2000", value="4"),
        feeds.line(3, period="2010", value="8"),
        feeds.line(4, period="2010", value="6"),
    ]
    row = analysis.first_last_change(_star(spark, rows), MORT, sex="_T").first()
    assert (row.first_value, row.last_value, row.pct_change) == (0.0, 6.0, None)


def test_expand_copies_repeats_rows_exactly(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 9), ("d", 10)], "k string, n long")
    out = analysis.expand_copies(df, F.col("n"), block=4).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in out} == {"a": 1, "c": 9, "d": 10}
