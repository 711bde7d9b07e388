"""A worked example with known figures: seven areas' 2024 totals of one indicator.

The values are published results of such an analysis, so they are not made up for the test.
"""

from __future__ import annotations

import feeds
from statstar import build_star
from statstar.operators import analysis

SLICE = [
    ("MMR", "Low Income", "36.93"),
    ("LAO", "Lower Middle Income", "29.35"),
    ("PHL", "Lower Middle Income", "26.46"),
    ("KHM", "Lower Middle Income", "18.41"),
    ("IDN", "Upper Middle Income", "17.69"),
    ("VNM", "Lower Middle Income", "17.27"),
    ("THA", "Upper Middle Income", "8.96"),
]


def _star(spark):
    rows = [feeds.line(i + 1, area=f"{code}: Area {code}", value=v) for i, (code, _, v) in enumerate(SLICE)]
    rows += [
        feeds.line(100, area="MMR: Area MMR", sex="M: Male", value="40.49"),
        feeds.line(101, area="MMR: Area MMR", sex="F: Female", value="33.02"),
    ]
    meta = [(code, "Region", group) for code, group, _ in SLICE]
    return build_star(feeds.tables(spark, rows, meta=meta))


def test_benchmark_mean_and_labels(spark):
    rows = analysis.benchmark_vs_mean(_star(spark), "IND_A").collect()
    assert {r.regional_avg for r in rows} == {22.15}
    above = [r.country_name for r in rows if r.status == "Above Average"]
    assert above == ["Area MMR", "Area LAO", "Area PHL"]


def test_income_group_means(spark):
    got = {r.income_group: (r.avg_mortality_rate, r.country_count)
           for r in analysis.group_average(_star(spark), "IND_A").collect()}
    assert got == {
        "Low Income": (36.93, 1),
        "Lower Middle Income": (22.87, 4),
        "Upper Middle Income": (13.33, 2),
    }


def test_gap_of_one_area(spark):
    star = _star(spark)
    pair = analysis.gender_gap_pairs(star, "IND_A").collect()
    maxima = analysis.gender_gap_by_country(star, "IND_A").collect()
    assert [(r.male_rate, r.female_rate, r.gender_gap) for r in pair] == [(40.49, 33.02, 7.47)]
    assert [(r.male_rate, r.female_rate, r.gender_gap) for r in maxima] == [(40.49, 33.02, 7.47)]
