"""Reports over any star: derived from the feed, or stored by a load.

Every audit and analysis below needs only the five star tables.  On a
stored star (``read_star``) they read fact files sorted by indicator and
year, so slice filters skip most row groups; on a derived star
(``build_star``) they re-parse the feed.  Both give the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from statstar.operators import analysis, panels, quality
from statstar.operators.star import Star

STAR_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "dim_country": lambda star: star.dim_country,
    "dim_indicator": lambda star: star.dim_indicator,
    "dim_domain": lambda star: star.dim_domain,
    "star_constraint_check": quality.star_constraint_check,
    "table_row_counts": quality.table_row_counts,
    "null_audit": lambda star: quality.null_audit(star.fact),
    "orphan_audit": quality.orphan_audit,
    "orphan_facts": quality.orphan_facts,
    "duplicate_grain_audit": quality.duplicate_grain_audit,
    "approx_grain_count": quality.approx_grain_count,
    "unit_consistency_check": quality.unit_consistency_check,
    "interval_consistency_audit": quality.interval_consistency_audit,
    "records_per_domain": quality.records_per_domain,
    "records_per_program": quality.records_per_program,
    "snapshot_check": quality.snapshot_check,
    "country_counts": quality.country_counts,
    "country_domain_counts": quality.country_domain_counts,
    "sparse_cells": quality.sparse_cells,
    "indicator_coverage": quality.indicator_coverage,
    "coverage_all_indicators": quality.coverage_all_indicators,
    "series_year_gaps": quality.series_year_gaps,
    "checkpoint_gaps": quality.checkpoint_gaps,
    "first_per_grain": panels.first_per_grain,
    "latest_per_grain": panels.latest_per_grain,
    "latest_value_per_series": panels.latest_value_per_series,
    "revision_changes": panels.revision_changes,
    "domain_average": analysis.domain_average,
    "indicator_series": analysis.indicator_series,
    "indicator_snapshot": analysis.indicator_snapshot,
    "indicator_checkpoints": analysis.indicator_checkpoints,
    "period_change": analysis.period_change,
    "period_change_all": analysis.period_change_all,
    "first_last_change": analysis.first_last_change,
    "trend_reversals": analysis.trend_reversals,
    "indicator_year_summary": analysis.indicator_year_summary,
    "sex_breakdown": analysis.sex_breakdown,
    "gender_gap_pairs": analysis.gender_gap_pairs,
    "gender_gap_by_country": analysis.gender_gap_by_country,
    "gender_gap_all": analysis.gender_gap_all,
    "group_average": analysis.group_average,
    "group_average_all": analysis.group_average_all,
    "weighted_group_average": analysis.weighted_group_average,
    "benchmark_vs_mean": analysis.benchmark_vs_mean,
    "benchmark_vs_rounded_mean": analysis.benchmark_vs_rounded_mean,
    "benchmark_vs_known_mean": analysis.benchmark_vs_known_mean,
    "regional_benchmark": analysis.regional_benchmark,
    "benchmark_all_slices": analysis.benchmark_all_slices,
}


def run_report(name: str, star: Star) -> DataFrame:
    """One report, with its default parameters, over ``star``."""
    try:
        report = STAR_REPORTS[name]
    except KeyError:
        raise KeyError(f"unknown report {name!r}; known: {', '.join(sorted(STAR_REPORTS))}") from None
    return report(star)
