"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job opens the Parquet tables of ``tables_dir`` (indicator_feed,
indicator_catalog, country_meta, domain_program), derives what it needs
lazily and returns a DataFrame; nothing is collected.  Analyses over the
facts derive the star from the feed exactly as the load does, so their
results equal those over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statstar.operators import analysis, feed_audit, history, mart, panels, quality, series
from statstar.operators.clean import kept_lines, parse_observations
from statstar.operators.star import Star, build_star
from statstar.operators.star import dim_country as dim_country_of
from statstar.plans import merge
from statstar.plans.load import default_location, load_star
from statstar.sources import views
from statstar.sources.star_store import publish_table, read_report, register_tables
from statstar.sources.tables import FeedTables, load_tables

# Catalog database the published views read from.
REPORTING_DATABASE = "statstar_reporting"


def _star(spark: SparkSession, tables_dir: str) -> Star:
    return build_star(load_tables(spark, tables_dir))


def _kept(spark: SparkSession, tables_dir: str) -> tuple[FeedTables, DataFrame]:
    tables = load_tables(spark, tables_dir)
    return tables, kept_lines(tables.feed, tables.catalog)


# --- the load and its dimensions ---------------------------------------------------------


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load into the shared working folder; return the stored facts."""
    result = load_star(load_tables(spark, tables_dir), default_location(spark, tables_dir))
    return result.star.fact_observation()


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load; return the figures stored with it, read back from the newest complete load."""
    location = load_star(load_tables(spark, tables_dir), default_location(spark, tables_dir)).location
    return read_report(spark, location)


def reporting_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load, publish one flat table of it for reporting tools, read that table."""
    result = load_star(load_tables(spark, tables_dir), default_location(spark, tables_dir))
    return publish_table(mart.reporting_mart(result.star), result.location, REPORTING_DATABASE, "reporting_mart")


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country dimension of the feed: latest label, region and income group per code."""
    return _star(spark, tables_dir).dim_country


def dim_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator dimension: first name and unit per kept code, with the catalog domain."""
    return _star(spark, tables_dir).dim_indicator


def dim_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain dimension: every configured domain with its program."""
    return _star(spark, tables_dir).dim_domain


def star_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and NOT NULL violations of the five tables a load would write."""
    return quality.star_constraint_check(_star(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each star table."""
    return quality.table_row_counts(_star(spark, tables_dir))


# --- feed reports ---------------------------------------------------------------------------


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines in total, kept by the catalog filter, and dropped."""
    tables = load_tables(spark, tables_dir)
    return feed_audit.ingest_counts(tables.feed, tables.catalog)


def dimension_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct area and indicator codes among kept lines."""
    _, kept = _kept(spark, tables_dir)
    return feed_audit.dimension_cardinality(kept)


def rows_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept feed lines per catalog domain."""
    tables, kept = _kept(spark, tables_dir)
    return feed_audit.rows_by_domain(kept, tables.catalog)


def dropped_indicator_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines per indicator code the catalog filter removes."""
    tables = load_tables(spark, tables_dir)
    return feed_audit.dropped_indicator_summary(tables.feed, tables.catalog)


def unparsed_measure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation texts of kept lines that load as null values."""
    _, kept = _kept(spark, tables_dir)
    return feed_audit.unparsed_measure_audit(kept)


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes delivered with several labels, and the label the load keeps."""
    _, kept = _kept(spark, tables_dir)
    return feed_audit.label_conflicts(kept)


def repeated_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines delivered more than once with identical content."""
    return feed_audit.repeated_feed_rows(load_tables(spark, tables_dir).feed)


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, lines that arrive after later extractions, and the largest lateness."""
    return feed_audit.late_files(load_tables(spark, tables_dir).feed)


def feed_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, kept lines, rejected lines, arrival span."""
    tables = load_tables(spark, tables_dir)
    return feed_audit.feed_file_manifest(tables.feed, tables.catalog)


# --- fact audits ----------------------------------------------------------------------------


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the fact value and key columns."""
    return quality.null_audit(_star(spark, tables_dir).fact)


def orphan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts without a country, indicator or sex dimension row (NOT IN semantics)."""
    return quality.orphan_audit(_star(spark, tables_dir))


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The individual facts an inner join to a dimension would drop."""
    return quality.orphan_facts(_star(spark, tables_dir))


def duplicate_grain_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact grains carried by more than one fact."""
    return quality.duplicate_grain_audit(_star(spark, tables_dir))


def approx_grain_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact fact count and an estimate of distinct grains."""
    return quality.approx_grain_count(_star(spark, tables_dir))


def unit_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units mixed within each domain."""
    return quality.unit_consistency_check(_star(spark, tables_dir))


def unknown_country_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded areas that the country metadata does not list."""
    tables = load_tables(spark, tables_dir)
    return quality.unknown_country_audit(build_star(tables), tables.meta)


def interval_consistency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with inverted intervals or values outside them, per indicator."""
    return quality.interval_consistency_audit(_star(spark, tables_dir))


def records_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per indicator domain."""
    return quality.records_per_domain(_star(spark, tables_dir))


def records_per_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per program, every configured program listed."""
    return quality.records_per_program(_star(spark, tables_dir))


def snapshot_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-load sample of one indicator's totals in one year, to one decimal."""
    return quality.snapshot_check(_star(spark, tables_dir))


def country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per country name."""
    return quality.country_counts(_star(spark, tables_dir))


def country_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per country name and domain."""
    return quality.country_domain_counts(_star(spark, tables_dir))


def sparse_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and domain pairs with too few facts."""
    return quality.sparse_cells(_star(spark, tables_dir))


def indicator_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year span and fact count per country for one indicator."""
    return quality.indicator_coverage(_star(spark, tables_dir))


def coverage_all_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year span and counts of every series."""
    return quality.coverage_all_indicators(_star(spark, tables_dir))


def series_year_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with years missing between their first and last observation."""
    return quality.series_year_gaps(_star(spark, tables_dir))


def checkpoint_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint years without a total fact, per area and indicator."""
    return quality.checkpoint_gaps(_star(spark, tables_dir))


# --- panels ---------------------------------------------------------------------------------


def first_per_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest fact of each grain."""
    return panels.first_per_grain(_star(spark, tables_dir))


def latest_per_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-arrived fact of each grain."""
    return panels.latest_per_grain(_star(spark, tables_dir))


def latest_value_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent non-null value of every series."""
    return panels.latest_value_per_series(_star(spark, tables_dir))


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each revised fact changed against the previous fact of its cell."""
    return panels.revision_changes(_star(spark, tables_dir))


# --- history and yearly series --------------------------------------------------------------


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, kept = _kept(spark, tables_dir)
    return parse_observations(kept)


def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each observation ever had, with the ids between which it was valid."""
    return history.observation_history(_observations(spark, tables_dir))


def yearly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series with the years between its observations filled in."""
    return series.yearly_panel(series.observed_values(_observations(spark, tables_dir)))


def series_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations that break out of their own series."""
    return series.series_outliers(series.observed_values(_observations(spark, tables_dir)))


def trend_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly trend of every series and where it leads by the target year."""
    return series.trend_projection(series.observed_values(_observations(spark, tables_dir)))


def indicator_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of every two indicators over all areas and years."""
    return series.indicator_correlations(series.observed_values(_observations(spark, tables_dir)))


def income_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation of income group and value, for every indicator and year."""
    tables, kept = _kept(spark, tables_dir)
    observed = series.observed_values(parse_observations(kept))
    return series.income_correlation(observed, dim_country_of(kept, tables.meta))


# --- analyses -------------------------------------------------------------------------------


def domain_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per country and domain, units pooled."""
    return analysis.domain_average(_star(spark, tables_dir))


def indicator_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly totals of the coverage indicator per country."""
    return analysis.indicator_series(_star(spark, tables_dir))


def indicator_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the coverage indicator in the latest year, highest first."""
    return analysis.indicator_snapshot(_star(spark, tables_dir))


def indicator_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the coverage indicator at the checkpoint years."""
    return analysis.indicator_checkpoints(_star(spark, tables_dir))


def period_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint-to-checkpoint change of the mortality indicator per country."""
    return analysis.period_change(_star(spark, tables_dir))


def period_change_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint-to-checkpoint change of every series."""
    return analysis.period_change_all(_star(spark, tables_dir))


def first_last_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change from each country's first to last observed year."""
    return analysis.first_last_change(_star(spark, tables_dir))


def trend_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoints where the coverage indicator falls right after rising."""
    return analysis.trend_reversals(_star(spark, tables_dir))


def indicator_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts, areas and value spread per indicator, sex and year."""
    return analysis.indicator_year_summary(_star(spark, tables_dir))


def sex_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female and male values of the mortality indicator per country."""
    return analysis.sex_breakdown(_star(spark, tables_dir))


def gender_gap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male minus female for every pair of male and female facts of a cell."""
    return analysis.gender_gap_pairs(_star(spark, tables_dir))


def gender_gap_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male minus female from each country's largest values."""
    return analysis.gender_gap_by_country(_star(spark, tables_dir))


def gender_gap_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male minus female maxima for every area, indicator and year."""
    return analysis.gender_gap_all(_star(spark, tables_dir))


def group_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of the mortality indicator per income group."""
    return analysis.group_average(_star(spark, tables_dir))


def group_average_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean per income group for every indicator and year."""
    return analysis.group_average_all(_star(spark, tables_dir))


def weighted_group_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth-weighted and plain mean of the mortality indicator per income group."""
    return analysis.weighted_group_average(_star(spark, tables_dir))


def benchmark_vs_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country against the mean of the whole slice."""
    return analysis.benchmark_vs_mean(_star(spark, tables_dir))


def benchmark_vs_rounded_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country against the slice mean rounded to two places."""
    return analysis.benchmark_vs_rounded_mean(_star(spark, tables_dir))


def benchmark_vs_known_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country against the mean over listed areas only."""
    return analysis.benchmark_vs_known_mean(_star(spark, tables_dir))


def regional_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country against the mean of its own region."""
    return analysis.regional_benchmark(_star(spark, tables_dir))


def benchmark_all_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every total fact against the mean of its indicator and year."""
    return analysis.benchmark_all_slices(_star(spark, tables_dir))


def publish_benchmark_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star, point the reporting tables at it, publish the view if absent, read it."""
    result = load_star(load_tables(spark, tables_dir), default_location(spark, tables_dir))
    register_tables(spark, result.location, REPORTING_DATABASE, result.version)
    views.publish_benchmark_view(spark, REPORTING_DATABASE)
    return views.read_benchmark_view(spark)


def incremental_star_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a stored star in src_seq batches; return the final dim_country."""
    return merge.incremental_star_merge(spark, tables_dir)
