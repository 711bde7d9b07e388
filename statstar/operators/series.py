"""Yearly series of observations: complete panels, outliers, trends and correlations.

A series is one area, indicator, sex, wealth quintile and place of residence.
Its observed value for a year is that of the fact that arrived last among those
of the year with a finite value, so revisions win.  Picking it is a partial
aggregate that leaves at most one row a year, which bounds every window here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statstar import config

SERIES = ("country_code", "indicator_code", "sex_code", "quintile_code", "residence_code")

# Decimal places of deviations, trends and correlations.
PLACES = 6


def observed_values(observations: DataFrame) -> DataFrame:
    """(series, year, value): the latest finite value of each series and year.

    ``observations`` are the rows of ``parse_observations``.
    """
    finite = F.col("value").isNotNull() & (F.abs("value") < F.lit(float("inf")))
    return observations.where(finite).groupBy(*SERIES, "year").agg(F.max_by("value", "src_seq").alias("value"))


def total_values(observed: DataFrame) -> DataFrame:
    """(country_code, indicator_code, year, value) of the series over both sexes, all quintiles and residences."""
    totals = [F.col(code) == config.TOTAL_SEX for code in ("sex_code", "quintile_code", "residence_code")]
    return observed.where(totals[0] & totals[1] & totals[2]).select("country_code", "indicator_code", "year", "value")


def _on_line(year: Column, first: Column, last: Column) -> Column:
    """The value at ``year`` on the straight line between two (year, value) points."""
    part = (year - first["year"]) / (last["year"] - first["year"])
    return first["value"] * (1 - part) + last["value"] * part


def yearly_panel(observed: DataFrame) -> DataFrame:
    """Every series with a row for each year from its first to its last observed one.

    Years between two observed ones lie on the straight line between them;
    ``observed`` tells them apart.  Nothing is added before or after a series.
    """
    point = F.struct("year", "value")
    spans = observed.select(*SERIES, point.alias("this"), F.lead(point).over(_by_year()).alias("next"))
    last = F.coalesce(F.col("next.year") - 1, F.col("this.year"))
    filled = spans.withColumn("year", F.explode(F.sequence("this.year", last)))
    is_observed = F.col("year") == F.col("this.year")
    between = _on_line(F.col("year"), F.col("this"), F.col("next"))
    return filled.select(
        *SERIES, "year", F.when(is_observed, F.col("this.value")).otherwise(between).alias("value"), is_observed.alias("observed")
    )


def _by_year() -> Window:
    return Window.partitionBy(*SERIES).orderBy("year")


def series_outliers(
    observed: DataFrame, min_years: int = config.MIN_SERIES_YEARS, factor: float = config.OUTLIER_FACTOR
) -> DataFrame:
    """Observations far from the line between their neighbours, measured by what is usual in the series.

    ``deviation`` is the distance of a value from the line between the observed
    values before and after it; the median of a series' deviations is its
    ``typical_deviation``.  An observation is listed when its deviation exceeds
    ``factor`` times that and the series has at least ``min_years`` observed years.
    """
    point = F.struct("year", "value")
    series = Window.partitionBy(*SERIES)
    near = observed.select(
        *SERIES, "year", "value",
        F.lag(point).over(_by_year()).alias("before"), F.lead(point).over(_by_year()).alias("after"),
        F.count(F.lit(1)).over(series).alias("years"),
    )
    inner = near.where((F.col("years") >= min_years) & F.col("before").isNotNull() & F.col("after").isNotNull())
    expected = inner.withColumn("expected", _on_line(F.col("year"), F.col("before"), F.col("after")))
    deviation = F.round(F.abs(F.col("value") - F.col("expected")), PLACES)
    rated = expected.withColumn("deviation", deviation).withColumn("typical_deviation", F.median("deviation").over(series))
    return rated.where(F.col("deviation") > F.lit(float(factor)) * F.col("typical_deviation")).select(
        *SERIES, "year", "value", "expected", "deviation", "typical_deviation"
    )


def trend_projection(
    observed: DataFrame, target_year: int = config.TARGET_YEAR, min_years: int = config.MIN_SERIES_YEARS
) -> DataFrame:
    """Least-squares line of every series and its value at ``target_year``.

    The regression aggregates keep sums about the running means, which merge
    between tasks and stay exact for years far from zero.  A series of a single
    year has no slope; such series appear only if ``min_years`` is 1.
    """
    slope = F.regr_slope("value", "year")
    at_target = F.regr_avgy("value", "year") + slope * (F.lit(target_year) - F.regr_avgx("value", "year"))
    return observed.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("year_count"),
        F.max("year").alias("last_year"),
        F.max_by("value", "year").alias("last_value"),
        F.round(slope, PLACES).alias("yearly_change"),
        F.round(at_target, PLACES).alias("projected_value"),
    ).where(F.col("year_count") >= min_years)


def _correlation(x: str, y: str) -> Column:
    """Rounded Pearson correlation within [-1, 1]; null when either side is constant."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)), PLACES))


def indicator_correlations(observed: DataFrame, min_shared: int = config.MIN_SHARED_OBSERVATIONS) -> DataFrame:
    """Correlation of every two indicators over the areas and years that have both.

    The values of one area and year meet in one row, at most one for each
    catalogued indicator.  Pairs are formed inside that row and added to running
    sums in the same task, so only one set of sums for each pair is shuffled.
    """
    values = total_values(observed).where(F.col("value").isNotNull())
    cells = values.groupBy("country_code", "year").agg(
        F.sort_array(F.collect_list(F.struct("indicator_code", "value"))).alias("cell")
    )
    firsts = cells.select("cell", F.posexplode("cell").alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.expr("slice(cell, place + 2, size(cell))")).alias("b"))
    return (
        pairs.select(F.col("a.indicator_code").alias("indicator_a"), F.col("b.indicator_code").alias("indicator_b"),
                     F.col("a.value").alias("x"), F.col("b.value").alias("y"))
        .groupBy("indicator_a", "indicator_b")
        .agg(F.count(F.lit(1)).alias("shared_count"), _correlation("x", "y").alias("correlation"))
        .where(F.col("shared_count") >= min_shared)
    )


def _mean_rank(column: str, within: Sequence[str]) -> Column:
    """Rank from 1; equal values share the mean of their ranks."""
    order = Window.partitionBy(*within).orderBy(column)
    ties = F.count(F.lit(1)).over(order.rangeBetween(Window.currentRow, Window.currentRow))
    return F.rank().over(order) + (ties - 1) / 2


def income_correlation(observed: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank correlation of income group and value, for every indicator and year.

    ``countries`` is the country dimension; areas outside the four income groups
    are left out.  A negative correlation means that richer areas have lower values.
    """
    level = F.expr("nullif(array_position(array({}), income_group), 0)".format(", ".join(f"'{g}'" for g in config.INCOME_ORDER)))
    ranked = countries.select("country_code", level.alias("level")).where(F.col("level").isNotNull())
    rows = total_values(observed).join(ranked, "country_code")
    slice_ = ("indicator_code", "year")
    ranks = rows.select(*slice_, "level", _mean_rank("level", slice_).alias("x"), _mean_rank("value", slice_).alias("y"))
    return ranks.groupBy(*slice_).agg(
        F.count(F.lit(1)).alias("country_count"),
        F.count_distinct("level").alias("group_count"),
        _correlation("x", "y").alias("rank_correlation"),
    )
