"""Indicator analyses over a star: series, changes, gaps, group means, benchmarks.

Conventions shared by all operators:

* Facts are joined to ``dim_country`` for names; a fact of an unlisted area
  drops out of every per-country result unless an operator says otherwise.
* Groups are formed by names, not codes, so codes sharing a name merge.
* Arithmetic uses unrounded values and rounds last, half away from zero, to
  two places (``F.round``).
* Where the order of facts matters, it is year and then ``seq`` (which
  orders facts like their ids).
* Aggregations are computed per code first and joined to dimensions
  afterwards, so the join sees one row per code instead of one per fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statstar import config
from statstar.operators.broadcast import broadcast_fixed
from statstar.operators.ordering import previous_values
from statstar.operators.star import SEX_ROWS, Star


def _round2(c: str | Column) -> Column:
    return F.round(F.col(c) if isinstance(c, str) else c, 2)


def _pct_change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev * 100; null when either is null or prev is 0."""
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def _status(value: Column, threshold: Column) -> Column:
    """Above when value > threshold; ties, nulls and missing thresholds are Below."""
    return F.when(value > threshold, F.lit(config.ABOVE)).otherwise(F.lit(config.BELOW))


def slice_facts(
    star: Star,
    indicator: str,
    sex: str | None = config.TOTAL_SEX,
    year: int | None = None,
    years: Sequence[int] | None = None,
    named: bool = True,
) -> DataFrame:
    """Facts of one indicator (and optionally a sex, a year or a set of years).

    With ``named`` the facts are restricted to listed areas and carry
    ``country_name``.  The filters are on fact columns and reach the scan.
    """
    facts = star.named_facts() if named else star.fact
    cond = F.col("indicator_code") == F.lit(indicator)
    if sex is not None:
        cond = cond & (F.col("sex_code") == F.lit(sex))
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    if years is not None:
        cond = cond & F.col("year").isin(list(years))
    return facts.where(cond)


# --- overall and per-country profiles ---------------------------------------------------


def domain_average(star: Star) -> DataFrame:
    """Mean value per country name and domain over all years and sexes.

    Units are pooled on purpose.  Facts without a country or indicator row
    form null groups.  Ordered by the mean, highest first.
    """
    per_code = star.fact.groupBy("country_code", "indicator_code").agg(
        F.sum("value").alias("_sum"), F.count("value").alias("_n")
    )
    joined = per_code.join(star.names(), "country_code", "left").join(
        star.dim_indicator.select("indicator_code", "domain"), "indicator_code", "left"
    )
    return (
        joined.groupBy("country_name", "domain")
        .agg(F.try_divide(F.sum("_sum"), F.sum("_n")).alias("average_value"))
        .orderBy(F.desc_nulls_last("average_value"), "country_name", "domain")
    )


def indicator_series(star: Star, indicator: str = config.COVERAGE_INDICATOR) -> DataFrame:
    """Every total fact of one indicator for listed areas, by country and year."""
    return (
        slice_facts(star, indicator)
        .orderBy("country_name", "year", "seq")
        .select("country_name", "year", F.col("value").alias("percent_of_value"))
    )


def indicator_snapshot(
    star: Star, indicator: str = config.COVERAGE_INDICATOR, year: int = config.LATEST_YEAR
) -> DataFrame:
    """Total facts of one indicator in one year, highest value first; no limit."""
    return (
        slice_facts(star, indicator, year=year)
        .orderBy(F.desc_nulls_last("value"), "country_name", "seq")
        .select("country_name", "year", F.col("value").alias("percent_of_value"))
    )


def indicator_checkpoints(
    star: Star,
    indicator: str = config.COVERAGE_INDICATOR,
    years: Sequence[int] = config.CHECKPOINT_YEARS,
) -> DataFrame:
    """Total facts of one indicator at the checkpoint years, by country and year."""
    return (
        slice_facts(star, indicator, years=years)
        .orderBy("country_name", "year", "seq")
        .select("country_name", "year", F.col("value").alias("percent_of_value"))
    )


def indicator_year_summary(star: Star) -> DataFrame:
    """Per indicator, sex and year: facts, non-null values, areas and value spread."""
    return star.fact.groupBy("indicator_code", "sex_code", "year").agg(
        F.count(F.lit(1)).alias("fact_count"),
        F.count("value").alias("value_count"),
        F.count_distinct("country_code").alias("countries"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


# --- change over time --------------------------------------------------------------------


def period_change(
    star: Star,
    indicator: str = config.MORTALITY_INDICATOR,
    years: Sequence[int] = config.CHECKPOINT_YEARS,
) -> DataFrame:
    """Checkpoint-to-checkpoint change of one indicator's totals per country.

    Within a country name the slice is ordered by year and then id; the
    previous value is that of the preceding slice row, so a missing
    checkpoint is skipped and a repeated year follows its twin.
    """
    rows = slice_facts(star, indicator, years=years).select(
        "country_name", "year", "seq", "value"
    )
    with_prev = previous_values(rows, ["country_name"], ["year"], "seq", ["value"])
    return (
        with_prev.orderBy("country_name", "year", "seq")
        .select(
            "country_name",
            "year",
            _round2("value").alias("deaths_per_1000_live_births"),
            _round2("prev_value").alias("prev_decade_rate"),
            _round2(_pct_change(F.col("value"), F.col("prev_value"))).alias("pct_change"),
        )
    )


def period_change_all(star: Star, years: Sequence[int] = config.CHECKPOINT_YEARS) -> DataFrame:
    """Checkpoint-to-checkpoint change of every (area, indicator, sex) series, unrounded.

    Only checkpoint-year facts are ordered; their ids come from the narrow
    id numbering at the end.
    """
    rows = star.fact.where(F.col("year").isin(list(years))).select(
        "seq", "country_code", "indicator_code", "sex_code", "year", "value"
    )
    with_prev = previous_values(
        rows, ["country_code", "indicator_code", "sex_code"], ["year"], "seq", ["value"]
    )
    return star.with_ids(with_prev).select(
        "id",
        "country_code",
        "indicator_code",
        "sex_code",
        "year",
        "value",
        "prev_value",
        _pct_change(F.col("value"), F.col("prev_value")).alias("pct_change"),
    )


def first_last_change(
    star: Star, indicator: str = config.MORTALITY_INDICATOR, sex: str = config.TOTAL_SEX
) -> DataFrame:
    """Change from each country's first to its last observed year.

    First is the lowest year (ties: lowest id), last the highest year (ties:
    highest id), among facts with a value.  Both are partial aggregates.
    """
    rows = slice_facts(star, indicator, sex=sex).where(F.col("value").isNotNull())
    order_key = F.struct("year", "seq")
    point = F.struct("year", "value")
    agg = rows.groupBy("country_name").agg(
        F.min_by(point, order_key).alias("_first"), F.max_by(point, order_key).alias("_last")
    )
    return agg.select(
        "country_name",
        F.col("_first.year").alias("first_year"),
        F.col("_first.value").alias("first_value"),
        F.col("_last.year").alias("last_year"),
        F.col("_last.value").alias("last_value"),
        _pct_change(F.col("_last.value"), F.col("_first.value")).alias("pct_change"),
    )


def trend_reversals(
    star: Star,
    indicator: str = config.COVERAGE_INDICATOR,
    years: Sequence[int] = config.CHECKPOINT_YEARS,
) -> DataFrame:
    """Checkpoints where a country's value falls right after it had risen.

    A row qualifies when its value is below the preceding row's value and
    that preceding value is above the row before it.  Any null comparison
    is false, so such rows never qualify.
    """
    rows = slice_facts(star, indicator, years=years).select(
        "country_name", "year", "seq", "value"
    )
    one = previous_values(rows, ["country_name"], ["year"], "seq", ["value", "year"])
    two = previous_values(one, ["country_name"], ["year"], "seq", ["prev_value"])
    falls = (F.col("value") < F.col("prev_value")) & (
        F.col("prev_value") > F.col("prev_prev_value")
    )
    return (
        two.where(falls)
        .orderBy("country_name", "year", "seq")
        .select("country_name", "year", "value", "prev_year", "prev_value")
    )


# --- differences between sexes -------------------------------------------------------------


def sex_breakdown(
    star: Star, indicator: str = config.MORTALITY_INDICATOR, year: int = config.LATEST_YEAR
) -> DataFrame:
    """Non-total facts of one indicator and year per country, with the sex name.

    Sex codes outside the sex dimension (such as an unknown sex) drop out.
    """
    rows = slice_facts(star, indicator, sex=None, year=year).where(
        F.col("sex_code") != F.lit(config.TOTAL_SEX)
    )
    return (
        rows.join(broadcast_fixed(star.dim_sex, len(SEX_ROWS)), "sex_code", "inner")
        .orderBy("country_name", "sex_name", "seq")
        .select(
            "country_name",
            "sex_name",
            _round2("value").alias("deaths_per_1000_live_births_2024"),
        )
    )


def gender_gap_pairs(
    star: Star, indicator: str = config.MORTALITY_INDICATOR, year: int = config.LATEST_YEAR
) -> DataFrame:
    """Male minus female value for every pair of male and female facts of a cell.

    Each male fact pairs with each female fact of the same area, indicator
    and year, so duplicates multiply and an area lacking a sex has no row.
    Each side is first reduced to (cell, value, multiplicity), the reduced
    sides are joined, and the pairs are expanded from the multiplicities,
    so repeated facts are never shuffled or joined one by one.
    """
    keys = ["country_code", "indicator_code", "year"]
    facts = slice_facts(star, indicator, sex=None, year=year, named=False)

    def side(sex: str, name: str) -> DataFrame:
        return (
            facts.where(F.col("sex_code") == F.lit(sex))
            .groupBy(*keys, F.col("value").alias(name))
            .agg(F.count(F.lit(1)).alias(f"_{name}_n"))
        )

    pairs = side(config.MALE, "male_value").join(side(config.FEMALE, "female_value"), keys)
    pairs = pairs.join(star.names(), "country_code", "inner")
    multiplicity = F.col("_male_value_n") * F.col("_female_value_n")
    expanded = expand_copies(pairs, multiplicity)
    return expanded.select(
        "country_name",
        _round2("female_value").alias("female_rate"),
        _round2("male_value").alias("male_rate"),
        _round2(F.col("male_value") - F.col("female_value")).alias("gender_gap"),
    ).orderBy(F.desc_nulls_last("gender_gap"), "country_name", "male_rate", "female_rate")


# Most copies one array may hold while pairs are expanded.
COPY_BLOCK = 4096


def expand_copies(df: DataFrame, copies: Column, block: int = COPY_BLOCK) -> DataFrame:
    """Repeat each row ``copies`` times without building a large array in one task.

    A row first expands into blocks of ``b`` copies, where ``b`` is the
    larger of ``block`` and the square root of its copies, so neither array
    exceeds about ``sqrt(copies)`` elements; the blocks are spread over the
    cluster by a hash of (row, block), then each block expands into its
    copies.
    """
    n = copies.cast("long")
    size = F.greatest(F.lit(block).cast("long"), F.ceil(F.sqrt(n)).cast("long"))
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.col("_size")).cast("long"))
    with_blocks = (
        df.withColumn("_n", n)
        .where(F.col("_n") > 0)
        .withColumn("_size", size)
        .withColumn("_block", F.explode(blocks))
    )
    spread = with_blocks.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_block")))
    in_block = F.least(F.col("_size"), F.col("_n") - F.col("_block") * F.col("_size"))
    return spread.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_block))
    ).drop("_n", "_size", "_block", "_copy")


def _sex_maxima(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        facts.where(F.col("sex_code").isin(config.FEMALE, config.MALE))
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("sex_code") == F.lit(config.FEMALE), F.col("value"))).alias(
                "female_max"
            ),
            F.max(F.when(F.col("sex_code") == F.lit(config.MALE), F.col("value"))).alias(
                "male_max"
            ),
        )
    )


def gender_gap_by_country(
    star: Star, indicator: str = config.MORTALITY_INDICATOR, year: int = config.LATEST_YEAR
) -> DataFrame:
    """Male minus female from each country's largest male and female values.

    One scan and one aggregate; a country with one sex keeps its row with a
    null gap.  Maxima are taken per code first and again per name.
    """
    facts = slice_facts(star, indicator, sex=None, year=year, named=False)
    per_code = _sex_maxima(facts, ["country_code"])
    per_name = (
        per_code.join(star.names(), "country_code", "inner")
        .groupBy("country_name")
        .agg(F.max("female_max").alias("female_max"), F.max("male_max").alias("male_max"))
    )
    return per_name.select(
        "country_name",
        _round2("female_max").alias("female_rate"),
        _round2("male_max").alias("male_rate"),
        _round2(F.col("male_max") - F.col("female_max")).alias("gender_gap"),
    ).orderBy(F.desc_nulls_last("gender_gap"), "country_name")


def gender_gap_all(star: Star) -> DataFrame:
    """Male minus female maxima for every area, indicator and year at once."""
    maxima = _sex_maxima(star.fact, ["country_code", "indicator_code", "year"])
    return maxima.withColumn("gap", F.col("male_max") - F.col("female_max"))


# --- group means --------------------------------------------------------------------------


def group_average(
    star: Star,
    indicator: str = config.MORTALITY_INDICATOR,
    year: int = config.LATEST_YEAR,
    attribute: str = "income_group",
) -> DataFrame:
    """Unweighted mean of one indicator's totals per country attribute, in one year.

    The count is of fact rows, null values and duplicates included.
    """
    facts = slice_facts(star, indicator, year=year, named=False)
    per_code = facts.groupBy("country_code").agg(
        F.sum("value").alias("_sum"), F.count("value").alias("_n"), F.count(F.lit(1)).alias("_rows")
    )
    groups = (
        per_code.join(star.dim_country.select("country_code", attribute), "country_code", "inner")
        .groupBy(attribute)
        .agg(
            F.try_divide(F.sum("_sum"), F.sum("_n")).alias("_avg"),
            F.sum("_rows").cast("long").alias("country_count"),
        )
    )
    return groups.select(
        attribute, _round2("_avg").alias("avg_mortality_rate"), "country_count"
    ).orderBy(F.desc_nulls_last("avg_mortality_rate"), F.asc_nulls_first(attribute))


def group_average_all(star: Star) -> DataFrame:
    """Unweighted mean of totals per indicator, year and income group, at once."""
    keys = ["indicator_code", "year"]
    per_code = (
        star.fact.where(F.col("sex_code") == F.lit(config.TOTAL_SEX))
        .groupBy("country_code", *keys)
        .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_code.join(star.dim_country.select("country_code", "income_group"), "country_code", "inner")
        .groupBy(*keys, "income_group")
        .agg(
            F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_value"),
            F.sum("_rows").cast("long").alias("row_count"),
        )
    )


def weighted_group_average(
    star: Star,
    indicator: str = config.MORTALITY_INDICATOR,
    weight_indicator: str = config.BIRTHS_INDICATOR,
    year: int = config.LATEST_YEAR,
    sex: str = config.TOTAL_SEX,
) -> DataFrame:
    """Weighted and plain mean of one indicator per income group.

    An area's weight is the mean of its weight-indicator values for the same
    year and sex; areas without a positive weight are left out of both means.
    Sums are formed per area first (each of its rows has the same weight).
    """
    weights = (
        slice_facts(star, weight_indicator, sex=sex, year=year, named=False)
        .groupBy("country_code")
        .agg(F.avg("value").alias("_w"))
        .where(F.col("_w") > 0)
    )
    per_code = (
        slice_facts(star, indicator, sex=sex, year=year, named=False)
        .where(F.col("value").isNotNull())
        .groupBy("country_code")
        .agg(F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    rows = per_code.join(weights, "country_code", "inner").join(
        star.dim_country.select("country_code", "income_group"), "country_code", "inner"
    )
    return rows.groupBy("income_group").agg(
        (F.sum(F.col("_sum") * F.col("_w")) / F.sum(F.col("_n") * F.col("_w"))).alias(
            "weighted_avg"
        ),
        (F.sum("_sum") / F.sum("_n")).alias("unweighted_avg"),
        F.count(F.lit(1)).alias("country_count"),
    )


# --- benchmarks ----------------------------------------------------------------------------


def _benchmark_rows(rows: DataFrame, mean: Column, compare_with: Column) -> DataFrame:
    return rows.select(
        "country_name",
        _round2("value").alias("mortality_rate"),
        _round2(mean).alias("regional_avg"),
        _status(F.col("value"), compare_with).alias("status"),
    )


def benchmark_vs_mean(
    star: Star, indicator: str = config.MORTALITY_INDICATOR, year: int = config.LATEST_YEAR
) -> DataFrame:
    """Each listed area's total against the mean of the whole slice.

    The mean includes facts of unlisted areas; it is one scalar subquery,
    computed once and broadcast as a literal.  Highest rounded value first.
    """
    whole = slice_facts(star, indicator, year=year, named=False)
    mean = whole.select(F.avg("value")).scalar()
    rows = whole.join(star.names(), "country_code", "inner")
    return _benchmark_rows(rows, mean, mean).orderBy(
        F.desc_nulls_last("mortality_rate"), "country_name"
    )


def benchmark_vs_rounded_mean(
    star: Star, indicator: str = config.MORTALITY_INDICATOR, year: int = config.LATEST_YEAR
) -> DataFrame:
    """As :func:`benchmark_vs_mean`, but values are compared with the rounded mean.

    The rows come in no particular order.
    """
    whole = slice_facts(star, indicator, year=year, named=False)
    mean = whole.select(F.avg("value")).scalar()
    rows = whole.join(star.names(), "country_code", "inner")
    return _benchmark_rows(rows, mean, F.round(mean, 2))


def benchmark_vs_known_mean(
    star: Star, indicator: str = config.MORTALITY_INDICATOR, year: int = config.LATEST_YEAR
) -> DataFrame:
    """As :func:`benchmark_vs_mean`, with the mean over listed areas only.

    The mean is a scalar subquery rather than an unpartitioned window, so the
    rows are never gathered into one task; it needs only the listed codes.
    """
    whole = slice_facts(star, indicator, year=year, named=False)
    listed = star.names().select("country_code")
    mean = whole.join(listed, "country_code", "left_semi").select(F.avg("value")).scalar()
    rows = whole.join(star.names(), "country_code", "inner")
    return _benchmark_rows(rows, mean, mean).orderBy(
        F.desc_nulls_last("mortality_rate"), "country_name"
    )


def regional_benchmark(
    star: Star, indicator: str = config.MORTALITY_INDICATOR, year: int = config.LATEST_YEAR
) -> DataFrame:
    """Each listed area's total against the mean of its own region.

    Null and Unknown are regions of their own; region means are a small
    aggregate joined back with null-safe equality.
    """
    rows = slice_facts(star, indicator, year=year).join(
        star.dim_country.select("country_code", "region"), "country_code", "inner"
    )
    means = rows.groupBy("region").agg(F.avg("value").alias("_m")).withColumnRenamed(
        "region", "_region"
    )
    joined = rows.join(means, rows["region"].eqNullSafe(means["_region"]), "inner")
    return joined.select(
        "country_name",
        "region",
        _round2("value").alias("mortality_rate"),
        _round2("_m").alias("region_avg"),
        _status(F.col("value"), F.col("_m")).alias("status"),
    )


def benchmark_all_slices(star: Star) -> DataFrame:
    """Every total fact against the mean of its (indicator, year) slice.

    Slice means are a partial aggregate joined back on the slice key, so a
    hot slice is summed map-side and never gathered into one window task.
    """
    totals = star.fact_with_ids().where(F.col("sex_code") == F.lit(config.TOTAL_SEX))
    means = totals.groupBy("indicator_code", "year").agg(F.avg("value").alias("slice_avg"))
    joined = totals.join(means, ["indicator_code", "year"], "inner")
    return joined.select(
        "id",
        "country_code",
        "indicator_code",
        "year",
        "value",
        "slice_avg",
        _status(F.col("value"), F.col("slice_avg")).alias("status"),
    )
