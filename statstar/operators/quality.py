"""Post-load reports and quality audits over a star.

Counts are aggregated per code before any dimension join, so joins see one
row per code.  Referential checks keep SQL ``NOT IN`` semantics where the
report is defined that way, without a null-aware anti join (which Spark can
only run by broadcasting the whole dimension).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statstar import config
from statstar.operators.star import STAR_TABLES, Star

# Grain of a fact: one value per area, indicator, sex and year is expected.
GRAIN = ("country_code", "indicator_code", "sex_code", "year")

# Primary key of each star table.
TABLE_KEYS = {
    "fact_observation": "id",
    "dim_country": "country_code",
    "dim_indicator": "indicator_code",
    "dim_sex": "sex_code",
    "dim_domain": "domain_name",
}

# NOT NULL columns of each star table (keys are checked by the key rule).
REQUIRED_COLUMNS = {
    "fact_observation": ("country_code", "indicator_code", "sex_code", "year"),
    "dim_country": ("country_name",),
    "dim_indicator": ("indicator_name", "domain"),
    "dim_sex": ("sex_name",),
    "dim_domain": ("program",),
}

# Dimension checked by each referential rule: (fact column, dimension, key).
REFERENCES = (
    ("country", "country_code", "dim_country", "country_code"),
    ("indicator", "indicator_code", "dim_indicator", "indicator_code"),
    ("sex", "sex_code", "dim_sex", "sex_code"),
)


def _null_count(c: str) -> Column:
    """Number of null rows; null (not 0) over no rows, like SQL SUM."""
    return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long")


# --- volumes -------------------------------------------------------------------------


def table_row_counts(star: Star) -> DataFrame:
    """Row count of each of the five star tables."""
    parts = []
    for name in STAR_TABLES:
        table = star.fact if name == "fact_observation" else star.table(name)
        parts.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def records_per_domain(star: Star) -> DataFrame:
    """Fact rows per indicator domain, largest first; unmatched indicators are not counted."""
    per_code = star.fact.groupBy("indicator_code").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_code.join(star.dim_indicator.select("indicator_code", "domain"), "indicator_code")
        .groupBy("domain")
        .agg(F.sum("_n").cast("long").alias("cnt"))
        .orderBy(F.desc("cnt"), "domain")
    )


def records_per_program(star: Star) -> DataFrame:
    """Fact rows per program through the indicator's domain, every program listed."""
    per_code = star.fact.groupBy("indicator_code").agg(F.count(F.lit(1)).alias("_n"))
    per_domain = (
        per_code.join(star.dim_indicator.select("indicator_code", "domain"), "indicator_code")
        .groupBy("domain")
        .agg(F.sum("_n").alias("_n"))
    )
    programs = star.dim_domain.join(
        per_domain, star.dim_domain["domain_name"] == per_domain["domain"], "left"
    )
    return programs.groupBy("program").agg(
        F.count(F.lit(1)).alias("domains"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("fact_count"),
    )


def country_counts(star: Star) -> DataFrame:
    """Facts per country name, fewest first; facts of unlisted areas form a null group."""
    per_code = star.fact.groupBy("country_code").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_code.join(star.names(), "country_code", "left")
        .groupBy("country_name")
        .agg(F.sum("_n").cast("long").alias("record_count"))
        .orderBy("record_count", F.asc_nulls_first("country_name"))
    )


def country_domain_counts(star: Star) -> DataFrame:
    """Facts per country name and domain, fewest first.

    Only facts with a domain are counted, so facts of unknown indicators form
    a group with count 0.  Pairs without facts never appear.
    """
    per_code = star.fact.groupBy("country_code", "indicator_code").agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = per_code.join(star.names(), "country_code", "left").join(
        star.dim_indicator.select("indicator_code", "domain"), "indicator_code", "left"
    )
    counted = F.when(F.col("domain").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    return (
        joined.groupBy("country_name", "domain")
        .agg(F.sum(counted).cast("long").alias("record_count"))
        .orderBy(
            "record_count", F.asc_nulls_first("country_name"), F.asc_nulls_first("domain")
        )
    )


def sparse_cells(star: Star, threshold: int = config.SPARSE_THRESHOLD) -> DataFrame:
    """Country and domain pairs with fewer than ``threshold`` facts."""
    return country_domain_counts(star).where(F.col("record_count") < F.lit(threshold))


def indicator_coverage(
    star: Star, indicator: str = config.COVERAGE_INDICATOR, sex: str = config.TOTAL_SEX
) -> DataFrame:
    """Year span and fact count per country name for one indicator and sex."""
    facts = star.fact.where(
        (F.col("indicator_code") == F.lit(indicator)) & (F.col("sex_code") == F.lit(sex))
    )
    per_code = facts.groupBy("country_code").agg(
        F.min("year").alias("_lo"), F.max("year").alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    return (
        per_code.join(star.names(), "country_code", "left")
        .groupBy("country_name")
        .agg(
            F.min("_lo").alias("earliest_year"),
            F.max("_hi").alias("latest_year"),
            F.sum("_n").cast("long").alias("record_count"),
        )
        .orderBy(F.asc_nulls_first("country_name"))
    )


def coverage_all_indicators(star: Star) -> DataFrame:
    """Year span, fact count and value count of every (area, indicator, sex) series."""
    return star.fact.groupBy("country_code", "indicator_code", "sex_code").agg(
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
        F.count(F.lit(1)).alias("record_count"),
        F.count("value").alias("value_count"),
    )


def series_year_gaps(star: Star) -> DataFrame:
    """Series (area, indicator, sex) whose observed years leave holes between first and last.

    Years are made distinct per series first (a partial aggregate), then
    counted; a series is listed when fewer years were observed than its
    span holds.
    """
    years = star.fact.select("country_code", "indicator_code", "sex_code", "year").distinct()
    spans = years.groupBy("country_code", "indicator_code", "sex_code").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("observed_years"),
    )
    missing = (F.col("last_year") - F.col("first_year") + 1 - F.col("observed_years")).cast("long")
    return spans.withColumn("missing_years", missing).where(F.col("missing_years") > 0)


def checkpoint_gaps(
    star: Star, years: tuple[int, ...] = config.CHECKPOINT_YEARS, sex: str = config.TOTAL_SEX
) -> DataFrame:
    """Checkpoint years without a fact, per area and indicator that has facts of ``sex``.

    Each (area, indicator) pair is expanded with the fixed list of
    checkpoints and anti-joined with the (area, indicator, year) cells that
    exist, so a later change between checkpoints can be read knowing which
    decades were skipped.
    """
    facts = star.fact.where(F.col("sex_code") == F.lit(sex))
    pairs = facts.select("country_code", "indicator_code").distinct()
    wanted = pairs.select(
        "country_code",
        "indicator_code",
        F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("missing_year"),
    )
    present = (
        facts.where(F.col("year").isin(list(years)))
        .select("country_code", "indicator_code", F.col("year").alias("missing_year"))
        .distinct()
    )
    return wanted.join(present, ["country_code", "indicator_code", "missing_year"], "left_anti")


def snapshot_check(
    star: Star, indicator: str = config.MORTALITY_INDICATOR, year: int = config.LATEST_YEAR
) -> DataFrame:
    """Total facts of one indicator and year per listed area, to one decimal, highest first."""
    rows = star.named_facts().where(
        (F.col("indicator_code") == F.lit(indicator))
        & (F.col("sex_code") == F.lit(config.TOTAL_SEX))
        & (F.col("year") == F.lit(year))
    )
    return rows.orderBy(F.desc_nulls_last("value"), "country_name", "seq").select(
        "country_name", F.round("value", 1).alias("mortality_rate")
    )


# --- completeness and integrity ---------------------------------------------------------


def null_audit(fact: DataFrame) -> DataFrame:
    """Null counts of the value and key columns in one pass; null counts over no rows."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _null_count("value").alias("null_value"),
        _null_count("country_code").alias("null_country"),
        _null_count("indicator_code").alias("null_indicator"),
        _null_count("year").alias("null_year"),
        _null_count("sex_code").alias("null_sex"),
    )


def _not_in_count(codes: DataFrame, column: str, dim: DataFrame, key: str) -> DataFrame:
    """One row: facts whose ``column`` is NOT IN the dimension keys (SQL semantics).

    ``codes`` counts the facts (``rows``) of each code.  An empty dimension makes
    every fact count, null codes included; a null key in the dimension makes the
    count 0; otherwise non-null codes that match no key count.
    """
    keys = dim.select(F.col(key).alias("_key"))
    dim_rows = keys.select(F.count(F.lit(1))).scalar()
    dim_null_keys = keys.select(F.count_if(F.col("_key").isNull())).scalar()
    unmatched = codes.join(keys, F.col(column) == F.col("_key"), "left_anti")
    facts = F.coalesce(F.sum("rows"), F.lit(0))
    coded = F.coalesce(F.sum(F.when(F.col(column).isNotNull(), F.col("rows"))), F.lit(0))
    return unmatched.agg(
        F.when(dim_rows == 0, facts).when(dim_null_keys > 0, F.lit(0)).otherwise(coded).cast("long").alias("orphan_count")
    )


def orphan_audit(star: Star) -> DataFrame:
    """Facts whose country, indicator or sex code has no dimension row; three rows.

    Facts are counted per combination of codes first, so only these few rows
    meet the dimensions.
    """
    codes = star.fact.groupBy(*[column for _, column, _, _ in REFERENCES]).agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        _not_in_count(codes, column, star.table(dim), key).select(
            F.lit(check).alias("check_type"), "orphan_count"
        )
        for check, column, dim, key in REFERENCES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_facts(star: Star) -> DataFrame:
    """Each fact and dimension pair an inner join would drop: (id, check_type, code).

    A null code never matches, so it is listed as unmatched.  Codes without a
    dimension row are found first, among the distinct ones; only their facts are
    picked, by ``seq``, and joined to the narrow id numbering.
    """
    parts = []
    for check, column, dim, key in REFERENCES:
        keys = star.table(dim).select(F.col(key).alias("_key"))
        codes = star.fact.select(F.col(column).alias("_code")).distinct()
        lost = codes.join(keys, F.col("_code") == F.col("_key"), "left_anti")
        unmatched = star.fact.join(lost, F.col(column).eqNullSafe(F.col("_code")), "left_semi")
        parts.append(
            unmatched.select("seq", F.lit(check).alias("check_type"), F.col(column).alias("code"))
        )
    orphans = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return star.with_ids(orphans).select("id", "check_type", "code")


def duplicate_grain_audit(star: Star) -> DataFrame:
    """Fact grains carried by two or more facts, with their row count."""
    return (
        star.fact.groupBy(*GRAIN)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def approx_grain_count(star: Star, relative_sd: float = 0.01) -> DataFrame:
    """Exact fact count and a HyperLogLog estimate of distinct grains (never above facts).

    The sketch is a partial aggregate of fixed size per task, so this stays
    cheap however large the fact table grows.
    """
    grain_hash = F.xxhash64(*GRAIN)
    agg = star.fact.agg(
        F.count(F.lit(1)).alias("facts"),
        F.approx_count_distinct(grain_hash, relative_sd).alias("_est"),
    )
    return agg.select("facts", F.least(F.col("_est"), F.col("facts")).cast("double").alias("grains"))


def unit_consistency_check(star: Star) -> DataFrame:
    """Indicators and distinct unit texts per domain; mixed when more than one unit."""
    return (
        star.dim_indicator.groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("indicator_count"),
            F.count_distinct("unit_of_measure").alias("unit_count"),
        )
        .withColumn("mixed_units", F.col("unit_count") > 1)
    )


def unknown_country_audit(star: Star, meta: DataFrame) -> DataFrame:
    """Areas of ``dim_country`` that the metadata does not list exactly, with fact counts."""
    listed = meta.select(F.col("country_code").alias("_meta_code"))
    unlisted = star.dim_country.join(
        listed, F.col("country_code") == F.col("_meta_code"), "left_anti"
    ).select("country_code", "country_name")
    per_code = star.fact.groupBy("country_code").agg(F.count(F.lit(1)).alias("fact_count"))
    return unlisted.join(per_code, "country_code", "left").select(
        "country_code",
        "country_name",
        F.coalesce(F.col("fact_count"), F.lit(0)).cast("long").alias("fact_count"),
    )


def interval_consistency_audit(star: Star) -> DataFrame:
    """Per indicator: facts with both bounds, inverted intervals, values outside them."""
    bounded = star.fact.where(F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull())
    outside = F.col("value").isNotNull() & (
        (F.col("value") < F.col("lower_bound")) | (F.col("value") > F.col("upper_bound"))
    )
    return bounded.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("bounded_facts"),
        F.count_if(F.col("lower_bound") > F.col("upper_bound")).alias("inverted"),
        F.count_if(outside).alias("outside"),
    )


def table_violations(table: DataFrame, key: str, required: tuple[str, ...]) -> DataFrame:
    """One pass over a table: rows whose key also appears on another row, and null counts.

    Rows are grouped by key (a partial aggregate that also counts the nulls
    of each required column); the groups are then summed.  Returns one row
    with ``key`` and ``not_null:<column>`` counts as columns.
    """
    per_key = table.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(required)],
    )
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("key"),
        *[
            F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).cast("long").alias(f"not_null:{c}")
            for i, c in enumerate(required)
        ],
    )


def star_constraint_check(star: Star) -> DataFrame:
    """Key uniqueness and NOT NULL counts of the five tables; fourteen rows, 0 when valid."""
    parts = []
    for name in STAR_TABLES:
        required = REQUIRED_COLUMNS[name]
        counts = table_violations(star.table(name), TABLE_KEYS[name], required)
        rules = ["key", *[f"not_null:{c}" for c in required]]
        stacked = counts.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(r).alias("rule"), F.col(f"`{r}`").alias("violations")) for r in rules]
                )
            ).alias("_r")
        )
        parts.append(
            stacked.select(
                F.lit(name).alias("table_name"),
                F.col("_r.rule").alias("rule"),
                F.col("_r.violations").alias("violations"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
