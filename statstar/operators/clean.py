"""Filtering and cleaning of raw feed lines.

The catalog filter runs first: lines outside the allow-list are never parsed,
so malformed lines of other indicators cannot fail a load.  Parsing then
projects the kept lines onto typed fact columns in one ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statstar.functions import (
    code_of,
    empty_if_null,
    has_label,
    label_of,
    number_of,
    status_text,
    unit_text,
    year_of,
)
from statstar.sources.tables import OPTIONAL_FEED_COLUMNS, REQUIRED_FEED_COLUMNS

# Columns of a typed fact row, in table order (``id`` is added by numbering).
FACT_COLUMNS = (
    "country_code",
    "indicator_code",
    "sex_code",
    "year",
    "value",
    "lower_bound",
    "upper_bound",
    "data_source",
    "obs_status",
)


def with_optional_columns(feed: DataFrame) -> DataFrame:
    """Supply absent optional columns (unit, source, status) as null text.

    Null optional cells are read as '' by the cleaning expressions, so a
    delivery without such a column loads exactly like one with empty cells.
    """
    missing = [c for c in OPTIONAL_FEED_COLUMNS if c not in feed.columns]
    absent = [c for c in REQUIRED_FEED_COLUMNS if c not in feed.columns]
    if absent:
        raise ValueError(f"feed lacks required columns: {', '.join(absent)}")
    if not missing:
        return feed
    return feed.withColumns({c: F.lit(None).cast("string") for c in missing})


def indicator_code_of_line() -> Column:
    """The indicator code of a raw line: text of ``indicator`` before the first ': '."""
    return code_of("indicator")


# Column that kept lines carry from the catalog side of the filter join.
KEPT_CODE = "_kept_code"


def catalog_codes(catalog: DataFrame) -> DataFrame:
    """Distinct catalog codes as ``_kept_code``.

    The catalog is a small lookup: the planner broadcasts it by its size, so
    the feed side of the filter join is never shuffled.
    """
    return catalog.select(F.col("indicator_code").alias(KEPT_CODE)).distinct()


def kept_lines(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Feed lines whose indicator code is exactly a catalog code.

    An equi-join against the distinct catalog codes (broadcast by size), so
    the big feed side is not shuffled for it.  The lines keep the catalog column
    ``_kept_code``: checks that must only see kept lines refer to it, which
    keeps the optimizer from evaluating them below the filter.
    """
    feed = with_optional_columns(feed)
    return feed.join(catalog_codes(catalog), indicator_code_of_line() == F.col(KEPT_CODE), "inner")


def dropped_lines(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Feed lines outside the catalog (a left-anti join; nothing is parsed)."""
    return feed.join(catalog_codes(catalog), indicator_code_of_line() == F.col(KEPT_CODE), "left_anti")


def malformed_line() -> Column:
    """True for a kept line the load cannot type: no area or indicator label, or no year."""
    return (
        ~F.coalesce(has_label("ref_area"), F.lit(False))
        | ~F.coalesce(has_label("indicator"), F.lit(False))
        | year_of("time_period").isNull()
    )


def fact_projection() -> list[Column]:
    """Typed fact columns of a kept line, in table order."""
    return [
        code_of("ref_area").alias("country_code"),
        code_of("indicator").alias("indicator_code"),
        code_of("sex").alias("sex_code"),
        year_of("time_period").alias("year"),
        number_of("obs_value").alias("value"),
        number_of("lower_bound").alias("lower_bound"),
        number_of("upper_bound").alias("upper_bound"),
        empty_if_null("data_source").alias("data_source"),
        status_text("obs_status").alias("obs_status"),
    ]


def guard_malformed(kept: DataFrame) -> DataFrame:
    """Fail any job that reads a malformed kept line, naming its ``src_seq``.

    The check is an ordinary filter expression, so it costs nothing beyond
    the parsing the facts need anyway, and a run that would load a broken
    line stops instead of producing partial facts.  Its message names the
    catalog code of the line, so the check cannot be moved below the
    catalog filter.
    """
    failure = F.raise_error(
        F.concat(
            F.lit("malformed kept feed line, src_seq="),
            F.col("src_seq").cast("string"),
            F.lit(", indicator "),
            F.col(KEPT_CODE),
            F.lit(": area or indicator without ': ' or unreadable period"),
        )
    )
    return kept.where(F.when(malformed_line(), failure).otherwise(F.lit(True)))


def parse_facts(kept: DataFrame) -> DataFrame:
    """Typed fact rows (with ``src_seq``) for kept lines, one row per line, no dedup."""
    return guard_malformed(kept).select("src_seq", *fact_projection())


def parse_observations(kept: DataFrame) -> DataFrame:
    """Typed fact rows with the cells that the star leaves out of its grain.

    Beside ``src_seq`` and the fact columns: quintile_code, residence_code,
    time_period (as delivered) and feed_file.
    """
    return guard_malformed(kept).select(
        "src_seq",
        *fact_projection(),
        code_of("wealth_quintile").alias("quintile_code"),
        code_of("residence").alias("residence_code"),
        "time_period",
        "feed_file",
    )


def area_labels(kept: DataFrame) -> DataFrame:
    """(src_seq, country_code, country_name) of kept lines."""
    return kept.select(
        "src_seq",
        code_of("ref_area").alias("country_code"),
        label_of("ref_area").alias("country_name"),
    )


def indicator_labels(kept: DataFrame) -> DataFrame:
    """(src_seq, indicator_code, indicator_name, unit_of_measure) of kept lines."""
    return kept.select(
        "src_seq",
        code_of("indicator").alias("indicator_code"),
        label_of("indicator").alias("indicator_name"),
        unit_text("unit_measure").alias("unit_of_measure"),
    )
