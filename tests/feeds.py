"""Small hand-made feeds and lookups for unit tests.

All codes, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from statstar.sources.tables import FeedTables

FEED_SCHEMA = (
    "src_seq long, feed_file string, line_no int, extracted_at timestamp, ref_area string, "
    "indicator string, sex string, wealth_quintile string, residence string, time_period string, "
    "obs_value string, lower_bound string, upper_bound string, unit_measure string, "
    "data_source string, obs_status string"
)

STAMP = dt.datetime(2025, 1, 1, 0, 0, 0)


def line(
    seq: int,
    area: str = "AA: Alpha",
    indicator: str = "IND_A: Indicator A",
    sex: str = "_T: Total",
    period: str = "2024",
    value: str = "1",
    lower: str = "",
    upper: str = "",
    unit: str | None = "PCNT: %",
    source: str | None = "Survey",
    status: str | None = "A: Normal value",
    feed_file: str = "delivery_1.csv",
    extracted_at: dt.datetime = STAMP,
) -> tuple:
    """One feed line with defaults for every cell."""
    return (
        seq, feed_file, seq, extracted_at, area, indicator, sex, "_T: Total", "_T: Total",
        period, value, lower, upper, unit, source, status,
    )


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FEED_SCHEMA)


def tables(
    spark: SparkSession,
    rows: list[tuple],
    catalog: list[tuple] | None = None,
    meta: list[tuple] | None = None,
    programs: list[tuple] | None = None,
) -> FeedTables:
    """Feed plus lookups; by default IND_A and IND_B are listed, AA has metadata."""
    catalog = catalog if catalog is not None else [("IND_A", "Health"), ("IND_B", "Education")]
    meta = meta if meta is not None else [("AA", "North", "Low Income")]
    programs = programs if programs is not None else [
        ("Health", "Care"), ("Education", "Learning"), ("Unused", "Care"),
    ]
    return FeedTables(
        feed=feed(spark, rows),
        catalog=spark.createDataFrame(catalog, "indicator_code string, domain string"),
        meta=spark.createDataFrame(meta, "country_code string, region string, income_group string"),
        programs=spark.createDataFrame(programs, "domain_name string, program string"),
    )
