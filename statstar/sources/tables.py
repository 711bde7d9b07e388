"""Input tables of a load: the raw feed and the three lookup tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Text columns of a feed line, as delivered.
FEED_TEXT_COLUMNS = (
    "ref_area",
    "indicator",
    "sex",
    "wealth_quintile",
    "residence",
    "time_period",
    "obs_value",
    "lower_bound",
    "upper_bound",
    "unit_measure",
    "data_source",
    "obs_status",
)

# Columns the load needs; the feed must carry them.
REQUIRED_FEED_COLUMNS = (
    "src_seq",
    "ref_area",
    "indicator",
    "sex",
    "time_period",
    "obs_value",
    "lower_bound",
    "upper_bound",
)

# Columns a delivery may lack; they read as empty text.
OPTIONAL_FEED_COLUMNS = ("unit_measure", "data_source", "obs_status")


@dataclass(frozen=True)
class FeedTables:
    """The raw feed plus the lookups that drive a load.

    ``feed`` has one row per delivered line with a unique, arrival-ordered
    ``src_seq``.  ``catalog`` (indicator_code, domain) is the allow-list,
    ``meta`` (country_code, region, income_group) enriches areas, and
    ``programs`` (domain_name, program) maps domains to programs.
    """

    feed: DataFrame
    catalog: DataFrame
    meta: DataFrame
    programs: DataFrame


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def load_tables(spark: SparkSession, tables_dir: str) -> FeedTables:
    """Lazily open the feed and lookup tables stored as Parquet in ``tables_dir``."""
    return with_lookups(read_table(spark, tables_dir, "indicator_feed"), tables_dir)


def with_lookups(feed: DataFrame, tables_dir: str) -> FeedTables:
    """A feed from anywhere with the lookup tables of ``tables_dir``."""
    spark = feed.sparkSession
    return FeedTables(
        feed=feed,
        catalog=read_table(spark, tables_dir, "indicator_catalog"),
        meta=read_table(spark, tables_dir, "country_meta"),
        programs=read_table(spark, tables_dir, "domain_program"),
    )
