"""The whole load: feed and lookups to a stored, validated star schema.

Steps, in order:

1. read the feed lines by column name (absent optional columns read as '');
2. keep catalog indicators before parsing anything else;
3. build the four dimensions and the typed facts with dense ids; a
   malformed kept line fails the run while the tables are being written;
4. write the five tables into a fresh, uncommitted version folder;
5. check keys and NOT NULL columns of the written tables; any violation
   stops the run before the commit, so readers keep the previous set;
6. count what was read and what was stored, stop if they disagree, and store
   these figures with the version;
7. commit the version (readers switch to it as a whole).

A load from CSV files first copies the feed to Parquet, since the steps above read
it several times.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.operators import quality
from statstar.operators.load_report import differences, load_report
from statstar.operators.star import Star, build_star
from statstar.session import new_work_dir, shared_dir
from statstar.sources.csv_feed import read_feed_csv
from statstar.sources.star_store import commit_version, new_version, read_report, read_star, write_report, write_version
from statstar.sources.tables import FeedTables, load_tables, with_lookups


class StarValidationError(RuntimeError):
    """Raised when the tables of a load break a key or NOT NULL rule or disagree with the feed."""


@dataclass
class LoadResult:
    """A committed load: its version, the stored star and the stored report (section, item, amount)."""

    location: str
    version: str
    star: Star
    report: DataFrame


def load_star(
    tables: FeedTables,
    location: str,
) -> LoadResult:
    """Build, write, validate and commit the star as a new version under ``location``.

    Raises :class:`StarValidationError` when a key or NOT NULL rule is broken
    or facts are not one for each kept line; the version is then left uncommitted and readers keep the
    previous set.  A run stopped part-way leaves an uncommitted version
    too, so rerunning the load commits one complete set.
    """
    spark = tables.feed.sparkSession
    version = new_version()
    star = build_star(tables)
    write_version(star, location, version)
    stored = read_star(spark, location, version)
    broken = (
        quality.star_constraint_check(stored).where(F.col("violations") > 0).collect()
    )
    if broken:
        detail = ", ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in broken)
        raise StarValidationError(f"star not committed, constraint violations: {detail}")
    write_report(load_report(tables, stored), location, version)
    report = read_report(spark, location, version)
    lost = differences(report.collect())
    if lost:
        raise StarValidationError(f"star not committed, facts differ from the feed: {', '.join(lost)}")
    commit_version(spark, location, version)
    return LoadResult(location=location, version=version, star=stored, report=report)


def load_star_csv(
    spark: SparkSession, paths: str | Sequence[str], lookups_dir: str, location: str, multiline: bool = True
) -> LoadResult:
    """Run :func:`load_star` on delivered CSV files and the Parquet lookup tables of ``lookups_dir``.

    Each file is read by its own header, as :func:`read_feed_csv` says; a file
    without a required column stops the load before anything is written.  Source
    order is that of file paths, then of lines.
    """
    feed = read_feed_csv(spark, paths, multiline)
    copy = new_work_dir(spark, "csv-feed")
    feed.write.parquet(copy)
    return load_star(with_lookups(spark.read.parquet(copy), lookups_dir), location)


def default_location(spark: SparkSession, tables_dir: str) -> str:
    """Where the star of an input folder is stored: under the shared working folder."""
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_dir(spark), f"star-{digest}")


def load_star_from(spark: SparkSession, tables_dir: str, location: str | None = None) -> LoadResult:
    """Run :func:`load_star` on the Parquet tables of ``tables_dir``."""
    return load_star(load_tables(spark, tables_dir), location or default_location(spark, tables_dir))
