"""Storing a star as Parquet and reading back the current set.

A load never overwrites the tables readers are using.  Each run writes the
five tables into a fresh version folder and, only after every table is
written, a small commit marker naming that version.  Readers take the
newest committed version, so they always see one complete set: a run that
stops half-way leaves an uncommitted folder that nobody reads, and a rerun
simply commits a new, identical version.

Facts are stored in order of indicator, year and id: each file covers a narrow
range of indicators and a common indicator spans several files, so the statistics
of files and row groups let every analysis skip most of the data.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.operators.star import STAR_TABLES, Star, star_from_tables

# Folder of commit markers, one per committed version.
COMMITS = "_commits"

# Name of the stored load report inside a version.
REPORT = "load_report"


def new_version() -> str:
    """A fresh version name; names sort by creation time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def version_path(location: str, version: str, table: str | None = None) -> str:
    """Folder of one stored version, or of one of its tables."""
    base = os.path.join(location, version)
    return os.path.join(base, table) if table else base


def write_version(star: Star, location: str, version: str) -> None:
    """Write the five tables into the (uncommitted) version folder.

    The five writes are independent Spark jobs submitted from a thread
    pool, so the small dimension jobs run beside the fact job instead of
    after it.  Facts are split into ranges of (indicator, year, id), which are
    even however common an indicator is, and sorted inside.  Any failed write
    raises here; the version then stays uncommitted.
    """

    def write(name: str) -> None:
        table = star.table(name)
        if name == "fact_observation":
            order = ["indicator_code", "year", "id"]
            table = table.repartitionByRange(*order).sortWithinPartitions(*order)
        table.write.mode("errorifexists").parquet(version_path(location, version, name))

    with ThreadPoolExecutor(max_workers=len(STAR_TABLES)) as pool:
        for future in [pool.submit(write, name) for name in STAR_TABLES]:
            future.result()


def write_report(report: DataFrame, location: str, version: str) -> None:
    """Store the figures of a load with the (uncommitted) version they describe."""
    report.coalesce(1).write.mode("errorifexists").parquet(version_path(location, version, REPORT))


def read_report(spark: SparkSession, location: str, version: str | None = None) -> DataFrame:
    """(section, item, amount) as stored by the current (or a given) committed load."""
    return spark.read.parquet(version_path(location, version or current_version(spark, location), REPORT))


def commit_version(spark: SparkSession, location: str, version: str) -> None:
    """Make a fully written version visible to readers."""
    marker = spark.range(1).select(F.lit(version).alias("version"))
    marker.write.mode("errorifexists").json(os.path.join(location, COMMITS, version))


def committed_versions(spark: SparkSession, location: str) -> list[str]:
    """Committed versions under ``location``, oldest first."""
    try:
        markers = spark.read.schema("version string").json(os.path.join(location, COMMITS, "*"))
        return sorted(r.version for r in markers.select("version").distinct().collect())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise


def current_version(spark: SparkSession, location: str) -> str:
    """The newest committed version; raises when nothing was committed yet."""
    versions = committed_versions(spark, location)
    if not versions:
        raise FileNotFoundError(f"no committed star under {location}")
    return versions[-1]


def read_star(spark: SparkSession, location: str, version: str | None = None) -> Star:
    """Open the current (or a given) committed version as a :class:`Star`."""
    version = version or current_version(spark, location)
    tables = {
        name: spark.read.parquet(version_path(location, version, name)) for name in STAR_TABLES
    }
    return star_from_tables(
        tables["fact_observation"],
        tables["dim_country"],
        tables["dim_indicator"],
        tables["dim_sex"],
        tables["dim_domain"],
    )


def register_tables(
    spark: SparkSession,
    location: str,
    database: str,
    version: str,
    database_location: str | None = None,
) -> None:
    """Point catalog tables ``database.<table>`` at one stored version.

    Views defined over these tables (for reporting tools) then read whatever
    version the tables point at; re-pointing after a rebuild changes what
    the views return without touching their definitions.  The database is
    created at ``database_location`` when given (default: under the star
    location), never in the session's default warehouse folder.
    """
    _create_database(spark, database, database_location or os.path.join(location, "_catalog", database))
    for name in STAR_TABLES:
        _point_table(spark, f"{database}.{name}", version_path(location, version, name))


def _create_database(spark: SparkSession, database: str, path: str) -> None:
    quoted = path.replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{quoted}'")


def _point_table(spark: SparkSession, table: str, path: str) -> None:
    """Let a catalog table read the Parquet files under ``path``, creating it if absent."""
    quoted = path.replace("'", "\\'")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{quoted}'")


def publish_table(rows: DataFrame, location: str, database: str, name: str) -> DataFrame:
    """Store ``rows`` as catalog table ``database.name``, replacing what it held as a whole.

    The rows are written to a new folder under ``location`` first.  Readers see the
    table's previous rows until a single change of its location, and a write that
    fails changes nothing for them.  Previous folders are left in place, as queries
    may still read them.
    """
    spark = rows.sparkSession
    path = version_path(location, new_version(), name)
    rows.write.mode("errorifexists").parquet(path)
    _create_database(spark, database, os.path.join(location, "_catalog", database))
    _point_table(spark, f"{database}.{name}", path)
    return spark.table(f"{database}.{name}")
