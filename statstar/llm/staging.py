"""Intermediate tables that cut lineage and free what their making left on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame

from statstar.session import new_work_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``frame``, written to a new shared folder and read from there.

    Shuffle files of the write go as soon as it is done; else they stay until the
    driver next collects garbage, and steps of a long job add up on disk.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
