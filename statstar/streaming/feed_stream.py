"""Streaming ingest: feed lines arriving as files become typed fact rows.

The feed is read with Structured Streaming from a folder that deliveries
land in (Parquet files, in arrival order).  Each micro-batch keeps catalog
indicators (a stream-static join with the small catalog), parses the kept
lines exactly as the batch load does, and appends them to a fact folder
keyed by ``src_seq``; kept lines the load would reject go to a quarantine
folder with their ``src_seq`` and raw cells instead of failing the stream.

Both outputs are file sinks with their own checkpoints, so a stopped job
resumes where it stopped and every line lands exactly once however often
it is restarted.  There is no watermark: extraction times may go backwards
and no line is dropped for being late.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from statstar.operators.clean import (
    FACT_COLUMNS,
    KEPT_CODE,
    catalog_codes,
    fact_projection,
    indicator_code_of_line,
    malformed_line,
    with_optional_columns,
)

# Raw cells kept for a quarantined line.
QUARANTINE_COLUMNS = ("src_seq", "feed_file", "line_no", "ref_area", "indicator", "time_period")


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming ingest writes its facts, quarantine and checkpoints."""

    facts: str
    quarantine: str
    checkpoints: str

    @staticmethod
    def under(root: str) -> "StreamPaths":
        return StreamPaths(
            facts=os.path.join(root, "facts"),
            quarantine=os.path.join(root, "quarantine"),
            checkpoints=os.path.join(root, "checkpoints"),
        )


# Delivered files read per micro-batch: bounds the size of a batch when a
# backlog has built up.
MAX_FILES_PER_TRIGGER = 100

# Spark ignores files this much older than the newest one it has seen.  A delivery
# may be late by any time, so the limit lies beyond all of them.
MAX_FILE_AGE = "36500d"


def kept_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    catalog: DataFrame,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Streaming kept lines of a delivery folder, flagged ``_malformed``."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(source_dir)
    )
    stream = with_optional_columns(stream)
    kept = stream.join(catalog_codes(catalog), indicator_code_of_line() == F.col(KEPT_CODE), "inner")
    return kept.withColumn("_malformed", malformed_line())


def fact_rows(kept: DataFrame) -> DataFrame:
    """Typed fact rows (with ``src_seq``) of well-formed kept lines."""
    return kept.where(~F.col("_malformed")).select("src_seq", *fact_projection())


def quarantine_rows(kept: DataFrame) -> DataFrame:
    """Raw cells of kept lines the load would reject."""
    return kept.where(F.col("_malformed")).select(*[c for c in QUARANTINE_COLUMNS if c in kept.columns])


def start_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    catalog: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> list[StreamingQuery]:
    """Start the fact and quarantine sinks; returns both streaming queries.

    With ``available_now`` the queries process every file present and stop,
    which suits scheduled runs; otherwise they keep polling for new files.
    """
    kept = kept_stream(spark, source_dir, schema, catalog, max_files_per_trigger)
    outputs = (
        ("facts", fact_rows(kept), paths.facts),
        ("quarantine", quarantine_rows(kept), paths.quarantine),
    )
    queries = []
    for name, df, out in outputs:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", out)
            .option("checkpointLocation", os.path.join(paths.checkpoints, name))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="30 seconds"
        )
        queries.append(writer.start())
    return queries


def run_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    catalog: DataFrame,
    paths: StreamPaths,
) -> None:
    """Process every delivered file not yet ingested, then stop."""
    for query in start_feed_ingest(spark, source_dir, schema, catalog, paths):
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"feed ingest failed: {query.exception()}")


def read_ingested_facts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Facts appended so far (only committed micro-batches are visible)."""
    return spark.read.parquet(paths.facts).select("src_seq", *FACT_COLUMNS)


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Quarantined lines appended so far."""
    return spark.read.parquet(paths.quarantine)
