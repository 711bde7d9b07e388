"""Streaming ingest that loads every delivered line once, however often it arrives.

A line is known by its file and its number in that file.  Whenever a file is
delivered again, in part or as a whole, after a restart or years later, its lines
are recognised by what has been loaded, so no state has to be kept in the stream
and nothing expires.  Of lines that share file and number the one with the lowest
``src_seq`` counts: if it arrives last, it is appended with a note of the row that
it replaces, and readers leave that row out.

Each micro-batch writes its rows to a folder of its own and then publishes a
marker.  A batch that was stopped is repeated into another folder; one that had
been published is skipped.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from statstar.operators.clean import FACT_COLUMNS, KEPT_CODE, fact_projection
from statstar.sources.commits import publish, published
from statstar.streaming.feed_stream import MAX_FILES_PER_TRIGGER, StreamPaths, kept_stream, quarantine_rows

LINE = ("feed_file", "line_no")

_MARKER = "batch long, attempt string"

# Most files of a batch that are looked up by name among the loaded rows; beyond, all rows are read.
_NAMED_FILES = 1000

# Most replaced rows that are sent to every task when rows are read; beyond, all rows are shuffled.
_SENT_REPLACED = 100_000

# Cells of a delivered line that neither its fact nor its quarantined row needs.
_UNUSED = ("extracted_at", "wealth_quintile", "residence", "unit_measure", KEPT_CODE)


def _committed(spark: SparkSession, folder: str, paths: StreamPaths) -> DataFrame | None:
    """Rows under ``folder`` of all published batches; None before the first."""
    markers = published(spark, os.path.join(paths.checkpoints, "batches"), "batch-", _MARKER)
    if not markers:
        return None
    names = F.broadcast(spark.createDataFrame([tuple(m) for m in markers], _MARKER))
    return spark.read.parquet(folder).join(names, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def _current(rows: DataFrame) -> DataFrame:
    """Loaded rows without those that a later row replaces."""
    replaced = rows.where("replaces IS NOT NULL").select(*LINE, F.col("replaces").alias("src_seq"))
    if replaced.limit(_SENT_REPLACED + 1).count() <= _SENT_REPLACED:
        replaced = F.broadcast(replaced)
    return rows.join(replaced, [*LINE, "src_seq"], "left_anti").drop("replaces")


def _new_lines(kept: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Well-formed lines of a batch that are new or come before the loaded one, with what they replace."""
    facts = kept.where(~F.col("_malformed")).select(*LINE, "src_seq", *fact_projection())
    row = F.struct("src_seq", *FACT_COLUMNS)
    first = facts.groupBy(*LINE).agg(F.min_by(row, "src_seq").alias("row")).select(*LINE, "row.*")
    if loaded is None:
        return first.withColumn("replaces", F.lit(None).cast("long"))
    files = [r.feed_file for r in first.select("feed_file").distinct().limit(_NAMED_FILES + 1).collect()]
    if len(files) <= _NAMED_FILES:
        loaded = loaded.where(F.col("feed_file").isin(files))
    # A row is only ever replaced by one with a lower src_seq, so the lowest is the one that counts.
    known = loaded.groupBy(*LINE).agg(F.min("src_seq").alias("replaces"))
    return first.join(known, list(LINE), "left").where("replaces IS NULL OR src_seq < replaces")


def _load_batch(kept: DataFrame, batch: int, paths: StreamPaths) -> None:
    """Append what is new in one micro-batch and publish it; do nothing if that has been done."""
    spark = kept.sparkSession
    markers = os.path.join(paths.checkpoints, "batches")
    if published(spark, markers, f"batch-{batch:012d}", _MARKER):
        return
    attempt = uuid.uuid4().hex
    place = os.path.join(f"batch={batch}", f"attempt={attempt}")
    kept = kept.persist()
    try:
        fresh = _new_lines(kept, _committed(spark, paths.facts, paths))
        fresh.sortWithinPartitions(*LINE).write.parquet(os.path.join(paths.facts, place))
        quarantine_rows(kept).write.parquet(os.path.join(paths.quarantine, place))
    finally:
        kept.unpersist()
    if not publish(spark, markers, f"batch-{batch:012d}", {"batch": batch, "attempt": attempt}):
        raise RuntimeError(f"another run of this ingest has published batch {batch}")


def start_ingest_once(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    catalog: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start loading every line of the delivered files once.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling for new files.  One query at a time may write to
    ``paths``.
    """
    kept = kept_stream(spark, source_dir, schema, catalog, max_files_per_trigger).drop(*_UNUSED)
    writer = kept.writeStream.foreachBatch(lambda rows, batch: _load_batch(rows, batch, paths)).option(
        "checkpointLocation", os.path.join(paths.checkpoints, "stream")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return writer.trigger(**trigger).start()


def read_facts_once(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per loaded line: feed_file, line_no, src_seq and the fact columns.  Needs a published batch."""
    rows = _committed(spark, paths.facts, paths)
    if rows is None:
        raise FileNotFoundError(f"nothing has been loaded under {paths.facts}")
    return _current(rows).select(*LINE, "src_seq", *FACT_COLUMNS)


def read_quarantine_once(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Kept lines that could not be loaded, each once.  Needs a published batch."""
    rows = _committed(spark, paths.quarantine, paths)
    if rows is None:
        raise FileNotFoundError(f"nothing has been loaded under {paths.quarantine}")
    return rows.dropDuplicates(["src_seq"])
