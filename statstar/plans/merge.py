"""Incremental load: merge newly arrived feed lines into a stored star.

Instead of rebuilding everything, each batch of new lines (in ``src_seq``
order) is merged into the stored tables:

* facts are appended, with ids continuing the dense 1..N order;
* ``dim_country`` is upserted by code: the label of the latest line so far
  replaces the old one; region and income group come from the metadata;
* ``dim_indicator`` only gains codes it does not have yet (the first name
  and unit stay);
* ``dim_sex`` and ``dim_domain`` are rewritten from their definitions.

Layout under the store location (``a`` names one attempt at a batch)::

    facts/batch=<n>/attempt=<a>/...          facts appended by batch n
    dims/batch=<n>/attempt=<a>/<table>/...   the four dimensions after batch n
    _commits/batch-<n>/                      marker: attempt, last src_seq, fact count

A batch becomes visible only when its marker is written, after its facts
and dimensions, and readers take only the committed attempt of each batch.
A batch has one marker, which appears as a whole and only where none is: of two
writers of the same batch, the second fails.
A stopped attempt leaves folders that nobody reads; rerunning the batch
writes a new attempt, so nothing is ever overwritten or deleted.  Lines at
or below the last committed ``src_seq`` are skipped, so reruns and
overlapping batches add no duplicates.  After the last batch the five
tables equal a full rebuild over the same lines.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.operators.clean import FACT_COLUMNS, kept_lines, parse_facts
from statstar.operators.ordering import dense_ids
from statstar.operators.star import (
    Star,
    dim_domain,
    dim_indicator,
    dim_sex,
    latest_area_names,
    star_from_tables,
    with_country_metadata,
)
from statstar.session import new_work_dir
from statstar.sources.commits import publish, published
from statstar.sources.tables import FeedTables, load_tables

DIMENSIONS = ("dim_country", "dim_indicator", "dim_sex", "dim_domain")


@dataclass(frozen=True)
class MergeState:
    """What the store holds after its last committed batch."""

    batch: int
    last_src_seq: int
    fact_count: int
    attempt: str = ""


EMPTY_STATE = MergeState(batch=-1, last_src_seq=-(2**62), fact_count=0)

COMMITS = "_commits"
MARKER_SCHEMA = "batch long, attempt string, last_src_seq long, fact_count long"


def _commit(spark: SparkSession, location: str, state: MergeState) -> None:
    """Publish the batch; fails if another writer has."""
    if not publish(spark, os.path.join(location, COMMITS), f"batch-{state.batch}", asdict(state)):
        raise RuntimeError(f"another writer has committed batch {state.batch}")


def _dims_dir(location: str, batch: int, attempt: str, table: str) -> str:
    return os.path.join(location, "dims", f"batch={batch}", f"attempt={attempt}", table)


def _facts_dir(location: str, batch: int, attempt: str) -> str:
    return os.path.join(location, "facts", f"batch={batch}", f"attempt={attempt}")


def _markers(spark: SparkSession, location: str) -> list:
    """Committed markers by batch."""
    rows = published(spark, os.path.join(location, COMMITS), "batch-", MARKER_SCHEMA)
    return sorted(rows, key=lambda row: row.batch)


def committed_state(spark: SparkSession, location: str) -> MergeState:
    """State after the newest committed batch (an empty state before the first)."""
    markers = _markers(spark, location)
    if not markers:
        return EMPTY_STATE
    row = markers[-1]
    return MergeState(int(row.batch), int(row.last_src_seq), int(row.fact_count), row.attempt)


def _previous_dims(spark: SparkSession, location: str, state: MergeState) -> dict[str, DataFrame] | None:
    if state.batch < 0:
        return None
    return {
        t: spark.read.parquet(_dims_dir(location, state.batch, state.attempt, t)) for t in DIMENSIONS
    }


def _merged_country(
    previous: DataFrame | None, kept: DataFrame, meta: DataFrame
) -> DataFrame:
    """Upsert area labels: a code's label on its latest line so far wins."""
    fresh = latest_area_names(kept).withColumn("_rank", F.lit(1))
    if previous is not None:
        old = previous.select("country_code", "country_name", F.lit(0).alias("_rank"))
        fresh = old.unionByName(fresh)
    names = fresh.groupBy("country_code").agg(
        F.max_by("country_name", "_rank").alias("country_name")
    )
    return with_country_metadata(names, meta)


def _merged_indicator(previous: DataFrame | None, kept: DataFrame, catalog: DataFrame) -> DataFrame:
    """Insert codes not seen before; existing rows keep their first name and unit."""
    fresh = dim_indicator(kept, catalog)
    if previous is None:
        return fresh
    new_codes = fresh.join(previous.select("indicator_code"), "indicator_code", "left_anti")
    return previous.unionByName(new_codes)


def merge_batch(
    spark: SparkSession,
    location: str,
    batch: int,
    lines: DataFrame,
    tables: FeedTables,
) -> MergeState:
    """Merge one batch of feed lines into the store; returns the committed state.

    ``batch`` numbers must increase.  A batch already committed, or one with
    no line after the last committed ``src_seq``, changes nothing.
    """
    state = committed_state(spark, location)
    if batch <= state.batch:
        return state
    new_lines = lines.where(F.col("src_seq") > F.lit(state.last_src_seq))
    last_seq = new_lines.agg(F.max("src_seq")).first()[0]
    if last_seq is None:
        return state
    last_seq = int(last_seq)

    attempt = uuid.uuid4().hex[:12]
    kept = kept_lines(new_lines, tables.catalog)
    facts = dense_ids(parse_facts(kept)).withColumn("id", F.col("id") + F.lit(state.fact_count))
    facts_dir = _facts_dir(location, batch, attempt)
    facts.select("id", *FACT_COLUMNS).write.mode("errorifexists").parquet(facts_dir)
    added = spark.read.parquet(facts_dir).count()

    previous = _previous_dims(spark, location, state)
    dims = {
        "dim_country": _merged_country(previous and previous["dim_country"], kept, tables.meta),
        "dim_indicator": _merged_indicator(
            previous and previous["dim_indicator"], kept, tables.catalog
        ),
        "dim_sex": dim_sex(spark),
        "dim_domain": dim_domain(tables.programs),
    }
    for name, df in dims.items():
        df.write.mode("errorifexists").parquet(_dims_dir(location, batch, attempt, name))

    committed = MergeState(batch, last_seq, state.fact_count + added, attempt)
    _commit(spark, location, committed)
    return committed


def read_merged_star(spark: SparkSession, location: str) -> Star:
    """The star as of the newest committed batch."""
    markers = _markers(spark, location)
    if not markers:
        raise FileNotFoundError(f"no committed batch under {location}")
    fact_dirs = [_facts_dir(location, int(m.batch), m.attempt) for m in markers]
    facts = spark.read.parquet(*fact_dirs).select("id", *FACT_COLUMNS)
    last = markers[-1]
    dims = {
        t: spark.read.parquet(_dims_dir(location, int(last.batch), last.attempt, t)) for t in DIMENSIONS
    }
    return star_from_tables(
        facts, dims["dim_country"], dims["dim_indicator"], dims["dim_sex"], dims["dim_domain"]
    )


def batch_bounds(feed: DataFrame, batches: int, relative_error: float = 0.001) -> list[int]:
    """Approximate src_seq quantiles that cut the feed into ``batches`` ranges."""
    probabilities = [i / batches for i in range(1, batches)]
    # Whole numbers, so that the comparisons reach the Parquet scan.
    return sorted({int(bound) for bound in feed.approxQuantile("src_seq", probabilities, relative_error)})


def merge_in_batches(
    spark: SparkSession, tables: FeedTables, location: str, bounds: list[int]
) -> MergeState:
    """Apply the feed to the store as consecutive src_seq ranges split at ``bounds``."""
    edges = [None, *bounds, None]
    state = committed_state(spark, location)
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("src_seq") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("src_seq") <= F.lit(hi))
        state = merge_batch(spark, location, state.batch + 1, tables.feed.where(cond), tables)
    return state


def incremental_star_merge(spark: SparkSession, tables_dir: str, batches: int = 3) -> DataFrame:
    """Merge the feed into a new store in ``batches`` src_seq ranges; return dim_country."""
    tables = load_tables(spark, tables_dir)
    location = new_work_dir(spark, "star-merge")
    merge_in_batches(spark, tables, location, batch_bounds(tables.feed, batches))
    return read_merged_star(spark, location).dim_country

