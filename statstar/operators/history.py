"""Value history of every observation, so that any earlier state of the data can be queried."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statstar.operators.ordering import CHUNK_WIDTH, dense_ids, previous_values, running_sum

# What identifies an observation across deliveries and revisions.
CELL = ("country_code", "indicator_code", "sex_code", "quintile_code", "residence_code", "time_period")


def observation_history(observations: DataFrame, large_cell: int = CHUNK_WIDTH) -> DataFrame:
    """Versions of every cell, each valid from one fact's id until the next version's.

    ``observations`` are the rows of ``parse_observations``.  In arrival order, a
    fact opens a new version when it is the first of its cell or its value differs
    from the fact before (null equals null); otherwise it confirms the version.
    The data as they stood after fact n are the versions with valid_from <= n and
    valid_to null or above n.

    A cell may hold any number of facts and versions.  Cells of up to ``large_cell``
    facts are brought together and read in one pass, so their facts are shuffled
    once.  Only larger cells are numbered in chunks of arrival order.  Facts are
    told apart by how often the hash of their cell occurs: cells that share a hash
    may be taken for a large one, which gives the same versions.
    """
    columns = [*CELL, "year", "value", "feed_file"]
    cell_hash = F.xxhash64(*CELL)
    large = (
        observations.groupBy(cell_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_facts"))
        .where(F.col("_facts") > large_cell)
        .select("_hash")
    )
    facts = dense_ids(observations.select("src_seq", *columns)).select("id", *columns).withColumn("_hash", cell_hash)
    small_cells = facts.join(large, "_hash", "left_anti").drop("_hash")
    large_cells = facts.join(large, "_hash", "left_semi").drop("_hash")
    return versions_in_one_pass(small_cells).unionByName(_versions_by_chunk(large_cells))


def versions_in_one_pass(facts: DataFrame) -> DataFrame:
    """Versions of cells whose facts fit into one task."""
    cell = Window.partitionBy(*CELL)
    arrival = cell.orderBy("id")
    numbered = facts.select(
        "*",
        F.row_number().over(arrival).alias("_place"),
        F.lag("value").over(arrival).alias("_before"),
        F.count(F.lit(1)).over(cell).alias("_facts"),
    )
    opening = numbered.where((F.col("_place") == 1) | ~F.col("value").eqNullSafe(F.col("_before")))
    end = F.coalesce(F.lead("_place").over(arrival), F.col("_facts") + 1)
    return opening.select(
        *CELL,
        F.row_number().over(arrival).cast("long").alias("version"),
        "year",
        "value",
        F.col("id").alias("valid_from"),
        F.lead("id").over(arrival).alias("valid_to"),
        "feed_file",
        (end - F.col("_place")).cast("long").alias("fact_count"),
    )


def _versions_by_chunk(facts: DataFrame) -> DataFrame:
    """Versions of cells of any size; each version finds the next by number."""
    columns = [*CELL, "year", "value", "feed_file"]
    before = previous_values(facts, CELL, [], "id", ["id", "value"])
    opens = F.col("prev_id").isNull() | ~F.col("value").eqNullSafe(F.col("prev_value"))
    flagged = before.select("id", *columns, opens.cast("long").alias("opens"))
    numbered = running_sum(flagged, CELL, "id", "opens", "version")
    versions = numbered.groupBy(*CELL, "version").agg(
        F.min("id").alias("valid_from"),
        F.min_by(F.struct("year", "value", "feed_file"), "id").alias("opening"),
        F.count(F.lit(1)).alias("fact_count"),
    )
    following = versions.select(*CELL, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, [*CELL, "version"], "left").select(
        *CELL, "version", "opening.year", "opening.value", "valid_from", "valid_to", "opening.feed_file", "fact_count"
    )


def as_of(history: DataFrame, fact_id: int) -> DataFrame:
    """The value of every cell as it stood after the fact with this id."""
    valid = (F.col("valid_from") <= fact_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > fact_id))
    return history.where(valid).drop("valid_to", "fact_count")
