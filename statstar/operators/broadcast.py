"""Join strategy for lookup tables.

A broadcast ships a whole table to every executor, so it is only safe for a
side whose size is known to be small.  Lookup joins are therefore written as
plain joins and the choice is left to Spark's size checks: the planner
broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (for a Parquet lookup that is its
file size), and adaptive execution re-plans a shuffle join as a broadcast
once the exact size of a shuffled side is known.  A side beyond the
threshold, such as an area dimension that grows with the data, stays a
shuffle join.  Only tables whose size is fixed in code, and those with one
short row per split of the input files, get an explicit hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of a table defined in code that is broadcast by hint.
FIXED_TABLE_MAX_ROWS = 1000


def broadcast_fixed(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a table of ``rows`` rows defined in code (such as the sex dimension)."""
    if rows > FIXED_TABLE_MAX_ROWS:
        raise ValueError(f"{rows} rows is too many to broadcast by hint")
    return F.broadcast(df)
