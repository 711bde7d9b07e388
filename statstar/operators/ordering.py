"""Order-dependent operators that stay distributed.

Source order matters to the load (ids follow arrival order) and to several
analyses (previous checkpoint, running maxima).  A window without a partition
key, or partitioned by a key that may hold a third of all rows, would funnel
those rows through one task.  The helpers here cut the order into bounded
chunks of a unique, numeric sequence column (``src_seq``): a chunk of width
``w`` can hold at most ``w`` rows because the sequence is unique.  Work inside
a chunk is an ordinary window over at most ``w`` rows; the information that
crosses chunk borders (row counts, last values, maxima) is first aggregated
per chunk and scanned over the much smaller chunk table.  It then travels
back as one marker row per chunk, unioned with the rows and sorted first in
the chunk's window, so the rows are shuffled once and never joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statstar.session import shared_dir

# Width of a sequence chunk: the most rows one window partition may hold.
CHUNK_WIDTH = 1 << 16

# Rows that a task sorts on average, and the most where that would take too many partitions.
ROWS_PER_TASK = 1 << 17
MOST_ROWS_PER_TASK = 1 << 20

# Chunks summarised by one row of the next level when scanning the chunk table, and
# levels below the top one.  Chunk numbers of 64-bit sequences have at most 47 bits,
# so no task scans more than 1 << 16 rows, however sparse the sequence is.
SCAN_FANOUT = 1 << 16
SCAN_LEVELS = 2


def chunk_of(seq: str | Column, width: int = CHUNK_WIDTH) -> Column:
    """Chunk number of a sequence value."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(c / F.lit(width)).cast("long")


def exclusive_scan(
    table: DataFrame,
    order_col: str,
    value_col: str,
    how: str,
    out_col: str,
    fanout: int = SCAN_FANOUT,
    levels: int = SCAN_LEVELS,
) -> DataFrame:
    """Add ``out_col``: the sum or max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be a unique integer key (a chunk number).  Groups of
    ``fanout`` keys are summed up, the sums are scanned in the same way, and so on
    for ``levels`` levels, so no task sees more than ``fanout`` rows but for the
    one that scans the top level.  The first row gets 0 for a sum and null for a max.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"unsupported scan: {how}")
    agg = F.sum if how == "sum" else F.max
    group, before = f"_scan_group_{levels}", f"_before_group_{levels}"
    t = table.withColumn(group, F.floor(F.col(order_col) / F.lit(fanout)).cast("long"))
    totals = t.groupBy(group).agg(agg(value_col).alias("_group_total"))
    if levels > 1:
        totals = exclusive_scan(totals, group, "_group_total", how, before, fanout, levels - 1)
    else:
        earlier = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
        totals = totals.withColumn(before, agg("_group_total").over(earlier))
    inner = Window.partitionBy(group).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_inner", agg(value_col).over(inner)).join(totals.select(group, before), group, "left")
    if how == "sum":
        combined = F.coalesce(F.col(before), F.lit(0)) + F.coalesce(F.col("_inner"), F.lit(0))
    else:
        combined = F.greatest(before, "_inner")
    return t.withColumn(out_col, combined).drop(group, before, "_inner")


def _with_markers(rows: DataFrame, markers: DataFrame, marker_values: dict[str, Column]) -> DataFrame:
    """Union ``rows`` (``_marker`` = 1) with one marker row per group (``_marker`` = 0).

    ``markers`` holds the group keys; ``marker_values`` fills the named row
    columns of a marker, every other row column is null.
    """
    fields = {f.name: f.dataType for f in rows.schema.fields}
    keys = set(markers.columns)
    filled = markers.select(
        *[
            marker_values[c].cast(t).alias(c)
            if c in marker_values
            else (F.col(c) if c in keys else F.lit(None).cast(t).alias(c))
            for c, t in fields.items()
        ],
        F.lit(0).alias("_marker"),
    )
    return rows.withColumn("_marker", F.lit(1)).unionByName(filled)


def _stored(chunks: DataFrame) -> tuple[DataFrame, int]:
    """The chunk table, computed once and kept in the checkpoint folder, and the sum of its ``_rows``."""
    shared_dir(chunks.sparkSession)
    chunks = chunks.checkpoint()
    return chunks, chunks.agg(F.sum("_rows")).first()[0] or 0


def _by_chunk(rows: DataFrame, count: int) -> DataFrame:
    """Spread ``count`` rows over partitions that don't grow with their number, chunks kept whole.

    Rows in arrival order compress very well.  Left to itself, adaptive execution
    joins partitions by their compressed size, and a task then sorts many times
    the memory that this size suggests.  A number given here is kept.  Up to
    ``spark.shuffle.sort.bypassMergeThreshold`` partitions, tasks write rows as they
    read them; for more, they first gather them in memory, so that comes last.
    """
    conf = rows.sparkSession.conf
    wanted = max(int(conf.get("spark.sql.shuffle.partitions")), -(-count // ROWS_PER_TASK))
    ungathered = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return rows.repartition(max(1, min(wanted, ungathered), -(-count // MOST_ROWS_PER_TASK)), "_chunk")


def dense_ids(
    df: DataFrame, seq_col: str = "src_seq", id_col: str = "id", width: int = CHUNK_WIDTH
) -> DataFrame:
    """Number the rows 1..N densely in ``seq_col`` order (``seq_col`` unique, non-null).

    Rows are counted per chunk at once (a partial aggregate over one narrow column),
    the counts become running offsets over the chunk table, and each chunk's
    offset joins its rows as a marker row.  One window per chunk then gives
    every row its offset plus its position.
    """
    chunked = df.withColumn("_chunk", chunk_of(seq_col, width))
    counts, count = _stored(chunked.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_rows")))
    offsets = exclusive_scan(counts, "_chunk", "_rows", "sum", "_offset").select(
        "_chunk", "_offset"
    )
    rows = chunked.withColumn("_offset", F.lit(None).cast("long"))
    unioned = _by_chunk(_with_markers(rows, offsets, {}), count)
    in_chunk = Window.partitionBy("_chunk").orderBy("_marker", seq_col)
    numbered = unioned.withColumn("_base", F.first("_offset").over(in_chunk)).withColumn(
        "_pos", F.row_number().over(in_chunk) - 1
    )
    return (
        numbered.where(F.col("_marker") == 1)
        .withColumn(id_col, (F.col("_base") + F.col("_pos")).cast("long"))
        .drop("_chunk", "_offset", "_marker", "_base", "_pos")
    )


def previous_values(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    seq_col: str,
    value_cols: Sequence[str],
    prefix: str = "prev_",
    width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Add ``prefix + c`` for each value column: its value on the preceding row.

    Rows are ordered within each partition by ``order_cols`` and then by the
    unique ``seq_col``; the first row of a partition gets nulls.  Partition
    and order keys must be non-null.  The result equals
    ``lag(c).over(partitionBy(partition_cols).orderBy(*order_cols, seq_col))``
    but no task ever holds more than one chunk of one partition, however
    many rows a partition key carries.

    Rows are grouped by (partition, order keys, chunk).  The last row of each
    group (``max_by`` partial aggregates) is shifted by one group over the
    small table of group tails; that carry enters its group as a marker row
    sorted first, so a plain ``lag`` inside the group is right for every row.
    """
    partition_cols = list(partition_cols)
    order_cols = list(order_cols)
    value_cols = list(value_cols)
    group_cols = partition_cols + order_cols + ["_chunk"]
    payload = F.struct(*[F.col(c).alias(c) for c in value_cols])
    chunked = df.withColumn("_chunk", chunk_of(seq_col, width)).withColumn("_payload", payload)

    # One max_by per column: fixed-width columns keep the aggregate hash-based.
    tails = chunked.groupBy(*group_cols).agg(
        *[F.max_by(c, seq_col).alias(f"_last_{i}") for i, c in enumerate(value_cols)]
    ).select(
        *group_cols,
        F.struct(*[F.col(f"_last_{i}").alias(c) for i, c in enumerate(value_cols)]).alias("_last"),
    )
    across = Window.partitionBy(*partition_cols).orderBy(*(order_cols + ["_chunk"]))
    carry = tails.select(*group_cols, F.lag("_last").over(across).alias("_carry"))

    unioned = _with_markers(chunked, carry, {"_payload": F.col("_carry")})
    within = Window.partitionBy(*group_cols).orderBy("_marker", seq_col)
    prev = F.lag("_payload").over(within)
    out = unioned.withColumn("_prev", prev).where(F.col("_marker") == 1)
    return out.select(
        *df.columns,
        *[F.col("_prev")[c].alias(prefix + c) for c in value_cols],
    )


def running_sum(
    df: DataFrame,
    partition_cols: Sequence[str],
    seq_col: str,
    value_col: str,
    out_col: str,
    width: int = CHUNK_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the partition's rows up to and including this one.

    Rows are ordered by the unique ``seq_col``; partition keys must be non-null.
    As in :func:`previous_values`, no task holds more than one chunk of a
    partition: the sums of earlier chunks enter as a marker row.
    """
    partition_cols = list(partition_cols)
    group_cols = partition_cols + ["_chunk"]
    chunked = df.withColumn("_chunk", chunk_of(seq_col, width)).withColumn("_value", F.col(value_col).cast("long"))
    sums = chunked.groupBy(*group_cols).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*partition_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.select(*group_cols, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"))
    unioned = _with_markers(chunked, carry, {"_value": F.col("_carry")})
    so_far = Window.partitionBy(*group_cols).orderBy("_marker", seq_col).rowsBetween(Window.unboundedPreceding, 0)
    out = unioned.withColumn(out_col, F.sum("_value").over(so_far)).where(F.col("_marker") == 1)
    return out.select(*df.columns, out_col)


def running_max_before(
    df: DataFrame, seq_col: str, value_col: str, out_col: str, width: int = CHUNK_WIDTH
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over all rows with a smaller ``seq_col``.

    A global running maximum in arrival order: the maximum of all earlier
    chunks (scanned over the chunk table) enters each chunk as a marker row
    sorted first, and a bounded window inside the chunk does the rest; null
    for the first row.
    """
    chunked = df.withColumn("_chunk", chunk_of(seq_col, width))
    chunk_max, count = _stored(
        chunked.groupBy("_chunk").agg(F.max(value_col).alias("_chunk_max"), F.count(F.lit(1)).alias("_rows"))
    )
    carry = exclusive_scan(chunk_max, "_chunk", "_chunk_max", "max", "_carry").select(
        "_chunk", "_carry"
    )
    unioned = _by_chunk(_with_markers(chunked, carry, {value_col: F.col("_carry")}), count)
    before = Window.partitionBy("_chunk").orderBy("_marker", seq_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = unioned.withColumn(out_col, F.max(value_col).over(before)).where(F.col("_marker") == 1)
    return out.drop("_chunk", "_marker")
