"""Reading delivered feed files: UTF-8 CSV with a header row.

Fields are found by each file's own header, never by position, and read as
text: no type inference.  Headers may carry a label after the column's name
(``REF_AREA:Geographic area``) and be in either case.  Quoted fields may hold commas, doubled quotes and line
breaks, so the reader runs in multi-line mode with ``"`` as both quote and
escape character; blanks around values are kept.  Empty fields read as ''.

Source order is the order of lines in the files.  A feed that carries
``src_seq`` keeps it; otherwise ``src_seq`` is assigned densely from the
file path, the split offset and the position within the split, without
gathering rows anywhere: positions inside a split come from the row
numbering of its partition, and split offsets from a small per-split count
table.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.operators.ordering import exclusive_scan
from statstar.sources.tables import REQUIRED_FEED_COLUMNS

# Feed columns returned by the reader, in order; text unless noted.
CSV_FEED_COLUMNS = (
    "src_seq",
    "ref_area",
    "indicator",
    "sex",
    "time_period",
    "obs_value",
    "lower_bound",
    "upper_bound",
    "unit_measure",
    "data_source",
    "obs_status",
)

# A byte-order mark some editors put before the first header.
BYTE_ORDER_MARK = "\ufeff"

# Files whose headers are read at the same time.
HEADER_READERS = 16


def _column_names(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Names of a file's columns: lower case, without labels.  Only the start of the file is read."""
    header = spark.read.csv(file, header=True, quote='"', escape='"', encoding="UTF-8").columns
    return tuple(field.lstrip(BYTE_ORDER_MARK).strip('"').partition(":")[0].strip().lower() for field in header)


def _files_by_columns(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files of each column order; files without any line are left out."""
    files = sorted(unquote(file) for file in spark.read.text(paths).inputFiles())
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        headers = list(pool.map(lambda file: _column_names(spark, file), files))
    found: dict[tuple[str, ...], list[str]] = {}
    for file, names in zip(files, headers):
        if names:
            found.setdefault(names, []).append(file)
    return found


def _read_files(spark: SparkSession, files: list[str], names: Sequence[str], multiline: bool) -> DataFrame:
    """Feed columns of files that share one header; short rows are padded, over-long ones fail."""
    fields = [f"_{i}" for i in range(len(names))]
    raw = spark.read.schema(", ".join(f"{field} string" for field in [*fields, "_beyond"])).csv(
        files,
        header=True,
        multiLine=multiline,
        quote='"',
        escape='"',
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="PERMISSIVE",
    )
    too_long = F.raise_error(F.concat(F.lit("row with more fields than its header in "), F.col("_metadata.file_path")))
    checked = raw.where(F.when(F.col("_beyond").isNotNull(), too_long.cast("boolean")).otherwise(True))
    return checked.select(
        *[F.col(fields[names.index(c)]).alias(c) for c in CSV_FEED_COLUMNS if c in names],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def with_source_order(df: DataFrame) -> DataFrame:
    """Add ``src_seq`` 1..N in (``_file``, ``_block``, line) order.

    Rows of one split are consecutive in one partition, so their position
    is their monotonically increasing id minus the split's smallest id.
    """
    located = df.withColumn("_row", F.monotonically_increasing_id())
    splits = located.groupBy("_file", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_rows")
    )
    ranked = splits.withColumn(
        "_split", F.row_number().over(Window.orderBy("_file", "_block"))
    )
    offsets = exclusive_scan(ranked, "_split", "_rows", "sum", "_offset").select(
        "_file", "_block", "_first_row", "_offset"
    )
    seq = F.col("_offset") + (F.col("_row") - F.col("_first_row")) + F.lit(1)
    # One short row per split, of which the driver keeps a list anyway: the lines stay where they are.
    return (
        located.join(F.broadcast(offsets), ["_file", "_block"], "inner")
        .withColumn("src_seq", seq.cast("long"))
        .drop("_file", "_block", "_row", "_first_row", "_offset")
    )


def read_feed_csv(
    spark: SparkSession, paths: str | Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read feed CSV files by header name into the feed's text columns.

    Columns may come in any order, which may differ between files, and extra
    columns are ignored; absent optional columns (unit, source, status) and
    fields that a short row lacks read as ''.  A row with more fields than its
    header fails the read.  ``src_seq`` is read as an integer when the files
    carry it, else assigned in file order.  ``multiline`` may be turned off for
    files known to hold no quoted line breaks, which lets Spark split large files.
    """
    groups = _files_by_columns(spark, [paths] if isinstance(paths, str) else list(paths))
    required = [c for c in REQUIRED_FEED_COLUMNS if c != "src_seq"]
    missing = [c for c in required if not groups or any(c not in names for names in groups)]
    if missing:
        raise ValueError(f"feed files lack required columns: {', '.join(missing)}")
    numbered = {"src_seq" in names for names in groups}
    if len(numbered) > 1:
        raise ValueError("some feed files carry src_seq and others do not")
    raw = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [_read_files(spark, files, names, multiline) for names, files in groups.items()],
    )
    if numbered == {True}:
        ordered = raw.withColumn("src_seq", F.col("src_seq").cast("long"))
    else:
        ordered = with_source_order(raw)
    text_columns = [c for c in CSV_FEED_COLUMNS if c != "src_seq"]
    return ordered.select(
        "src_seq",
        *[
            F.coalesce(F.col(c), F.lit("")).alias(c) if c in raw.columns else F.lit("").alias(c)
            for c in text_columns
        ],
    )
