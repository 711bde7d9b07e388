"""Reports over raw feed lines, before and around the catalog filter.

These read the feed as delivered: counts across the filter, what it drops,
measure texts that will not parse, label conflicts, repeated deliveries and
how late lines arrive.  Lines outside the catalog are never parsed beyond
their indicator code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.functions import code_of, is_number_text
from statstar.operators.clean import (
    KEPT_CODE,
    area_labels,
    catalog_codes,
    dropped_lines,
    indicator_code_of_line,
    indicator_labels,
    malformed_line,
    with_optional_columns,
)
from statstar.operators.ordering import running_max_before


def _flag_kept(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every feed line with ``_kept_code`` set when its indicator is in the catalog.

    A left join against the distinct, broadcast catalog codes: one output
    row per line, no shuffle of the feed.
    """
    return feed.join(catalog_codes(catalog), indicator_code_of_line() == F.col(KEPT_CODE), "left")


def ingest_counts(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines in total, kept by the catalog filter and dropped by it, in one pass."""
    return (
        _flag_kept(feed, catalog)
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count(KEPT_CODE).alias("kept_rows"))
        .select(
            "total_rows", "kept_rows", (F.col("total_rows") - F.col("kept_rows")).alias("dropped_rows")
        )
    )


def dimension_cardinality(kept: DataFrame) -> DataFrame:
    """Distinct area codes and indicator codes among kept lines."""
    return kept.agg(
        F.count_distinct(code_of("ref_area")).alias("countries"),
        F.count_distinct(code_of("indicator")).alias("indicators"),
    )


def rows_by_domain(kept: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kept lines per catalog domain, by domain name; counted per code, then per domain."""
    per_code = kept.groupBy(F.col(KEPT_CODE).alias("indicator_code")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    domains = catalog.select("indicator_code", "domain").dropDuplicates(["indicator_code"])
    return (
        per_code.join(domains, "indicator_code")
        .groupBy("domain")
        .agg(F.sum("_n").cast("long").alias("record_count"))
        .orderBy("domain")
    )


def dropped_indicator_summary(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Feed lines per indicator code outside the allow-list."""
    return (
        dropped_lines(feed, catalog)
        .groupBy(indicator_code_of_line().alias("indicator_code"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def unparsed_measure_audit(kept: DataFrame) -> DataFrame:
    """Non-empty observation texts of kept lines that do not denote a number."""
    unparsed = kept.where((F.col("obs_value") != F.lit("")) & ~is_number_text("obs_value"))
    return unparsed.groupBy(F.col(KEPT_CODE).alias("indicator_code"), "obs_value").agg(
        F.count(F.lit(1)).alias("line_count")
    )


def label_conflicts(kept: DataFrame) -> DataFrame:
    """Codes delivered with two or more distinct labels, and the label the load keeps.

    Areas keep their latest label, indicators their earliest.  Labels compare
    exactly.  Both are two-level aggregates (code, label) -> code, so a hot
    code is reduced map-side.
    """
    areas = (
        area_labels(kept)
        .groupBy("country_code")
        .agg(
            F.count_distinct("country_name").alias("label_count"),
            F.max_by("country_name", "src_seq").alias("kept_label"),
        )
        .select(
            F.lit("country").alias("kind"),
            F.col("country_code").alias("code"),
            "label_count",
            "kept_label",
        )
    )
    indicators = (
        indicator_labels(kept)
        .groupBy("indicator_code")
        .agg(
            F.count_distinct("indicator_name").alias("label_count"),
            F.min_by("indicator_name", "src_seq").alias("kept_label"),
        )
        .select(
            F.lit("indicator").alias("kind"),
            F.col("indicator_code").alias("code"),
            "label_count",
            "kept_label",
        )
    )
    return areas.unionByName(indicators).where(F.col("label_count") >= 2)


def repeated_feed_rows(feed: DataFrame) -> DataFrame:
    """Groups of feed lines equal in every column but ``src_seq`` and ``line_no``.

    First only a 64-bit hash of the content is counted, so the shuffle
    carries two longs per line instead of the line; lines whose hash occurs
    more than once are then grouped exactly on their content (nulls equal),
    which also resolves hash collisions.
    """
    content = [c for c in feed.columns if c not in ("src_seq", "line_no")]
    hashed = feed.withColumn("_h", F.xxhash64(*[F.col(c) for c in content]))
    candidates = (
        hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    )
    repeated = hashed.join(candidates, "_h", "left_semi")
    return (
        repeated.groupBy("_h", *content)
        .agg(F.min("src_seq").alias("first_src_seq"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_src_seq", "copies")
    )


def late_files(feed: DataFrame) -> DataFrame:
    """Per file, lines extracted before the latest extraction already seen, and by how much.

    The running maximum over arrival order is computed chunk by chunk of
    ``src_seq`` (see :mod:`statstar.operators.ordering`), never in one task.
    """
    lines = feed.select("src_seq", "feed_file", "extracted_at")
    with_prior = running_max_before(lines, "src_seq", "extracted_at", "_prior_max")
    late = with_prior.where(F.col("extracted_at") < F.col("_prior_max"))
    lateness = F.unix_micros("_prior_max") - F.unix_micros("extracted_at")
    return late.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("late_lines"), F.max(lateness).alias("max_lateness_us")
    )


def feed_file_manifest(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per delivered file: lines, kept lines, lines the load would reject, arrival span."""
    flagged = _flag_kept(with_optional_columns(feed), catalog)
    kept = F.col(KEPT_CODE).isNotNull()
    return flagged.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("kept_lines"),
        F.count_if(kept & malformed_line()).alias("rejected_lines"),
        F.min("src_seq").alias("first_src_seq"),
        F.max("src_seq").alias("last_src_seq"),
        F.min("extracted_at").alias("extracted_at"),
    )

