"""Figures that a load reports about what it read and what it stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.operators import feed_audit, quality
from statstar.operators.clean import kept_lines
from statstar.operators.star import Star
from statstar.sources.tables import FeedTables


def _named(row: DataFrame, section: str, items: dict[str, str]) -> DataFrame:
    """One report row for each column of a one-row table."""
    pairs = ", ".join(f"'{item}', {column}" for column, item in items.items())
    return row.selectExpr(f"'{section}' AS section", f"stack({len(items)}, {pairs}) AS (item, amount)")


def load_report(tables: FeedTables, stored: Star) -> DataFrame:
    """(section, item, amount): what the load read from ``tables`` and what it wrote to ``stored``.

    Sections: lines (total, kept, dropped), codes (countries, indicators among
    kept lines), lines_by_domain, table_rows and facts_by_domain.  The first
    three are counted in the feed, the last two in the stored tables.
    """
    kept = kept_lines(tables.feed, tables.catalog)
    lines = feed_audit.ingest_counts(tables.feed, tables.catalog)
    parts = [
        _named(lines, "lines", {"total_rows": "total", "kept_rows": "kept", "dropped_rows": "dropped"}),
        _named(feed_audit.dimension_cardinality(kept), "codes", {"countries": "countries", "indicators": "indicators"}),
        feed_audit.rows_by_domain(kept, tables.catalog).select(F.lit("lines_by_domain"), "domain", "record_count"),
        quality.table_row_counts(stored).select(F.lit("table_rows"), "table_name", "row_count"),
        quality.records_per_domain(stored).select(F.lit("facts_by_domain"), "domain", "cnt"),
    ]
    return reduce(DataFrame.union, parts)


def differences(report: list) -> list[str]:
    """What disagrees between the feed and the stored tables, by the rows of a report."""
    amounts = {(row.section, row.item): row.amount for row in report}
    domains = {item for section, item in amounts if section.endswith("_by_domain")}
    pairs = {f"domain {d}": (amounts.get(("lines_by_domain", d)), amounts.get(("facts_by_domain", d))) for d in domains}
    pairs["all"] = (amounts["lines", "kept"], amounts["table_rows", "fact_observation"])
    return [f"{name}: {lines} kept lines, {facts} facts" for name, (lines, facts) in sorted(pairs.items()) if lines != facts]
