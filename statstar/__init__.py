"""statstar: a Spark-native warehouse for statistical indicator feeds.

The library turns coded indicator feed lines (``CODE: Label`` cells, text
measures, several period formats) into a five-table star schema, audits the
load, and answers comparative questions over the facts: series, snapshots,
period-over-period change, gaps between sexes, group averages and benchmarks.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the joins; nothing row-sized passes through the
Python driver.
"""

from statstar.sources.tables import FeedTables, load_tables
from statstar.operators.star import Star, build_star

__all__ = ["FeedTables", "Star", "build_star", "load_tables"]

__version__ = "0.1.0"
