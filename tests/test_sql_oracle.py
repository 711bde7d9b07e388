"""Every query with oracle SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from compare import compare_rows, duckdb_rows
from statstar.operators.oracle import oracle_names, oracle_statement
from statstar.plans import jobs

RUNNABLE = [n for n in oracle_names() if hasattr(jobs, n)]

# Labels that may differ when a value equals its mean up to rounding error.
TIES_ALLOWED = {"benchmark_all_slices"}


def _tie_free(rows, columns):
    """Drop rows whose value is within 1e-9 (relative) of its mean; their label is free."""
    v, m = columns.index("value"), columns.index("slice_avg")
    out = []
    for r in rows:
        a, b = r[v], r[m]
        if a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b)):
            continue
        out.append(tuple(r))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", RUNNABLE)
def test_matches_oracle_sql(spark, data_dir, folder, name):
    tables_dir = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, tables_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    columns, duck = duckdb_rows(tables_dir, oracle_statement(name))
    assert df.columns == columns
    if name in TIES_ALLOWED:
        spark_rows, duck = _tie_free(spark_rows, columns), _tie_free(duck, columns)
    assert compare_rows(spark_rows, duck) == []
