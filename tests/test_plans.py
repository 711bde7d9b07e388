"""Physical-plan checks: no Python UDFs, filters reach the scan, no global windows over facts."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest

from statstar.operators import analysis
from statstar.plans import jobs
from statstar.plans.load import load_star
from statstar.sources.star_store import read_star
from statstar.sources.tables import load_tables

SKIP = {"build_star_schema", "load_report", "reporting_mart", "publish_benchmark_view", "incremental_star_merge"}
QUERIES = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and n not in SKIP
    and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udfs_and_no_unbounded_window(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A window whose spec starts with a sort key has no partition keys and runs in
    # one task; only the small chunk-summary scans (ordered by _scan_group) may do so.
    for spec in re.findall(r"windowspecdefinition\(([^,()]+?)(?: (ASC|DESC))?[,)]", plan):
        key, direction = spec
        if direction:
            assert key.startswith("_scan_group"), key


def test_stored_slice_filters_reach_the_scan(spark, data_dir):
    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    location = tempfile.mkdtemp(prefix="plan-test-")
    load_star(tables, location)
    df = analysis.indicator_snapshot(read_star(spark, location))
    plan = _plan(df)
    assert "EqualTo(indicator_code,IMM_DTP3C)" in plan
    assert "EqualTo(year,2024)" in plan
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("data_source" not in line for line in schemas)
