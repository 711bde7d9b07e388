"""Every star report gives the same rows on the derived star and on the stored star."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import compare_rows
from statstar import build_star
from statstar.plans.load import load_star
from statstar.plans.reports import STAR_REPORTS, run_report
from statstar.sources.star_store import read_star
from statstar.sources.tables import load_tables


@pytest.fixture(scope="module")
def stars(spark, data_dir):
    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    location = tempfile.mkdtemp(prefix="reports-test-")
    load_star(tables, location)
    return build_star(tables), read_star(spark, location)


@pytest.mark.parametrize("name", sorted(STAR_REPORTS))
def test_derived_and_stored_star_agree(stars, name):
    derived, stored = stars
    a = run_report(name, derived)
    b = run_report(name, stored)
    assert a.columns == b.columns
    rows_a = [tuple(r) for r in a.collect()]
    rows_b = [tuple(r) for r in b.collect()]
    if name == "approx_grain_count":
        assert rows_a[0][0] == rows_b[0][0]
        return
    assert compare_rows(rows_a, rows_b) == []


def test_unknown_report_is_named(stars):
    with pytest.raises(KeyError, match="unknown report"):
        run_report("no_such_report", stars[0])
