"""The command line: listing jobs, running one on input tables and on a stored star."""

from __future__ import annotations

import os
import tempfile

from compare import compare_rows
from statstar.plans import cli, jobs


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "period_change" in names and "build_star_schema" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_run_on_tables_and_on_stored_star(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="cli-test-")
    assert cli.main(["run", "group_average", "--tables", tables, "--out", os.path.join(out, "a")]) == 0
    assert cli.main(["load", "--tables", tables, "--out", os.path.join(out, "star")]) == 0
    star_dir = os.path.join(out, "star")
    assert cli.main(["run", "group_average", "--star", star_dir, "--out", os.path.join(out, "b")]) == 0
    a = [tuple(r) for r in spark.read.parquet(os.path.join(out, "a")).collect()]
    b = [tuple(r) for r in spark.read.parquet(os.path.join(out, "b")).collect()]
    assert a and compare_rows(a, b) == []
