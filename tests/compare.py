"""Result comparison between Spark and DuckDB for the oracle-SQL tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("indicator_feed", "indicator_catalog", "country_meta", "domain_program")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the input tables registered as views by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return columns, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _looks_rounded(x: float) -> bool:
    return abs(round(x, 2) - x) < 1e-9


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if abs(a - b) <= tol * max(1.0, abs(a), abs(b)):
            return True
        return _looks_rounded(a) and _looks_rounded(b) and abs(a - b) <= 0.0100001
    return a == b


def compare_rows(spark_rows: list[tuple], duck_rows: list[tuple], tol: float = 1e-9) -> list[str]:
    """Differences between two bags of rows; floats compare with a tolerance.

    Rows are first matched on values normalised to six decimals; leftover
    rows are then paired field by field on their raw values, with a relative
    tolerance, and with one unit in the second decimal for values rounded to
    two places (engines may round a value within error of a half either way).
    """
    def key(r):
        return tuple(_norm(v) for v in r)

    a = Counter(key(r) for r in spark_rows)
    b = Counter(key(r) for r in duck_rows)
    left_a = a - b
    left_b = b - a
    only_a = _take(left_a, spark_rows, key)
    only_b = _take(left_b, duck_rows, key)
    unmatched = []
    for row in only_a:
        for i, other in enumerate(only_b):
            if len(row) == len(other) and all(
                _close(_raw(x), _raw(y), tol) for x, y in zip(row, other)
            ):
                only_b.pop(i)
                break
        else:
            unmatched.append(("spark", row))
    unmatched.extend(("duckdb", r) for r in only_b)
    return [f"{side}: {row}" for side, row in unmatched[:20]]


def _take(wanted: Counter, rows: list[tuple], key) -> list[tuple]:
    """The rows whose keys ``wanted`` counts, as many of each as it counts."""
    out = []
    for r in rows:
        k = key(r)
        if wanted[k] > 0:
            wanted[k] -= 1
            out.append(r)
    return out


def _raw(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v
