"""Oracle SQL for DuckDB: what each query returns, stated independently of Spark.

Each ``<query>.sql`` file holds the body of one statement over the input
tables (indicator_feed, indicator_catalog, country_meta, domain_program);
``star_prelude.sql`` defines the kept lines, facts and dimensions as common
table expressions shared by all of them.  Tests run both engines on the same
tables and compare the results.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "star_prelude"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def oracle_names() -> list[str]:
    """Names of the queries that have oracle SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != PRELUDE
    )


def with_prelude(body: str) -> str:
    """A full DuckDB statement: the shared prelude, then ``body``."""
    return _read(PRELUDE).rstrip() + "\n" + body


def oracle_statement(name: str) -> str:
    """Full DuckDB statement for one query: the shared prelude, then its body."""
    return with_prelude(_read(name))


def oracle_statements() -> dict[str, str]:
    """Full DuckDB statements of every query with oracle SQL."""
    return {name: oracle_statement(name) for name in oracle_names()}
