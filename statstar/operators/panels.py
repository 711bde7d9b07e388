"""Duplicate-free panels and revision tracking over the facts.

The fact grain (area, indicator, sex, year) is not unique: second sources,
period formats that fall on the same year, re-deliveries and revisions all
add rows.  Panels pick one fact per grain or series with ``min_by`` /
``max_by``, which are partial aggregates: a grain repeated many times is
reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.operators.clean import FACT_COLUMNS
from statstar.operators.ordering import previous_values
from statstar.operators.quality import GRAIN
from statstar.operators.star import Star

# Keys of a series: one value per year is expected.
SERIES = ("country_code", "indicator_code", "sex_code")

# obs_status of a revised observation (the label of status code R).
REVISED = "Revised"

_ROW = ("id", *FACT_COLUMNS)


def _pick_per_grain(star: Star, latest: bool) -> DataFrame:
    facts = star.fact_with_ids()
    row = F.struct(*[F.col(c) for c in _ROW])
    pick = F.max_by(row, "seq") if latest else F.min_by(row, "seq")
    return facts.groupBy(*GRAIN).agg(pick.alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in _ROW]
    )


def first_per_grain(star: Star) -> DataFrame:
    """The earliest fact (lowest id) of each grain, all columns unchanged."""
    return _pick_per_grain(star, latest=False)


def latest_per_grain(star: Star) -> DataFrame:
    """The last-arrived fact (highest id) of each grain, so revisions win."""
    return _pick_per_grain(star, latest=True)


def latest_value_per_series(star: Star) -> DataFrame:
    """Per series, the non-null fact with the greatest year (ties: greatest id).

    The pick is a partial aggregate over ``seq``; ids are attached to the
    picked rows only, from the narrow id numbering.
    """
    facts = star.fact.where(F.col("value").isNotNull())
    picked = facts.groupBy(*SERIES).agg(
        F.max_by(F.struct("year", "value", "seq"), F.struct("year", "seq")).alias("_row")
    )
    rows = picked.select(
        *SERIES,
        F.col("_row.year").alias("latest_year"),
        F.col("_row.value").alias("value"),
        F.col("_row.seq").alias("seq"),
    )
    return star.with_ids(rows).select(*SERIES, "latest_year", "value", "id")


def revision_changes(star: Star) -> DataFrame:
    """Each revised fact beside the previous fact of the same cell (greatest id below).

    Only cells that carry a revision are ordered: the facts are semi-joined
    to those cells first, then the previous fact is found per cell in
    bounded chunks.  Ids are attached last, to the revisions and their
    predecessors only, from the narrow id numbering.
    """
    facts = star.fact.select("seq", *GRAIN, "value", "obs_status")
    revised = F.col("obs_status") == F.lit(REVISED)
    cells = facts.where(revised).select(*GRAIN).distinct()
    in_cells = facts.join(cells, list(GRAIN), "left_semi")
    with_prev = previous_values(in_cells, list(GRAIN), [], "seq", ["seq", "value"])
    revisions = with_prev.where(revised)
    with_id = star.with_ids(revisions)
    ids = star.id_map().select(F.col("seq").alias("prev_seq"), F.col("id").alias("prev_id"))
    return with_id.join(ids, "prev_seq", "left").select(
        "id",
        *GRAIN,
        "value",
        "prev_id",
        "prev_value",
        (F.col("value") - F.col("prev_value")).alias("change"),
    )
