"""Column expressions that clean coded feed cells.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.  A coded cell looks like ``CODE: Label``;
the label may itself contain further ``": "`` separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between a code and its label in coded feed cells.
SEPARATOR = ": "

# Text that denotes a number: optional blanks, an optional sign, digits with an
# optional point (or a leading point), an optional exponent, or inf/infinity.
# Anything else (nan, "<5", "1,250.5", "1d", hex floats) is not a number.
NUMBER_PATTERN = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*$"

# Text that denotes an integer year, blanks around it allowed.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_of(c: str | Column) -> Column:
    """Text before the first ``": "``; the whole text when there is none."""
    return F.substring_index(_col(c), SEPARATOR, 1)


def label_of(c: str | Column) -> Column:
    """Text after the first ``": "``, later separators kept; null when absent."""
    return F.get(F.split(_col(c), SEPARATOR, 2), 1)


def has_label(c: str | Column) -> Column:
    """True when the cell carries a ``": "`` separator."""
    return F.instr(_col(c), SEPARATOR) > 0


def unit_text(c: str | Column) -> Column:
    """Unit of measure: text after the first ``": "``, else the whole text; null as ''."""
    cell = F.coalesce(_col(c), F.lit(""))
    return F.coalesce(label_of(cell), cell)


def status_text(c: str | Column) -> Column:
    """Observation status: the segment between the first and second ``": "``.

    Without a separator the whole text is kept; a missing cell becomes ''.
    """
    cell = F.coalesce(_col(c), F.lit(""))
    return F.coalesce(F.get(F.split(cell, SEPARATOR), 1), cell)


def empty_if_null(c: str | Column) -> Column:
    """Missing optional text as ''."""
    return F.coalesce(_col(c), F.lit(""))


def year_of(c: str | Column) -> Column:
    """Period text as an integer year.

    ``2004`` reads as 2004; otherwise the integer before the first ``-`` is
    used, so ``2004-06`` and ``2015-2019`` give 2004 and 2015.  Anything else
    (``FY2004``, ``2004/05``, ``''``) gives null.
    """
    cell = _col(c)
    head = F.substring_index(cell, "-", 1)
    return (
        F.when(cell.rlike(INTEGER_PATTERN), F.trim(cell).try_cast("int"))
        .when(head.rlike(INTEGER_PATTERN), F.trim(head).try_cast("int"))
    )


def number_of(c: str | Column) -> Column:
    """Measure text as a double; text that does not denote a number is null."""
    cell = _col(c)
    return F.when(cell.rlike(NUMBER_PATTERN), F.trim(cell).try_cast("double"))


def is_number_text(c: str | Column) -> Column:
    """True when the text denotes a number under :data:`NUMBER_PATTERN`."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))
