"""Scalar column expressions: parsing coded cells, periods and measures."""

from statstar.functions.parsing import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    SEPARATOR,
    code_of,
    empty_if_null,
    has_label,
    is_number_text,
    label_of,
    number_of,
    status_text,
    unit_text,
    year_of,
)

__all__ = [
    "INTEGER_PATTERN",
    "NUMBER_PATTERN",
    "SEPARATOR",
    "code_of",
    "empty_if_null",
    "has_label",
    "is_number_text",
    "label_of",
    "number_of",
    "status_text",
    "unit_text",
    "year_of",
]
