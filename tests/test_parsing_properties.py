"""Cleaning expressions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statstar.functions import code_of, label_of, number_of, status_text, year_of

NUMBER = re.compile(r"\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(inf|infinity))\s*", re.IGNORECASE | re.ASCII)
INTEGER = re.compile(r"\s*[+-]?\d+\s*", re.ASCII)


def py_number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    return float(text.strip())


def py_year(text):
    if text is None:
        return None
    for candidate in (text, text.split("-")[0]):
        if INTEGER.fullmatch(candidate):
            value = int(candidate.strip())
            return value if -(2**31) <= value < 2**31 else None
    return None


def py_code(text):
    return None if text is None else text.split(": ", 1)[0]


def py_label(text):
    if text is None or ": " not in text:
        return None
    return text.split(": ", 1)[1]


def py_status(text):
    text = text or ""
    return text.split(": ")[1] if ": " in text else text


ALPHABET = st.sampled_from(list("0123456789 .-+eE:abcIiNnFfTy,/<>_\t"))
CELLS = st.one_of(st.none(), st.text(ALPHABET, max_size=12), st.sampled_from(
    ["2004", "2004-06", "2015-2019", " 7 ", "1e3", ".5", "inf", "-Infinity", "nan", "A: b: c",
     "R: Revised", "_T", "1,250.5", "<5", "FY2004", "2004/05", "c. 2004", "", "99999999999"]))


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("c"))).collect()]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CELLS, min_size=1, max_size=40))
def test_expressions_follow_the_rules(spark, values):
    numbers = _run(spark, values, number_of)
    for text, got in zip(values, numbers):
        want = py_number(text)
        assert (got is None and want is None) or (
            got is not None and want is not None and (got == want or (math.isinf(got) and got == want))
        ), (text, got, want)
    assert _run(spark, values, year_of) == [py_year(v) for v in values]
    assert _run(spark, values, code_of) == [py_code(v) for v in values]
    assert _run(spark, values, label_of) == [py_label(v) for v in values]
    assert _run(spark, values, status_text) == [py_status(v) for v in values]
