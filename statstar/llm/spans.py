"""Places of regular-expression matches in a text, with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fewest items whose results are gathered in one array before it joins the others.
_BLOCK = 64

# Characters of a text that are cut out together, see ``part_of``.
_PAGE = 1 << 14


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan(items: Column, state: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through an array in order and gather what each item gives: (state, found).

    ``step(state, item)`` returns the next state and an array of results, which has
    the type of the empty array ``none``.  Adding to one array for each item would
    copy all earlier results each time; here they are gathered in blocks of about
    the square root of their number.
    """

    def inner(kept: Column, item: Column) -> Column:
        following, found = step(kept["state"], item)
        return F.struct(following.alias("state"), F.concat(kept["found"], found).alias("found"))

    def outer(kept: Column, block: Column) -> Column:
        join = lambda done: F.struct(done["state"].alias("state"), F.concat(kept["lists"], F.array(done["found"])).alias("lists"))
        return F.aggregate(block, F.struct(kept["state"].alias("state"), none.alias("found")), inner, join)

    def gather(items: Column) -> Column:
        block = F.greatest(F.lit(_BLOCK), F.sqrt(F.size(items)).cast("int"))
        starts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), block)).otherwise(F.array().cast("array<int>"))
        blocks = F.transform(starts, lambda start: F.slice(items, start, block))
        empty = F.slice(F.array(none), 1, 0)
        done = lambda kept: F.struct(kept["state"].alias("state"), F.flatten(kept["lists"]).alias("found"))
        return F.aggregate(blocks, F.struct(state.alias("state"), empty.alias("lists")), outer, done)

    return bound(items, gather)


def pages(text: Column) -> Column:
    """The text in pages of equal length, for :func:`part_of`."""
    return F.transform(F.sequence(F.lit(0), F.length(text), F.lit(_PAGE)), lambda start: F.substring(text, start + 1, F.lit(_PAGE)))


def part_of(text: Column, paged: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) of a text.

    Spark counts characters from the start of a string, so parts late in a long
    text are slow to reach; most parts lie within a page and are taken from it.
    """
    page = F.floor(start / _PAGE).cast("int")
    inside = F.substring(paged[page], start - page * _PAGE + 1, end - start)
    return F.when(end <= (page + 1) * _PAGE, inside).otherwise(F.substring(text, start + 1, end - start))


def match_spans(text: Column, pattern: Column, value_group: int = 0, measure: Callable[[Column], Column] = F.length) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, value).

    Offsets count characters from 0, or what ``measure`` counts in a part of the
    text, the end exclusive; ``value`` is the match, or its group ``value_group``.
    ``pattern`` must not match empty text.  A match starts after all text between
    matches and all matches before it, which gives its place.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(reached: Column, part: Column) -> tuple[Column, Column]:
        start, end = reached + part["gap"], reached + part["gap"] + part["match"]
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))

    def placed(matches: Column) -> Column:
        values = matches if value_group == 0 else F.regexp_extract_all(text, pattern, F.lit(value_group))
        gaps = F.slice(F.split(text, pattern, F.lit(-1)), F.lit(1), F.size(matches))
        parts = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))
        sized = F.transform(parts, lambda part: F.struct(
            measure(part["gap"]).alias("gap"), measure(part["match"]).alias("match"), part["value"].alias("value")
        ))
        return scan(sized, F.lit(0), none, place)["found"]

    # Most patterns match nothing in most texts, which takes a single search.
    return bound(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(none))
