"""How document filters overlap, and what each removes in every order of application.

Every filter is tried on every document.  Copies of an earlier document are found
by a semi-join of the documents with themselves: on hash, exact text and a smaller
doc_id.  The ids it yields are united with those that fail other filters, and the
documents are counted by the combination of filters they fail.  All orders of the
filters follow from these few counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statstar.llm.staging import stored

# Of all rows, the share above which the copies of one text are spread over several tasks.
_HOT_SHARE = 10_000
_HOT_ROWS = 1_000  # but no fewer rows than this


def text_filters() -> dict[str, Column]:
    """When a text fails. A: under 100 words; B: few distinct words; C: many capitals; D: marks of code or tables."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": (F.length(text) - F.length(F.translate(text, letters, ""))) * 100 > F.length(text) * 10,
        "D": text.rlike("[#$%&*|]"),
    }


COPY_FILTER = "E"


def copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, hash, text and others) whose text a smaller doc_id has too.

    The other side of the join holds one row for each repeated text, with its
    smallest doc_id; if some smaller doc_id has the text, that one does.  Very
    common texts are spread over several tasks.
    """
    counts = stored(docs.groupBy("hash").agg(F.count("*").alias("rows")).where("rows > 1"), "text-copies")
    limit = max(docs.count() // _HOT_SHARE, _HOT_ROWS)
    # At most _HOT_SHARE hashes have more rows than the limit, so the table is small.
    hot = F.broadcast(counts.where(F.col("rows") > limit).selectExpr("hash", f"int(rows / {limit}) + 1 AS parts"))
    candidates = docs.join(counts, "hash", "left_semi").join(hot, "hash", "left")
    parts = F.coalesce(F.col("parts"), F.lit(1))
    first = candidates.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.max(parts).alias("parts"))
    first = first.withColumn("spread", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = candidates.withColumn("spread", F.pmod(F.hash("doc_id"), parts)).alias("row")
    first = first.select("hash", "text", "spread", "first_id").alias("first")
    same = [F.col(f"row.{name}") == F.col(f"first.{name}") for name in ("hash", "spread", "text")]
    return rows.join(first, [*same, F.col("first_id") < F.col("row.doc_id")], "left_semi").select(docs.columns)


def failures(docs: DataFrame, filters: Mapping[str, Column] | None = None, part: Column | None = None) -> DataFrame:
    """What every document fails: doc_id, part, rows (how often the row occurs) and failed.

    Bit k of ``failed`` stands for the k-th filter; the last bit for copies.
    """
    conditions = list((filters or text_filters()).values())
    text = F.coalesce(F.col("text"), F.lit(""))
    key = ["doc_id", F.xxhash64(text).alias("hash"), F.coalesce(part if part is not None else F.lit(""), F.lit("")).alias("part")]
    bits = sum((F.coalesce(c, F.lit(False)).cast("int") * 2**k for k, c in enumerate(conditions)), F.lit(0))
    others = docs.select(*key, bits.alias("failed"), F.lit(1).alias("rows"))
    key_names = others.columns[:3]
    last = F.lit(2 ** len(conditions))
    later = copies(docs.select(*key, text.alias("text"))).select(*key_names, last.alias("failed"), F.lit(0).alias("rows"))
    return others.union(later).groupBy(*key_names).agg(F.sum("rows").alias("rows"), F.bit_or("failed").alias("failed"))


def filter_orders(
    docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None, part: Column | None = None
) -> DataFrame:
    """What each filter removes at each step of every order of the filters, for every part of the documents.

    ``filters`` maps a letter to the condition under which a document fails; the
    filter E, for copies of a smaller doc_id's text anywhere in the table, is
    always added.  ``part`` splits the report (null: empty string).  Returns part,
    filter_order, step (from 1) and counts of documents: kept after the step,
    removed by it, redundant (they fail the filter but went before), unique_fails
    (they fail this filter only), good_lost and toxic_lost (removed here, labelled
    of good quality or toxic) and shapley, what the filter removes summed over all
    orders.

    A missing text counts as empty, a condition that gives null as passed.  Rows
    that share a doc_id all count; equal ones are no copies of each other.  Of
    repeated labels the greatest counts.  An empty table gives no rows.
    """
    names = [*(filters or text_filters()), COPY_FILTER]
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    failed = failures(docs, filters, part).join(marks, "doc_id", "left")
    rows = F.col("rows")
    # A row for each part and combination: few, however many documents there are.
    combinations = failed.groupBy("part", "failed").agg(
        F.sum("rows").alias("rows"),
        F.sum(rows * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(rows * F.coalesce("toxic", F.lit(0))).alias("toxic"),
    )
    steps = combinations.select("*", F.explode(F.lit(_steps(names))).alias("step_text"))
    place = F.split("step_text", " ")
    steps = steps.select(
        "part", "failed", "rows", "good", "toxic", place[0].alias("filter_order"),
        *[place[k].cast("int").alias(name) for k, name in enumerate(("step", "bit", "before"), 1)],
    )
    fails = F.col("failed").bitwiseAND(F.col("bit")) > 0
    gone = F.col("failed").bitwiseAND(F.col("before")) > 0
    here = fails & ~gone
    # The filters that a document fails come first equally often in all orders.
    share = F.lit(factorial(len(names))) / F.bit_count("failed")
    count = lambda condition, what="rows": F.sum(F.when(condition, F.col(what)).otherwise(0)).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"),
        count(here).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(F.col("failed") == F.col("bit")).alias("unique_fails"),
        count(here, "good").alias("good_lost"),
        count(here, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.round(F.col("rows") * share)).otherwise(0)).cast("long").alias("shapley"),
    )


def _steps(names: list[str]) -> list[str]:
    """Order, step, the step's filter as a bit, and the bits of those before it, for each step of each order."""
    found = []
    for order in permutations(range(len(names))):
        before = 0
        for step, k in enumerate(order, 1):
            found.append(f"{''.join(names[i] for i in order)} {step} {2**k} {before}")
            before |= 2**k
    return found
