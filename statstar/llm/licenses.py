"""License detection by ordered signature rules, with Spark's own functions.

Each signature is tried only on texts that hold one of its keywords.  Signatures
have three strengths: identifiers, notices and mere names.  A match inside one
of the same or a greater strength says nothing new and is dropped, so that the
terms of a versioned license aren't also taken for those of any version.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statstar.llm.license_signatures import CONFIDENCE, NO_LICENSE, Signature, mentions, notices, pattern
from statstar.llm.spans import match_spans

# Words are runs of letters, digits and anything beyond ASCII.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_STARTS = r"(?<![0-9A-Za-z\x{80}-\x{10FFFF}])"
_ENDS = r"(?![0-9A-Za-z\x{80}-\x{10FFFF}])"

# Phrases that name a license for certain, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Without any of these a text names no license, though it may hold a notice.
_MENTION_WORDS = ("licen", "under", "subject", "governed", "covered")
_MENTION = r"licen[cs]e|(?:available|provided|published|released|distributed|issued|offered)[^0-9a-z]+under|subject[^0-9a-z]+to|(?:governed|covered)[^0-9a-z]+by"


def _phrase_pattern(phrase: str) -> str:
    return f"(?i){_STARTS}{_BETWEEN.join(phrase.split())}{_ENDS}"


def _phrase_starts(text: Column, phrase: str) -> Column:
    """Word numbers, from 0, at which a phrase starts."""
    # A phrase begins and ends with whole words, so the words of the parts add up.
    words = lambda part: F.regexp_count(part, F.lit(_WORD))
    return F.transform(match_spans(text, F.lit(_phrase_pattern(phrase)), measure=words), lambda s: s["start"])


def _matching(lowered: Column, signatures: list[Signature]) -> Column:
    """Label, strength and pattern of the signatures that match, each tried only if a keyword occurs."""
    groups: dict[str, list[Column]] = {}
    for signature in signatures:
        wording = pattern(signature.wording)
        rule = F.struct(
            F.lit(signature.label).alias("label"), F.lit(signature.strength).alias("strength"), F.lit(wording).alias("pattern")
        )
        groups.setdefault(signature.keywords, []).append(F.when(lowered.rlike(wording), rule))
    none = F.array().cast("array<struct<label:string,strength:int,pattern:string>>")
    return F.concat(*[
        F.when(_holds_any(lowered, keywords.split("|")), F.array_compact(F.array(*rules))).otherwise(none)
        for keywords, rules in groups.items()
    ])


def _holds_any(text: Column, words: Iterable[str]) -> Column:
    return reduce(Column.__or__, [F.contains(text, F.lit(word)) for word in words])


def _labels(lowered: Column, rules: Column) -> Column:
    """Labels and confidence of the rules' matches, without those inside a match of the same or a greater strength."""
    matches = F.flatten(F.transform(rules, lambda rule: F.transform(
        match_spans(lowered, rule["pattern"]),
        lambda span: F.struct(
            span["start"].alias("start"), (-span["end"]).alias("until"),
            rule["strength"].alias("strength"), rule["label"].alias("label"),
        ),
    )))
    # In order of start, and the longest first, a match lies inside another if one before it reaches as far.
    strengths = sorted(CONFIDENCE)
    empty = F.struct(
        F.array(*[F.lit(0) for _ in strengths]).alias("reached"),
        F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("confidence"),
    )
    confidence = F.array(*[F.lit(CONFIDENCE[strength]) for strength in strengths])

    def add(kept: Column, match: Column) -> Column:
        end, strength = -match["until"], match["strength"]
        inside = end <= kept["reached"][strength]
        reached = F.transform(kept["reached"], lambda r, k: F.when(k >= strength, F.greatest(r, end)).otherwise(r))
        skipped = inside | (match["label"] == NO_LICENSE)
        return F.struct(
            reached.alias("reached"),
            F.when(skipped, kept["labels"]).otherwise(F.array_union(kept["labels"], F.array(match["label"]))).alias("labels"),
            F.when(skipped, kept["confidence"]).otherwise(F.greatest(kept["confidence"], confidence[strength])).alias("confidence"),
        )

    return F.aggregate(F.array_sort(matches), empty, add)


def license_scan(docs: DataFrame) -> DataFrame:
    """Licenses that every document names.

    Columns: doc_id, n_words, n_base (places of the certain phrases), first_word
    and last_word (their first and last word number, null without any),
    base_labels and labels (comma-joined, the latter with the rules' labels) and
    score (confidence, 0 without a finding).  Null texts count as empty; rows are
    kept as they are.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.lower(text).alias("lowered"))
    lowered = F.col("lowered")
    named = _holds_any(lowered, _MENTION_WORDS) & lowered.rlike(_MENTION)
    none = F.array().cast("array<struct<label:string,strength:int,pattern:string>>")
    rules = F.concat(_matching(lowered, notices()), F.when(named, _matching(lowered, mentions())).otherwise(none))
    places = F.array(*[
        F.struct(F.lit(label).alias("label"), _phrase_starts(F.col("text"), phrase).alias("starts"))
        for phrase, label in PHRASES.items()
    ])
    phrased = _holds_any(lowered, ("licen", "cc"))
    # Generators keep Spark from working the findings out again for each use below.
    matched = texts.select("doc_id", "text", "lowered", F.explode(F.array(rules)).alias("rules"))
    findings = F.struct(
        F.when(phrased, places).alias("places"), F.when(F.size("rules") > 0, _labels(lowered, F.col("rules"))).alias("rules")
    )
    found = matched.select(
        "doc_id",
        F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"),
        F.explode(F.array(findings)).alias("found"),
    )
    starts = F.flatten(F.transform("found.places", lambda p: p["starts"]))
    base = F.transform(F.filter("found.places", lambda p: F.size(p["starts"]) > 0), lambda p: p["label"])
    no_labels = F.array().cast("array<string>")
    listed = found.select(
        "doc_id", "n_words", F.coalesce(starts, F.array().cast("array<int>")).alias("starts"), F.coalesce(base, no_labels).alias("base"),
        F.coalesce("found.rules.labels", no_labels).alias("signed"), F.coalesce("found.rules.confidence", F.lit(0.0)).alias("confidence"),
    )
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return listed.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        joined(F.array_distinct("base")).alias("base_labels"),
        joined(F.array_union("base", "signed")).alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.col("confidence")).alias("score"),
    )
