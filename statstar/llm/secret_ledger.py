"""Secret scans over every version of every document, with Spark's own functions.

Texts are addressed by their content.  A ledger table keeps the findings of each
text under each version of the rules, so a run scans only pairs that it has not
seen, and joins the findings back to all documents that hold the text.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.spans import bound, match_spans, pages, part_of, scan
from statstar.session import new_work_dir

# A private key from its BEGIN to its END line.  Without an END line before the next
# BEGIN or END, it goes on to the end of the key's own lines: headers, long lines of
# Base64, and one shorter line.  Line breaks may be escaped, as in JSON strings.
# Possessive loops keep long keys from overflowing the stack.
_KEY_NAME = r"(?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
_KEY_GAP = r"""(?:[\s>#*|"'+,]|\\[nr])"""
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_NAME}(?:"
    rf"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END {_KEY_NAME}"
    rf"|(?:{_KEY_GAP}++(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):(?:[^\\\n]|\\[^nr])*+)*+"
    rf"(?:{_KEY_GAP}*+[A-Za-z0-9+/=]{{40,}}+)*+"
    rf"(?:[^\S\n]*+(?:\n|\\n){_KEY_GAP}*+[A-Za-z0-9+/=]++(?=[^\S\n]*+(?:[\n\\\"']|\z)))?+)"
)

# Kinds in their order: name, words of which a text must hold one (lower case),
# pattern, and for "assign" the group whose length counts and that length.
RULES = [
    ("assign", ("passw", "secret", "token", "api"), r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", ("akia",), r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", (), r"[0-9a-f]{16,}+", 0, 16),
    # Public token formats.
    ("github", ("gh", "github_pat_"), r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})", 0, 0),
    ("gitlab", ("glpat-",), r"\bglpat-[A-Za-z0-9_-]{20,}", 0, 0),
    ("slack", ("xox",), r"\bxox[abeoprs]-[A-Za-z0-9-]{10,}", 0, 0),
    ("google", ("aiza",), r"\bAIza[A-Za-z0-9_-]{35}", 0, 0),
    ("stripe", ("_live_",), r"\b[rs]k_live_[A-Za-z0-9]{16,}", 0, 0),
    ("jwt", ("eyj",), r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
    ("private-key", ("private key",), _PRIVATE_KEY, 0, 0),
    ("url-password", ("://",), r"\b[a-z][a-z0-9+.-]{1,15}://[^\s/:@]{1,64}:[^\s/:@]{3,128}@", 0, 0),
]
BASE_KINDS = ("assign", "access", "hex")

# Changes with any rule, so that texts are scanned anew under changed rules.
RULE_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

_FINDINGS = "array<struct<start:int,rule:int,end:int>>"


def _found_by(text: Column, lowered: Column, number: int) -> Column:
    _, words, pattern, group, shortest = RULES[number]
    long_enough = F.filter(match_spans(text, F.lit(pattern), group), lambda span: F.length(span["value"]) >= shortest)
    spans = F.transform(long_enough, lambda s: F.struct(s["start"], F.lit(number).alias("rule"), s["end"]))
    holds = reduce(Column.__or__, [F.contains(lowered, F.lit(word)) for word in words]) if words else text.rlike(pattern)
    return F.when(holds, spans).otherwise(F.array().cast(_FINDINGS)).cast(_FINDINGS)


def find_secrets(text: Column) -> Column:
    """All findings in a text, by start and then kind: array of (start, rule, end).

    Offsets count characters, the end exclusive; ``rule`` numbers ``RULES``.
    """
    lowered = F.lower(text)
    return F.array_sort(F.concat(*[_found_by(text, lowered, k) for k in range(len(RULES))]))


def described(findings: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    kinds = F.array(*[F.lit(rule[0]) for rule in RULES])
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", F.element_at(kinds, f["rule"] + 1), f["start"].cast("string"), f["end"].cast("string")
    )), ",")


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every finding; overlapping ones become one."""

    none = F.array().cast("array<string>")

    def redacted(paged: Column) -> Column:
        def cut(reached: Column, f: Column) -> tuple[Column, Column]:
            between = part_of(text, paged, reached, f["start"])
            parts = F.when(f["start"] >= reached, F.array(between, F.lit(mark))).otherwise(none)
            return F.greatest(reached, f["end"]), parts

        rest = lambda kept: F.concat(F.array_join(kept["found"], ""), F.substring(text, kept["state"] + 1, F.length(text)))
        return bound(scan(findings, F.lit(0), none, cut), rest)

    return F.when(text.isNotNull(), bound(pages(text), redacted))


def scan_unseen(docs: DataFrame, ledger: str) -> None:
    """Scan the texts of ``docs`` that ``ledger`` lacks for these rules, and add them to it."""
    spark = docs.sparkSession
    blobs = docs.select(_address().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    seen = read_ledger(spark, ledger)
    if seen is not None:
        blobs = blobs.join(seen.select("blob"), "blob", "left_anti")
    # A generator keeps Spark from scanning again for each use of the findings.
    scanned = blobs.dropDuplicates(["blob"]).select("blob", F.explode(F.array(find_secrets(F.col("text")))).alias("findings"))
    scanned.withColumn("rule_version", F.lit(RULE_VERSION)).write.mode("append").parquet(ledger)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """(blob, findings) of all texts scanned with these rules; None before the first scan."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    known = spark.read.schema(f"blob binary, findings {_FINDINGS}, rule_version string").parquet(ledger)
    # Two runs at once may both have scanned a text.
    return known.where(F.col("rule_version") == RULE_VERSION).drop("rule_version").dropDuplicates(["blob"])


def _address() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def with_findings(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Every row of ``docs`` with its ``findings``, scanning only what ``ledger`` lacks.

    ``ledger`` is by default a new one under the session's shared folder.  Null
    texts count as empty.  An input column called findings is replaced.
    """
    ledger = ledger or new_work_dir(docs.sparkSession, "secret-ledger")
    scan_unseen(docs, ledger)
    # Texts without findings, nearly all, need no join partner.
    found = read_ledger(docs.sparkSession, ledger).where(F.size("findings") > 0)
    addressed = docs.drop("findings").withColumn("__blob", _address())
    joined = addressed.join(found.withColumnRenamed("blob", "__blob"), "__blob", "left").drop("__blob")
    return joined.withColumn("findings", F.coalesce("findings", F.array().cast(_FINDINGS)))


def secret_report(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: doc_id, counts of the base kinds, digest and list.

    ``base_sha256`` digests the described findings of the base kinds, ``spans``
    describes all findings.
    """
    found = with_findings(docs.select("doc_id", "text"), ledger)
    count = lambda k: F.size(F.filter("findings", lambda f: f["rule"] == k)).cast("long").alias(f"n_{RULES[k][0]}")
    base = F.filter("findings", lambda f: f["rule"] < len(BASE_KINDS))
    return found.select(
        "doc_id", *[count(k) for k in range(len(BASE_KINDS))],
        F.sha2(described(base), 256).alias("base_sha256"), described(F.col("findings")).alias("spans"),
    )
