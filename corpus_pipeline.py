"""Turn a raw document table into clean, tokenised training data.

Each stage takes (spark, docs, tables_dir) and works on all that the one before
it kept.  Stages are written as Parquet in between, so a lost executor costs no
more than part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.bpe import encode_texts
from statstar.llm.decontaminate import without_passages
from statstar.llm.pieces import tokenizer_path
from statstar.llm.secret_ledger import redact, with_findings
from statstar.llm.simhash import one_per_class
from statstar.llm.toxicity import fit_on_labels
from statstar.session import new_work_dir
from statstar.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones doesn't take for toxic."""
    model = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest doc_id."""
    return one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return without_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential; n_chars follows the text."""
    found = with_findings(docs)
    masked = F.when(F.size("findings") > 0, redact(F.col("text"), F.col("findings"))).otherwise(F.col("text"))
    changed = found.withColumn("n_chars", F.when(F.size("findings") > 0, F.length(masked)).otherwise(F.col("n_chars")))
    return changed.withColumn("text", masked).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit integers) and n_tokens of every document."""
    encoded = encode_texts(docs, tokenizer_path("byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        written = new_work_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
