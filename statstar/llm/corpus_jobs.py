"""Corpus jobs over stored tables: functions of (spark, tables_dir) with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statstar.llm.bpe import round_trip
from statstar.llm.decontaminate import benchmark_passages
from statstar.llm.filter_audit import filter_orders
from statstar.llm.licenses import license_scan
from statstar.llm.neighbours import nearest_neighbours
from statstar.llm.pieces import tokenizer_path
from statstar.llm.repeats import without_repeats
from statstar.llm.secret_ledger import secret_report
from statstar.llm.shards import place_documents
from statstar.llm.simhash import near_duplicates
from statstar.llm.token_counts import count_tokens
from statstar.llm.token_files import tokenize_to_files
from statstar.llm.toxicity import toxicity_scores
from statstar.sources.tables import read_table


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return round_trip(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in freshly written token files."""
    return tokenize_to_files(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that every document names, with the place of certain phrases."""
    return license_scan(read_table(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, scanned once per distinct text."""
    return secret_report(read_table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in documents, replaced words tolerated."""
    return benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages that occurred before."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; shards are even in bytes and keep equal texts together."""
    placed = place_documents(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in every order, for each language."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return filter_orders(docs, labels, part=F.col("lang"))
