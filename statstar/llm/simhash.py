"""SimHash near-duplicates: fingerprints, an exact Hamming join over vantage-point trees, classes.

Fingerprints are 64-bit SimHashes of word shingles.  Documents with the same
fingerprint are one item of the join.  Two fingerprints that differ in at most
``max_bits`` bits agree on one of ``max_bits + 1`` bands of bits, so each item goes
to one shard per band, the items at distance zero in that band.  Inside a shard,
a vantage-point tree parts the items by their Hamming distance from a vantage
fingerprint; items near the boundary go to both sides, as the triangle bound
asks, until parts are small enough to compare.  Only links that join classes
leave a shard, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.llm.components import connected_components, merge_labels
from statstar.session import new_work_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

_LEAF = 512  # items compared pair by pair
_SHORT_RUN = 24  # shards compared by shifting instead of a tree


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a text
    of fewer words than a shingle is one shingle.  A bit is set if more than half
    of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 14):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[part : part + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint): the SimHash of every text, as a signed 64-bit integer."""

    def of_batches(batches):
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            signed = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, "doc_id long, fingerprint long")


def near_pairs(items: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints at most ``max_bits`` apart, by a vantage-point tree.

    A pair whose distances from the vantage item are d and e has |d - e| <= max_bits.
    So if it isn't wholly within ``edge + max_bits // 2`` of the vantage item, it is
    wholly beyond that bound less ``max_bits``.  A pair near a boundary can come twice.
    """
    parts = [np.arange(len(items))]
    while parts:
        part = parts.pop()
        if len(part) > _LEAF:
            distance = np.bitwise_count(items[part] ^ items[part[len(part) // 2]]).astype(int)
            bound = int(np.median(distance)) + max_bits // 2
            inner, outer = part[distance <= bound], part[distance > bound - max_bits]
            if max(len(inner), len(outer)) < 0.95 * len(part):
                parts += [inner, outer]
                continue
        for start in range(0, len(part), _LEAF):  # a leaf, or items that no bound parts
            rows = part[start : start + _LEAF]
            for other in range(start, len(part), _LEAF):
                columns = part[other : other + _LEAF]
                a, b = np.nonzero(np.bitwise_count(items[rows][:, None] ^ items[columns]) <= max_bits)
                yield rows[a], columns[b]


def _links(bands: np.ndarray, items: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near items of each band value; ``bands`` is sorted."""
    labels = np.arange(len(items))
    borders = np.flatnonzero(np.diff(bands)) + 1
    starts, ends = np.concatenate([[0], borders]), np.concatenate([borders, [len(bands)]])
    length = np.repeat(ends - starts, ends - starts)
    for shift in range(1, min(_SHORT_RUN, len(items))):
        near = (bands[shift:] == bands[:-shift]) & (length[shift:] <= _SHORT_RUN)
        near &= np.bitwise_count(items[shift:] ^ items[:-shift]) <= max_bits
        a = np.flatnonzero(near)
        labels = merge_labels(labels, a, a + shift)
    for start, end in zip(starts, ends):
        if end - start > _SHORT_RUN:
            own = np.arange(end - start)
            for a, b in near_pairs(items[start:end], max_bits):
                own = merge_labels(own, a, b)
            labels[start:end] = own + start
    joined = np.flatnonzero(labels != np.arange(len(labels)))
    return nodes[joined], nodes[labels[joined]]


def near_links(items: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) whose classes are those of all pairs at most ``max_bits`` apart.

    ``items`` holds (node, fingerprint), fingerprints distinct.
    """
    cuts = [round(64 * k / (max_bits + 1)) for k in range(max_bits + 2)]
    shift_and_mask = [(low, (1 << (high - low)) - 1) for low, high in zip(cuts, cuts[1:])]
    band = F.explode(F.array(*[
        F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask)) + F.lit(k << 56)
        for k, (low, mask) in enumerate(shift_and_mask)
    ]))

    def links(batches):
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                held = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
            if held is None or not len(held[0]):
                continue
            # The last band value may go on in the next batch.
            whole = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1]))
            if whole:
                bands, nodes, prints = (column[:whole] for column in held)
                a, b = _links(bands, prints.astype(np.int64).view(np.uint64), nodes, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                held = [column[whole:] for column in held]

    spread = items.select(band.alias("band"), "node", "fingerprint")
    return spread.repartition("band").sortWithinPartitions("band").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate class of every document: doc_id, fingerprint, component_id.

    ``fingerprint`` is 16 lower-case hex digits.  Documents link when their
    fingerprints differ in at most ``max_bits`` bits, and ``component_id`` is the
    smallest doc_id that links reach.  Null and empty texts have fingerprint zero
    and link like any other.  Rows are kept as they are, repeated doc_ids too; a
    row without doc_id has no class of its own and gets that of its fingerprint.
    """
    spark = docs.sparkSession
    stored = new_work_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(stored)  # read twice below
    marked = spark.read.parquet(stored)
    items = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    classes = connected_components(near_links(items.where("node IS NOT NULL"), max_bits))
    component = items.join(classes, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(component, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_class(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate class, all columns kept.

    Of rows that repeat a doc_id, one stays.  Rows without doc_id belong to no
    class; one stays of those with the same text.
    """
    classes = near_duplicates(docs, shingle_words, max_bits)
    copies = classes.where("doc_id > component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").withColumn("__text", F.when(F.isnull("doc_id"), F.xxhash64("text")))
    return kept.dropDuplicates(["doc_id", "__text"]).select(docs.columns)
