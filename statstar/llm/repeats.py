"""Removal of passages that occurred before, byte by byte exact.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier.  Equal
strings have the same smallest hash of ``GRAM`` bytes, their seed.  So only strings
whose seed occurs twice need comparing, and only with those of the same seed.
Strings of a very frequent seed meet by their own hash instead.  Each batch of
documents first drops what repeats within it, so however often a string occurs,
a task receives it at most once from each batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statstar.llm.staging import stored

LENGTH = 100
GRAM = 32
FREQUENT = 2000  # occurrences of a seed beyond which its strings are spread

# A place is (doc, version, at): version tells apart different texts with one doc_id.
_RUNS = "doc long, version long, at int, n int"


def seed_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with their seed at the same place: seed, first start and number of strings.

    The strings of one run differ, as equal ones have the place at equal distance.
    """
    least = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    if len(least) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    width = 1
    while width < GRAM:  # hashes of twice as many bytes each time
        least = least[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + least[width:]
        least ^= least >> np.uint64(31)
        width *= 2
    # Where the least gram of each string starts, from those of half as many grams.
    place, width, grams = np.arange(len(least), dtype=np.int32), 1, LENGTH - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        left = least[:-step] <= least[step:]
        least = np.where(left, least[:-step], least[step:])
        place = np.where(left, place[:-step], place[step:])
        width += step
    at = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    return least[at].view(np.int64), at.astype(np.int32), np.diff(at, append=len(least)).astype(np.int32)


def _all_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
            found = [seed_runs(text.encode()) for text in part.column("text").to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(seeds) for seeds, _, _ in found])
            columns = [np.concatenate(column) for column in zip(*found)]
            places = [part.column(name).take(pa.array(row)) for name in ("doc", "version")]
            yield pa.RecordBatch.from_arrays(
                [*places, pa.array(columns[1]), pa.array(columns[2]), pa.array(columns[0])], ["doc", "version", "at", "n", "seed"]
            )


def _joined(starts: Iterable[int]) -> list[tuple[int, int]]:
    """Ascending starts as runs (first, number)."""
    runs = []
    for at in starts:
        if runs and runs[-1][0] + runs[-1][1] == at:
            runs[-1] = runs[-1][0], runs[-1][1] + 1
        else:
            runs.append((at, 1))
    return runs


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


_PASSAGES = pa.schema([
    ("doc", pa.int64()), ("version", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("seed", pa.int64()), ("passage", pa.binary())
])


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages to compare, each once a batch; without ``passage``, runs that repeat within it."""
    for batch in batches:
        seen, rows, size = {}, [], 0
        texts = sorted(batch.to_pylist(), key=lambda row: (row["doc"], row["version"]))
        for text in texts:
            doc, version, data = text["doc"], text["version"], text["text"].encode()
            repeated = []
            for run in sorted(text["runs"], key=lambda run: run["at"]):
                at, n = run["at"], run["n"]
                parts = [(at + k, 1) for k in range(n)] if run["frequent"] else [(at, n)]
                for start, count in parts:
                    passage = data[start : start + count + LENGTH - 1]
                    place = doc, version, start
                    first = seen.setdefault(passage, place)
                    if first is place:
                        seed = hash_of(passage) if run["frequent"] else run["seed"]
                        rows.append((*place, count, seed, passage))
                        size += len(passage)
                    elif first != place:
                        repeated.extend(range(start, start + count))
            rows += [(doc, version, at, n, None, None) for at, n in _joined(repeated)]
            if size > 8_000_000:
                yield _rows(rows, _PASSAGES)
                rows, size = [], 0
        yield _rows(rows, _PASSAGES)


def hash_of(passage: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(passage, digest_size=8).digest(), "little", signed=True)


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that start earlier elsewhere; passages come by seed, then by place."""
    schema = pa.schema(list(_PASSAGES)[:4])
    last, held, seen = None, None, {}
    for batch in batches:
        rows = []
        for doc, version, at, n, seed, passage in zip(*(column.to_pylist() for column in batch.columns)):
            if seed != last:
                last, held, seen = seed, (doc, version, at, n, passage), {}
                continue
            if held:  # most seeds have a single passage left
                first_doc, first_version, first_at, first_n, first = held
                for k in range(first_n):
                    seen.setdefault(first[k : k + LENGTH], (first_doc, first_version, first_at + k))
                held = None
            repeated = []
            for k in range(n):
                place = doc, version, at + k
                if seen.setdefault(passage[k : k + LENGTH], place) != place:
                    repeated.append(at + k)
            rows += [(doc, version, *run) for run in _joined(repeated)]
        yield _rows(rows, schema)


def repeated_runs(texts: DataFrame) -> DataFrame:
    """Starts of strings that also start earlier, as runs (doc, version, at, n).

    ``texts`` holds doc, version and text, none of them null.
    """
    runs = stored(texts.mapInArrow(_all_runs, f"{_RUNS}, seed long"), "runs")
    counted = runs.groupBy("seed").count().where("count > 1").select("seed", (F.col("count") > FREQUENT).alias("frequent"))
    shared = runs.join(counted, "seed").groupBy("doc", "version").agg(F.collect_set(F.struct("at", "n", "seed", "frequent")).alias("runs"))
    with_runs = texts.join(stored(shared, "seeds"), ["doc", "version"]).select("doc", "version", "text", "runs")
    passages = stored(with_runs.mapInArrow(_passages, f"{_RUNS}, seed long, passage binary"), "passages")
    by_seed = passages.where("passage IS NOT NULL").repartition("seed").sortWithinPartitions("seed", "doc", "version", "at")
    within_batches = passages.where("passage IS NULL").select("doc", "version", "at", "n")
    return stored(within_batches.union(by_seed.mapInArrow(_compare, _RUNS)), "repeats")


def removed_spans(runs: list[dict]) -> list[tuple[int, int]]:
    """Maximal spans (start, end) of bytes that the strings of the runs cover."""
    spans = []
    for run in sorted(runs, key=lambda run: run["at"]):
        start, end = run["at"], run["at"] + run["n"] + LENGTH - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of earlier strings.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept (binary: cuts may part a
    character).  "Earlier" means a smaller doc_id, or the same document and an earlier
    start.  A null doc_id counts as the largest; of different texts with one doc_id,
    one counts as earlier; repeated rows count as one document and share its result.
    Null texts are empty.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", place, F.xxhash64(text).alias("version"), text.alias("text"))
    repeated = repeated_runs(texts.where(F.octet_length("text") >= LENGTH).select("doc", "version", "text"))
    of_text = repeated.groupBy("doc", "version").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                data = text.encode()
                spans = removed_spans(runs or [])
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(spans), kept))
            types = pa.int64(), pa.int64(), pa.int64(), pa.binary()
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)] or [pa.array([], kind) for kind in types]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(of_text, ["doc", "version"], "left").select("doc_id", "text", "runs").mapInArrow(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
