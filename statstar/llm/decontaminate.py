"""Benchmark passages in training texts, found by spaced seeds and checked word by word.

A seed is a mask over consecutive words that ignores some of them, so a passage
still hits when words under the gaps were replaced.  The masks below hit every
window of ``WINDOW`` words of which any two differ.  Hashes of the benchmark's
masked words are joined to those of the texts; around each hit the texts are laid
over each other, and every window with enough equal words counts.

The benchmark is compared in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
SIMILARITY = 0.8
MASKS = ("111111", "11001010011")
BLOCK_WORDS = 500_000

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of letters, digits and anything beyond ASCII, A-Z lower-cased."""
    return _WORDS.findall((text or "").encode().lower())


def _numbers(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _seed_hashes(numbers: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the mask, at each place where it fits."""
    n = len(numbers) - len(mask) + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k, sign in enumerate(mask):
        if sign == "1" and n > 0:
            total = (total + numbers[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


class PassageIndex:
    """Seeds of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self._items = [(item, _numbers(words)) for item, text in items if (words := words_of(text))]
        # Items shorter than a window must occur whole.
        short = {len(numbers) for _, numbers in self._items if len(numbers) < WINDOW}
        self._masks = {"1" * n for n in short} | set(MASKS)
        self._seeds: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for mask in sorted(self._masks):
            found = [
                (seed, k, at) for k, (_, numbers) in enumerate(self._items)
                if (len(numbers) == len(mask) if len(numbers) < WINDOW else mask in MASKS)
                for at, seed in enumerate(_seed_hashes(numbers, mask).tolist())
            ]
            if found:
                found.sort()
                hashes, item, at = zip(*found)
                self._seeds[mask] = np.array(hashes, np.uint64), np.array(item), np.array(at)
        self._marked = np.zeros(1 << 22, bool)
        for hashes, _, _ in self._seeds.values():
            self._marked[hashes >> np.uint64(42)] = True

    def passages(self, numbers: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Passages in texts whose words follow each other in ``numbers``; ``ends`` are their ends.

        Gives text number, item id, first word in the text, words and share of equal words.
        """
        tried = set()
        for mask, (hashes, items, places) in self._seeds.items():
            seeds = _seed_hashes(numbers, mask)
            hits = np.flatnonzero(self._marked[seeds >> np.uint64(42)])
            low, high = np.searchsorted(hashes, seeds[hits]), np.searchsorted(hashes, seeds[hits], side="right")
            for hit, first, last in zip(hits[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
                text = int(np.searchsorted(ends, hit, side="right"))
                for k in range(first, last):
                    tried.add((text, int(items[k]), hit - int(places[k])))
        spans = defaultdict(dict)
        for text, item, offset in sorted(tried):
            start = int(ends[text - 1]) if text else 0
            for first, last, share in self._windows(numbers, start, int(ends[text]), self._items[item][1], offset):
                spans[text, item][first - start, last - start] = share
        for (text, item), found in spans.items():
            # Repeated words match at several offsets, which makes one passage.
            joined = []
            for (first, last), share in sorted(found.items()):
                if joined and first < joined[-1][1]:
                    start, end, best = joined[-1]
                    joined[-1] = start, max(end, last), max(best, share)
                else:
                    joined.append((first, last, share))
            for first, last, share in joined:
                yield text, self._items[item][0], first, last - first, share

    @staticmethod
    def _windows(numbers, start, end, item, offset) -> Iterator[tuple[int, int, float]]:
        """Runs of overlapping windows with enough equal words, the item laid at ``offset``."""
        low, high = max(start, offset), min(end, offset + len(item))
        width = min(WINDOW, len(item))
        if high - low < width:
            return
        equal = np.concatenate([[0], np.cumsum(numbers[low:high] == item[low - offset : high - offset])])
        needed = width if len(item) < WINDOW else SIMILARITY * width
        good = np.flatnonzero(equal[width:] - equal[:-width] >= needed)
        for run in np.split(good, np.flatnonzero(np.diff(good) > width) + 1) if len(good) else []:
            first, last = int(run[0]), int(run[-1]) + width
            yield low + first, low + last, float((equal[last] - equal[first]) / (last - first))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in blocks of about BLOCK_WORDS words."""
    held, size = [], 0
    for row in benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text").toLocalIterator():
        held.append(tuple(row))
        size += len(row.text) // 5
        if size >= BLOCK_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _holds_none(index: Broadcast) -> Callable[[str], Column]:
    """Whether a text column holds no passage of an index."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        numbers = (_numbers(words_of(text)) for text in texts)
        return pd.Series([not any(index.value.passages(text, np.array([len(text)]))) for text in numbers])

    return clean


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which ``benchmark_passages`` finds nothing, unchanged."""
    for block in _blocks(benchmark):
        docs = docs.where(_holds_none(docs.sparkSession.sparkContext.broadcast(PassageIndex(block)))("text"))
    return docs


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of benchmark items in documents.

    Columns: doc_id, item_id, first_word, n_words (place in the document, in words
    from 0) and similarity.  A passage is a run of windows of ``WINDOW`` words, at
    least ``SIMILARITY`` of them equal in place; shorter items must occur whole.
    Passages of one document and item don't overlap; those that would are joined
    and keep the greatest similarity.  Null and empty texts and items have none, and
    repeated documents each have their own rows.
    """
    spark = docs.sparkSession
    columns = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    result = None
    for block in _blocks(benchmark):
        index = spark.sparkContext.broadcast(PassageIndex(block))

        def search(batches, index=index):
            for batch in batches:
                for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                    ids = part.column(0).to_pylist()
                    texts = [_numbers(words_of(text)) for text in part.column(1).to_pylist()]
                    found = index.value.passages(np.concatenate(texts), np.cumsum([len(text) for text in texts]))
                    rows = [(ids[text], *rest) for text, *rest in found]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(column) for column in zip(*rows)], ["doc_id", "item_id", "first_word", "n_words", "similarity"]
                        )

        found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, columns)
        result = found if result is None else result.union(found)
    return spark.createDataFrame([], columns) if result is None else result
