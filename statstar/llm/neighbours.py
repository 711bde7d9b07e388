"""Approximate nearest neighbours by learned partitions.

On a bounded sample, a neighbour graph is cut into partitions of equal size with
few edges between them, and a small network learns to tell a vector's partition.
The network then places every vector in its most likely partition and sends each
query to as many likely partitions as the sample needed for the aimed recall.
There, exact inner products rank the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
SAMPLE = 10_000
PARTITIONS = 32
RECALL = 0.97
BLOCK_ROWS = 20_000  # vectors, and queries, that one task compares at a time


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest inner products of each query, in no order."""
    rows = range(0, len(queries), 100)
    return np.concatenate([np.argpartition(-(queries[r : r + 100] @ vectors.T), k - 1, axis=1)[:, :k] for r in rows])


def cut_graph(neighbours: np.ndarray, parts: int) -> np.ndarray:
    """Part of each node: parts of equal size, found by halving along slowly varying values.

    Values that are averaged over neighbours again and again differ least within
    dense regions, so a cut at their median crosses few edges.
    """
    pick, part = np.random.default_rng(0), np.zeros(len(neighbours), int)
    while part.max() + 1 < parts:
        values = pick.normal(size=len(part))
        same = part[neighbours] == part[:, None]
        for _ in range(60):
            pulled = np.zeros(len(part))
            np.add.at(pulled, neighbours, same * values[:, None])
            values = values + (values[neighbours] * same).sum(axis=1) + pulled
            mean = np.bincount(part, values) / np.bincount(part)
            values -= mean[part]
            values /= np.sqrt(np.bincount(part, values**2) / np.bincount(part) + 1e-30)[part]
        order = np.lexsort((values, part))
        rank = np.empty(len(part), int)
        starts = np.searchsorted(part[order], np.arange(part.max() + 1))
        rank[order] = np.arange(len(part)) - starts[part[order]]
        part = 2 * part + (2 * rank >= np.bincount(part)[part])
    return part


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that rates how likely each partition holds a vector."""

    hidden: np.ndarray
    out: np.ndarray
    probes: int

    def ranking(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The most likely partitions of each vector, likeliest first."""
        return np.argsort(-(_hidden(vectors, self.hidden) @ self.out), axis=1, kind="stable")[:, :probes]


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def _hidden(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return _with_one(np.maximum(_with_one(vectors / length) @ weights, 0))


def fit_router(sample: np.ndarray, partitions: int = PARTITIONS, recall: float = RECALL, width: int = 256) -> Router:
    """Cut the sample's neighbour graph, learn its parts, and choose how many to probe."""
    k = min(NEIGHBOURS, len(sample) - 1)
    parts = 1
    while 2 * parts <= partitions and len(sample) >= 4 * parts * NEIGHBOURS:
        parts *= 2
    pick = np.random.default_rng(1)
    hidden = pick.normal(size=(sample.shape[1] + 1, width)) * np.sqrt(2 / (sample.shape[1] + 1)) * 2
    if parts == 1:
        return Router(hidden, np.zeros((width + 1, 1)), 1)
    near = _nearest(sample, sample, k + 1)
    part = cut_graph(near, parts)
    out = np.zeros((width + 1, parts))
    moments = [np.zeros_like(x) for x in (hidden, out, hidden, out)]
    unit = _with_one(sample / np.linalg.norm(sample, axis=1, keepdims=True))
    for step in range(1, 1501):  # Adam on the cross-entropy
        rows = pick.integers(0, len(sample), 256)
        inner = _with_one(np.maximum(unit[rows] @ hidden, 0))
        rated = inner @ out
        chance = np.exp(rated - rated.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(256), part[rows]] -= 1
        back = (chance @ out.T)[:, :-1] * (inner[:, :-1] > 0)
        for at, (weights, slope) in enumerate(((hidden, unit[rows].T @ back / 256), (out, inner.T @ chance / 256))):
            moments[at] += 0.1 * (slope - moments[at])
            moments[at + 2] += 0.01 * (slope**2 - moments[at + 2])
            weights -= 0.003 * (moments[at] / (1 - 0.9**step)) / (np.sqrt(moments[at + 2] / (1 - 0.99**step)) + 1e-8)
    router = Router(hidden, out, parts)
    # The place of each neighbour's partition in the ranking of the query's.
    ranking, home = router.ranking(sample, parts), router.ranking(sample, 1)[:, 0]
    place = np.argsort(ranking, axis=1)
    needed = place[np.arange(len(sample))[:, None], home[near]].ravel()
    return Router(hidden, out, int(np.quantile(needed, recall, method="higher")) + 1)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _fitted(vectors: DataFrame, count: int, length: int, sample: int) -> Router:
    """A router for all vectors, learned from at most ``sample`` of them within one task."""
    # Slightly fewer are drawn, so that the limit, which picks any rows, has none to drop.
    share = int(min(1, 0.95 * sample / count) * (1 << 30))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share).select("vec_id", "vector").limit(sample)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        router = fit_router(np.stack(rows.sort_values("vec_id", kind="stable")["vector"]))
        return pd.DataFrame({"hidden": [router.hidden.ravel()], "out": [router.out.ravel()], "probes": [router.probes]})

    learned = drawn.groupBy().applyInPandas(fit, "hidden array<double>, out array<double>, probes int").first()
    hidden = np.reshape(learned.hidden, (length + 1, -1))
    return Router(hidden, np.reshape(learned.out, (hidden.shape[1] + 1, -1)), learned.probes)


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of ``vectors`` for each query but itself; ties go to smaller ids."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if not len(queries) or not len(vectors):
        return found[0]
    ids, matrix = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"])
    for start in range(0, len(queries), 256):
        part = queries.iloc[start : start + 256]
        rated = np.stack(part["vector"]) @ matrix.T
        rated[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
        last = -np.partition(-rated, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        for query, vector, row, least in zip(part["vec_id"], part["vector"], rated, last):
            # Products may differ in the last digits by their place in the matrix; these do not.
            chosen = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least))) & (row > -np.inf))
            exact = (matrix[chosen] * vector).sum(axis=1)
            order = np.lexsort((ids[chosen], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[chosen][order], "score": exact[order]}))
    return pd.concat(found[1:])


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, sample: int = SAMPLE) -> DataFrame:
    """The k vectors with the largest inner product for each query row.

    ``vectors`` holds (vec_id, embedding); ``queries`` picks the query rows among them.
    Columns: query_id, rank (from 1), vec_id, score; ties go to smaller ids, and a
    query is no neighbour of its own.  Vectors that are null or zero, hold null or
    non-finite components, or lack the most common length take no part.
    """
    spark = vectors.sparkSession
    columns = "query_id long, vec_id long, score double"
    usable = vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), queries.alias("query")
    )
    common = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == common.length)
    router = _fitted(usable, common["count"], common.length, sample)

    @F.pandas_udf("array<int>")
    def likely(column: pd.Series) -> pd.Series:
        return pd.Series(list(router.ranking(np.stack(column), router.probes).astype(np.int32)))

    placed = usable.withColumn("parts", likely("vector"))
    homes = placed.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    asked = placed.where("query").select("vec_id", "vector", F.explode("parts").alias("part"))
    # Partitions are cut into blocks of vectors and of queries, so that none is too large for a task.
    blocks = lambda table: F.create_map(*[F.lit(x) for row in table.groupBy("part").count().collect() for x in (row[0], -(-row[1] // BLOCK_ROWS))] or [F.lit(-1), F.lit(1)])
    of_homes, of_asked = blocks(homes), blocks(asked)
    every = lambda counts: F.explode(F.sequence(F.lit(0), F.coalesce(counts[F.col("part")], F.lit(1)) - 1))
    own = lambda counts: F.pmod(F.xxhash64("vec_id"), counts[F.col("part")]).cast("int")
    left = asked.withColumn("query_block", own(of_asked)).withColumn("block", every(of_homes))
    right = homes.withColumn("block", own(of_homes)).withColumn("query_block", every(of_asked))

    def search(own_queries: pd.DataFrame, own_vectors: pd.DataFrame) -> pd.DataFrame:
        return _best(own_queries, own_vectors, k)

    keys = ["part", "block", "query_block"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, columns)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
