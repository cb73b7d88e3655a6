"""Exact search for the largest inner products with a ball tree per shard.

A tree node holds a centre and a radius, which bound the inner product of a
query with every vector below it. Nodes are visited in order of that bound
until it falls below the query's k-th best score so far. A first pass over one
shard gives each query such a score, which it takes along to all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import tables, vectors
from eventlens.storage import store

SHARD_ROWS = 8192
_LEAF_ROWS = 256
_EXACT = float(1 << 53)  # whole numbers below are exact in double precision


class BallTree:
    """Ball tree over whole-number vectors."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int) -> None:
        self.ids, self.matrix, self.k = ids, matrix, k
        self.nodes: list[tuple] = []  # centre, radius, children or rows
        self.largest = float(np.abs(matrix).max(initial=0))
        self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> int:
        points = self.matrix[rows]
        centre = points.mean(0)
        away = np.linalg.norm(points - centre, axis=1)
        node = len(self.nodes)
        self.nodes.append(None)
        if len(rows) <= _LEAF_ROWS or not away.any():
            order = np.argsort(self.ids[rows])
            below, leaf = (self.ids[rows[order]], points[order]), True
        else:
            one = points[away.argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            order = np.argsort(points @ (other - one), kind="stable")
            half = len(rows) // 2
            below, leaf = (self._grow(rows[order[:half]]), self._grow(rows[order[half:]])), False
        self.nodes[node] = (centre, away.max() * (1 + 1e-9), np.linalg.norm(centre), below, leaf)
        return node

    def _bound(self, node: int, query: np.ndarray, length: float) -> float:
        centre, radius, size, _, _ = self.nodes[node]
        return query @ centre + length * (radius + 1e-9 * size) + 1e-6

    def best(self, own: int, query: np.ndarray, least: float) -> list[tuple[int, int]]:
        """Up to k pairs (score, -id) that reach ``least``, without the id ``own``."""
        length = float(np.linalg.norm(query))
        exact = self.largest * np.abs(query).max(initial=0) * len(query) < _EXACT
        found: list[tuple[int, int]] = []
        open_nodes = [(-self._bound(0, query, length), 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if -bound < least:
                break
            below, leaf = self.nodes[node][3:]
            if not leaf:
                for child in below:
                    reach = self._bound(child, query, length)
                    if reach >= least:
                        heapq.heappush(open_nodes, (-reach, child))
                continue
            ids, points = below
            scores = points @ query if exact else points.astype(np.int64) @ query.astype(np.int64)
            for at in np.flatnonzero((scores >= least) & (ids != own)):
                pair = (int(scores[at]), -int(ids[at]))
                if len(found) < self.k:
                    heapq.heappush(found, pair)
                elif pair > found[0]:
                    heapq.heapreplace(found, pair)
            if len(found) == self.k:
                least = max(least, found[0][0])
        return found

    def __call__(self, ids: np.ndarray, matrix: np.ndarray, bounds: np.ndarray):
        hits = [(q, -i, s) for q in range(len(ids))
                for s, i in self.best(ids[q], matrix[q], bounds[q])]
        table = np.array(hits, dtype=np.int64).reshape(-1, 3)
        return table[:, 0], table[:, 1], table[:, 2]


def top_products(embeddings: DataFrame, k: int = 5, every: int = 50, scale: int = 256,
                 vec_id: str = "vec_id", vector: str = "embedding",
                 shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` largest inner products for every id divisible by ``every``.

    Components are turned into ``floor(scale * x)``. Returns ``query_id, rank,
    vec_id, score``; ties go to the smaller id, and fewer than ``k`` rows come
    back where there are fewer candidates. Vectors with null or non-finite
    components take no part, nor do null ids; rows sharing an id count once.
    Scores must fit in a long.
    """
    whole = vectors.usable(embeddings, vec_id, vector).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    shards = max(1, -(-whole.count() // shard_rows))
    queries = whole.where(F.col("vec_id") % every == 0).withColumn("bound", F.lit(float("-inf")))

    def build(ids: np.ndarray, matrix: np.ndarray) -> BallTree:
        return BallTree(ids, matrix, k)

    own = vectors.home(shards)
    first = store(vectors.search(whole, queries, shards, F.array(own), build), "first-shard")
    reached = (first.groupBy("query_id").agg(F.min("score").alias("_least"), F.count("*").alias("_n"))
               .where(F.col("_n") == k))
    informed = (queries.drop("bound").join(reached, F.col("vec_id") == F.col("query_id"), "left")
                .withColumn("bound", F.coalesce("_least", F.lit(float("-inf")))))
    others = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), F.array(own))
    rest = vectors.search(whole, informed, shards, others, build)
    return vectors.ranked(first.union(rest).withColumn("score", F.col("score").cast("long")), k, True)


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five largest inner products for a fiftieth of all embeddings."""
    return top_products(tables.read(spark, tables_dir, "embeddings"))
