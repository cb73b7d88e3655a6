"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs after several learned rotations. A code
is split into substrings, each with its own table. If two codes differ in at
most ``r`` bits, one of their ``m`` substrings differs in at most ``r // m``, so
probing every table that far finds all codes within the radius. Their original
vectors are then ranked by exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import tables, vectors

SHARD_ROWS = 16384
SAMPLE_ROWS = 10_000  # vectors that rotations and radius are learned from, at most
_SUBSTRING = 16       # bits
_COVERED = 0.98       # share of the sample's neighbours within the radius


@dataclass
class Codes:
    """Learned rotations and the search radius in bits."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int

    def of(self, matrix: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        bits = (matrix - self.centre) @ self.rotations > 0
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % _SUBSTRING)))
        return np.packbits(padded, axis=1).view(np.uint16)


def _rotation(points: np.ndarray, rng: np.random.Generator, steps: int = 15) -> np.ndarray:
    """Rotation whose signs lie close to the rotated points."""
    turn = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(points.T @ np.sign(points @ turn))
        turn = left @ right
    return turn


def learn(sample: np.ndarray, k: int, least_bits: int = 256, seed: int = 3) -> Codes:
    """Fit codes; the radius covers nearly all true neighbours within the sample.

    Neighbours in all data are nearer than those in a sample of it, so the
    radius is on the safe side.
    """
    rng = np.random.default_rng(seed)
    centre = sample.mean(0)
    points = sample - centre
    turns = [_rotation(points, rng) for _ in range(-(-least_bits // sample.shape[1]))]
    codes = Codes(centre, np.concatenate(turns, axis=1), 0)
    asked = np.arange(0, len(sample), max(1, len(sample) // 300))
    made, apart = codes.of(sample), []
    norms = (points ** 2).sum(1)
    for q in asked:
        away = norms - 2 * points @ points[q]
        away[q] = np.inf
        near = np.argsort(away)[:min(k, len(sample) - 1)]
        apart.append(np.bitwise_count(made[near] ^ made[q]).sum(1, dtype=np.int64))
    apart = np.concatenate(apart)
    codes.radius = int(np.quantile(apart, _COVERED, method="higher")) if len(apart) else made.shape[1] * 16
    return codes


class MultiIndex:
    """One table per substring over the codes of a shard."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, codes: Codes, k: int) -> None:
        self.ids, self.matrix, self.codes, self.k = ids, matrix, codes, k
        self.made = codes.of(matrix)
        self.tables = []
        for part in self.made.T:
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.tables.append((values, np.append(starts, len(part)), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.ids), bool)
        for own, (values, starts, order) in zip(code, self.tables):
            near = np.flatnonzero(np.bitwise_count(values ^ own) <= radius // len(self.tables))
            sizes = starts[near + 1] - starts[near]
            places = np.repeat(starts[near] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
            found[order[places]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.made[rows] ^ code).sum(1, dtype=np.int64) <= radius]

    def __call__(self, ids: np.ndarray, matrix: np.ndarray, bounds: np.ndarray):
        asked, found, scores = [], [], []
        for q, code in enumerate(self.codes.of(matrix)):
            # Widen until there are enough candidates, so isolated vectors get theirs too.
            radius, enough = self.codes.radius, min(self.k, len(self.ids) - 1)
            while True:
                rows = self.within(code, radius)
                rows = rows[self.ids[rows] != ids[q]]
                if len(rows) >= enough or radius >= 16 * len(code):
                    break
                radius += len(code)
            away = np.sqrt(((self.matrix[rows] - matrix[q]) ** 2).sum(1))
            best = np.lexsort((self.ids[rows], away))[:self.k]
            asked.append(np.full(len(best), q))
            found.append(self.ids[rows[best]])
            scores.append(away[best])
        return np.concatenate(asked), np.concatenate(found), np.concatenate(scores)


def nearest(embeddings: DataFrame, k: int = 10, every: int = 100, vec_id: str = "vec_id",
            vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """About the ``k`` nearest vectors for every id divisible by ``every``.

    Returns ``query_id, rank, vec_id, score`` with the exact Euclidean distance
    as score, ties to the smaller id. Vectors that are null, zero or hold null
    or non-finite components take no part, nor do null ids; rows sharing an id
    count once. Rotations and radius are learned from at most ``SAMPLE_ROWS``
    vectors; all vectors are indexed.
    """
    rows = vectors.usable(embeddings, vec_id, vector).where(F.exists("vector", lambda x: x != 0))
    shards = max(1, -(-rows.count() // shard_rows))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    by_length: dict[int, list] = {}
    for value in sample["vector"].to_pylist():
        by_length.setdefault(len(value), []).append(value)
    learned = {length: learn(np.array(values), k) for length, values in by_length.items()}

    def build(ids: np.ndarray, matrix: np.ndarray) -> MultiIndex:
        codes = learned.get(matrix.shape[1]) or learn(matrix, k)
        return MultiIndex(ids, matrix, codes, k)

    queries = rows.where(F.col("vec_id") % every == 0).withColumn("bound", F.lit(0.0))
    everywhere = F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))
    return vectors.ranked(vectors.search(rows, queries, shards, everywhere, build), k, False)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest embeddings for a hundredth of all embeddings."""
    return nearest(tables.read(spark, tables_dir, "embeddings"))
