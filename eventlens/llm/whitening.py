"""Whitened leading components of embeddings, from exact sums.

Components become whole numbers, so their sums and products over all distinct
vectors are exact, and so is the covariance times the squared number of vectors.
Its eigenvalues and eigenvectors come from :mod:`eventlens.llm.eigen`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import tables, vectors
from eventlens.llm.eigen import leading_pairs

_LIMB = 20            # bits; products of two limbs add up exactly in doubles
_BLOCK_ROWS = 4096    # for so many rows
_LONG_MOST = (1 << 63) - 1


@dataclass
class Whitening:
    """What is learned from the distinct vectors."""

    scale: int
    vectors: int              # how many
    sums: list[int]           # by dimension
    directions: np.ndarray    # unit eigenvectors of the covariance, one in each column
    variances: np.ndarray     # along them
    explained: np.ndarray     # their shares of the whole variance
    identity_error: float     # largest entry of the whitened covariance less the identity


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, shorter ones followed by zeros."""
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size.max(initial=0)), column.type.value_type.to_pandas_dtype())
    out[np.arange(out.shape[1]) < size[:, None]] = column.flatten().to_numpy()
    return out


def _products(whole: np.ndarray) -> np.ndarray:
    """``whole.T @ whole`` in Python integers, by limbs that doubles multiply exactly."""
    limbs = []
    while np.abs(whole).max(initial=0) >> _LIMB:
        limbs.append((whole & ((1 << _LIMB) - 1)).astype(np.float64))
        whole = whole >> _LIMB
    limbs.append(whole.astype(np.float64))
    total = np.zeros((whole.shape[1],) * 2, object)
    for i, one in enumerate(limbs):
        for j, other in enumerate(limbs):
            total += (one.T @ other).astype(np.int64).astype(object) * (1 << _LIMB * (i + j))
    return total


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products for one partition; a leading 1 in every vector adds sums and count."""
    total = np.zeros((1, 1), object)
    for batch in batches:
        whole = _matrix(batch["whole"])
        for start in range(0, len(whole), _BLOCK_ROWS):
            block = whole[start:start + _BLOCK_ROWS]
            part = _products(np.column_stack([np.ones(len(block), np.int64), block]))
            if len(part) > len(total):
                part, total = total, part
            total[:len(part), :len(part)] += part
    i, j = np.triu_indices(len(total))
    yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "value":
                                      pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))})


def _whole(embeddings: DataFrame, vector: str, scale: int):
    """Scaled components as longs."""
    return F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))


def fit(embeddings: DataFrame, components: int = 4, scale: int = 256, vector: str = "embedding") -> Whitening:
    """Learn up to ``components`` directions from every distinct vector, counted once.

    Only sums leave the tasks: as many numbers as the covariance has, added up by Spark.
    """
    spark = embeddings.sparkSession
    distinct = embeddings.where(vectors.is_finite(vector)).select(_whole(embeddings, vector, scale).alias("whole")).distinct()
    rows = (distinct.mapInArrow(_moments, "i int, j int, value decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("value").alias("value")).collect())
    size = 1 + max((r.j for r in rows), default=0)
    total = np.zeros((size, size), object)
    for r in rows:
        total[r.i, r.j] = total[r.j, r.i] = int(r.value)
    count, sums = total[0, 0], total[0, 1:]
    scatter = count * total[1:, 1:] - sums[:, None] * sums
    pairs = leading_pairs(spark, scatter, components)
    directions = np.array([p.vector for p in pairs]).reshape(len(pairs), size - 1).T
    variances = np.array([float(p.value / count ** 2) for p in pairs])
    # Measured with the rounded directions and variances that rows will meet.
    exact = np.array([[int(Fraction(x) * (1 << 120)) for x in p.vector] for p in pairs], object).reshape(len(pairs), size - 1)
    covariance = np.array([[float(Fraction(int(a @ scatter @ b), count ** 2 << 240)) for b in exact] for a in exact]).reshape(len(pairs), len(pairs))
    spread = np.sqrt(variances)
    error = np.abs(covariance / np.outer(spread, spread) - np.eye(len(pairs))).max(initial=0.0)
    return Whitening(scale, count, sums.tolist(), directions, variances, np.array([float(p.share) for p in pairs]), float(error))


def _deviations(whole: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Squared distances from the mean times the squared count; null beyond a long."""
    reach = count * int(np.abs(whole).max(initial=0)) + max(map(abs, sums), default=0)
    if reach * reach * len(sums) <= _LONG_MOST:
        away = count * whole - np.array(sums, np.int64)
        return (away * away).sum(axis=1).tolist()
    away = count * whole.astype(object) - np.array(sums, object)
    return [int(x) if x <= _LONG_MOST else None for x in (away * away).sum(axis=1)]


def whiten(embeddings: DataFrame, model: Whitening, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component, with its whitened value.

    Returns ``vec_id, component`` (from 1, by falling variance), ``n`` (distinct vectors
    fitted), ``deviation`` (sum over dimensions of the squared difference between n times
    the vector and the sum of all), ``whitened``, ``explained`` and ``identity_error``.

    Vectors that are null or hold null or non-finite components are left out. Missing
    components at the end of shorter vectors count as zeros. Repeated rows repeat their
    result. Directions without variance can't be whitened and give no rows, so neither
    does a table with fewer than two distinct vectors. A deviation too large for a long is null.
    """
    mean = np.array([float(Fraction(s, model.vectors)) for s in model.sums])
    turn = model.directions / np.sqrt(model.variances)
    dimensions, count, sums = len(model.sums), model.vectors, model.sums

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def project(rows: pa.Array) -> pa.Array:
        whole = _matrix(rows)
        whole = np.pad(whole, ((0, 0), (0, dimensions - whole.shape[1])))
        out = (whole - mean) @ turn
        starts = pa.array(np.arange(0, out.size + 1, max(1, out.shape[1]))[:len(rows) + 1], pa.int32())
        return pa.StructArray.from_arrays([pa.array(_deviations(whole, count, sums), pa.int64()),
                                           pa.ListArray.from_arrays(starts, pa.array(out.ravel()))], ["deviation", "whitened"])

    if not len(model.variances):
        embeddings = embeddings.limit(0)
    explained = F.array(*map(F.lit, model.explained.tolist() or [0.0]))
    return (embeddings.where(vectors.is_finite(vector))
            .select(F.col(vec_id).alias("vec_id"), project(_whole(embeddings, vector, model.scale)).alias("made"))
            .select("vec_id", "made.deviation", F.posexplode("made.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    embeddings = tables.read(spark, tables_dir, "embeddings")
    return whiten(embeddings, fit(embeddings))
