"""Clustering around centroids with dot products counted on bit planes.

Components become whole numbers. Each bit of the 64 components of a vector is
packed into one 64-bit word, its plane. The dot product of two vectors is then the
sum over pairs of planes of the number of bits they share, times the weights of
both planes, the highest plane's weight being negative. All results are exact.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import tables, vectors
from eventlens.storage import store

WIDTH = 64       # components, one for each bit of a word
_MOST_PLANES = 28  # so that every squared distance fits in a long
_BLOCK_ROWS = 4096


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """One word per row and plane from whole numbers in two's complement."""
    out = np.empty((len(values), planes), np.uint64)
    for plane in range(planes):
        bits = (values >> plane & 1).astype(np.uint8)
        out[:, plane] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def _bits(words: np.ndarray) -> np.ndarray:
    """The bits of packed rows, as (row, plane, component)."""
    spread = np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1, bitorder="little")
    return spread.reshape(len(words), -1, WIDTH)


def plane_weights(planes: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all packed rows of ``left`` with all of ``right``."""
    weights = plane_weights(left.shape[1])
    out = np.zeros((len(left), len(right)), np.int64)
    for i, one in enumerate(weights):
        for j, other in enumerate(weights):
            out += np.bitwise_count(left[:, i, None] & right[None, :, j]) * (one * other)
    return out


def squared_lengths(words: np.ndarray) -> np.ndarray:
    weights = plane_weights(words.shape[1])
    out = np.zeros(len(words), np.int64)
    for i, one in enumerate(weights):
        for j, other in enumerate(weights):
            out += np.bitwise_count(words[:, i] & words[:, j]) * (one * other)
    return out


def _nearest(words: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and the squared distance to it."""
    away = squared_lengths(centroids) - 2 * dot_products(words, centroids)
    cluster = away.argmin(axis=1)  # the first of equals
    return cluster, away[np.arange(len(words)), cluster] + squared_lengths(words)


def _words(batch: pa.RecordBatch, planes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, len(batch), _BLOCK_ROWS):
        part = batch.slice(start, _BLOCK_ROWS)
        yield part, part["planes"].flatten().to_numpy().view(np.uint64).reshape(-1, planes)


def _packed(embeddings: DataFrame, vec_id: str, vector: str, scale: int) -> tuple[DataFrame, int]:
    """Ids and planes of all usable vectors, and the number of planes (0 without vectors)."""
    usable = (embeddings.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
              .where(vectors.is_finite("vector") & (F.size("vector") == WIDTH)))
    low, high = usable.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if low is None:
        return usable, 0
    ends = [math.floor(low * scale), math.floor(high * scale)]
    planes = 1 + max((end if end >= 0 else ~end).bit_length() for end in ends)
    if planes > _MOST_PLANES:
        raise ValueError(f"scaled components from {ends[0]} to {ends[1]} are too large for exact distances")

    @F.arrow_udf("array<bigint>")
    def planes_of(rows: pa.Array) -> pa.Array:
        values = np.floor(rows.flatten().to_numpy().reshape(-1, WIDTH) * scale).astype(np.int64)
        words = pack(values, planes).view(np.int64).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(words) + 1, planes), pa.int32()), pa.array(words))

    return store(usable.select("vec_id", planes_of("vector").alias("planes")), "planes"), planes


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size and componentwise sum of each cluster's vectors in one partition."""
    planes = centroids.shape[1]
    size = np.zeros(len(centroids), np.int64)
    set_bits = np.zeros((len(centroids), planes * WIDTH))
    for batch in batches:
        for _, words in _words(batch, planes):
            member = _nearest(words, centroids)[0] == np.arange(len(centroids))[:, None]
            size += member.sum(axis=1)
            set_bits += member.astype(np.float64) @ _bits(words).reshape(len(words), -1)
    total = np.tensordot(set_bits.astype(np.int64).reshape(-1, planes, WIDTH), plane_weights(planes), (1, 0))
    yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids), dtype=np.int32), "size": size, "total": list(total)})


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, words in _words(batch, centroids.shape[1]):
            cluster, distance = _nearest(words, centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": part["vec_id"], "cluster": cluster.astype(np.int32), "distance": distance})


def cluster(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign vectors of 64 components, turned into ``floor(scale * x)``, to centroids.

    The centroids start as the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``. Each round assigns all vectors to the nearest centroid, ties
    to the smaller number, and moves it to the rounded-down mean of its vectors;
    centroids without vectors stay.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid_sha256``. Vectors
    that are null, of another length, or hold null or non-finite components are left
    out. Repeated rows count each time. Rows with a null id are assigned too, but start
    a cluster only where ids run out. With fewer vectors than ``clusters`` each starts
    one. An empty table gives no rows.
    """
    packed, planes = _packed(embeddings, vec_id, vector, scale)
    if not planes:
        return packed.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                                       "inertia long, centroid_sha256 string")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    words = np.array([r.planes for r in first], np.int64).view(np.uint64)
    values = np.tensordot(_bits(words).astype(np.int64), plane_weights(planes), (1, 0))
    for _ in range(rounds):
        sums = packed.mapInArrow(lambda b, c=pack(values, planes): _sums(b, c), "cluster int, size long, total array<long>")
        moved = sums.groupBy("cluster").agg(F.sum("size").alias("size"),
                                            F.array(*[F.sum(F.col("total")[i]) for i in range(WIDTH)]).alias("total"))
        for row in moved.where("size > 0").collect():  # one row per cluster
            values[row.cluster] = [total // row["size"] for total in row.total]
    found = store(packed.mapInArrow(lambda b, c=pack(values, planes): _assigned(b, c),
                                    "vec_id long, cluster int, distance long"), "clusters")
    inertia = [0] * len(values)
    for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect():
        inertia[row.cluster] = row.total
    digests = [hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for v in values.tolist()]

    def of_cluster(items: list) -> Column:
        return F.array(*map(F.lit, items))[F.col("cluster")]

    return found.withColumns({"cluster_inertia": of_cluster(inertia).cast("long"), "inertia": F.lit(sum(inertia)).cast("long"),
                              "centroid_sha256": of_cluster(digests)})


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return cluster(tables.read(spark, tables_dir, "embeddings"))
