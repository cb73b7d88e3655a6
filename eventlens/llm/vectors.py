"""Search sets of query vectors against shards of all vectors.

Vectors are dealt over shards of bounded size. A task takes one shard after
another: it first reads the shard's vectors and indexes them, then streams the
queries past the index, so it never holds more than a shard and one batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.storage import store

# Given ids and a matrix of vectors, returns a function from query ids, their
# matrix and bounds to arrays (query number, vector id, score).
Index = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(embeddings: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Finite vectors as ``(vec_id, vector)`` in double precision.

    Rows with a null id, a null, empty or non-finite vector are left out. Of rows that
    share an id, the smallest vector counts.
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (embeddings.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & finite)
            .groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(F.min(value).alias("vector")))
    return store(rows, "vectors")


def _matrix(batches: list[pa.RecordBatch]) -> np.ndarray:
    flat = np.concatenate([b["vector"].flatten().to_numpy() for b in batches])
    return flat.reshape(sum(map(len, batches)), -1)


def _column(batches: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([b[name].to_numpy(zero_copy_only=False) for b in batches])


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with the same shard and kind of row."""
    shard, kind = batch["shard"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero((shard[1:] != shard[:-1]) | (kind[1:] != kind[:-1])) + 1
    for a, b in zip([0, *cuts], [*cuts, len(batch)]):
        yield batch.slice(a, b - a)


def _stream(batches: Iterator[pa.RecordBatch], build: Callable[[np.ndarray, np.ndarray], Index]):
    shard, held, index = None, [], None
    for batch in batches:
        for run in _runs(batch) if len(batch) else ():
            if run["shard"][0].as_py() != shard:
                shard, held, index = run["shard"][0].as_py(), [], None
            if not run["is_query"][0].as_py():
                held.append(run)
                continue
            if index is None:
                if not held:
                    continue
                index, held = build(_column(held, "vec_id"), _matrix(held)), [True]
            ids = _column([run], "vec_id")
            query, found, score = index(ids, _matrix([run]), _column([run], "bound"))
            yield pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": found,
                                              "score": score.astype(np.float64)})


def search(vectors: DataFrame, queries: DataFrame, shards: int, targets: Column,
           build: Callable[[np.ndarray, np.ndarray], Index]) -> DataFrame:
    """What the shards find for the queries, as ``(query_id, vec_id, score)``.

    ``targets`` is an array of the shard numbers that a query visits; queries
    have a ``bound`` column. Only vectors of the query's length are searched.
    """
    lengths = F.size("vector").cast("long") * shards
    rows = vectors.select((home(shards) + lengths).alias("shard"), F.lit(False).alias("is_query"),
                          "vec_id", "vector", F.lit(0.0).alias("bound"))
    asked = queries.select(F.explode(F.transform(targets, lambda s: s + lengths)).alias("shard"), F.lit(True).alias("is_query"),
                           "vec_id", "vector", "bound")
    return (rows.union(asked).repartition(shards, "shard")
            .sortWithinPartitions("shard", "is_query", "vec_id")
            .mapInArrow(lambda b: _stream(b, build), "query_id long, vec_id long, score double"))


def home(shards: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(shards))


def ranked(found: DataFrame, k: int, descending: bool) -> DataFrame:
    """The best ``k`` rows of each query with their rank, ties to the smaller id."""
    score = F.col("score").desc() if descending else F.col("score").asc()
    order = Window.partitionBy("query_id").orderBy(score, "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def is_finite(vector: str) -> Column:
    """Whether a vector is there and holds neither nulls nor non-finite numbers; true if empty."""
    value = F.col(vector).cast("array<double>")
    bounded = (F.array_min(value) > float("-inf")) & (F.array_max(value) < float("inf"))
    return F.coalesce((F.size(value) == 0) | ((F.size(F.array_compact(value)) == F.size(value)) & bounded), F.lit(False))
