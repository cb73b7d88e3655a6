"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.storage import store


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node, as ``(node, root)``.

    ``edges`` has the long columns ``a`` and ``b``. Large-star and small-star
    steps alternate until nothing changes: each hangs the neighbours of a node
    on the smallest one, so the number of rounds grows with the logarithm of a
    component's length. Roots themselves are not listed.
    """
    forest = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    forest = store(forest.distinct(), "edges")
    before = None
    while True:
        state = forest.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return forest.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = forest.union(forest.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "_least").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("_least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("_least").alias("b"))))
                         .alias("e")).select("e.a", "e.b").where("a != b"))
        forest = store(small.distinct(), "edges")
