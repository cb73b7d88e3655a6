"""Mix document sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the
mix. Laid end to end in order of size, these expected copies form a line that
starts at one random offset; a document is emitted once for each whole number
its stretch crosses. Neighbours on the line have similar sizes, so the words
taken from a source stay within about one document of its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm import tables
from eventlens.storage import store

WEIGHTS = (3.0, 1.0, 2.0)
# Rows of one source and one size are numbered in this many separate groups.
_GROUPS = 64


def source_targets(sizes: DataFrame, share: float, most: float,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Target words of each source, from rows ``(source, source_size)``.

    ``share`` times all words is split by weight; ``weights`` repeat over the
    sources in code point order, null last. A target stops at ``most`` times
    its source's size and what is over goes to the others by weight. Sources
    that fill up do so in ascending order of (ceiling / weight), so running
    sums in that order give the final level directly.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int"))
    ranked = (sizes.withColumn("_weight", weight)
              .withColumn("_ceiling", most * F.col("source_size"))
              .withColumn("_level", F.col("_ceiling") / F.col("_weight"))
              .withColumn("_left", share * F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("_ceiling").over(before), F.lit(0.0)))
              .withColumn("_open", F.sum("_weight").over(everything)
                          - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
              .withColumn("_fair", F.col("_left") / F.col("_open")))
    level = F.min(F.when(F.col("_fair") <= F.col("_level"), F.struct("_level", "_fair"))).over(everything)
    return ranked.select(
        "source", "source_size",
        F.least("_ceiling", F.coalesce(level["_fair"], F.lit(float("inf"))) * F.col("_weight"))
        .alias("target"))


def _copies(rows: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Whole numbers crossed by each row's stretch of its source's line.

    Places on the line come from running sums over counts per source, size and
    group, so no task ever sorts a whole source.
    """
    ahead = Window.unboundedPreceding, -1
    groups = (rows.groupBy("source", "size", "_group").agg(F.count("*").alias("_docs"))
              .withColumn("_earlier", F.coalesce(F.sum("_docs").over(
                  Window.partitionBy("source", "size").orderBy("_group").rowsBetween(*ahead)), F.lit(0))))
    sizes = (groups.groupBy("source", "size").agg(F.sum("_docs").alias("_docs"))
             .withColumn("_smaller", F.coalesce(F.sum("_docs").over(
                 Window.partitionBy("source").orderBy("size").rowsBetween(*ahead)), F.lit(0))))
    g, s, t = groups.alias("g"), sizes.alias("s"), targets.alias("t")
    starts = (g.join(s, F.col("g.source").eqNullSafe(F.col("s.source")) & (F.col("g.size") == F.col("s.size")))
              .join(t, F.col("g.source").eqNullSafe(F.col("t.source")))
              .select("g.source", "g.size", "g._group", "t.source_size", "t.target",
                      (F.col("g._earlier") + F.col("s._smaller")).alias("_start")).alias("c"))
    place = F.row_number().over(Window.partitionBy("source", "size", "_group").orderBy("doc_id", "row_key"))
    r = rows.withColumn("_place", place).alias("r")
    same = (F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.size") == F.col("c.size"))
            & (F.col("r._group") == F.col("c._group")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("r.source")), F.lit(1 << 20)) / float(1 << 20)
    end = F.col("_start") + F.col("_place")
    crossed = F.floor(expected * end + offset) - F.floor(expected * (end - 1) + offset)
    return r.join(starts, same).select("r.doc_id", "r.row_key", "r.size", "source_size", "target",
                                       crossed.alias("copies"))


def plan_mix(docs: DataFrame, share: float = 1.5, most: float = 2.0,
             weights: tuple[float, ...] = WEIGHTS, seed: int = 17, doc_id: str = "doc_id",
             text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document; one row for each input row.

    Returns ``doc_id, row_key, size, source_size, target, copies``: ``size`` is
    the text's number of words (null text: 0), ``row_key`` a hash of id and
    text. Null sources form one source and null ids are allowed; reruns agree,
    up to which of several rows alike in id and text gets which count. A
    document without words is taken as often as the others of its source. No
    rows give no rows.
    """
    size = F.regexp_count(tables.text_of(text), F.lit(tables.WORD_PATTERN)).cast("long")
    row_key = F.xxhash64(doc_id, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                       row_key.alias("row_key"), size.alias("size"),
                       F.pmod(row_key, F.lit(_GROUPS)).alias("_group"))
    rows = store(rows, "mix-sizes")  # the texts are read once
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return _copies(rows, source_targets(sizes, share, most, weights), seed)


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The mixed documents: every row as often as ``plan_mix`` takes it.

    All columns are kept; a row taken twice appears twice, one taken zero times
    not at all.
    """
    row_key, at, copies, copy = tables.unused(docs, "row_key", "at", "copies", "copy")
    plan = (plan_mix(docs, doc_id=doc_id, text=text, **settings).groupBy(F.col("row_key").alias(row_key))
            .agg(F.sort_array(F.collect_list("copies")).alias(copies)))
    keyed = docs.withColumn(row_key, F.xxhash64(doc_id, text))
    number = F.row_number().over(Window.partitionBy(row_key).orderBy(row_key))
    taken = F.element_at(copies, F.col(at))
    return (keyed.withColumn(at, number).join(plan, row_key)
            .withColumn(copy, F.explode(F.array_repeat(F.lit(1), taken.cast("int"))))
            .select(*docs.columns))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all document sources takes from each document."""
    plan = plan_mix(tables.read(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))
