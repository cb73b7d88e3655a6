"""Near-duplicate documents by SetSketch registers and an exact check.

1. Each text gives a set of word shingles and its sketch. Documents with equal
   sets are linked at once; one of them stands for all from there on.
2. Documents that agree in a band of registers become candidates. Each is compared
   with the smallest document of its band by all registers, which costs one row per
   document and band however many share it. Only where some are out of that one's
   reach are the band's documents compared among each other. The components are
   clusters that hold every likely pair, but no texts that merely have a part in common.
3. Within a cluster, pairs whose jointly estimated similarity is in reach of the
   threshold are checked on full sets. A search from document to document
   compares only with those not reached yet.

Clusters too large for one task are dealt over blocks that share some pivots;
whatever stays outside the cluster's largest component is then compared with
every block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import sketch, tables
from eventlens.llm.words import blocks, mix, text_buffers
from eventlens.operators.components import components
from eventlens.storage import store

BANDS, BAND_ROWS = 28, 4
# Six standard deviations of the estimate around a similarity of 0.8.
_MARGIN = 0.24
# Shingles compared within one task; about 8 MB of text.
BLOCK_SHINGLES = 1_000_000
# Documents of one band compared among each other in one task. Those of a larger band
# stay together, and full sets part them.
BAND_TEXTS = 5_000

_SKETCH = "struct<n_shingles: bigint, set_a: bigint, set_b: bigint, bands: array<bigint>, registers: binary>"


def _set_keys(sets: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit keys for each set of ascending hashes."""
    keys = []
    for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        sums = np.zeros(len(starts) - 1, np.uint64)
        full = np.flatnonzero(np.diff(starts))
        if len(full):
            sums[full] = np.add.reduceat(mix(sets ^ np.uint64(salt)), starts[full])
        keys.append(sums.view(np.int64))
    return keys


def _sketches(texts: pa.Array, width: int) -> pa.Array:
    parts = []
    _, offsets = text_buffers(texts)
    for row, end in blocks(offsets):
        sets, starts = sketch.shingle_sets(texts[row:end], width)
        sizes = np.diff(starts)
        registers = sketch.registers(sets, starts, BANDS * BAND_ROWS)
        made = registers.reshape(-1, BANDS, BAND_ROWS)
        salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        bands = mix(np.ascontiguousarray(made).view(np.uint64)[:, :, 0] ^ salts).view(np.int64)
        bands = bands[sizes > 0].ravel()
        ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands))
        set_a, set_b = _set_keys(sets, starts)
        parts.append(pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(set_a), pa.array(set_b), lists,
             pa.array([r.tobytes() for r in registers], pa.binary())],
            ["n_shingles", "set_a", "set_b", "bands", "registers"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
        [("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
         ("bands", pa.list_(pa.int64())), ("registers", pa.binary())]))


def _in_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these registers and sizes can be as similar as asked."""
    fits = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
    a, size_a = np.broadcast_to(a, b.shape)[fits], np.broadcast_to(size_a, size_b.shape)[fits]
    fits[fits] = sketch.similarity(a, b[fits], size_a, size_b[fits]) >= percent / 100 - _MARGIN
    return fits


def _connect(waiting: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list, list]:
    """Links that connect the same rows as all pairs found by ``near`` would.

    Every row reached is compared with all that are not reached yet.
    """
    left, right = [], []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            hits = near(one, waiting)
            if len(hits):
                left += [one] * len(hits)
                right += hits.tolist()
                reached += hits.tolist()
                waiting = np.setdiff1d(waiting, hits, assume_unique=True)
    return left, right


def linked_pairs(ids: np.ndarray, texts: pa.Array, width: int, percent: int) -> tuple[list, list]:
    """Checked links that connect the same documents as those of all pairs would."""
    sets, starts = sketch.shingle_sets(texts, width)
    sizes = np.diff(starts)
    registers = sketch.registers(sets, starts, BANDS * BAND_ROWS)
    values, codes = np.unique(sets, return_inverse=True)
    own = np.split(codes, starts[1:-1])
    marked = np.zeros(len(values), bool)

    def near(one: int, waiting: np.ndarray) -> np.ndarray:
        found = waiting[_in_reach(registers[one][None], registers[waiting], sizes[one], sizes[waiting], percent)]
        if not len(found):
            return found
        marked[own[one]] = True
        ends = np.concatenate([[0], np.cumsum(sizes[found])[:-1]])
        common = np.add.reduceat(marked[np.concatenate([own[i] for i in found])], ends, dtype=np.int64)
        marked[own[one]] = False
        return found[100 * common >= percent * (sizes[one] + sizes[found] - common)]

    left, right = _connect(np.flatnonzero(sizes), near)
    return ids[left].tolist() if left else [], ids[right].tolist() if right else []


def _matrix(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(-1, BANDS * BAND_ROWS)


def likely_clusters(sets: DataFrame, percent: int, band_texts: int = BAND_TEXTS) -> DataFrame:
    """Clusters that hold every pair in reach of the threshold, as ``(node, root)``.

    ``sets`` has the sketch of each distinct set with its ``doc_id``.
    """
    def within(table: pa.Table) -> pa.Table:
        ids, sizes = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy()
        registers = _matrix(table["registers"])
        left, right = _connect(np.arange(len(ids)), lambda one, waiting: waiting[
            _in_reach(registers[one][None], registers[waiting], sizes[one], sizes[waiting], percent)])
        return pa.table({"a": pa.array(ids[left] if left else [], pa.int64()),
                         "b": pa.array(ids[right] if right else [], pa.int64())})

    in_reach = F.arrow_udf(lambda a, b, m, n: pa.array(
        _in_reach(_matrix(a), _matrix(b), m.to_numpy(), n.to_numpy(), percent)), "boolean")
    banded = sets.select("doc_id", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = store(banded.join(centres, "band").where("doc_id != b")
                  .select("band", "n", F.col("doc_id").alias("a"), "b"), "shared-bands")
    one, other = (sets.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"size_{c}"),
                              F.col("registers").alias(f"registers_{c}")) for c in "ab")
    judged = store(stars.select("a", "b").distinct().join(one, "a").join(other, "b").select(
        "a", "b", in_reach("registers_a", "registers_b", "size_a", "size_b").alias("near")), "judged-pairs")
    mixed = stars.where("n > 2").join(judged.where("not near"), ["a", "b"]).select("band", "n").distinct()
    split = (banded.join(mixed.where(F.col("n") <= band_texts), "band")
             .join(sets.select("doc_id", "n_shingles", "registers"), "doc_id")
             .select("band", "doc_id", "n_shingles", "registers"))
    whole = stars.join(mixed.where(F.col("n") > band_texts), "band", "left_semi")
    links = (judged.where("near").select("a", "b").union(whole.select("a", "b"))
             .union(split.groupBy("band").applyInArrow(within, "a long, b long")))
    return components(links)


def _links(grouped: DataFrame, keys: list[str], width: int, percent: int) -> DataFrame:
    def within(table: pa.Table) -> pa.Table:
        left, right = linked_pairs(table["doc_id"].to_numpy(), table["text"].combine_chunks(),
                                   width, percent)
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return grouped.select(*keys, "doc_id", "text").groupBy(*keys).applyInArrow(within, "a long, b long")


def _cluster_links(members: DataFrame, width: int, percent: int, block_shingles: int) -> DataFrame:
    """Checked links between the members ``(cluster, doc_id, text, n_shingles)``."""
    sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks"))
    # About half a block of pivots goes to every block of a cluster that has several.
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(2)), 2 * F.col("blocks")) == 0)
    members = members.join(sizes, "cluster").withColumn("block", place)
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = members.withColumn("block", F.explode(
        F.when(pivot, everywhere).otherwise(F.array("block"))))
    links = store(_links(dealt, ["cluster", "block"], width, percent), "links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    roots = components(links).withColumnRenamed("node", "doc_id")
    placed = large.join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    counts = placed.groupBy("cluster", "root").count()
    most = counts.groupBy("cluster").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    outside = placed.join(most, "cluster").where("root != main").drop("main", "root")
    row = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.col("rows"))
    outside = (outside.join(outside.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).alias("rows")), "cluster").withColumn("row", row))
    rows = outside.groupBy("cluster").agg(F.max("rows").alias("rows"))
    against = (large.join(rows, "cluster")
               .withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1))))
    probes = outside.withColumn("block", F.explode(everywhere))
    columns = ["cluster", "row", "block", "doc_id", "text"]
    pairs = probes.select(*columns).union(against.select(*columns))
    return links.union(_links(pairs, columns[:3], width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text",
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Component of every document under the similarity of its shingle set.

    Two documents are linked when their sets of distinct ``width``-word
    shingles (A-Z lower-cased) have a Jaccard similarity of at least
    ``percent`` hundredths. Returns ``doc_id, n_shingles, component_id, kept``
    for each row; ``component_id`` is the smallest id reachable over links.
    Texts with fewer words give one shingle of them all; null texts and texts
    without words link with nothing. Rows that share an id are one document.
    Rows without an id are kept, with a null component.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), tables.text_of(text).alias("text"))
    sketched = F.arrow_udf(lambda texts: _sketches(texts, width), _SKETCH)
    found = store(rows.select("doc_id", F.xxhash64("text").alias("text_key"),
                              sketched("text").alias("s")).select("doc_id", "text_key", "s.*"),
                  "sketches")
    named = found.where("doc_id is not null and n_shingles > 0")
    sets = ["set_a", "set_b", "n_shingles"]
    first = named.groupBy(*sets).agg(
        F.min(F.struct("doc_id", "text_key", "bands", "registers")).alias("f"))
    first = store(first.select(*sets, "f.*"), "distinct-sets")
    copies = named.join(first.select(*sets, F.col("doc_id").alias("b")), sets).select(
        F.col("doc_id").alias("a"), "b")
    clusters = likely_clusters(first, percent)
    clusters = clusters.union(clusters.select(F.col("root").alias("node"), "root").distinct())
    wanted = first.join(clusters, F.col("doc_id") == F.col("node")).select(
        "doc_id", "text_key", "n_shingles", F.col("root").alias("cluster"))
    members = (rows.withColumn("text_key", F.xxhash64("text")).join(wanted, ["doc_id", "text_key"])
               .dropDuplicates(["doc_id", "text_key"]))
    members = store(members.drop("text_key"), "cluster-members")
    links = _cluster_links(members, width, percent, block_shingles)
    roots = components(copies.union(links)).withColumnRenamed("node", "doc_id")
    root = F.coalesce("root", "doc_id")
    return (found.select("doc_id", "n_shingles").join(roots, "doc_id", "left")
            .select("doc_id", "n_shingles", root.alias("component_id"),
                    F.coalesce(F.col("doc_id") == root, F.lit(True)).alias("kept")))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows without an id stay, and so do texts that are null or without words. Rows
    that share an id are one document and stay or go together.
    """
    dropped = (near_duplicates(docs, width, percent).where("not kept")
               .select(F.col("doc_id").alias("id")).distinct().alias("dropped"))
    return docs.alias("all").join(dropped, F.col("all.doc_id") == F.col("dropped.id"), "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"), width=4)
