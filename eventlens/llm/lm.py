"""Language-model scores from n-gram counts in a broadcast Bloom filter.

One pass over the texts hashes their words and word pairs. Neighbouring texts
form blocks of bounded size; each block stores its distinct words and pairs
once, dealt over buckets by hash, so that a word on every line of a block still
counts as one entry. Each bucket adds up its counts and turns them into a segment
of a log-frequency Bloom filter, which holds every word and every pair. The
filter grows with the corpus, so it is broadcast in slices of bounded size, and
each slice probes only the stored entries of its own buckets.

The levels found return to their blocks, and texts are scored with them alone: the
chance of a word is its pair count with the word before, mixed with its own
frequency. The weight of the latter depends on how frequent the word before is
and equals the share of pairs behind such words that occur only once. The text
as a whole follows either this chain or plain word frequencies, at even odds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.llm import tables
from eventlens.llm.ngram_filter import LEVEL_COUNTS, NgramFilter, build_segment, split_hashes
from eventlens.llm.words import blocks, mix, text_buffers, word_hashes
from eventlens.session import scratch_path
from eventlens.storage import remove_folder, store

SLICE_BYTES = 1 << 27  # of the filter, broadcast together
UNSEEN = 0.1       # added to every word's count
_BLOCK = 12 << 20  # bytes of text packed together
_BUCKET_BYTES = 6 << 20  # of text for each bucket, about a million words
_END = np.uint64(0x632BE59BD9B4E019)

# Words keep their whole hash, as their counts are exact; pairs only the key within their bucket.
_ENTRIES = {"words": np.uint64, "word_times": np.uint32, "pairs": np.uint32, "pair_times": np.uint32}
_COUNTED = "block long, bucket long, counts binary, tokens long, distinct_words long, segment binary"


def _column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary column whose row ``i`` holds ``values[ends[i]:ends[i + 1]]``."""
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _numbers(column: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column in order, and where each row starts."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    lengths = np.concatenate([np.zeros(1, np.int64), *[pc.binary_length(c).to_numpy(zero_copy_only=False)
                                                       for c in chunks]])
    data = b"".join(v.as_buffer() for c in chunks for v in c)
    return np.frombuffer(data, kind), np.cumsum(lengths.astype(np.int64)) // np.dtype(kind).itemsize


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text, and where each text starts."""
    words, firsts = word_hashes(texts)
    rows = np.arange(len(firsts) - 1)
    return np.insert(words, firsts[1:], _END), firsts + np.append(rows, len(rows))


def _pairs(tokens: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it (the end mark before a text)."""
    before = np.append(_END, tokens[:-1])[:len(tokens)]
    before[firsts[:-1]] = _END
    return mix(before * np.uint64(5) + tokens)


def _single(words: np.ndarray) -> np.ndarray:
    return mix(words ^ np.uint64(0x2545F4914F6CDD1D))


def _distinct(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes by bucket and value, their buckets, and each hash's place among them."""
    distinct, codes = np.unique(hashes, return_inverse=True)
    bucket = split_hashes(distinct, buckets)[0]
    order = np.argsort(bucket, kind="stable")
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return distinct[order], bucket[order], places[codes]


def _entries(texts: pa.Array, trained: np.ndarray, buckets: int) -> dict[str, pa.Array]:
    """Distinct words and pairs of some texts with their counts in trained ones, a row for each bucket."""
    tokens, firsts = _tokens(texts)
    counted = np.repeat(trained, np.diff(firsts))
    words, word_bucket, places = _distinct(_single(tokens), buckets)
    word_times = np.bincount(places, counted, len(words)).astype(np.uint32)
    pairs, pair_bucket, places = _distinct(_pairs(tokens, firsts), buckets)
    pair_times = np.bincount(places, counted, len(pairs)).astype(np.uint32)
    present = np.union1d(word_bucket, pair_bucket)
    word_ends = np.append(np.searchsorted(word_bucket, present), len(words))
    pair_ends = np.append(np.searchsorted(pair_bucket, present), len(pairs))
    return {"bucket": pa.array(present, pa.int64()), "words": _column(words, word_ends),
            "word_times": _column(word_times, word_ends),
            "pairs": _column(split_hashes(pairs, buckets)[1].astype(np.uint32), pair_ends),
            "pair_times": _column(pair_times, pair_ends)}


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks of ``_BLOCK`` bytes of text or somewhat more."""
    held, size = [], 0
    for batch in batches:
        offsets = text_buffers(batch["text"])[1]
        for row, end in blocks(offsets, _BLOCK // 2):
            held.append(batch.slice(row, end - row))
            size += int(offsets[end] - offsets[row])
            if size >= _BLOCK:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _packed(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Each block's texts, followed by its entries."""
    number = TaskContext.get().partitionId() << 32
    for block in _gathered(batches):
        number += 1
        trained = ~block["held"].to_numpy(zero_copy_only=False)
        entries = _entries(block["text"], trained, buckets)
        kinds = {f.name: f.type for f in block.schema} | {c: a.type for c, a in entries.items()}
        for kind_of_row, part in (("text", {c: block[c] for c in block.schema.names}), ("entry", entries)):
            size = len(next(iter(part.values())))
            yield pa.RecordBatch.from_pydict(
                {"kind": pa.array([kind_of_row] * size), "block": pa.array(np.full(size, number), pa.int64())}
                | {c: part[c] if c in part else pa.nulls(size, kind) for c, kind in kinds.items()})


def _count_bucket(table: pa.Table) -> pa.Table:
    """Counts of one bucket: those of each block's words, and the bucket's filter segment."""
    own, ends = _numbers(table["words"], np.uint64)
    times, keys, pair_times = (_numbers(table[c], _ENTRIES[c])[0] for c in ("word_times", "pairs", "pair_times"))
    words, places = np.unique(own, return_inverse=True)
    counts = np.bincount(places, times, len(words)).astype(np.int64)
    pairs, pair_places = np.unique(keys, return_inverse=True)
    pair_counts = np.bincount(pair_places, pair_times, len(pairs)).astype(np.int64)
    keys = np.concatenate([split_hashes(words, 1)[1], pairs.astype(np.uint64)])
    both = np.concatenate([counts, pair_counts])
    segment = build_segment(keys[both > 0], both[both > 0])  # held-out texts count nothing
    rows, bucket = len(table), table["bucket"][0].as_py()
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (c.split() for c in _COUNTED.split(", "))])
    of_blocks = [table["block"].combine_chunks(), pa.array([bucket] * rows), _column(counts[places], ends),
                 *[pa.nulls(rows, schema.field(c).type) for c in ("tokens", "distinct_words", "segment")]]
    of_bucket = {"bucket": bucket, "tokens": int(counts.sum()), "distinct_words": int((counts > 0).sum()),
                 "segment": segment}
    return pa.concat_tables([pa.Table.from_arrays(of_blocks, schema=schema), pa.Table.from_pylist([of_bucket], schema)])


def _slices(sizes: np.ndarray, slice_bytes: int) -> list[tuple[int, int]]:
    """Ranges of segments with up to ``slice_bytes`` each; a larger segment stands alone."""
    ends = np.append(0, np.cumsum(sizes))
    return list(blocks(ends, slice_bytes))


def _entry_levels(entries: DataFrame, counted: DataFrame, buckets: int, slice_bytes: int) -> DataFrame:
    """Levels of all stored words and pairs, from one slice of the filter after another."""
    spark = entries.sparkSession
    segments = counted.where("segment is not null")
    empty = build_segment(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    lengths = segments.select("bucket", F.length("segment").alias("size")).toArrow()
    sizes = np.full(buckets, len(empty))
    sizes[lengths["bucket"].to_numpy()] = lengths["size"].to_numpy()

    def probed(first: int, end: int) -> DataFrame:
        inside = F.col("bucket").between(first, end - 1)
        made = segments.where(inside).select("bucket", "segment").toArrow()
        held = dict(zip(made["bucket"].to_pylist(), made["segment"].to_pylist()))
        del made
        counts = tables.broadcast_value(spark, NgramFilter([held.pop(b, empty) for b in range(first, end)], first))

        @F.arrow_udf("struct<word_levels: binary, pair_levels: binary>")
        def levels(bucket: pa.Array, words: pa.Array, pairs: pa.Array) -> pa.Array:
            own, word_ends = _numbers(words, np.uint64)
            keys, pair_ends = _numbers(pairs, np.uint32)
            of = bucket.to_numpy()
            return pa.StructArray.from_arrays(
                [_column(counts.value.levels(np.repeat(of, np.diff(ends)), k), ends)
                 for k, ends in ((split_hashes(own, 1)[1], word_ends), (keys.astype(np.uint64), pair_ends))],
                ["word_levels", "pair_levels"])

        found = entries.where(inside).select("block", "bucket", levels("bucket", "words", "pairs").alias("found"))
        found = store(found.select("block", "bucket", "found.*"), "entry-levels")
        counts.destroy()
        return found

    return reduce(DataFrame.union, [probed(*s) for s in _slices(sizes, slice_bytes)])


def _read_block(table: pa.Table, buckets: int) -> pa.Table:
    """Sums and compressed levels for each text of a block, from its entries' counts and levels."""

    def found(name: str, kind: type) -> np.ndarray:
        rows = table.filter(pc.is_valid(table[name])).select(["bucket", name]).sort_by("bucket")
        return _numbers(rows[name], kind)[0]

    texts = table.filter(pc.is_valid(table["text"]))
    tokens, firsts = _tokens(texts["text"].combine_chunks())
    word = _distinct(_single(tokens), buckets)[2]
    pair = _distinct(_pairs(tokens, firsts), buckets)[2]
    counts = found("counts", np.int64)[word]
    levels = np.stack([found("word_levels", np.uint8)[word], found("pair_levels", np.uint8)[pair]], axis=1)
    return pa.table({
        "doc_id": texts["doc_id"], "held": texts["held"], "n_tokens": np.diff(firsts),
        "n_known": np.add.reduceat((counts > 0).astype(np.int64), firsts[:-1]),
        "log_counts": np.add.reduceat(np.log10(counts + UNSEEN), firsts[:-1]),
        "levels": pa.array([zlib.compress(levels[a:b].tobytes(), 1) for a, b in zip(firsts, firsts[1:])], pa.binary())})


def _unite(levels: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Where texts start; levels of each token, of the one before and of both; for some texts at a time."""
    texts = [np.frombuffer(zlib.decompress(t.as_py()), np.uint8) for t in levels]
    ends = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
    for row, end in blocks(ends):
        own, together = np.concatenate(texts[row:end]).reshape(-1, 2).T
        firsts = (ends[row:end + 1] - ends[row]) // 2
        previous = np.append(own[-1:], own[:-1])
        previous[firsts[:-1]] = own[firsts[1:] - 1]  # the end mark stands before a text, too
        yield firsts, own, previous, together


class Model:
    """Smoothed word probabilities read from levels.

    ``total`` is what word counts are divided by; ``own_weight`` is the weight
    of a word's own frequency, by the level of the word before.
    """

    def __init__(self, total: float, own_weight: np.ndarray) -> None:
        self.total, self.own_weight = total, own_weight

    def score(self, levels: pa.Array) -> np.ndarray:
        """Log10 probability of each whole text."""
        scores = [np.zeros(0)]
        for firsts, own, previous, together in _unite(levels):
            alone = (LEVEL_COUNTS[own] + UNSEEN) / self.total
            # A pair is never more frequent than its first word, whatever rounding says.
            behind = LEVEL_COUNTS[np.minimum(together, previous)] / np.maximum(1, LEVEL_COUNTS[previous])
            weight = self.own_weight[previous]
            chain = np.add.reduceat(np.log10(weight * alone + (1 - weight) * behind), firsts[:-1])
            plain = np.add.reduceat(np.log10(alone), firsts[:-1])
            scores.append(np.logaddexp2(chain / np.log10(2), plain / np.log10(2)) * np.log10(2) - np.log10(2))
        return np.concatenate(scores)


def _weigh_contexts(trained: DataFrame) -> np.ndarray:
    """Weight of a word's own frequency behind words of each level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros((2, len(LEVEL_COUNTS)), np.int64)
            for _, _, previous, together in _unite(batch["levels"]):
                seen[0] += np.bincount(previous, minlength=seen.shape[1])
                seen[1] += np.bincount(previous[together <= 1], minlength=seen.shape[1])
            yield pa.RecordBatch.from_pydict({"level": np.arange(seen.shape[1]), "seen": seen[0], "once": seen[1]})

    sums = (trained.select("levels").mapInArrow(count, "level long, seen long, once long")
            .groupBy("level").agg(F.sum("seen").alias("seen"), F.sum("once").alias("once")).toArrow())
    weights = np.ones(len(LEVEL_COUNTS))
    seen, once = sums["seen"].to_numpy(), sums["once"].to_numpy()
    weights[sums["level"].to_numpy()] = (once + 1.0) / (seen + 1.0)
    return weights


def score(docs: DataFrame, folds: int = 10, slice_bytes: int = SLICE_BYTES,
          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts outside the held-out fold.

    Held out are ids whose CRC-32 is divisible by ``folds``. Returns for each
    row ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``: ``base_score`` comes from exact word counts alone, ``score`` from
    the model, both log10 probabilities of the text and its end. Null texts
    count as empty and null ids as empty text. With no training texts every
    word is unseen.
    """
    spark = docs.sparkSession
    tables.limit_batches(spark)
    rows = docs.select(F.col(doc_id).alias("doc_id"), tables.text_of(text).alias("text"),
                       (tables.remainder(doc_id, folds) == 0).alias("held"))
    size = rows.select(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = 1 + size // _BUCKET_BYTES
    schema = StructType().add("kind", "string").add("block", "long")
    for field in rows.schema:
        schema = schema.add(field.name, field.dataType)
    schema = schema.add("bucket", "long")
    for name in _ENTRIES:
        schema = schema.add(name, "binary")
    # In order of buckets, so that a slice of the filter reads only the pages with its own.
    path = scratch_path(spark, "hashed-texts")
    (rows.mapInArrow(lambda b: _packed(b, buckets), schema).sortWithinPartitions("kind", "bucket")
     .write.partitionBy("kind").option("compression", "zstd").parquet(path))
    stored = spark.read.schema(schema).parquet(path)
    entries = stored.where("kind = 'entry'").select("block", "bucket", *_ENTRIES)
    counted = store(entries.groupBy("bucket").applyInArrow(_count_bucket, _COUNTED), "word-counts")
    total, distinct = counted.select(F.sum("tokens"), F.sum("distinct_words")).first()
    whole = (total or 0) + UNSEEN * ((distinct or 0) + 1)

    levels = _entry_levels(entries, counted, buckets, slice_bytes)
    remove_folder(spark, f"{path}/kind=entry")  # every entry's level is stored by now
    stored = spark.read.schema(schema).parquet(path)  # lists the files that are left
    parts = (stored.where("kind = 'text'").select("block", *rows.columns)
             .unionByName(counted.where("segment is null").select("block", "bucket", "counts"), True)
             .unionByName(levels, True))
    found = StructType().add("doc_id", rows.schema["doc_id"].dataType).add("held", "boolean").add(
        "n_tokens", "long").add("n_known", "long").add("log_counts", "double").add("levels", "binary")
    texts = store(parts.groupBy("block").applyInArrow(lambda t: _read_block(t, buckets), found), "text-levels")
    model = Model(whole, _weigh_contexts(texts.where("not held")))
    chance = F.arrow_udf(lambda found: pa.array(model.score(found)), "double")
    return texts.select(
        "doc_id", F.col("held").alias("held_out"), "n_tokens", "n_known",
        F.lit(total or 0).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * float(np.log10(whole))).alias("base_score"),
        chance("levels").alias("score"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    return score(tables.read(spark, tables_dir, "documents"))
