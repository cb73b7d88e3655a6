"""Remove passages of lines that repeat across documents.

Chunks of lines are looked up, and content alone says where they lie. A rolling hash
over the hashes of two neighbouring lines opens a chunk of these two wherever it isn't
above both hashes beside it; a long line is a chunk by itself. Of three short lines in
a row at least one thus opens the same chunk wherever they are pasted, and a passage
of twice the length of a long line always holds a whole chunk.

Chunks whose hash occurs more than once are compared byte by byte; the first
occurrence in order of document id stays. The others are extended line by line as far
as the lines around them agree with those around the first occurrence, and joined into
runs. Long enough runs are removed. Each line removed thus has an equal one further
ahead, and the foremost of these stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import tables
from eventlens.llm.words import blocks, mix, text_buffers, word_hashes
from eventlens.storage import store

_NEWLINE = np.arange(256) == 10
_AROUND = 2  # lines before and after a chunk that it can be extended by
_CHUNK = ("first", "last", "hash", "start", "end")
_CHUNKS = f"array<struct<{', '.join(f'{c}: bigint' for c in _CHUNK)}>>"
_CHUNK_TYPE = pa.struct([(c, pa.int64()) for c in _CHUNK])
_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
# Bytes of the lines at the beginning of one list that another list begins with, too.
_COMMON = """aggregate(zip_with({0}, {1}, (x, y) -> if(x.hash = y.hash, x.size + 1L, null)),
    named_struct('size', 0L, 'on', true),
    (s, x) -> named_struct('size', s.size + if(s.on, coalesce(x, 0L), 0L), 'on', s.on and x is not null), s -> s.size)"""


def line_chunks(texts: pa.Array, long_line: int) -> pa.Array:
    """Byte spans and hashes of all chunks, which may overlap.

    A span reaches from the start of its first line to the start of the line
    after its last one. Empty lines belong to the line before them. ``start``
    and ``end`` span the lines around the chunk as well.
    """
    data, offsets = text_buffers(texts)
    lists = []
    for row, end in blocks(offsets):
        part, bounds = data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        hashes, lines = word_hashes(texts[row:end], _NEWLINE)
        if not len(hashes):
            lists.append(pa.ListArray.from_arrays(pa.array(np.zeros(end - row + 1), pa.int32()),
                                                  pa.array([], _CHUNK_TYPE)))
            continue
        inside = part != 10
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(part)]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        document = np.repeat(np.arange(end - row), np.diff(lines))
        until = bounds[1:][document]
        nexts = np.minimum(np.append(starts[1:], len(part)), until)
        ends = np.append(np.flatnonzero(~inside), len(part))
        large = np.minimum(ends[np.searchsorted(ends, starts)], until) - starts >= long_line
        # A pair is a short line and the short one after it.
        paired = np.append((document[1:] == document[:-1]) & ~large[1:] & ~large[:-1], False)
        rolling = mix(hashes * np.uint64(3) + np.roll(hashes, -1))
        before, after = np.append(False, paired[:-1]), np.append(paired[1:], False)
        opens = paired & (before & (rolling <= np.roll(rolling, 1)) | after & (rolling <= np.roll(rolling, -1))
                          | ~(before | after))
        firsts = np.flatnonzero(opens | large)
        lasts = firsts + opens[firsts]
        owner = document[firsts]
        base = bounds[owner]
        low, high = np.maximum(firsts - _AROUND, lines[owner]), np.minimum(lasts + _AROUND, lines[owner + 1] - 1)
        sums = np.where(opens, rolling, hashes)[firsts].view(np.int64)
        spans = pa.StructArray.from_arrays(
            [pa.array(c) for c in (starts[firsts] - base, nexts[lasts] - base, sums, starts[low] - base,
                                   nexts[high] - base)], list(_CHUNK))
        places = np.searchsorted(owner, np.arange(end - row + 1))
        lists.append(pa.ListArray.from_arrays(pa.array(places, pa.int32()), spans))
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(_CHUNK_TYPE))


def _runs(pieces: pa.Array, least: int) -> pa.Array:
    """Joined spans of at least ``least`` bytes from each row's ascending pieces.

    A short piece whose surroundings differ from those of its first occurrence
    isn't ``sure``: it can be any common line and only fills gaps within a run.
    """
    made = []
    for row in pieces.to_pylist():
        runs, reach = [], -1
        for piece in row:
            if piece["first"] > reach:
                runs.append([])
            runs[-1].append(piece)
            reach = max(reach, piece["last"])
        sure = [[p for p in run if p["sure"]] for run in runs]
        spans = [{"first": min(p["first"] for p in run), "last": max(p["last"] for p in run)} for run in sure if run]
        made.append([s for s in spans if s["last"] - s["first"] >= least])
    return pa.array(made, _RUNS)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without its ascending byte spans; null where either is null."""
    made = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        if text is None or cuts is None:
            made.append(None)
            continue
        raw, kept, at = text.encode(), [], 0
        for cut in cuts:
            kept.append(raw[at:cut["first"]])
            at = cut["last"]
        kept.append(raw[at:])
        whole = b"".join(kept).decode()
        # A text that had no line end at its end gets none from the lines before a cut.
        ended = cuts[-1]["last"] < len(raw) or raw.endswith(b"\n")
        made.append(whole if ended else whole.removesuffix("\n"))
    return pa.array(made, pa.string())


def repeated_chunks(docs: DataFrame, long_line: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte spans to remove, as ``(row_key, spans)`` with one row per document.

    They have at least twice the bytes of a ``long_line``: some 40 words by default.
    """
    least = 2 * long_line
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(doc_id, text).alias("row_key"))
    chunks_of = F.arrow_udf(lambda t: line_chunks(t, long_line), _CHUNKS)
    chunks = store(rows.select("row_key", F.explode(chunks_of(tables.text_of("text"))).alias("c"))
                   .select("row_key", "c.*"), "chunks")
    repeated = chunks.groupBy("hash").count().where("count > 1").select("hash")
    suspects = (chunks.join(repeated, "hash").groupBy("row_key")
                .agg(F.collect_set(F.struct("first", "last", "start", "end")).alias("spans")))

    def part(start: Column, end: Column) -> Column:
        return F.substr("raw", (start + 1).cast("int"), (end - start).cast("int")).cast("string")

    def lines(start: Column, end: Column) -> Column:
        return F.transform(F.split(part(start, end), "\n"), lambda x: F.struct(
            F.xxhash64(x).alias("hash"), F.octet_length(x).cast("long").alias("size")))

    def piece(s: Column) -> Column:
        # The last line of a text has no line end; leave it out everywhere.
        return F.struct(s["first"].alias("first"), s["last"].alias("last"), s["end"].alias("end"),
                        F.reverse(lines(s["start"], s["first"])).alias("before"),
                        lines(s["last"], s["end"]).alias("after"),
                        F.rtrim(part(s["first"], s["last"]), F.lit("\n")).alias("piece"))

    # All pieces of a text are cut out at once, so a long one isn't copied for each.
    pieces = (rows.join(suspects, "row_key").select("doc_id", "row_key", F.encode("text", "UTF-8").alias("raw"), "spans")
              .select("doc_id", "row_key", F.inline(F.transform("spans", piece))))
    pieces = store(pieces, "repeated-chunks")
    place = F.struct("doc_id", "row_key", "first")
    kept = pieces.groupBy("piece").agg(F.min(place).alias("kept"), F.min_by(F.struct("before", "after"), place)
                                       .alias("around"))
    later = pieces.join(kept, "piece").where(~place.eqNullSafe(F.col("kept")))
    # The list before a chunk begins with the nothing behind its last line end.
    back = F.greatest(F.lit(0), F.expr(_COMMON.format("before", "around.before")) - 1)
    ahead = F.least(F.col("end") - F.col("last"), F.expr(_COMMON.format("after", "around.after")))
    wide = later.select("row_key", (F.col("first") - back).alias("first"), (F.col("last") + ahead).alias("last"),
                        ((back + ahead > 0) | (F.col("last") - F.col("first") >= least)).alias("sure"))
    runs = F.arrow_udf(lambda p: _runs(p, least), "array<struct<first: bigint, last: bigint>>")
    return (wide.groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("first", "last", "sure"))).alias("pieces"))
            .select("row_key", runs("pieces").alias("spans")).where(F.size("spans") > 0))


def drop_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """Every row with repeated chunks cut out of its text, plus ``removed_spans``.

    ``removed_spans`` lists the cut byte ranges of the former text and is null
    where nothing was cut. Repeated passages of at least 200 bytes go (twice the
    setting ``long_line``), shorter ones always stay. No
    row is dropped: a text that only repeats others becomes empty. Null texts
    stay null. Rows alike in id and text count as one document.
    """
    kept = docs.drop("removed_spans")
    row_key, shorter = tables.unused(kept, "row_key", "shorter")
    spans = repeated_chunks(docs, doc_id=doc_id, text=text, **settings).select(
        F.col("row_key").alias(row_key), F.col("spans").alias("removed_spans"))
    joined = kept.withColumn(row_key, F.xxhash64(doc_id, text)).join(spans, row_key, "left")
    cut = F.arrow_udf(_without, "string")
    changed = F.when(F.col("removed_spans").isNotNull(), F.col(text))
    return (joined.withColumn(shorter, cut(changed, F.col("removed_spans")))
            .withColumn(text, F.when(F.col("removed_spans").isNull(), F.col(text)).otherwise(F.col(shorter)))
            .select(*kept.columns, "removed_spans"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of all documents without chunks of lines found earlier elsewhere."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    removed = F.expr("aggregate(removed_spans, 0L, (n, s) -> n + s.last - s.first)")
    return drop_repeated(docs).select(
        "doc_id", F.coalesce(F.size("removed_spans"), F.lit(0)).alias("removed_chunks"),
        F.coalesce(removed, F.lit(0)).alias("removed_bytes"), "text")
