"""Web archives: write pages as WARC/1.1 records, read them back, merge the index.

Records go through Spark's text writer with the blank line that ends a record as
line separator, so archive files, compressed with gzip as a whole, land in any
storage that Spark writes to. Long pages share a file with few others, which
bounds the files' bytes. The reader follows the content lengths and holds one
record at a time. Each file gives a run of index entries in order of URL key and
time; key ranges of bounded size are dealt over tasks, and each merges its parts
of all runs with a loser tree into globally ordered histories.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import tables
from eventlens.session import scratch_path
from eventlens.storage import store

LEAST_REVISIT = 100  # bytes; shorter payloads are always stored in full
LONG_PAGE = 1 << 16    # bytes
RECORDS_PER_FILE = 2000
LONG_PER_FILE = 50     # records of long pages
RANGE_ENTRIES = 100_000  # of the index, merged by one task
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    safe = F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", "%20")
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def write(pages: DataFrame, path: str, captured: str | None = None, page_id: str = "page_id",
          url: str = "url", payload: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row to archive files in the new folder ``path``.

    Rows with equal payloads of at least ``LEAST_REVISIT`` bytes are stored
    once, as the response with the smallest id; the others become revisit
    records without a body. Rows that share that smallest id are all
    responses. Null payloads count as empty. ``captured`` names a column with
    capture times in ISO form; rows without one get ``date``.
    """
    body = tables.text_of(payload)
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("body"),
                        F.coalesce(F.col(captured) if captured else F.lit(None), F.lit(date)).alias("date"),
                        F.sha2(F.encode(body, "UTF-8"), 256).alias("digest"))
    long = F.octet_length("body") >= LEAST_REVISIT
    first = rows.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(store(first.where("n > 1").drop("n"), "repeated-pages"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    block = F.concat(F.lit(_HTTP), F.when(revisit, F.lit("")).otherwise(F.col("body")))
    record_id = F.concat(F.lit("<urn:sha256:"), F.sha2(F.concat_ws(" ", "page_id", "url", "date", "digest"), 256),
                         F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", record_id), _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.col("url")), _header("Page-ID", F.col("page_id")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Profile", F.when(revisit, _PROFILE)),
        _header("Refers-To-Page-ID", F.when(revisit, F.col("first"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    is_long = F.octet_length("body") > LONG_PAGE
    for kept, most, mode in ((~is_long, RECORDS_PER_FILE, "error"), (is_long, LONG_PER_FILE, "append")):
        (rows.where(kept).select(record.alias("value")).write.mode(mode).option("lineSep", _END)
         .option("maxRecordsPerFile", most).option("compression", "gzip").text(path))


def url_key(url: str) -> str:
    """Sort key with the host's parts reversed: ``com,example)/path?query``."""
    try:
        parts = urlsplit(url.strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return url
    if not host:
        return url
    where = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{where}){(parts.path or '/').lower()}" + (f"?{parts.query.lower()}" if parts.query else "")


def records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """Offset, headers and payload of each record of an unpacked archive, one at a time."""
    at = 0
    while line := archive.readline():
        size, headers = len(line), {}
        while (line := archive.readline()) != b"\r\n":
            name, value = line.decode().removesuffix("\r\n").split(": ", 1)
            headers[name] = value
            size += len(line)
        block = archive.read(int(headers["Content-Length"]))
        archive.read(len(_END))
        yield at, headers, memoryview(block)[block.index(b"\r\n\r\n") + 4:]  # behind the HTTP headers
        at += size + 2 + len(block) + len(_END)


_ENTRY = ("run string, place long, url_key string, captured string, page_id long, record_type string, "
          "payload_digest string, payload_bytes long, refers_to long, offset long")
_TYPES = {"string": pa.string(), "long": pa.int64()}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(n, _TYPES[t]) for n, t in (c.split() for c in ddl.split(", "))])


def _order(entry: dict) -> tuple:
    page = entry["page_id"]
    return entry["url_key"], entry["captured"], page is not None, page or 0, entry["offset"]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of each archive file, in order."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            run = []
            for offset, headers, payload in records(gzip.open(pa.BufferReader(content.as_buffer()))):
                stored = headers["WARC-Type"] == "response"
                refers = headers.get("Refers-To-Page-ID")
                run.append({
                    "run": path.as_py(), "url_key": url_key(headers.get("WARC-Target-URI", "")),
                    "captured": headers["WARC-Date"], "offset": offset, "record_type": headers["WARC-Type"],
                    "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
                    "payload_digest": hashlib.sha256(payload).hexdigest() if stored
                    else headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                    "payload_bytes": len(payload) if stored else None,
                    "refers_to": int(refers) if refers else None})
            run.sort(key=_order)
            for place, entry in enumerate(run):
                entry["place"] = place
            yield pa.RecordBatch.from_pylist(run, _schema(_ENTRY))


def merge_runs(runs: list[Iterable[dict]]) -> Iterator[dict]:
    """Merge ordered runs with a loser tree.

    Inner nodes keep the loser of their match and the winner moves up, so a new
    entry only plays against the losers on its own way to the top.
    """
    sources = [iter(r) for r in runs]
    count = len(sources)
    heads = [next(s, None) for s in sources]
    keys = [(h is None, _order(h) if h else (), i) for i, h in enumerate(heads)]
    losers = [-1] * max(1, count)

    def play(source: int) -> None:
        node = (source + count) // 2
        while node:
            other = losers[node]
            if other < 0:
                losers[node] = source
                return
            if keys[other] < keys[source]:
                losers[node], source = source, other
            node //= 2
        losers[0] = source

    for source in range(count):
        play(source)
    while count and heads[losers[0]] is not None:
        winner = losers[0]
        yield heads[winner]
        heads[winner] = head = next(sources[winner], None)
        keys[winner] = (head is None, _order(head) if head else (), winner)
        play(winner)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[dict]] = {}
    for batch in batches:
        for entry in batch.to_pylist():
            runs.setdefault(entry["run"], []).append(entry)
    block = []
    for entry in merge_runs(list(runs.values())):
        block.append(entry)
        if len(block) == 10_000:
            yield pa.RecordBatch.from_pylist(block, _schema(_ENTRY))
            block = []
    if block:
        yield pa.RecordBatch.from_pylist(block, _schema(_ENTRY))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Index of all records in the archive files of a folder, globally ordered.

    Partitions follow each other in order of ``url_key`` and ``captured``, and
    so do the rows within. Digests of responses are computed from the payloads
    read; revisits take over the length of the response with their digest.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    entries = store(files.select("path", "content").mapInArrow(_runs, _ENTRY), "index-runs")
    sizes = (entries.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("_digest"))
             .agg(F.max("payload_bytes").alias("_bytes")))
    revisits = entries.where("record_type = 'revisit'").join(
        sizes, F.col("payload_digest") == F.col("_digest"), "left").withColumn("payload_bytes", F.col("_bytes"))
    whole = entries.where("record_type = 'response'").unionByName(revisits.drop("_digest", "_bytes"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + entries.count() // RANGE_ENTRIES)
    return (whole.repartitionByRange(ranges, "url_key", "captured", "page_id", "offset")
            .sortWithinPartitions("run", "place")
            .mapInArrow(_merged, _ENTRY))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages and list the records read back from the archives."""
    path = scratch_path(spark, "archives")
    write(tables.read(spark, tables_dir, "pages"), path)
    return read_index(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                          "refers_to", "url_key", "captured")
