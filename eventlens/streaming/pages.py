"""Hot pages as a Structured Streaming query, revised as late rows arrive.

Each micro-batch (``foreachBatch``) parses its log lines (malformed lines to
a quarantine sink) and takes the GET rows. Under the micro-batch's watermark
(highest time of earlier micro-batches minus 1 s) a row counts in its
windows still open, those whose end plus 60 s of allowed lateness lies after
the watermark; a row with no open window goes to the late sink. The counted
rows are stored as pane records (:mod:`eventlens.streaming.panes`), and every
window in which one of them counts is ranked again from all stored records and
emitted. The last ranking emitted for a window is its final one.

Outputs are written per micro-batch id with overwrite, so a replayed
micro-batch replaces its own rankings, late rows and quarantine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import storage
from eventlens.operators.ranking import top_n
from eventlens.plans import pages as batch_pages
from eventlens.plans.pages import DELAY, GET, LATENESS, SIZE, SLIDE, TOP, parse_access_lines
from eventlens.session import ensure_utc
from eventlens.sources.tables import stream_table
from eventlens.streaming.panes import PaneStore, highest_micros
from eventlens.streaming.runner import new_run_dir, read_batches, run_available_now, write_batch

RANKING_SCHEMA = "window_end timestamp, rank int, url string, cnt bigint, batch int"
LATE_SCHEMA = "seq bigint, ts timestamp, ip string, url string, watermark_ts timestamp"
QUARANTINE_SCHEMA = "source string, seq bigint, line string, reason string"


def hot_pages_stream_to(spark: SparkSession, tables_dir: str, run_dir: str,
                        n: int = TOP, files_per_trigger: int | None = None) -> dict[str, str]:
    """Run the stream over the lines present now; returns the sink folders."""
    store = PaneStore(spark, os.path.join(run_dir, "state"), {"url": "string"}, SIZE, SLIDE, DELAY,
                      LATENESS)
    sinks = {name: os.path.join(run_dir, name) for name in ("rankings", "late", "quarantine")}

    def process(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_access_lines(lines).persist()
        access = parsed.filter("_valid")
        write_batch(parsed.filter(~F.col("_valid")).select(
            F.lit("access_log").alias("source"), "seq", "line",
            F.lit("malformed").alias("reason")), sinks["quarantine"], batch_id)
        watermark = store.watermark_before(batch_id)
        store.record_progress(batch_id, highest_micros(access, "ts"))
        ranged = store.ranges(access.filter(F.col("method") == GET), "ts", watermark).persist()
        write_batch(ranged.filter(F.col("_e0") > F.col("_e1")).select(
            "seq", "ts", "ip", "url",
            F.timestamp_micros(F.lit(watermark).cast("long")).alias("watermark_ts")), sinks["late"], batch_id)
        changed = store.changed_ends(store.store(ranged, batch_id)).persist()
        rankings = top_n(store.counts_at(changed, batch_id, watermark), ["window_end"],
                         [F.desc("cnt"), F.asc("url")], n) \
            .select("window_end", F.col("rank").cast("int"), "url", "cnt")
        write_batch(rankings, sinks["rankings"], batch_id)
        for rows in (changed, ranged, parsed):
            rows.unpersist()

    writer = stream_table(spark, tables_dir, "access_log_lines", files_per_trigger) \
        .select("seq", "line").writeStream.foreachBatch(process)
    run_available_now(writer, run_dir, "hot_pages")
    return sinks


def final_rankings(spark: SparkSession, rankings_dir: str) -> DataFrame:
    """Per window, the ranking of the last micro-batch that emitted it."""
    if not storage.exists(spark, rankings_dir):
        return spark.createDataFrame([], RANKING_SCHEMA).drop("batch")
    emitted = spark.read.schema(RANKING_SCHEMA).parquet(rankings_dir)
    last = F.max("batch").over(Window.partitionBy("window_end"))
    return emitted.withColumn("_last", last).filter(F.col("batch") == F.col("_last")) \
        .select("window_end", "rank", "url", "cnt")


def late_rows(spark: SparkSession, late_dir: str) -> DataFrame:
    return read_batches(spark, late_dir, LATE_SCHEMA)


def hot_pages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot pages computed as a stream in a fresh run folder: the last ranking
    of each window."""
    ensure_utc(spark)
    sinks = hot_pages_stream_to(spark, tables_dir, new_run_dir(spark, "hot_pages_stream"))
    return final_rankings(spark, sinks["rankings"])


# Reference SQL (DuckDB): with the whole table in one micro-batch there is no
# watermark yet, so every parsed GET row counts in all its windows.
HOT_PAGES_ONE_BATCH_SQL = batch_pages.PAGE_ROWS_SQL + """
, e AS (SELECT url, (floor(t / 5)::BIGINT + k) * 5 AS end_s FROM g, range(1, 121) AS r(k)),
c AS (SELECT end_s, url, count(*) AS cnt FROM e GROUP BY end_s, url),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url) AS rk FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, rk::INTEGER AS rank, url, cnt
FROM r WHERE rk <= 3
"""
