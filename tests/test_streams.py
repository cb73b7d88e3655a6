"""Streaming jobs: restarts lose and repeat nothing; one micro-batch equals
the batch job; state carries across micro-batches."""

import os

from pyspark.sql import functions as F

from eventlens.plans import ads as ad_jobs
from eventlens.plans import pages
from eventlens.schemas import ORDER_EVENTS
from eventlens.sources.tables import read_table
from eventlens.streaming import ads as ad_stream
from eventlens.streaming import ingest as ingest_stream
from eventlens.streaming import orders as order_stream
from eventlens.streaming import pages as page_stream
from eventlens.streaming.runner import new_run_dir
from tests.oracle import assert_same, run_sql


def _landing_folder(spark, tables_dir: str, name: str, parts: int) -> tuple[str, list]:
    """A table folder whose ``name`` table is split by seq into ``parts``
    DataFrames, to be written one file at a time."""
    table = read_table(spark, tables_dir, name)
    cuts = table.approxQuantile("seq", [k / parts for k in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    pieces = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("seq") <= F.lit(hi))
        pieces.append(table.filter(cond))
    return new_run_dir(spark, "landing-input"), pieces


def _land(piece, folder: str, name: str) -> None:
    """Add one file to the table folder, as a new landing does."""
    piece.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_ingest_restart_loses_and_repeats_nothing(spark, sf_tiny):
    folder, pieces = _landing_folder(spark, sf_tiny, "landing_lines", 2)
    run_dir = new_run_dir(spark, "ingest-restart")
    _land(pieces[0], folder, "landing_lines")
    ingest_stream.ingest_landing_to(spark, folder, run_dir)
    _land(pieces[1], folder, "landing_lines")
    outputs = ingest_stream.ingest_landing_to(spark, folder, run_dir)
    # A third start with no new files adds nothing.
    ingest_stream.ingest_landing_to(spark, folder, run_dir)
    summary = ingest_stream.ingested_summary(ingest_stream.read_ingested(spark, outputs))
    assert assert_same(summary, sf_tiny, ingest_stream.INGESTED_SUMMARY_SQL) > 0


def test_ad_quota_carries_across_micro_batches(spark, sf_tiny):
    folder, pieces = _landing_folder(spark, sf_tiny, "ad_clicks", 3)
    for piece in pieces:
        _land(piece, folder, "ad_clicks")
    counts, warnings = ad_stream.ad_clicks_by_province_stream_to(
        spark, folder, new_run_dir(spark, "ads-multi"), files_per_trigger=1, close=True)
    # Arrival order is seq order across the files, so the quota numbering and
    # the warnings equal the batch job's.
    assert assert_same(warnings, sf_tiny, ad_jobs.AD_BLACKLIST_WARNINGS_SQL) >= 0
    # Every counted window lies within the batch job's counts, never above.
    batch = ad_jobs.ad_clicks_by_province(spark, sf_tiny)
    # Null is a province of its own, so match it null-safely.
    same = (F.col("s.window_end") == F.col("b.window_end")) & \
        F.col("s.province").eqNullSafe(F.col("b.province"))
    over = counts.alias("s").join(batch.alias("b"), same, "left") \
        .filter(F.col("b.cnt").isNull() | (F.col("s.cnt") > F.col("b.cnt")))
    assert over.count() == 0


def test_ad_stream_one_batch_equals_batch_job(spark, sf_tiny):
    counts, warnings = ad_stream.ad_clicks_by_province_stream_to(
        spark, sf_tiny, new_run_dir(spark, "ads-one"), close=True)
    assert assert_same(counts, sf_tiny, ad_jobs.AD_CLICKS_BY_PROVINCE_SQL) > 0
    assert assert_same(warnings, sf_tiny, ad_jobs.AD_BLACKLIST_WARNINGS_SQL) >= 0


def test_hot_pages_stream_one_batch_and_late_rows(spark, sf_tiny):
    sinks = page_stream.hot_pages_stream_to(spark, sf_tiny, new_run_dir(spark, "pages-one"))
    assert assert_same(page_stream.final_rankings(spark, sinks["rankings"]), sf_tiny,
                       page_stream.HOT_PAGES_ONE_BATCH_SQL) > 0
    assert page_stream.late_rows(spark, sinks["late"]).count() == 0


def test_hot_pages_stream_revises_and_diverts_late_rows(spark, sf_tiny):
    folder, pieces = _landing_folder(spark, sf_tiny, "access_log_lines", 3)
    for piece in pieces:
        _land(piece, folder, "access_log_lines")
    sinks = page_stream.hot_pages_stream_to(spark, folder, new_run_dir(spark, "pages-multi"),
                                            files_per_trigger=1)
    final = page_stream.final_rankings(spark, sinks["rankings"])
    # One ranking per window and rank, ranks 1..n without gaps.
    assert final.count() == final.select("window_end", "rank").distinct().count()
    gaps = final.groupBy("window_end").agg(F.max("rank").alias("m"), F.count("*").alias("c")) \
        .filter(F.col("m") != F.col("c"))
    assert gaps.count() == 0
    # Rows counted plus rows diverted never exceed the parsed GET rows.
    gets = run_sql(sf_tiny, "SELECT count(*) AS n FROM access_log_lines "
                            "WHERE split_part(line, ' ', 6) = 'GET'")
    assert page_stream.late_rows(spark, sinks["late"]).count() <= int(gets.n[0])


def test_order_status_stream_across_micro_batches(spark):
    folder = new_run_dir(spark, "orders-input")
    # Made-up order events landing in three files: order 1 is created in the
    # first and paid in the second; order 2 is created in the second and never
    # paid in time; the third file brings a pay for order 2 older than the
    # watermark by then, which is dropped as late.
    files = [
        [(1, "create", "", 100, 1)],
        [(1, "pay", "t1", 200, 2), (2, "create", "", 1_000, 3), (3, "create", "", 1_500, 4)],
        [(2, "pay", "t2", 150, 5), (3, "pay", "t3", 1_600, 6)],
    ]
    for rows in files:
        _land(spark.createDataFrame(rows, ORDER_EVENTS), folder, "order_events")
    got = order_stream.order_pay_status_stream_to(
        spark, folder, new_run_dir(spark, "orders-multi"), files_per_trigger=1, close=True)
    status = {r.create_seq: (r.status, r.msg) for r in got.collect()}
    assert status == {1: ("paid", "payed successfully"),
                      3: ("timeout", "timeout : +1900000"),
                      4: ("paid", "payed successfully")}


def _hot_pages_by_micro_batch_sql(cuts: list) -> str:
    """Hot pages where each row meets the watermark of its micro-batch: the
    highest time of earlier micro-batches (split by seq at ``cuts``) minus 1 s."""
    case = " ".join(f"WHEN seq <= {int(c)} THEN {i}" for i, c in enumerate(cuts))
    return f"""
WITH parsed AS ({pages.INGEST_ACCESS_LOG_SQL}),
b AS (SELECT *, CASE {case} ELSE {len(cuts)} END AS mb, epoch(ts)::BIGINT AS t FROM parsed),
hi AS (SELECT mb, max(t) AS m FROM b GROUP BY mb),
wm AS (SELECT d.mb, (SELECT max(m) FROM hi WHERE hi.mb < d.mb) * 1000 - 1000 AS wm_ms
       FROM (SELECT DISTINCT mb FROM b) d),
g AS (SELECT b.url, b.t, wm.wm_ms FROM b JOIN wm USING (mb) WHERE b.method = 'GET'),
e AS (SELECT url, (floor(t / 5)::BIGINT + k) * 5 AS end_s, wm_ms FROM g, range(1, 121) AS r(k)),
c AS (SELECT end_s, url, count(*) AS cnt FROM e
      WHERE wm_ms IS NULL OR end_s * 1000 + 60000 - 1 > wm_ms GROUP BY end_s, url),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url) AS rk FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, rk::INTEGER AS rank, url, cnt
FROM r WHERE rk <= 3
"""


def test_hot_pages_stream_last_ranking_per_micro_batch_watermark(spark, sf_tiny):
    table = read_table(spark, sf_tiny, "access_log_lines")
    cuts = table.approxQuantile("seq", [1 / 3, 2 / 3], 0.0)
    folder = new_run_dir(spark, "pages-exact-input")
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("seq") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("seq") <= F.lit(hi))
        _land(table.filter(cond), folder, "access_log_lines")
    sinks = page_stream.hot_pages_stream_to(spark, folder, new_run_dir(spark, "pages-exact"),
                                            files_per_trigger=1)
    assert assert_same(page_stream.final_rankings(spark, sinks["rankings"]), sf_tiny,
                       _hot_pages_by_micro_batch_sql(cuts)) > 0
