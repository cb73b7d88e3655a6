"""Stored pane records: bounded folders, changed windows, spans of counts. All rows are made up."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import behavior as behavior_jobs
from eventlens.plans import market as market_jobs
from eventlens.schemas import ACCESS_LOG_LINES, BEHAVIOR_LOG, MARKET_EVENTS
from eventlens.sources.tables import limit_tasks
from eventlens.streaming import behavior, market, pages, panes
from eventlens.streaming.runner import new_run_dir
from tests.oracle import assert_same

T = 1_750_003_200  # a full hour


def land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_spans_cover_every_micro_batch_once():
    for batch in [*range(200), 4095, 4096, 99_999]:
        spans = panes.spans_up_to(batch)
        assert len(spans) <= 7 * len(oct(batch + 1)[2:])
        assert [first for first, _ in spans] == [0, *(last + 1 for _, last in spans[:-1])] and spans[-1][1] == batch
    assert panes.spans_up_to(-1) == []


def test_many_micro_batches_leave_few_folders(spark, monkeypatch):
    monkeypatch.setattr(panes, "MERGED", 3)
    root = new_run_dir(spark, "panes")
    store = panes.PaneStore(spark, root, {"k": "string"}, "20 seconds", "5 seconds", "0 seconds")
    final = []
    for batch in range(14):  # two rows for each, one of them five seconds behind
        rows = spark.createDataFrame([("a", T + 5 * batch), ("b", T + 5 * batch - 5)], "k string, s long") \
            .withColumn("ts", F.timestamp_seconds("s"))
        watermark = store.watermark_before(batch)
        store.record_progress(batch, panes.highest_micros(rows, "ts"))
        store.store(store.ranges(rows, "ts", watermark), batch)
        if batch % 5 == 4:  # a micro-batch that runs again changes nothing
            store.store(store.ranges(rows, "ts", watermark), batch)
        final += store.window_counts(store.final_records(batch, watermark)).collect()
        folders = [f for f in os.listdir(root.removeprefix("file://") + "/panes") if f.startswith("span")]
        assert len(folders) <= len({*panes.spans_up_to(batch), *panes.spans_up_to(batch - 1)})
    counts = {(r.k, int(r.window_end.timestamp()) - T): r.cnt for r in final}
    assert len(counts) == len(final)
    # The window that ends at E holds the four panes before it.
    assert counts == {(k, e): n for e in range(0, 66, 5) for k, n in
                      (("a", min(e // 5, 4)), ("b", min(e // 5 + 1, 4))) if n}
    # Merges drop records that no open window needs.
    assert spark.read.parquet(store._folder(panes.spans_up_to(13)[0])).agg(F.min("_e1")).first()[0] > T // 5 + 5


def test_a_task_reads_a_bounded_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(panes, "FILE_RECORDS", 100, raising=False)
    limit_tasks(spark)
    store = panes.PaneStore(spark, new_run_dir(spark, "pane-files"), {"k": "long"}, "1 hour", "5 minutes", "0 seconds")
    rows = spark.range(5_000).select(F.col("id").alias("k"), F.timestamp_seconds(F.lit(T) + F.col("id")).alias("ts"))
    store.store(store.ranges(rows, "ts", None), 0)
    by_task = [r["count"] for r in store.records(0, None, None).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(by_task) == 5_000 and max(by_task) <= 400  # 16 MB, and each file counts for 4 MB or more


def test_only_changed_windows_are_ranked_again(spark):
    folder, run = new_run_dir(spark, "changed-input"), new_run_dir(spark, "changed")

    def hits(*at):
        return [(60 * m + s, f"1.1.1.1 - - 02/06/2025:10:{m:02}:{s:02} +0000 GET /{m}") for m, s in at]

    # The second file changes windows at both ends of the hour's first half, and none between.
    land(spark, folder, "access_log_lines", hits((0, 0), (15, 0), (30, 0)), ACCESS_LOG_LINES)
    pages.hot_pages_stream_to(spark, folder, run)
    land(spark, folder, "access_log_lines", hits((29, 0), (55, 0)), ACCESS_LOG_LINES)
    sinks = pages.hot_pages_stream_to(spark, folder, run)
    emitted = spark.read.schema(pages.RANKING_SCHEMA).parquet(sinks["rankings"]).filter("batch = 1")
    ends = {int(r.window_end.timestamp()) - 1_748_858_400 for r in emitted.select("window_end").distinct().collect()}
    # Windows that ended more than a minute before 10:29:59 take no late hit.
    assert ends == {*range(29 * 60 + 5, 39 * 60 + 1, 5), *range(55 * 60 + 5, 65 * 60 + 1, 5)}
    final = {int(r.window_end.timestamp()) - 1_748_858_400: r.url
             for r in pages.final_rankings(spark, sinks["rankings"]).filter("rank = 1").collect()}
    assert final[35 * 60] == "/29" and final[40 * 60] == "/30" and final[600] == "/0" and final[20 * 60] == "/15"


def test_day_windows_are_stored_as_spans(spark):
    folder, run = new_run_dir(spark, "spans-input"), new_run_dir(spark, "spans")
    rows = [("u", "view", "email", (T + 7 * n) * 1000) for n in range(5)] + [("u", "uninstall", "email", T * 1000)]
    land(spark, folder, "market_events", rows, MARKET_EVENTS)
    counts = market.channel_counts_stream_to(spark, folder, run, close=True)
    # Each event counts in all windows of a day that slide by five seconds.
    assert counts.agg(F.sum("cnt")).first()[0] == 5 * 17_280
    batch = market_jobs.channel_counts(spark, folder)
    assert batch.agg(F.sum("cnt")).first()[0] == 5 * 17_280
    assert counts.select(batch.columns).exceptAll(batch).count() == 0
    assert spark.read.parquet(f"{run}/channel_counts").count() <= 4 * 5


def test_visitors_are_stored_as_bitmaps(spark):
    folder, run = new_run_dir(spark, "visitors-input"), new_run_dir(spark, "visitors")
    people = [*range(500), 32_768, 32_769, 5_000_000_000, -1, -40_000, None]
    for turn in range(2):  # everyone comes back with the second file
        land(spark, folder, "behavior_log", [(p, 1, 1, "pv", T + turn) for p in people for _ in range(2)], BEHAVIOR_LOG)
        got = behavior.unique_visitors_stream_to(spark, folder, run, close=turn == 1)
    assert [r.uv for r in got.collect()] == [len(people) - 1]
    assert spark.read.parquet(f"{run}/state/panes").count() <= 2 * 6


@pytest.mark.parametrize("job, sql", [(behavior.hot_categories_stream, behavior_jobs.HOT_CATEGORIES_SQL),
                                      (behavior.unique_visitors_stream, behavior_jobs.UNIQUE_VISITORS_SQL)])
def test_streams_equal_reference_sql(spark, odd_dir, job, sql):
    assert assert_same(job(spark, odd_dir), odd_dir, sql) > 0
