"""Streams that keep running: later files, late rows, any storage path."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.schemas import BEHAVIOR_LOG, LOGIN_EVENTS, MARKET_EVENTS, ORDER_EVENTS
from eventlens.streaming import ads, behavior, ingest, logins, market, orders, pages, upserts
from eventlens.streaming.runner import new_run_dir

HOUR = 3600
T = 1_750_003_200  # a full hour


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, f"{name}.parquet"))


def _seconds(rows, *columns):
    return sorted((int(r.window_end.timestamp()) - T, *(r[c] for c in columns)) for r in rows)


def test_behaviour_streams_across_runs_with_late_rows(spark):
    # Made-up rows. The cart event of the second file moves event time past
    # the first hour, so the last file's view at 10 min is late.
    files = [[(1, 7, 1, "pv", T + 60), (1, 7, 1, "pv", T + 90), (2, 8, None, "pv", T + 120)],
             [(3, 9, 1, "cart", T + HOUR + 300)],
             [(4, 7, 1, "pv", T + 600), (4, 7, 1, "pv", T + HOUR + 60)]]
    jobs = {"pv": behavior.page_views_stream_to, "uv": behavior.unique_visitors_stream_to,
            "hot": behavior.hot_items_stream_to}
    folder = new_run_dir(spark, "behaviour-input")
    runs = {name: new_run_dir(spark, name) for name in jobs}
    for number, rows in enumerate(files):
        _land(spark, folder, "behavior_log", rows, BEHAVIOR_LOG)
        got = {name: job(spark, folder, runs[name], close=number == 2).collect() for name, job in jobs.items()}
        if number == 0:
            assert not got["pv"] and not got["uv"]
    assert _seconds(got["pv"], "pv") == [(HOUR, 3), (2 * HOUR, 1)]
    assert _seconds(got["uv"], "uv") == [(HOUR, 2), (2 * HOUR, 1)]
    hot = _seconds(got["hot"], "rank", "item_id", "cnt")
    assert len(hot) == len({h[:2] for h in hot})
    assert (HOUR, 1, 7, 2) in hot and (HOUR, 2, 8, 1) in hot and (2 * HOUR, 1, 7, 1) in hot


def test_later_files_count_in_other_streams(spark):
    folder = new_run_dir(spark, "later-input")
    run = {name: new_run_dir(spark, name) for name in ("orders", "streaks", "channels")}
    for number in range(2):
        at = T + 86_400 * number
        _land(spark, folder, "order_events", [(number, "create", "", at, 2 * number),
                                              (number, "pay", "t", at + 5, 2 * number + 1)], ORDER_EVENTS)
        _land(spark, folder, "login_events",
              [(1, "ip", "fail", at + k, 10 * number + k) for k in range(3)], LOGIN_EVENTS)
        # The first file holds only events that the counts leave out.
        _land(spark, folder, "market_events",
              [("u", "install" if number else "uninstall", "email", at * 1000)], MARKET_EVENTS)
        last = number == 1
        paid = orders.order_pay_status_stream_to(spark, folder, run["orders"], close=last).collect()
        streaks = logins.login_fail_streaks_stream_to(spark, folder, run["streaks"], close=last).collect()
        counts = market.channel_counts_stream_to(spark, folder, run["channels"], "1 hour", "30 minutes",
                                                 close=last).collect()
    assert sorted((r.order_id, r.status) for r in paid) == [(0, "paid"), (1, "paid")]
    assert sorted(r.first_seq for r in streaks) == [0, 10]
    assert [(r.behavior, r.cnt) for r in counts] == [("install", 1)] * 2


@pytest.mark.parametrize("job", [
    behavior.hot_items_stream, behavior.page_views_stream, behavior.unique_visitors_stream,
    behavior.hot_categories_stream, logins.login_fail_pairs_stream, logins.login_fail_streaks_stream,
    orders.order_pay_status_stream, market.channel_counts_stream, ads.ad_clicks_by_province_stream,
    pages.hot_pages_stream, ingest.ingest_landing_stream, upserts.item_counts_upsert,
    upserts.order_status_upsert], ids=lambda j: j.__name__)
def test_state_under_a_storage_uri(spark, odd_dir, job):
    assert spark.conf.get("spark.checkpoint.dir").startswith("file://")
    assert job(spark, odd_dir).count() > 0


def test_stopped_load_leaves_no_order_pending(spark, monkeypatch):
    root = new_run_dir(spark, "stopped-load")
    upserts.load_order_events(spark, root, spark.createDataFrame([(1, "create", "", T, 1)], ORDER_EVENTS))
    later = spark.createDataFrame([(2, "create", "", T + 5 * 86_400, 2)], ORDER_EVENTS)

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(upserts, "_refresh_status", stop)
        with pytest.raises(KeyboardInterrupt):
            upserts.load_order_events(spark, root, later)
    upserts.load_order_events(spark, root, later)
    status = {r.order_id: r.status for r in upserts.order_status_table(spark, root).collect()}
    assert status == {1: "timeout", 2: "pending"}
    upserts.advance_event_time(spark, root, upserts.END_OF_TIME_S)
    assert upserts.order_status_table(spark, root).filter(F.col("status") == "pending").count() == 0
