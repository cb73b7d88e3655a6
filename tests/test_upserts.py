"""Stored-table upserts: merged in any order and split, re-runs change nothing."""

import datetime

from pyspark.sql import functions as F

from eventlens.plans import behavior as b
from eventlens.schemas import BEHAVIOR_LOG, ORDER_EVENTS
from eventlens.sources.tables import read_table
from eventlens.streaming import upserts as u
from tests.oracle import assert_same, run_sql


def _root(spark) -> str:
    return u.new_run_dir(spark, "upsert-test")


def test_item_counts_any_split_and_rerun(spark, sf_tiny):
    root = _root(spark)
    behavior = read_table(spark, sf_tiny, "behavior_log")
    parts = [behavior.filter(F.pmod("user_id", F.lit(3)) == k) for k in range(3)]
    # Merged newest split first; the same batch id again is a no-op.
    for k in (2, 0, 1):
        assert u.merge_item_counts(spark, root, parts[k], f"part-{k}")
    before = u.item_counts_table(spark, root).collect()
    assert not u.merge_item_counts(spark, root, parts[0], "part-0")
    assert sorted(u.item_counts_table(spark, root).collect()) == sorted(before)
    assert assert_same(u.item_counts_table(spark, root), sf_tiny,
                       b.ITEM_WINDOW_COUNTS_SQL) > 0


def test_a_batch_is_counted_in_one_scan(spark, tmp_path, monkeypatch):
    # Made-up views around midnight, without an item and at equal times, and a day without views.
    day = datetime.date(2025, 6, 2)
    start = int(datetime.datetime(2025, 6, 2, tzinfo=datetime.UTC).timestamp())
    rows = [(1, item, 1, kind, start + s) for item, kind, s in [
        (7, "pv", 0), (7, "pv", 0), (None, "pv", 86_399), (7, "pv", 86_399), (7, "buy", 90_000),
        (7, "pv", 86_400), (None, "pv", 86_400), (8, "pv", 90_000), (7, "PV", 200_000)]]
    spark.createDataFrame(rows, BEHAVIOR_LOG).write.parquet(str(tmp_path / "behavior_log.parquet"))
    behavior, root, counted = read_table(spark, str(tmp_path), "behavior_log"), _root(spark), []
    count = u._daily_counts
    monkeypatch.setattr(u, "_daily_counts", lambda *given: counted.append(given) or count(*given))
    done = [u.merge_item_counts(spark, root, behavior.filter(u._on_day("epoch_s", d)), str(d), d)
            for d in (day + datetime.timedelta(days=k) for k in (1, 0, 2))]
    assert done == [True, True, False] and len(counted) == 2
    assert assert_same(u.item_counts_table(spark, root), str(tmp_path), u.ITEM_COUNTS_TABLE_SQL) > 0


def test_item_counts_on_odd_rows(spark, odd_dir):
    assert assert_same(u.item_counts_upsert(spark, odd_dir), odd_dir,
                       u.ITEM_COUNTS_TABLE_SQL) > 0


def test_order_status_reload_is_noop_and_final_state(spark, sf_tiny):
    root = _root(spark)
    events = read_table(spark, sf_tiny, "order_events")
    days = u._event_days(events)
    # Later days first, then everything again: nothing may change twice.
    for day in reversed(days):
        u.load_order_events(spark, root, events.filter(
            F.to_date(F.timestamp_seconds("epoch_s")) == F.lit(day)))
    first = sorted(u.order_status_table(spark, root).collect())
    u.load_order_events(spark, root, events)
    assert sorted(u.order_status_table(spark, root).collect()) == first
    now = events.agg(F.max("epoch_s")).first()[0]
    pending = [r for r in first if r.status == u.PENDING]
    assert all(r.deadline_ts.timestamp() > now for r in pending)
    u.advance_event_time(spark, root, u.END_OF_TIME_S)
    final = u.order_status_table(spark, root)
    assert final.filter(F.col("status") == u.PENDING).count() == 0
    assert assert_same(final, sf_tiny, u.ORDER_STATUS_TABLE_SQL) > 0
    assert final.count() == final.select("create_seq").distinct().count()


def test_order_status_pending_then_paid(spark):
    root = _root(spark)
    # Made-up events: order 1 is created, then paid 100 s later in a later
    # load; order 2 is created and never paid.
    first = spark.createDataFrame(
        [(1, "create", "", 1_000, 1), (2, "create", "", 1_010, 2)], ORDER_EVENTS)
    u.load_order_events(spark, root, first)
    status = {r.create_seq: r.status for r in u.order_status_table(spark, root).collect()}
    assert status == {1: u.PENDING, 2: u.PENDING}
    second = spark.createDataFrame([(1, "pay", "tx", 1_100, 3)], ORDER_EVENTS)
    u.load_order_events(spark, root, second)
    status = {r.create_seq: r.status for r in u.order_status_table(spark, root).collect()}
    assert status == {1: "paid", 2: u.PENDING}
    u.advance_event_time(spark, root, 1_010 + 900)
    rows = {r.create_seq: r for r in u.order_status_table(spark, root).collect()}
    assert rows[2].status == "timeout" and rows[2].msg == "timeout : +1910000"
    assert rows[1].pay_ts.timestamp() == 1_100


def test_reference_sql_counts_distinct_creates(sf_tiny):
    want = run_sql(sf_tiny, u.ORDER_STATUS_TABLE_SQL)
    assert len(want) == want.create_seq.nunique()
