"""Behaviour-log jobs against reference SQL and their laws."""

import pytest
from pyspark.sql import functions as F

from eventlens.operators import windows
from eventlens.plans import behavior as b
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("job,sql", [
    (b.hot_items, b.HOT_ITEMS_SQL),
    (b.item_window_counts, b.ITEM_WINDOW_COUNTS_SQL),
    (b.hot_categories, b.HOT_CATEGORIES_SQL),
    (b.page_views, b.PAGE_VIEWS_SQL),
    (b.unique_visitors, b.UNIQUE_VISITORS_SQL),
    (b.behavior_hourly_counts, b.BEHAVIOR_HOURLY_COUNTS_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert assert_same(job(spark, tables), tables, sql) > 0


def test_item_counts_law(spark, sf_small):
    counts = b.item_window_counts(spark, sf_small).agg(F.sum("cnt")).first()[0]
    kept = run_sql(sf_small, "SELECT count(*) AS n FROM behavior_log WHERE behavior = 'pv'")
    assert counts == 12 * int(kept.n[0])


def test_approx_unique_visitors_within_bound(spark, sf_small):
    exact = {r.window_end: r.uv for r in b.unique_visitors(spark, sf_small).collect()}
    approx = {r.window_end: r.uv for r in b.approx_unique_visitors(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for end, uv in exact.items():
        assert abs(approx[end] - uv) <= -(-5 * uv // 100)


def test_approx_top_items_bounds(spark, sf_small):
    truth = run_sql(sf_small, "SELECT item_id, count(*) AS n FROM behavior_log "
                              "WHERE behavior = 'pv' GROUP BY item_id")
    total = int(truth.n.sum())
    true_n = dict(zip(truth.item_id, truth.n))
    got = {r.item_id: r.est_cnt for r in b.approx_top_items(spark, sf_small).collect()}
    for item, n in true_n.items():
        if n >= 0.001 * total:
            assert item in got
        if n < 0.0005 * total:
            assert item not in got
    for item, est in got.items():
        assert abs(est - true_n[item]) <= 0.0005 * total


def test_report_block_layout(spark, sf_tiny):
    rows = b.hot_items_report(spark, sf_tiny).orderBy("window_end").limit(1).collect()
    report = rows[0].report
    assert report.startswith("Window End Time: ")
    assert report.endswith("\n\n" + "=" * 28 + "\n\n")
    assert "NO.1: \tItem ID = " in report and "\tHot = " in report


def test_window_edge_and_repeats(spark):
    # Made-up rows: a view exactly on a window end, a repeated view, and a
    # non-view hour.
    rows = [(7, 1001, 12, "pv", 3600), (7, 1001, 12, "pv", 3600), (8, 1002, 12, "pv", 3599),
            (9, 1003, 1, "buy", 7300), (9, 1004, 1, "PV", 7300), (9, 1005, 1, None, 7300)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, "
                                     "behavior string, epoch_s long")
    pv = {r.window_end.timestamp(): r.pv for r in b.page_views_of(df).collect()}
    assert pv == {3600.0: 1, 7200.0: 2}
    uv = {r.window_end.timestamp(): r.uv for r in b.unique_visitors_of(df).collect()}
    assert uv == {3600.0: 1, 7200.0: 1}
    counts = b.item_window_counts_of(df).collect()
    assert sum(r.cnt for r in counts) == 36
    # The view at 3600 s is in windows ending 3900 .. 7200, not in the one ending 3600.
    ends = sorted(r.window_end.timestamp() for r in counts if r.item_id == 1001)
    assert ends[0] == 3900.0 and ends[-1] == 7200.0 and len(ends) == 12


def test_hour_windows_are_not_spread_over_records(spark, sf_tiny, monkeypatch):
    # Twelve records for each view would fill a task's memory.
    def spread(*_):
        raise AssertionError("records were copied into every window")

    monkeypatch.setattr(windows, "_spread_panes", spread)
    assert assert_same(b.item_window_counts(spark, sf_tiny), sf_tiny, b.ITEM_WINDOW_COUNTS_SQL)


def test_reading_a_log_bounds_tasks(spark, sf_tiny):
    name, number = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name)
    try:
        for given, kept in (("128MB", 16 << 20), ("1m", 1 << 20)):
            spark.conf.set(name, given)
            b.hot_items(spark, sf_tiny)
            assert int(spark.conf.get(name).replace("1m", str(1 << 20))) == kept
        assert int(spark.conf.get(number)) >= 480
    finally:
        spark.conf.set(name, before)
