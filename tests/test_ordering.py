"""Ordered operators over narrow ranges.

These tests use much narrower ranges than the jobs do and require the same
results as reference SQL: a hot key cut across many ranges must number, match
and run exactly as in one piece.
"""

import re

import pytest
from pyspark.sql import functions as F

from eventlens.operators.lateness import with_arrival_watermark
from eventlens.operators.ordering import HOUR_S, consecutive_hits, number_rows
from eventlens.plans import ads, logins, orders
from eventlens.sources.tables import read_table
from tests.oracle import assert_same, normalise

SMALL = 257


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_click_numbering_split(spark, request, which):
    tables = request.getfixturevalue(which)
    clicks = read_table(spark, tables, "ad_clicks")
    got = ads.classify_clicks(clicks, width=SMALL) \
        .select("seq", "user_id", "ad_id", "day", "click_no", "status")
    assert assert_same(got, tables, ads.AD_CLICK_QUOTA_SQL) > 0


@pytest.mark.parametrize("job,sql", [
    (logins.login_fail_pairs_of, logins.LOGIN_FAIL_PAIRS_SQL),
    (logins.login_fail_streaks_of, logins.LOGIN_FAIL_STREAKS_SQL),
    (logins.login_fail_streaks_by_ip_of, logins.LOGIN_FAIL_STREAKS_BY_IP_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_login_runs_split(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    events = read_table(spark, tables, "login_events")
    assert assert_same(job(events, width=SMALL), tables, sql) > 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_next_pay_split(spark, request, which):
    tables = request.getfixturevalue(which)
    events = read_table(spark, tables, "order_events")
    got = orders.pay_status_of(events, width=SMALL)
    assert assert_same(got, tables, orders.ORDER_PAY_STATUS_SQL) > 0


def test_arrival_watermark_split_equals_one_piece(spark, sf_small):
    rows = read_table(spark, sf_small, "ad_clicks").withColumn("ts", F.timestamp_seconds("epoch_s"))
    whole = with_arrival_watermark(rows, "seq", "ts", 1_000_000, "wm", width=10**9)
    split = with_arrival_watermark(rows, "seq", "ts", 1_000_000, "wm", width=SMALL)
    a = normalise(whole.select("seq", "wm").distinct().toPandas())
    b = normalise(split.select("seq", "wm").distinct().toPandas())
    assert a.equals(b)
    # The first arrival has no earlier row; every other sees the running maximum.
    assert a["wm"].isna().sum() == 1


def test_one_wrong_clock_leaves_a_hot_key_spread(spark):
    # Made-up attack on one account: a failure every minute for two days.
    rows = [(1, "ip", "fail", 1_750_000_000 + 60 * i, i) for i in range(2880)]
    rows += [(1, "ip", "fail", 1_750_000_000 + 60 * 1500 + k, 5000 + k) for k in (1, 2)]
    rows.append((1, "ip", "fail", 946_684_800, 9000))  # clock reset to 2000-01-01
    events = spark.createDataFrame(rows, "user_id long, ip string, event_type string, epoch_s long, seq long")
    ranges = events.groupBy(F.floor(F.col("epoch_s") / HOUR_S)).count()
    assert ranges.agg(F.max("count")).first()[0] <= 62
    got = logins.login_fail_streaks_of(events).select("first_seq", "last_seq").collect()
    assert [tuple(r) for r in got] == [(1500, 5002)]


def test_runs_cross_ranges_with_a_single_row_each(spark):
    rows = [(1, "fail", 10 * i, i) for i in range(6)] + [(2, "fail", 0, 10), (2, "success", 10, 11), (2, "fail", 20, 12)]
    events = spark.createDataFrame(rows, "user_id long, event_type string, t long, seq long")
    runs = consecutive_hits(events, ["user_id"], ["t", "seq"], F.col("event_type") == "fail", 3, ["seq"], width=10)
    assert sorted([s.seq for s in r.run] for r in runs.collect()) == [[i, i + 1, i + 2] for i in range(4)]


def test_numbers_with_wide_gaps_in_the_order(spark):
    rows = [(k, i ** 3 * 7_919_000) for k in ("a", None) for i in range(300)]
    numbered = number_rows(spark.createDataFrame(rows, "k string, seq long"), ["k"], ["seq"], "n", 10, levels=2)
    assert sorted((r.k or "", r.seq, r.n) for r in numbered.collect()) \
        == sorted((k or "", seq, i % 300 + 1) for i, (k, seq) in enumerate(rows))
    # Only the coarsest ranges of a key are summed in one task.
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\[k#\d+, _far#\d+L?\], \[_bkt#", plan)) == 2
