"""Reports over ads, marketing, orders, page hits and landing lines: reference
SQL on rows with nulls and repeats, and small made-up cases worked out by hand."""

import datetime

import pytest

from eventlens.plans import ads, ingest, market, orders, pages
from eventlens.schemas import AD_CLICKS, MARKET_EVENTS, ORDER_EVENTS
from tests.oracle import assert_same

T = 1_748_851_200  # 2025-06-02 08:00 UTC, 16:00 at UTC+8


@pytest.mark.parametrize("job,sql", [
    (market.channel_funnel_daily, market.CHANNEL_FUNNEL_DAILY_SQL),
    (ads.ad_click_quota, ads.AD_CLICK_QUOTA_SQL),
    (ads.ad_blacklist_warnings, ads.AD_BLACKLIST_WARNINGS_SQL),
    (ads.ad_click_daily_summary, ads.AD_CLICK_DAILY_SUMMARY_SQL),
    (orders.order_timeouts, orders.ORDER_TIMEOUTS_SQL),
    (orders.orphan_payments, orders.ORPHAN_PAYMENTS_SQL),
    (orders.duplicate_payments, orders.DUPLICATE_PAYMENTS_SQL),
    (orders.order_pay_delay_hourly, orders.ORDER_PAY_DELAY_HOURLY_SQL),
    (pages.ingest_access_log, pages.INGEST_ACCESS_LOG_SQL),
    (pages.late_page_hits, pages.LATE_PAGE_HITS_SQL),
    (pages.site_traffic_hourly, pages.SITE_TRAFFIC_HOURLY_SQL),
    (pages.hot_client_ips, pages.HOT_CLIENT_IPS_SQL),
    (ingest.ingest_user_behavior, ingest.INGEST_USER_BEHAVIOR_SQL),
    (ingest.ingest_ad_clicks, ingest.INGEST_AD_CLICKS_SQL),
    (ingest.ingest_logins, ingest.INGEST_LOGINS_SQL),
    (ingest.ingest_orders, ingest.INGEST_ORDERS_SQL),
])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.fixture(scope="module")
def access(spark):
    # Made-up hits. The POST moves event time on, so hit 5 is too late for all
    # its windows and hit 6 for all but the last seven.
    hits = [("1.1.1.1", "10:00:00", "GET", "/a"), ("1.1.1.1", "10:00:00", "GET", "/b"),
            ("2.2.2.2", "10:00:04", "GET", "/b"), ("2.2.2.2", "10:20:00", "POST", "/c"),
            ("2.2.2.2", "10:00:01", "GET", "/a"), ("3.3.3.3", "10:09:30", "GET", "/a")]
    rows = [(seq, f"{ip} - - 02/06/2025:{at} +0000 {method} {url}")
            for seq, (ip, at, method, url) in enumerate(hits, 1)]
    return pages.access_rows_of(spark.createDataFrame(rows, "seq long, line string")).cache()


def test_hot_pages_and_late_hits(access):
    ranked = pages.hot_pages_of(access).collect()
    assert len(ranked) == 2 * 120 + 7
    start = datetime.datetime(2025, 6, 2, 10, tzinfo=datetime.timezone.utc).timestamp()
    ends = {}
    for r in ranked:
        ends.setdefault(r.window_end.timestamp() - start, []).append((r.rank, r.url, r.cnt))
    assert sorted(ends[5]) == sorted(ends[600]) == [(1, "/b", 2), (2, "/a", 1)]
    assert sorted(e for e in ends if e > 600) == [1140 + 5 * k for k in range(7)]
    assert [r.seq for r in pages.late_page_hits_of(access).collect()] == [5]


def test_page_report_text(access):
    report = pages.ranking_report(pages.hot_pages_of(access), "url", pages.PAGE_REPORT)
    assert report.sort("window_end").first().report == (
        "Window End Time：2025-06-02 10:00:05.0\nNO.1: \tPage URL = /b\tHot = 2\n"
        "NO.2: \tPage URL = /a\tHot = 1\n\n" + "=" * 34 + "\n\n")


def test_traffic_and_addresses(access):
    hour = pages.site_traffic_hourly_of(access).first()
    assert (hour.requests, hour.get_requests, hour.unique_ips) == (6, 5, 3)
    assert sorted((r["rank"], r.ip, r.requests) for r in pages.hot_client_ips_of(access, 2).collect()) == \
        [(1, "2.2.2.2", 3), (2, "1.1.1.1", 2)]


def test_clicks_past_the_daily_cap(spark):
    # Made-up clicks: user 1 passes the cap; user 2's day ends half way.
    rows = [(1, 5, "north", None, T + n, n) for n in range(12)]
    rows += [(2, 5, None, None, T + 8 * 3600 - 6 + n, 20 + n) for n in range(12)]
    clicks = ads.classify_clicks(spark.createDataFrame(rows, AD_CLICKS))
    assert [(r.user_id, r.seq, r.msg) for r in ads.warnings_of(clicks).collect()] == \
        [(1, 10, "Click ad over 10 times today.")]
    days = {r.day.day: (r.clicks, r.passed, r.dropped, r.users, r.flagged_users)
            for r in ads.daily_summary_of(clicks).collect()}
    assert days == {2: (18, 16, 2, 2, 1), 3: (6, 6, 0, 1, 0)}
    counts = ads.province_counts_of(clicks, "10 seconds", "5 seconds").groupBy("province").sum("cnt").collect()
    assert {r.province: r["sum(cnt)"] for r in counts} == {"north": 20, None: 24}


def test_marketing_counts(spark):
    # Made-up events; case and nulls are groups of their own.
    rows = [("u", "view", "email", 1000), ("u", "view", "email", 6000), ("v", "uninstall", "email", 1000),
            ("v", None, "email", 1000), ("v", "View", None, 1000)]
    events = spark.createDataFrame(rows, MARKET_EVENTS)
    got = sorted(((int(r.window_end.timestamp()), str(r.channel), str(r.behavior), r.cnt)
                  for r in market.channel_counts_of(events, "10 seconds", "5 seconds").collect()))
    assert got == [(5, "None", "View", 1), (5, "email", "None", 1), (5, "email", "view", 1),
                   (10, "None", "View", 1), (10, "email", "None", 1), (10, "email", "view", 2),
                   (15, "email", "view", 1)]
    funnel = {r.channel: (r.views, r.uninstalls, r.other, r.users)
              for r in market.channel_funnel_daily_of(events).collect()}
    assert funnel == {"email": (2, 1, 1, 2), None: (0, 0, 1, 1)}


def test_order_reports(spark):
    # Made-up orders: 1 paid in time and again, 2 paid at the limit, 3 never created.
    rows = [(1, "create", "", T, 1), (1, "pay", "a", T + 899, 2), (1, "pay", "b", T + 1000, 3),
            (2, "create", "", T, 4), (2, "pay", "c", T + 900, 5), (2, "pay", "c", T + 900, 5),
            (3, "pay", "d", T, 6), (3, "PAY", "d", T, 7)]
    events = spark.createDataFrame(rows, ORDER_EVENTS)
    status = orders.pay_status_of(events)
    assert [(r.order_id, r.msg) for r in orders.timeouts_of(status).collect()] == \
        [(2, f"timeout : +{(T + 900) * 1000}")]
    assert [(r.order_id, r.seq) for r in orders.orphan_payments_of(events).collect()] == [(3, 6)]
    assert [(r.order_id, r.pays, r.tx_ids) for r in orders.duplicate_payments_of(events).collect()] == [(1, 2, 2)]
    hour = orders.pay_delay_hourly_of(status).first()
    assert tuple(hour)[1:] == (2, 1, 1, 899.0, 899)
    day = orders.pay_delay_quantiles_of(status).first()
    assert (day.paid, day.p50_delay_s, day.p99_delay_s) == (1, 899, 899)
    assert sorted((r.delay_min, r.orders) for r in orders.pay_delay_daily_of(status).collect()) == [(14, 1), (15, 1)]


def test_line_quality(spark):
    lines = spark.createDataFrame([("login", 1, "1,a,fail,5\r"), ("login", 2, "1,a,fail,5\r\r"), ("order", 3, "")],
                                  "source string, seq long, line string")
    assert sorted(tuple(r) for r in ingest.line_quality_of(lines).collect()) == \
        [("login", 2, 1, 1), ("order", 1, 0, 1)]
