"""Visits, conversions, attribution and account safety: reference SQL, small
made-up rows, and the same results whatever ranges the work is cut into."""

from collections import Counter

import pytest

from eventlens.operators.ordering import session_starts
from eventlens.plans import accounts, market, orders, pages, shoppers
from eventlens.sources.tables import read_table
from tests.oracle import assert_same, normalise


@pytest.mark.parametrize("job,sql", [
    (shoppers.shopper_sessions, shoppers.SHOPPER_SESSIONS_SQL),
    (shoppers.item_conversion, shoppers.ITEM_CONVERSION_SQL),
    (shoppers.shopper_retention, shoppers.SHOPPER_RETENTION_SQL),
    (pages.page_transitions, pages.PAGE_TRANSITIONS_SQL),
    (market.install_attribution, market.INSTALL_ATTRIBUTION_SQL),
    (orders.order_pay_delay_daily, orders.ORDER_PAY_DELAY_DAILY_SQL),
    (accounts.login_break_ins, accounts.LOGIN_BREAK_INS_SQL),
    (accounts.linked_accounts, accounts.LINKED_ACCOUNTS_SQL),
])
@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_narrow_ranges_change_nothing(spark, sf_tiny):
    behavior = read_table(spark, sf_tiny, "behavior_log")
    logins = read_table(spark, sf_tiny, "login_events")
    events = read_table(spark, sf_tiny, "market_events")
    access = pages.access_rows_of(read_table(spark, sf_tiny, "access_log_lines"))
    for wide, narrow in [
        (shoppers.shopper_sessions_of(behavior, width=10**9), shoppers.shopper_sessions_of(behavior, width=600)),
        (pages.page_transitions_of(access), pages.page_transitions_of(access, width=60)),
        (accounts.login_break_ins_of(logins), accounts.login_break_ins_of(logins, width=7, places=3)),
        (market.install_attribution_of(events), market.install_attribution_of(events, width=50_000)),
    ]:
        a, b = normalise(wide.toPandas()), normalise(narrow.toPandas())
        assert len(a) and a.equals(b)


def test_visits_end_after_half_an_hour(spark):
    # Made-up rows: 1799 s apart continues a visit, 1800 s starts a new one.
    rows = [(1, 10, 1, "pv", 0), (1, 11, 1, "buy", 1799), (1, 11, 1, "PV", 3599), (1, 10, 1, "pv", 3599)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, epoch_s long")
    got = sorted((r.session_start.timestamp(), r.session_end.timestamp(), r.events, r.views, r.purchases, r.items)
                 for r in shoppers.shopper_sessions_of(df).collect())
    assert got == [(0, 1799, 2, 1, 1, 2), (3599, 3599, 2, 1, 0, 2)]


def test_visits_across_hours_move_each_row_once(spark):
    # Made-up rows: a visit over three hours, equal times at an hour's start, no shopper, no time.
    rows = [(1, t) for t in (3000, 4700, 6400, 7200, 7200, 7300, 9100)] + \
        [(None, 3599), (None, 3600), (None, 5400), (2, None), (2, None), (2, 100)]
    df = spark.createDataFrame(rows, "user_id long, epoch_s long")
    starts = session_starts(df, ["user_id"], "epoch_s", 1800, "start", 3600)
    # Shuffles sum up each hour, then order a shopper's hours, then find the starts.
    assert starts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    got = Counter((r.user_id, r.epoch_s, r.start) for r in starts.collect())
    assert got == Counter([(1, t, 3000) for t in (3000, 4700, 6400, 7200, 7200, 7300)] + [
        (1, 9100, 9100), (None, 3599, 3599), (None, 3600, 3599), (None, 5400, 5400), (2, None, None), (2, None, None),
        (2, 100, 100)])


def test_conversion_needs_a_view_first(spark):
    # Made-up rows: shopper 2 buys before viewing, shopper 3 in the same second.
    rows = [(1, 5, 1, "pv", 10), (1, 5, 1, "fav", 20), (2, 5, 1, "buy", 5), (2, 5, 1, "pv", 6),
            (3, 5, 1, "pv", 7), (3, 5, 1, "buy", 7), (4, 5, 1, "buy", 9), (4, 6, 1, "buy", 9)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, category_id int, behavior string, epoch_s long")
    assert [tuple(r) for r in shoppers.item_conversion_of(df).collect()] == [(5, 3, 1, 1, 1 / 3)]


def test_install_is_credited_to_the_latest_earlier_view(spark):
    # Made-up devices: views at equal times, a view in the install's own millisecond, no device id.
    rows = [("d", "view", "b", 10), ("d", "view", "a", 10), ("d", "view", None, 10), ("d", "view", "z", 30),
            ("d", "install", "x", 30), ("D", "install", "x", 40), (None, "view", "a", 1), (None, "install", "x", 2)]
    df = spark.createDataFrame(rows, "user_id string, behavior string, channel string, epoch_ms long")
    got = {r.user_id: r.view_channel for r in market.install_attribution_of(df).collect()}
    assert got == {"d": "a", "D": None, None: None}


def test_accounts_link_through_others(spark):
    # Made-up logins: 1-2 and 2-3 share an address; 4 only failed there.
    rows = [(1, "a", "success"), (2, "a", "success"), (2, "b", "success"), (3, "b", "success"),
            (4, "b", "fail"), (5, "c", "success"), (6, None, "success"), (7, None, "success")]
    df = spark.createDataFrame([(*r, 0, i) for i, r in enumerate(rows)],
                               "user_id long, ip string, event_type string, epoch_s long, seq long")
    assert sorted(tuple(r) for r in accounts.linked_accounts_of(df).collect()) == \
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2)]


def test_visits_end_where_the_next_page_comes_late(spark):
    # Made-up hits: 1799 s apart is a move, 1800 s ends the visit; a copied record counts once.
    rows = [(1, "a", 0, "/x?q=1"), (1, "a", 0, "/x?q=1"), (2, "a", 1799, "/x"), (3, "a", 3599, "/y"), (4, "b", 3599, "/x")]
    access = spark.createDataFrame(rows, "seq long, ip string, s long, url string").selectExpr(
        "seq", "ip", "timestamp_seconds(s) ts", "'GET' method", "url")
    got = {(r.page, r.next_page): (r.moves, round(r.share, 3)) for r in pages.page_transitions_of(access).collect()}
    assert got == {("/x", "/x"): (1, 0.333), ("/x", None): (2, 0.667), ("/y", None): (1, 1.0)}
