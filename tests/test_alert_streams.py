"""Alert streams: one micro-batch equals the batch jobs, later files go on from
stored rows, and stored state does not pile up."""

import os

import pytest

from eventlens.plans import ads as ad_jobs
from eventlens.plans import logins as login_jobs
from eventlens.schemas import AD_CLICKS, LOGIN_EVENTS
from eventlens.streaming import ads, logins
from eventlens.streaming.runner import new_run_dir
from tests.oracle import assert_same
from tests.test_running_streams import _land

T = 1_750_003_200  # a full hour
DAY = 86_400


@pytest.mark.parametrize("stream,sql", [
    (logins.login_fail_pairs_stream, login_jobs.LOGIN_FAIL_PAIRS_SQL),
    (logins.login_fail_streaks_stream, login_jobs.LOGIN_FAIL_STREAKS_SQL),
    (logins.login_fail_streaks_by_ip_stream, login_jobs.LOGIN_FAIL_STREAKS_BY_IP_SQL),
    (ads.ad_blacklist_warnings_stream, ad_jobs.AD_BLACKLIST_WARNINGS_SQL),
])
def test_one_micro_batch_equals_the_batch_job(spark, sf_tiny, stream, sql):
    assert assert_same(stream(spark, sf_tiny), sf_tiny, sql) > 0


def test_login_alerts_across_files(spark):
    # Made-up attempts from one address. Event time moves on with each file;
    # the success in the last one comes too late to break the first streak.
    files = [[(1, "a", "fail", T, 1), (2, "a", "fail", T + 1, 2)],
             [(1, "a", "fail", T + 1, 3)],
             [(1, "a", "fail", T + 2, 4), (9, "b", "success", T + 60, 5)],
             [(1, "a", "success", T + 1, 6), (1, "a", "fail", T + 61, 7)],
             [(1, "a", "fail", T + 62, 8), (1, "a", "fail", T + 63, 9)]]
    folder = new_run_dir(spark, "login-input")
    runs = {name: new_run_dir(spark, name) for name in ("pairs", "users", "addresses")}
    for number, rows in enumerate(files):
        last = number == len(files) - 1
        _land(spark, folder, "login_events", rows, LOGIN_EVENTS)
        pairs = logins.login_fail_pairs_stream_to(spark, folder, runs["pairs"])
        users = logins.login_fail_streaks_stream_to(spark, folder, runs["users"], close=last)
        addresses = logins.login_fail_streaks_by_ip_stream_to(spark, folder, runs["addresses"], close=last)
    seqs = [sorted((r.first_seq, r.last_seq) for r in df.collect()) for df in (pairs, users, addresses)]
    assert seqs == [[(1, 3), (3, 4), (7, 8), (8, 9)], [(1, 4), (7, 9)], [(1, 3), (2, 4), (7, 9)]]
    assert {r.first_seq: r.users for r in addresses.collect()} == {1: 2, 2: 2, 7: 1}


def test_click_warnings_across_files(spark):
    # Made-up clicks: the cap is passed in the second file; the last file's
    # clicks belong to a day that is over.
    files = [[(1, 5, "p", "c", T, seq) for seq in range(6)],
             [(1, 5, "p", "c", T + 1, seq) for seq in range(10, 18)],
             [(2, 5, "p", "c", T + 2 * DAY, 20)],
             [(3, 5, "p", "c", T, seq) for seq in range(30, 45)]]
    folder, run = new_run_dir(spark, "click-input"), new_run_dir(spark, "click-warnings")
    for rows in files:
        _land(spark, folder, "ad_clicks", rows, AD_CLICKS)
    got = ads.ad_blacklist_warnings_stream_to(spark, folder, run, files_per_trigger=1).collect()
    assert [(r.user_id, r.seq) for r in got] == [(1, 14)]
    for state in ("quota", "progress"):
        kept = os.listdir(os.path.join(run.removeprefix("file://"), state))
        assert len([name for name in kept if name.startswith("batch=")]) == 2
