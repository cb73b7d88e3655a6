"""Login-failure alerts.

A failure is a row whose event_type is exactly ``'fail'``. Two patterns:

* pairs: two failures of a user back to back in arrival order (``seq``), the
  second less than ``within`` after the first, with no lower bound, so an
  older failure arriving next still alerts;
* streaks: ``times`` failures back to back in event-time order (``ts``, then
  ``seq``), the last less than ``within`` after the first, per user or per
  client address.

Runs overlap, and any other row of the key between them breaks a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import LOGIN_PAIR_MSG, LOGIN_STREAK_MSG
from eventlens.functions.timecols import epoch_to_ts
from eventlens.operators.ordering import ARRIVAL_RANGE, HOUR_S, consecutive_hits
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table

FAIL = "fail"


def _is_fail() -> F.Column:
    return F.col("event_type") == F.lit(FAIL)


def failure_runs(logins: DataFrame, key: str, order: list[str], times: int, within_s: int,
                 width: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every ``times`` failures of a key in a row with less than ``within_s``
    from first to last; ``run`` holds their rows."""
    timed = logins.withColumn("ts", epoch_to_ts("epoch_s", "s"))
    runs = consecutive_hits(timed, [key], order, _is_fail(), times, ["epoch_s", "ts", "seq", *carry], width)
    first, last = F.col("run")[0], F.col("run")[times - 1]
    return runs.filter(last["epoch_s"] < first["epoch_s"] + F.lit(within_s)).select(
        key, first["ts"].alias("first_fail_ts"), last["ts"].alias("last_fail_ts"),
        first["seq"].alias("first_seq"), last["seq"].alias("last_seq"), "run")


def user_alerts(runs: DataFrame, msg: str) -> DataFrame:
    return runs.drop("run").withColumn("msg", F.lit(msg))


def address_alerts(runs: DataFrame) -> DataFrame:
    """Alerts with the number of accounts tried; runs carry ``user_id``."""
    users = F.size(F.array_distinct(F.transform("run", lambda r: r["user_id"])))
    return runs.withColumn("users", users.cast("long")).drop("run")


def login_fail_pairs_of(logins: DataFrame, within_s: int = 2,
                        width: int = ARRIVAL_RANGE) -> DataFrame:
    return user_alerts(failure_runs(logins, "user_id", ["seq"], 2, within_s, width),
                       LOGIN_PAIR_MSG.format(within=within_s))


def login_fail_streaks_of(logins: DataFrame, times: int = 3, within_s: int = 5,
                          width: int = HOUR_S) -> DataFrame:
    return user_alerts(failure_runs(logins, "user_id", ["epoch_s", "seq"], times, within_s, width),
                       LOGIN_STREAK_MSG)


def login_fail_streaks_by_ip_of(logins: DataFrame, times: int = 3, within_s: int = 5,
                                width: int = HOUR_S) -> DataFrame:
    with_ip = logins.filter(F.col("ip").isNotNull())
    return address_alerts(failure_runs(with_ip, "ip", ["epoch_s", "seq"], times, within_s, width,
                                       ("user_id",)))


def _logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "login_events")


def login_fail_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two failures in a row within 2 seconds, in arrival order."""
    return login_fail_pairs_of(_logins(spark, tables_dir))


def login_fail_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three failures in a row within 5 seconds per user, in event-time order."""
    return login_fail_streaks_of(_logins(spark, tables_dir))


def login_fail_streaks_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three failures in a row within 5 seconds from one address, across accounts."""
    return login_fail_streaks_by_ip_of(_logins(spark, tables_dir))


# Reference SQL (DuckDB): positions by a plain window, runs by self-joins on position.
LOGIN_FAIL_PAIRS_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS pos
           FROM login_events)
SELECT a.user_id, make_timestamp(a.epoch_s * 1000000) AS first_fail_ts,
       make_timestamp(b.epoch_s * 1000000) AS last_fail_ts, a.seq AS first_seq,
       b.seq AS last_seq, 'login fail 2 times in 2s' AS msg
FROM n a JOIN n b ON a.user_id = b.user_id AND b.pos = a.pos + 1
WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND b.epoch_s < a.epoch_s + 2
"""

LOGIN_FAIL_STREAKS_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS pos
           FROM login_events)
SELECT a.user_id, make_timestamp(a.epoch_s * 1000000) AS first_fail_ts,
       make_timestamp(c.epoch_s * 1000000) AS last_fail_ts, a.seq AS first_seq,
       c.seq AS last_seq, 'login fail' AS msg
FROM n a JOIN n b ON a.user_id = b.user_id AND b.pos = a.pos + 1
         JOIN n c ON a.user_id = c.user_id AND c.pos = a.pos + 2
WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND c.event_type = 'fail'
  AND c.epoch_s < a.epoch_s + 5
"""

LOGIN_FAIL_STREAKS_BY_IP_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY epoch_s, seq) AS pos
           FROM login_events WHERE ip IS NOT NULL)
SELECT a.ip, make_timestamp(a.epoch_s * 1000000) AS first_fail_ts,
       make_timestamp(c.epoch_s * 1000000) AS last_fail_ts, a.seq AS first_seq,
       c.seq AS last_seq,
       (1 + (b.user_id <> a.user_id)::INT
          + (c.user_id <> a.user_id AND c.user_id <> b.user_id)::INT)::BIGINT AS users
FROM n a JOIN n b ON a.ip = b.ip AND b.pos = a.pos + 1
         JOIN n c ON a.ip = c.ip AND c.pos = a.pos + 2
WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND c.event_type = 'fail'
  AND c.epoch_s < a.epoch_s + 5
"""
