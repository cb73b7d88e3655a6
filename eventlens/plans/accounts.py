"""Account safety: guessed passwords, and accounts that share client addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.timecols import epoch_to_ts
from eventlens.operators.components import components
from eventlens.operators.ordering import ARRIVAL_RANGE, HOUR_S, consecutive_hits, number_rows
from eventlens.plans.logins import FAIL
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table

SUCCESS = "success"


def login_break_ins_of(logins: DataFrame, times: int = 3, within_s: int = 5,
                       width: int = HOUR_S, places: int = ARRIVAL_RANGE) -> DataFrame:
    """Successes right after ``times`` failures of the account that span less than ``within_s``.

    Rows are numbered per account in event-time order. Failures whose number
    among all rows runs level with their number among failures form one
    unbroken run, which gives the run's length and first failure.
    """
    numbered = number_rows(logins, ["user_id"], ["epoch_s", "seq"], "place", width)
    steps = consecutive_hits(numbered, ["user_id"], ["place"],
                             F.col("event_type").isin(FAIL, SUCCESS), times + 1,
                             ["place", "epoch_s", "seq", "event_type", "ip"], places)
    before, last = F.slice("run", 1, times), F.col("run")[times]
    entries = steps.filter(
        (last["event_type"] == SUCCESS) & F.forall(before, lambda r: r["event_type"] == FAIL)
        & (before[times - 1]["epoch_s"] < before[0]["epoch_s"] + F.lit(within_s))) \
        .select("user_id", last.alias("entry"), last["place"].alias("place"))
    failures = number_rows(numbered.filter(F.col("event_type") == FAIL), ["user_id"], ["place"],
                           "nth", places)
    runs = (failures.groupBy("user_id", (F.col("place") - F.col("nth")).alias("_run"))
            .agg(F.count(F.lit(1)).alias("failures"), F.min("epoch_s").alias("_first"),
                 (F.max("place") + 1).alias("place")))
    return entries.join(runs, ["user_id", "place"]).select(
        "user_id", epoch_to_ts(F.col("entry.epoch_s")).alias("success_ts"),
        F.col("entry.seq").alias("success_seq"), F.col("entry.ip").alias("ip"), "failures",
        epoch_to_ts("_first").alias("first_fail_ts"))


def linked_accounts_of(logins: DataFrame) -> DataFrame:
    """Accounts connected by successful logins from the same address, through any
    number of accounts between.

    Each address links its accounts to the smallest one, a row per account and
    address however many share it.
    """
    used = logins.filter((F.col("event_type") == SUCCESS) & F.col("ip").isNotNull()) \
        .select("user_id", "ip").distinct()
    hubs = used.groupBy("ip").agg(F.min("user_id").alias("b"))
    tree = components(used.join(hubs, "ip").select(F.col("user_id").alias("a"), "b"))
    members = tree.select(F.col("node").alias("user_id"), F.col("root").alias("group_id")) \
        .union(tree.select("root", "root").distinct())
    groups = members.join(used, "user_id").groupBy("group_id").agg(
        F.count_distinct("user_id").alias("accounts"), F.count_distinct("ip").alias("addresses"))
    return members.join(groups, "group_id").select("user_id", "group_id", "accounts", "addresses")


def _logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "login_events")


def login_break_ins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful logins that directly follow a burst of failures."""
    return login_break_ins_of(_logins(spark, tables_dir))


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts that share client addresses."""
    return linked_accounts_of(_logins(spark, tables_dir))


# Reference SQL (DuckDB).
LOGIN_BREAK_INS_SQL = """
WITH o AS (SELECT *, row_number() OVER w AS n,
                  lag(epoch_s, 1) OVER w AS e1, lag(epoch_s, 3) OVER w AS e3
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, seq)),
b AS (SELECT *, coalesce(max(CASE WHEN event_type <> 'fail' THEN n END) OVER (
               PARTITION BY user_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS broken FROM o)
SELECT b.user_id, make_timestamp(b.epoch_s * 1000000) AS success_ts, b.seq AS success_seq, b.ip,
       b.n - b.broken - 1 AS failures, make_timestamp(f.epoch_s * 1000000) AS first_fail_ts
FROM b JOIN b f ON f.user_id = b.user_id AND f.n = b.broken + 1
WHERE b.event_type = 'success' AND b.n - b.broken > 3 AND b.e1 < b.e3 + 5
"""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT user_id, ip FROM login_events
                     WHERE event_type = 'success' AND ip IS NOT NULL),
l AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM u a JOIN u b USING (ip)),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS user_id, min(b) AS group_id FROM r GROUP BY a HAVING count(*) > 1)
SELECT user_id, group_id, accounts, addresses
FROM g JOIN (SELECT group_id, count(DISTINCT user_id) AS accounts, count(DISTINCT ip) AS addresses
             FROM g JOIN u USING (user_id) GROUP BY group_id) USING (group_id)
"""
