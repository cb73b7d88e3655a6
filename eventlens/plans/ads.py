"""Ad click jobs: a daily click cap per user and ad, blacklist warnings, and
capped clicks per province in fine sliding windows.

Clicks are taken in arrival order (``seq``) within each (user, ad, day); the
day is the calendar date in a fixed zone (UTC+8 by default), so a quota never
carries over midnight. The first ``cap`` clicks pass, click ``cap + 1`` is
warned once, and the rest are dropped; warned and dropped clicks are not
counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import CLICK_WARNING_MSG
from eventlens.functions.timecols import epoch_to_ts, local_day
from eventlens.operators.ordering import ARRIVAL_RANGE, number_rows
from eventlens.operators.windows import sliding_counts
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table

CAP = 10
DAY_OFFSET_HOURS = 8


def classify_clicks(clicks: DataFrame, cap: int = CAP,
                    day_offset_hours: int = DAY_OFFSET_HOURS,
                    width: int = ARRIVAL_RANGE) -> DataFrame:
    """Adds ``ts, day, click_no, status`` ('pass', 'warn' or 'drop') to each click."""
    dated = (clicks.withColumn("ts", epoch_to_ts("epoch_s", "s"))
             .withColumn("day", local_day("ts", day_offset_hours)))
    numbered = number_rows(dated, ["user_id", "ad_id", "day"], ["seq"], "click_no",
                           width)
    status = (F.when(F.col("click_no") <= cap, F.lit("pass"))
              .when(F.col("click_no") == cap + 1, F.lit("warn"))
              .otherwise(F.lit("drop")))
    return numbered.withColumn("status", status)


def ad_click_quota_of(clicks: DataFrame, cap: int = CAP) -> DataFrame:
    return classify_clicks(clicks, cap).select("seq", "user_id", "ad_id", "day",
                                               "click_no", "status")


def warnings_of(numbered: DataFrame, cap: int = CAP) -> DataFrame:
    """One warning per user, ad and day: the first click past the cap."""
    return (numbered.filter(F.col("click_no") == cap + 1)
            .select("user_id", "ad_id", "day", "ts", "seq",
                    F.lit(CLICK_WARNING_MSG.format(cap=cap)).alias("msg")))


def province_counts_of(classified: DataFrame, size: str = "1 hour",
                       slide: str = "5 seconds") -> DataFrame:
    passed = classified.filter(F.col("status") == "pass").select("ts", "province")
    return sliding_counts(passed, "ts", ["province"], size, slide) \
        .select("window_start", "window_end", "province", "cnt")


def daily_summary_of(classified: DataFrame) -> DataFrame:
    passed = F.col("status") == "pass"
    return (classified.groupBy("day", "ad_id")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_if(passed).alias("passed"),
                 F.count_if(~passed).alias("dropped"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_distinct(F.when(F.col("status") == "warn", F.col("user_id")))
                 .alias("flagged_users")))


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "ad_clicks")


def ad_click_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click marked pass, warn or drop under the daily cap."""
    return ad_click_quota_of(_clicks(spark, tables_dir))


def ad_blacklist_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One warning per user, ad and day over the cap, at the first click past it."""
    return warnings_of(classify_clicks(_clicks(spark, tables_dir)))


def ad_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing clicks per province in 1-hour windows sliding every 5 seconds."""
    return province_counts_of(classify_clicks(_clicks(spark, tables_dir)))


def ad_click_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, passed, dropped, users and flagged users per day and ad."""
    return daily_summary_of(classify_clicks(_clicks(spark, tables_dir)))


# Reference SQL (DuckDB): numbering by a plain window over the whole key.
_QUOTA_SQL = """
WITH d AS (SELECT *, CAST(make_timestamp((epoch_s + 8 * 3600) * 1000000) AS DATE) AS day
           FROM ad_clicks),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS click_no
      FROM d),
q AS (SELECT *, CASE WHEN click_no <= 10 THEN 'pass' WHEN click_no = 11 THEN 'warn'
                     ELSE 'drop' END AS status FROM n)
"""

AD_CLICK_QUOTA_SQL = _QUOTA_SQL + "SELECT seq, user_id, ad_id, day, click_no, status FROM q"

AD_BLACKLIST_WARNINGS_SQL = _QUOTA_SQL + """
SELECT user_id, ad_id, day, make_timestamp(epoch_s * 1000000) AS ts, seq,
       'Click ad over 10 times today.' AS msg
FROM q WHERE status = 'warn'
"""

AD_CLICKS_BY_PROVINCE_SQL = _QUOTA_SQL + """
, e AS (SELECT province, (floor(epoch_s / 5)::BIGINT + k) * 5 AS end_s
        FROM q, range(1, 721) AS t(k) WHERE status = 'pass')
SELECT make_timestamp((end_s - 3600) * 1000000) AS window_start,
       make_timestamp(end_s * 1000000) AS window_end, province, count(*) AS cnt
FROM e GROUP BY end_s, province
"""

AD_CLICK_DAILY_SUMMARY_SQL = _QUOTA_SQL + """
SELECT day, ad_id, count(*) AS clicks, count(*) FILTER (WHERE status = 'pass') AS passed,
       count(*) FILTER (WHERE status <> 'pass') AS dropped, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE status = 'warn') AS flagged_users
FROM q GROUP BY day, ad_id
"""
