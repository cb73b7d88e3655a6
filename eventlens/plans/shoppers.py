"""Shopper jobs: visits, returning shoppers, and how views of an item lead to saves and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.timecols import epoch_to_ts, local_day
from eventlens.operators.ordering import HOUR_S, session_starts
from eventlens.plans.behavior import PAGE_VIEW
from eventlens.session import ensure_utc
from eventlens.sources.tables import read_table

SAVES, BUY = ("cart", "fav"), "buy"
GAP_S = 30 * 60


def shopper_sessions_of(behavior: DataFrame, gap_s: int = GAP_S, width: int = HOUR_S) -> DataFrame:
    """One row per visit: a shopper's rows with less than ``gap_s`` between neighbours."""
    visits = session_starts(behavior, ["user_id"], "epoch_s", gap_s, "_start", width)
    return (visits.groupBy("user_id", "_start")
            .agg(F.max("epoch_s").alias("_end"), F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("behavior") == PAGE_VIEW).alias("views"),
                 F.count_if(F.col("behavior") == BUY).alias("purchases"),
                 F.count_distinct("item_id").alias("items"))
            .select("user_id", epoch_to_ts("_start").alias("session_start"),
                    epoch_to_ts("_end").alias("session_end"),
                    "events", "views", "purchases", "items"))


def item_conversion_of(behavior: DataFrame) -> DataFrame:
    """Viewers of each item, and those who saved or bought it at or after their first view.

    One row per item and shopper holds the first view and the last save and
    purchase, which is all that the order of events asks for.
    """
    def when(*kinds):
        return F.when(F.col("behavior").isin(*kinds), F.col("epoch_s"))

    shoppers = behavior.groupBy("item_id", "user_id").agg(
        F.min(when(PAGE_VIEW)).alias("_viewed"), F.max(when(*SAVES)).alias("_saved"),
        F.max(when(BUY)).alias("_bought")).filter(F.col("_viewed").isNotNull())
    counts = shoppers.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.col("_saved") >= F.col("_viewed")).alias("savers"),
        F.count_if(F.col("_bought") >= F.col("_viewed")).alias("buyers"))
    return counts.withColumn("conversion", F.col("buyers") / F.col("viewers"))


def shopper_retention_of(behavior: DataFrame) -> DataFrame:
    """Shoppers by the day they were first seen on, and how many came back on each later day."""
    seen = behavior.select("user_id", local_day(epoch_to_ts("epoch_s")).alias("_day")).distinct()
    first = seen.withColumn("cohort_day", F.min("_day").over(Window.partitionBy("user_id")))
    counts = first.groupBy("cohort_day", F.date_diff("_day", "cohort_day").alias("day_no")) \
        .agg(F.count(F.lit(1)).alias("shoppers"))
    # Everyone in a cohort was there on its first day.
    sizes = counts.filter(F.col("day_no") == 0).select("cohort_day", F.col("shoppers").alias("cohort_size"))
    return counts.join(sizes, "cohort_day").select(
        "cohort_day", "day_no", "shoppers", "cohort_size", (F.col("shoppers") / F.col("cohort_size")).alias("retention"))


def _behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "behavior_log")


def shopper_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each shopper, separated by 30 minutes without any event."""
    return shopper_sessions_of(_behavior(spark, tables_dir))


def item_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, savers and buyers of every viewed item."""
    return item_conversion_of(_behavior(spark, tables_dir))


def shopper_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's new shoppers that come back on later days."""
    return shopper_retention_of(_behavior(spark, tables_dir))


# Reference SQL (DuckDB).
SHOPPER_SESSIONS_SQL = """
WITH p AS (SELECT *, lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS before
           FROM behavior_log),
s AS (SELECT *, sum((before IS NULL OR epoch_s - before >= 1800)::INT)
                  OVER (PARTITION BY user_id ORDER BY epoch_s) AS visit FROM p)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp(max(epoch_s) * 1000000) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases, count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, visit
"""

ITEM_CONVERSION_SQL = """
WITH v AS (SELECT item_id, user_id, min(epoch_s) AS viewed FROM behavior_log
           WHERE behavior = 'pv' GROUP BY ALL),
later AS (SELECT b.* FROM behavior_log b JOIN v USING (item_id, user_id) WHERE epoch_s >= viewed)
SELECT v.item_id, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT l.user_id) FILTER (WHERE l.behavior IN ('cart', 'fav')) AS savers,
       count(DISTINCT l.user_id) FILTER (WHERE l.behavior = 'buy') AS buyers,
       count(DISTINCT l.user_id) FILTER (WHERE l.behavior = 'buy') / count(DISTINCT v.user_id)
         AS conversion
FROM v LEFT JOIN later l ON l.item_id = v.item_id AND l.user_id = v.user_id GROUP BY v.item_id
"""

SHOPPER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM behavior_log),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INTEGER AS day_no, count(*) AS shoppers, cohort_size,
       count(*) / cohort_size AS retention
FROM d JOIN f USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""
